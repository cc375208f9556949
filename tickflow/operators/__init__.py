"""Batch operators: plain DataFrame transformations grouped by subject.

* ``ticks``     messages to ticks and bars, quarantine, parse health
* ``averages``  tumbling, sliding and rolling averages of close
* ``series``    live chart series, board, arrays, late ticks, alerts
* ``trades``    trade tape: dedup, bars, VWAP, volume reports
* ``vendor``    landed vendor bars: typing, validation, curation, the feed's bar
* ``order``     chunked ordered scans used by the operators above
"""
