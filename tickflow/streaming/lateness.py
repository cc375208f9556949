"""Keeping count of the rows that come too late for a stream's watermark."""

from __future__ import annotations

import logging
from collections import Counter

from pyspark.sql.streaming.listener import StreamingQueryListener

log = logging.getLogger(__name__)


class DroppedRows(StreamingQueryListener):
    """Counts the rows that each query's watermark has dropped, and logs a warning whenever there are some.

    Register it with ``spark.streams.addListener`` before the queries start.  ``by_query`` maps a query's id, which
    a restart from its checkpoint keeps, to the rows dropped since then.  Spark reports a micro-batch
    shortly after it ends.
    """

    def __init__(self):
        self.by_query: Counter[str] = Counter()

    def onQueryStarted(self, event) -> None:
        self.by_query[str(event.id)] += 0

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        dropped = sum(state.numRowsDroppedByWatermark for state in progress.stateOperators)
        if dropped:
            self.by_query[str(progress.id)] += dropped
            log.warning("query %s: batch %s dropped %s rows older than the watermark", progress.name or progress.id,
                        progress.batchId, dropped)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass
