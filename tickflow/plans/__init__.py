"""Runnable jobs: ``(spark, data_dir, **params) -> DataFrame``.

``data_dir`` is a folder holding one ``<table>.parquet`` per input table
(messages, trades, vendor_bars, watchlist).  Each job reads what it needs
with declared schemas and returns a lazy DataFrame; nothing is collected.
"""
