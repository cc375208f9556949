"""tickflow: market price feed analytics on Apache Spark.

The package turns a price topic (JSON bar messages), a trade tape and landed
vendor bar files into ticks, bars, windowed averages, live chart tables,
indicators and feed health reports.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
same code runs on a laptop and on a large cluster; the ``streaming`` package
runs the incremental versions as checkpointed Structured Streaming queries.

Layout:

* ``functions``  column expressions: JSON payload parsing, number and time
  parsing, labels, wire encoding.
* ``sources``    readers with declared schemas for the four input tables and
  the file-backed or Kafka price topic.
* ``operators``  the batch operators, grouped by subject.
* ``plans``      runnable jobs ``(spark, data_dir, ...) -> DataFrame`` that
  wire sources to operators.
* ``streaming``  streaming queries and their sinks.
"""

DEFAULT_TOPIC = "stock_prices"

__all__ = ["DEFAULT_TOPIC"]
