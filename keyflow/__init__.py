"""keyflow: keyed event and sensor analytics on Spark DataFrames.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, windows, joins and aggregates, so Catalyst plans it and the same
code runs on a laptop or on a cluster.  Modules:

* ``keyflow.sources``   -- declared-schema readers for the feed tables, streams
  and topics.
* ``keyflow.operators`` -- windows, keyed scans, alerts, joins, lateness audits,
  tournament scoring, word counts and list folds.
* ``keyflow.functions`` -- column helpers (time, formatting, tokens) and the
  Python UDF surface (rich map, async map, accumulators).
* ``keyflow.sinks``     -- idempotent table merges, line sinks, topic relays.
* ``keyflow.streaming`` -- Structured Streaming forms of the stateful jobs.
* ``keyflow.plans``     -- ready-made jobs ``(spark, base_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
