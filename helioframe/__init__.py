"""helioframe: a PySpark engine for ephemeris and space-weather reporting.

It lands raw API responses with their lineage, parses text and JSON payloads
into typed state vectors and events on Spark's executors, keeps the latest
copy of each event, enriches every observation with the events near it in
time, and derives timelines, daily summaries and audit reports.

Layout:

* ``functions``  column expressions (hashing, time parsing, keys, levels)
* ``sources``    table contracts, readers and writers
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      named jobs over a folder of tables, ``fn(spark, base_dir)``
* ``streaming``  Structured Streaming versions of the landing and cleaning jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
