"""fleetlens: telemetry analytics for a fleet of hosted applications, on Spark.

Metrics, logs, JVM statistics, database catalog polls, request profiles and
proxy access logs land as raw tables. The library turns them into typed
records, filters, routes, rollups, reports and audits with DataFrame jobs
that scale with the fleet.

Packages:

- ``sources``: readers that turn landed text and JSON into typed rows, and
  the writers (sinks) for the outputs.
- ``functions``: column expressions shared by operators (tag grammars,
  version parsing, network matching, redaction patterns, map helpers).
- ``operators``: DataFrame -> DataFrame transformations, usable with
  ``df.transform``.
- ``plans``: complete jobs over the landed tables, each a function of
  ``(spark, base_dir)``.
- ``streaming``: Structured Streaming forms of the stateful jobs.
"""

__version__ = "0.1.0"
