"""slocast: predict latency SLO violations from fleet telemetry with Spark.

The package turns raw host-sample and request-latency messages into per-second
rollups, replays rollup archives into numbered per-host records, scores them,
raises early-warning alarms and grades those alarms against the violations that
follow.  Every step is a DataFrame-to-DataFrame function keyed by ``series_id``
so one job covers a whole fleet, in batch or with Structured Streaming.

Layout
------
``sources``    explicit schemas, table readers, topic and file sinks
``functions``  column-expression helpers (strict parsing, time buckets, text)
``operators``  the relational building blocks (parse, rollup, evaluate, ...)
``plans``      whole jobs over a folder of tables, returning DataFrames
``streaming``  Structured Streaming forms of the rollup, scorer and labeller
"""

SLO_MS = 70
HORIZON = 50
DEFAULT_THRESHOLD = 0.5
