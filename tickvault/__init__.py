"""tickvault: a trade-tick analytics warehouse on Spark.

Lands tick-feed frames and analyst responses as raw tables, builds a staged
star schema (staging views, asset dimension, incremental trade fact) and the
marts on top of it (hourly OHLCV bars, the investment advisor, the budget
screener), and checks every model with declarative data-quality checks.
Everything is expressed with DataFrame operations so Catalyst plans it.

Layout:

- ``sources``: declared schemas and readers for the landed tables and streams.
- ``functions``: column expressions (time buckets, spreads, rounding, ratings,
  JSON field coercion).
- ``operators``: DataFrame-to-DataFrame building blocks (ingest decoding,
  staging models, bars, advisor, screener, dedup, quality checks, reports).
- ``plans``: jobs that read tables, call operators and write results
  (materialisation, incremental fact loads, the daily warehouse refresh).
- ``streaming``: Structured Streaming versions of ingest and the marts.
- ``jobs``: one function per named query, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
