"""Election-results analytics on Spark.

The package turns raw polling-station deliveries (presidential files with
numbered candidate slots, municipal workbooks with one column per candidate)
into district results, loads them into a six-table warehouse, derives vote
shares, turnout and winners, and trains classifiers that predict which party
wins a district.

Layout:

- ``functions``: column expressions (name cleaning, ratios, district labels).
- ``sources``: table readers and writers (Parquet, locale CSV, text, workbooks).
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: end-to-end jobs that read tables from a folder and compose operators.
- ``streaming``: Structured Streaming ingest jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
