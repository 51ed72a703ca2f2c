"""eventmart: a layered event store on Spark.

Raw event files (JSON lines, CSV, Parquet) are ingested into a Bronze table,
validated and deduplicated into Silver, summarised per day and type into Gold,
and rolled up into finance marts.  Every stage is a DataFrame transformation
that Catalyst plans; I/O lives in ``sources`` and ``sinks``.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
