"""lotsight: expiry and waste analytics for perishable supply lots on Apache Spark.

The library turns landed supply-lot extracts into a star schema (Silver), KPI tables (Gold)
and the reports a supply-chain team reads: where stock is expiring, what that costs, and
which suppliers, items, hospitals and wards drive it.

Layout
------
``sources``    readers and writers: declared schemas, parquet/CSV, catalog tables, safe publish.
``functions``  column expressions: money rounding, expiry fields, risk bands.
``operators``  reusable DataFrame operators: newest-version dedup, dense ids, ranking, profiles.
``plans``      the queries and jobs, each a function from DataFrames to a DataFrame.
``streaming``  Structured Streaming jobs over landing folders.
``jobs``       one entry point per query: ``(spark, root) -> DataFrame`` where ``root`` is a
               folder holding the source tables as ``<name>.parquet``.
"""

from lotsight.policy import ExpiryPolicy

__all__ = ["ExpiryPolicy"]
