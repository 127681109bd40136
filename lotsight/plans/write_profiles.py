"""A refresh that profiles its tables while it writes them, so no table is read again for its audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lotsight.plans.refresh import Warehouse, gold_kpi_refresh, silver_star_build
from lotsight.sources.writers import write_run_table

PROFILE_SCHEMA = "table_name string, column_name string, row_count bigint, null_count bigint, smallest string, largest string"


class WriteProfiles:
    """Writes tables and keeps a profile of each: rows, and per column nulls and extreme values.

    The figures are taken in the stage that writes the files, where Spark counts each task once,
    also when tasks are repeated. Only they reach the driver: three values a column."""

    def __init__(self) -> None:
        self._profiles: list[tuple] = []

    def write(self, df: DataFrame, name: str, run_id: str, root: str, fmt: str = "parquet") -> str:
        """``write_run_table`` with a profile."""
        figures = [F.count(F.lit(1)).alias("rows")]
        for i, column in enumerate(df.columns):
            value = F.col(f"`{column}`")
            figures += [
                F.count_if(value.isNull()).alias(f"nulls{i}"),
                F.min(value).cast("string").alias(f"min{i}"),
                F.max(value).cast("string").alias(f"max{i}"),
            ]
        seen = Observation()
        written = write_run_table(df.observe(seen, *figures), name, run_id, root, fmt)
        found = seen.get
        table = name.rpartition(".")[2]
        self._profiles += [
            (table, column, found["rows"], found[f"nulls{i}"], found[f"min{i}"], found[f"max{i}"]) for i, column in enumerate(df.columns)
        ]
        return written

    def frame(self, spark: SparkSession) -> DataFrame:
        """One row per column of every table written so far."""
        return spark.createDataFrame(self._profiles, PROFILE_SCHEMA)


def observed_refresh(spark: SparkSession, lines: DataFrame, wh: Warehouse) -> DataFrame:
    """Build and publish the Silver star and the Gold tables from landed lines; returns the profile
    of every column written."""
    profiles = WriteProfiles()
    silver = silver_star_build(spark, lines, wh, write=profiles.write)
    gold_kpi_refresh(spark, silver, wh, write=profiles.write)
    return profiles.frame(spark)
