"""Readers for the landed tables and generic scans.

Every reader declares its schema, so a scan never infers types and Catalyst can prune
columns and push filters into the parquet reader.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotsight.schemas import SOURCE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (a file or a folder of files) with its declared schema."""
    schema = schema or SOURCE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_if_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A job's own Parquet folder; empty only if it doesn't exist yet. Any other failure to
    read it is raised: taking it for "nothing there" would load data twice or publish nothing."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_lots(spark: SparkSession, root: str) -> DataFrame:
    """Landed supply-lot lines, repeated lines included."""
    return read_table(spark, root, "supply_lots")


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """Landed extract files (one row per delivery)."""
    return read_table(spark, root, "load_batches")


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Item master."""
    return read_table(spark, root, "supply_catalog")


def read_rules(spark: SparkSession, root: str) -> DataFrame:
    """Shelf-life policy per category."""
    return read_table(spark, root, "shelf_life_rules")


def csv_ingest(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV files with a header line.

    With a schema the read is strict: every line must parse and the header must name the
    declared columns. Without one, types are inferred, which reads the data twice and turns
    ``yyyy-MM`` text into timestamps; pass a schema for anything but exploration.
    """
    reader = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX")
    )
    if schema is not None:
        reader = reader.schema(schema).option("mode", "FAILFAST").option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a whole catalog table or view."""
    return spark.table(name)
