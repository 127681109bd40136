"""A star schema whose names keep their ids from refresh to refresh, and waste per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotsight.functions.money import sum_money
from lotsight.operators.dedup import current_lots
from lotsight.operators.ranking import dense_index
from lotsight.operators.relational import join_dimension, join_star
from lotsight.operators.star import dimension_members, sized_broadcast
from lotsight.schemas import DIMENSIONS, FACT_SCHEMA
from lotsight.session import stage
from lotsight.sources.writers import create_namespaces, create_typed_table, publish_tables, run_table_name, switch_views

FACT = "fact_supply_inventory"


def _schemas() -> dict[str, T.StructType]:
    name_table = lambda id_col, name_col: T.StructType([T.StructField(id_col, T.IntegerType()), T.StructField(name_col, T.StringType())])
    return {table: name_table(id_col, name_col) for table, id_col, name_col in DIMENSIONS.values()} | {FACT: FACT_SCHEMA}


def create_star(spark: SparkSession, namespace: str, root: str) -> None:
    """Create the typed tables of the star that are missing, without rows; others stay as they are."""
    create_namespaces(spark, [namespace], root)
    for table, schema in _schemas().items():
        name = f"{namespace}.{table}"
        if not spark.catalog.tableExists(name):
            empty = run_table_name(name, "0")
            create_typed_table(spark, empty, schema, f"{root}/{namespace}/{table}/run=0")
            switch_views(spark, {name: empty})


def numbered_names(known: DataFrame, current: DataFrame) -> DataFrame:
    """``known`` (dimension, id, name) and the names that only ``current`` has, numbered onwards from
    each dimension's highest id by code point."""
    new = dimension_members(current).where("name is not null").join(known, ["dimension", "name"], "left_anti")
    in_order = dense_index(new, [F.col("dimension").asc(), F.col("name").asc()], out="_n")
    # One row for each dimension.
    highest = known.groupBy("dimension").agg(F.max("id").alias("_highest"))
    first = in_order.groupBy("dimension").agg(F.min("_n").alias("_first"))
    offsets = first.join(highest, "dimension", "left").withColumn("_offset", F.coalesce("_highest", F.lit(0)) - F.col("_first") + 1)
    number = (F.col("_n") + F.col("_offset")).cast("int").alias("id")
    return known.unionByName(in_order.join(F.broadcast(offsets), "dimension").select("dimension", number, "name"))


def refresh_star(lines: DataFrame, namespace: str, root: str, run_id: str) -> None:
    """Write the five name tables and the fact of all current lots, and publish them together.

    Names keep the ids that earlier runs gave them, also if no lot uses them now. Lots that lack a
    name stay in the fact with a null id. Each run writes tables of its own; the published names
    switch to them after the last one is written, so a run that fails leaves the earlier star."""
    spark = lines.sparkSession
    create_star(spark, namespace, root)
    current = stage(current_lots(lines, wide=True), "star-lots")
    published = [
        spark.table(f"{namespace}.{table}").select(F.lit(dim).alias("dimension"), F.col(id_col).alias("id"), F.col(name_col).alias("name"))
        for dim, (table, id_col, name_col) in DIMENSIONS.items()
    ]
    known = published[0]
    for more in published[1:]:
        known = known.unionByName(more)
    names = stage(numbered_names(known, current), "star-names")
    tables = {
        table: names.where(F.col("dimension") == dim).select(F.col("id").alias(id_col), F.col("name").alias(name_col))
        for dim, (table, id_col, name_col) in DIMENSIONS.items()
    }
    by_name = [(sized_broadcast(tables[table]), name_col) for table, _, name_col in DIMENSIONS.values()]
    fact = join_star(current, by_name, how="left").select(*[F.col(f.name).cast(f.dataType) for f in FACT_SCHEMA.fields])
    publish_tables({f"{namespace}.{table}": df for table, df in {**tables, FACT: fact}.items()}, run_id, root)


def waste_per_name(spark: SparkSession, namespace: str) -> DataFrame:
    """Current lots and their waste per dimension and name, names without lots included. Lots that
    lack the name have a row with null id and name."""
    fact = spark.table(f"{namespace}.{FACT}")
    ids = {id_col: dim for dim, (_, id_col, _) in DIMENSIONS.items()}
    label = F.create_map(*[F.lit(x) for pair in ids.items() for x in pair])[F.col("_column")]
    long = fact.select(*ids, "waste_value_usd").unpivot(["waste_value_usd"], list(ids), "_column", "id")
    sums = stage(
        long.groupBy(label.alias("dimension"), "id").agg(F.count(F.lit(1)).alias("lots"), sum_money("waste_value_usd").alias("total_waste_usd")),
        "waste-per-name",
    )
    report = sums.where("id is null").select("dimension", "id", F.lit(None).cast("string").alias("name"), "lots", "total_waste_usd")
    for dim, (table, id_col, name_col) in DIMENSIONS.items():
        names = spark.table(f"{namespace}.{table}").select(F.lit(dim).alias("dimension"), F.col(id_col).alias("id"), F.col(name_col).alias("name"))
        own = sums.where(F.col("dimension") == dim).drop("dimension")
        report = report.unionByName(join_dimension(names, own, "id", "left").fillna(0, ["lots"]).select(*report.columns))
    return report
