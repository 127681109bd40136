"""Catalog items that a misspelt item name may stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotsight.plans.quality import lower_letters, stripped

MOST_EDITS = 2


def _comparable(name: str) -> Column:
    return lower_letters(stripped(F.col(name)))


def catalog_name_suggestions(typed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every catalog item whose name is at most two edits from a typed name, apart from case and
    outer white space. ``typed`` has typed_name and lots, a row for each name.

    An edit inserts, deletes or replaces a letter. A catalog name is cut into three pieces; two
    edits leave one of them whole, and move it by two places at most. So names meet by length, piece
    and place, never all with all, and only those that meet are compared. This takes fewer than 80
    lookups a name at any length, where an index of names with letters left out grows with the
    square of their length."""
    pieces = MOST_EDITS + 1
    cut = lambda i: F.floor(F.col("_length") * i / pieces).cast("int")
    shifts = F.explode(F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS)))
    which = F.explode(F.sequence(F.lit(0), F.lit(MOST_EDITS)))

    items = (
        catalog.where("item_name is not null")
        .select("item_id", F.col("item_name").alias("catalog_item_name"), _comparable("item_name").alias("_name"))
        .withColumn("_length", F.length("_name"))
        .withColumn("_which", which)
        .withColumn("_piece", F.substring("_name", cut(F.col("_which")) + 1, cut(F.col("_which") + 1) - cut(F.col("_which"))))
    )
    start = cut(F.col("_which")) + F.col("_shift")
    size = cut(F.col("_which") + 1) - cut(F.col("_which"))
    asked = (
        typed.where("typed_name is not null")
        .select("typed_name", "lots", _comparable("typed_name").alias("_typed"))
        .withColumn("_edits", shifts)
        .withColumn("_length", F.length("_typed") + F.col("_edits"))
        .where("_length >= 0")
        .withColumn("_which", which)
        .withColumn("_shift", shifts)
        .where((start >= 0) & (start + size <= F.length("_typed")))
        .select("typed_name", "lots", "_typed", "_length", "_which", F.substring("_typed", start + 1, size).alias("_piece"))
        .distinct()
    )
    distance = F.levenshtein("_typed", "_name", MOST_EDITS)
    return (
        asked.join(items, ["_length", "_which", "_piece"])
        .withColumn("distance", distance)
        .where("distance >= 0")
        .select("typed_name", "item_id", "catalog_item_name", "distance", "lots")
        .distinct()
    )
