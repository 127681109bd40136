"""Ranking, top-k, running totals and global numbering.

Numbering or ranking a whole table with ``Window.orderBy`` and no partition sends every row
to one task. The global operators here stay distributed: a range-partitioned sort puts the
rows in order across partitions, ``monotonically_increasing_id`` records each row's
partition and position, and a table of per-partition sizes (one row per partition, so its
size is bounded by the partition count, not the data) gives every partition its offset.

Windows over a whole table are kept only for series whose length is bounded by the
calendar or a parameter (months, as-of weeks), never for sets that grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotsight.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its lower 33 bits
_ROW_MASK = (1 << _ROW_BITS) - 1


def _with_partition_position(sorted_df: DataFrame) -> DataFrame:
    """Add ``_part`` (partition index) and ``_row`` (0-based row within the partition) to a
    globally sorted DataFrame; partitions follow the sort order.

    The rows are checkpointed: positions and partition sizes must come from one and the same
    sort, and a second run of it may cut the partitions elsewhere."""
    checkpoint_root(sorted_df.sparkSession)
    mid = F.monotonically_increasing_id()
    return (
        sorted_df.withColumn("_mid", mid)
        .withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS))
        .withColumn("_row", F.col("_mid").bitwiseAND(F.lit(_ROW_MASK)))
        .drop("_mid")
        .checkpoint(eager=True)
    )


def _partition_offsets(positioned: DataFrame, weight: Column | None = None) -> DataFrame:
    """Per partition: the total weight (row count by default) of all earlier partitions.

    The result has one row per partition, so the window over it and the broadcast of it are
    bounded by the number of partitions."""
    w = F.count(F.lit(1)) if weight is None else F.sum(weight)
    sizes = positioned.groupBy("_part").agg(w.alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))


def dense_index(df: DataFrame, order: Sequence[Column], out: str = "index") -> DataFrame:
    """Number rows 1..n in the global ``order`` without gaps; ``order`` must be unique per row.

    Used for surrogate keys: numbering the distinct names of a dimension."""
    positioned = _with_partition_position(df.orderBy(*order))
    offsets = _partition_offsets(positioned)
    return (
        positioned.join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_offset") + F.col("_row") + 1).cast("int"))
        .drop("_part", "_row", "_offset")
    )


def rank_by(df: DataFrame, value: str, out: str = "rank", dense: bool = False, ascending: bool = False) -> DataFrame:
    """Rank every row of ``df`` on ``value`` over the whole table, nulls ranked last.

    ``dense=False`` is SQL ``rank()``: equal values share a rank and the next rank skips.
    ``dense=True`` is ``dense_rank()``. Equal values are first collapsed to one row with
    their count, so a value shared by a third of all rows is one row in the sort.
    """
    key = F.col(value).asc_nulls_last() if ascending else F.col(value).desc_nulls_last()
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    positioned = _with_partition_position(counts.orderBy(key))
    if dense:
        offsets = _partition_offsets(positioned)
        ranked = positioned.join(F.broadcast(offsets), "_part").select(
            value, (F.col("_offset") + F.col("_row") + 1).cast("int").alias(out)
        )
    else:
        within = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
        local = positioned.withColumn("_local", F.coalesce(F.sum("_n").over(within), F.lit(0)))
        offsets = _partition_offsets(positioned, F.col("_n"))
        ranked = local.join(F.broadcast(offsets), "_part").select(
            value, (F.col("_offset") + F.col("_local") + 1).cast("int").alias(out)
        )
    return df.join(ranked, df[value].eqNullSafe(ranked[value]), "left").drop(ranked[value])


def top_n_per_group(df: DataFrame, keys: Sequence[str], measure: str, n: int, out: str = "rank") -> DataFrame:
    """Rows whose ``measure`` is among the ``n`` highest distinct values of their group, ties
    kept (dense rank <= n); null measures rank below all others."""
    w = Window.partitionBy(*keys).orderBy(F.col(measure).desc_nulls_last())
    return df.withColumn(out, F.dense_rank().over(w)).where(F.col(out) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows in ``order``; pass a tie-break in ``order`` so the cut is fixed.

    Planned as a top-k per partition plus a final merge, never a full sort."""
    return df.orderBy(*order).limit(k)


def sort_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Present rows in ``order`` (a distributed range-partitioned sort)."""
    return df.orderBy(*order)


def preview_rows(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """First ``n`` rows in a fixed order, so the preview repeats run after run."""
    return df.orderBy(*order).limit(n)


def running_total(df: DataFrame, order: Sequence[Column], measure: str, out: str) -> DataFrame:
    """Cumulative sum of ``measure`` in ``order`` with the RANGE frame (equal keys share a
    total; nulls are skipped). For calendar- or parameter-bounded series only."""
    w = Window.orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(measure).over(w))
