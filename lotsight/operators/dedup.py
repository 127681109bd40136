"""Newest version of each lot, and the fact lots built from it.

A lot (``record_id``) can land several times: re-sent with corrected quantities, inside a
re-delivered file, or twice in one file. The current version is the line with the latest
``loaded_at``, ties broken by the highest ``batch_id``; lines equal in both are copies.

The dedup is a ``row_number() == 1`` filter over a window partitioned by ``record_id``.
Spark plans it with a map-side ``WindowGroupLimit`` before the shuffle, so every map task
keeps only its newest line per key: a record id landing millions of times still moves one
row per map task. Column pruning reaches below the window, so only the columns a query
uses are shuffled.

That limit sorts the rows of a whole map task. For a few columns this is cheap; with most columns
of a lot it spills to disk, to save the few lines that are outdated. For callers that keep such
``wide`` rows, the keys that stand in several rows are found first, from the keys alone. Only rows
with these keys are shuffled, and sorted afterwards; all others stay where they were read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from lotsight.schemas import NAME_COLUMNS
from lotsight.session import stage

MOST_REPEATED_KEYS = 16_000_000
"""Up to so many repeated keys are brought to the rows, at four bytes each; with more, all rows are shuffled."""

_CODE_LISTS = 1 << 18

def newest_first() -> tuple[Column, Column]:
    return (F.col("loaded_at").desc(), F.col("batch_id").desc())


def oldest_first() -> tuple[Column, Column]:
    return (F.col("loaded_at").asc(), F.col("batch_id").asc())


def _key_code(keys: Sequence[str]) -> Column:
    """A 32-bit code of a key, nulls included. Keys may share one."""
    return F.hash(F.xxhash64(*keys))


def _code_list(code: Column) -> Column:
    return F.pmod(code, F.lit(_CODE_LISTS))


def split_repeated(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame | None, DataFrame]:
    """``df`` in two parts: rows whose key no other row has, and the rest, with all rows of every
    repeated key. The first part is None if too many keys are repeated to tell the rows apart
    without a shuffle.

    A key that shares its code with a repeated one goes to the second part, too."""
    repeated = df.groupBy(F.xxhash64(*keys).alias("_key")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    codes = repeated.select(F.hash("_key").alias("_code"))
    lists = codes.groupBy(_code_list(F.col("_code")).alias("_list")).agg(F.collect_list("_code").alias("_codes"))
    seen = Observation()
    lists = stage(lists.observe(seen, F.sum(F.size("_codes")).alias("keys")), "repeated-keys")
    if (seen.get["keys"] or 0) > MOST_REPEATED_KEYS:
        return None, df
    listed = df.join(F.broadcast(lists), _code_list(_key_code(keys)) == F.col("_list"), "left")
    is_repeated = F.coalesce(F.array_contains("_codes", _key_code(keys)), F.lit(False))
    return listed.where(~is_repeated).select(df.columns), listed.where(is_repeated).select(df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], wide: bool = False) -> DataFrame:
    """Keep the first row per key under ``order`` (one row per key, no ties kept). Of ``wide`` rows,
    only those with a repeated key are shuffled, and sorted after that."""
    single, rest = split_repeated(df, keys) if wide else (None, df)
    w = Window.partitionBy(*keys).orderBy(*order)
    dealt = rest.repartition(*keys) if wide else rest
    first = dealt.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return first if single is None else single.unionByName(first)


def current_lots(lines: DataFrame, wide: bool = False) -> DataFrame:
    """One row per ``record_id``: its newest landed line."""
    return first_per_key(lines, ["record_id"], newest_first(), wide)


def first_landings(lines: DataFrame) -> DataFrame:
    """One row per ``record_id``: its first landed line (earliest loaded_at, lowest batch)."""
    return first_per_key(lines, ["record_id"], oldest_first())


def has_all_names(names: Sequence[str] = NAME_COLUMNS) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return cond


def fact_lots(lines: DataFrame, wide: bool = False) -> DataFrame:
    """Current lots whose five names are all present: the rows of the Silver fact.

    The presence test is evaluated before the dedup shuffle, so names a query does not
    group on (long item descriptions, say) are pruned from the scan instead of being
    shuffled only to be tested for null."""
    flagged = lines.withColumn("_named", has_all_names())
    return current_lots(flagged, wide).where(F.col("_named")).drop("_named")


def missing_names(names: Sequence[str] = NAME_COLUMNS) -> Column:
    """Comma-separated names of the null name columns, in column order (null if none)."""
    parts = [F.when(F.col(n).isNull(), F.lit(n)) for n in names]
    joined = F.concat_ws(",", *parts)
    return F.when(joined != "", joined)


def reject_rows(current: DataFrame) -> DataFrame:
    """Current lots with a missing name, and which names are missing."""
    return current.where(~has_all_names()).select("record_id", "batch_id", missing_names().alias("missing"))


def rejected_lots(lines: DataFrame) -> DataFrame:
    """Current lots the fact drops because a name is missing, with the missing columns.

    The list of missing names is built before the dedup shuffle, so the names themselves
    are never shuffled."""
    flagged = lines.select("record_id", "batch_id", "loaded_at", missing_names().alias("missing"))
    return current_lots(flagged).where(F.col("missing").isNotNull()).select("record_id", "batch_id", "missing")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (record_id, batch_id): copies inside one file collapse to one line.

    Planned like the newest-version dedup of wide rows: ``dropDuplicates`` would carry every text
    column through a sort-based aggregate."""
    return first_per_key(lines, ["record_id", "batch_id"], [F.col("loaded_at").desc()], wide=True)
