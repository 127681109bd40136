"""Mixes sources to target weights by a low-discrepancy schedule of equal blocks of words.

Each source's documents are shuffled and laid end to end, and the line is cut into blocks. The
multiples of the golden ratio, modulo 1, fall evenly on any part of the unit interval; each
point names the source whose share of the targets it falls into, and the n-th point of a source
takes its n-th block. So every stretch of the mix is close to the target weights.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotsight.llm.frames import shuffle_tasks, stage, sum_before

GOLDEN = (math.sqrt(5) - 1) / 2
_SPACE = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{_SPACE}]+")), F.lit(0)).cast("long")


def first_words(text: Column, n: Column) -> Column:
    """The start of ``text`` up to the end of its ``n``-th word."""
    return F.array_join(F.slice(F.split(text, f"(?<=[^{_SPACE}])(?=[{_SPACE}])"), F.lit(1), n.cast("int")), "")


@dataclass(frozen=True)
class Mix:
    """documents: a row for each document with row_id, doc_id, source, size (words),
    source_size, target (its source's) and, if asked for, ``row`` with all its columns.

    pieces: what the mix takes, in order of ``slot``: row_id, source_number, epoch (passes over
    the source before this one), first_word and words."""

    documents: DataFrame
    pieces: DataFrame


def source_targets(documents: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source.

    ``share`` times all words are dealt out by weight; a source gets at most ``most`` times its
    words, and what it can't take goes to the others by weight. With sources in order of the
    weight at which they are full, the level that deals everything out is the highest of the
    levels found by filling the first k. The windows see one row for each source."""
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    full_first = Window.orderBy("full_at", "source_number")
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_number") % len(weights) + 1).cast("int"))
    return (
        sizes.withColumn("source_number", F.row_number().over(in_order) - 1)
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * float(most))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("all_words", F.sum("source_size").over(everything) * float(share))
        .withColumn(
            "level",
            (F.col("all_words") - F.coalesce(F.sum("most").over(full_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            / F.sum("weight").over(full_first.rowsBetween(0, Window.unboundedFollowing)),
        )
        .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everything)))
        .withColumn("goal", F.round("target").cast("long"))
        .select("source", "source_number", "source_size", "target", "goal")
    )


def _schedule(sources: DataFrame, block_words: int, chunks: int) -> DataFrame:
    """Slots of the mix: slot, source_number and block (its place among the source's slots)."""
    spark = sources.sparkSession
    words, count = sources.agg(F.coalesce(F.sum("goal"), F.lit(0)), F.count(F.lit(1))).first()
    slots = -(-words // block_words)
    cells = max(1024, count)
    up_to = Window.orderBy("source_number").rowsBetween(Window.unboundedPreceding, 0)
    shares = (
        sources.withColumn("high", F.sum("goal").over(up_to) / F.lit(float(max(words, 1))))
        .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("source_number")), F.lit(0.0)))
        .withColumn("blocks", F.ceil(F.col("goal") / block_words))
        .where("goal > 0")
    )
    # Points meet shares in equal cells of the interval, so this is a join on a key.
    by_cell = shares.withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("low") * cells), F.least(F.floor(F.col("high") * cells), F.lit(cells - 1))))
    )
    points = (
        spark.range(slots)
        .withColumn("point", (F.col("id") + 0.5) * GOLDEN % 1.0)
        .withColumn("cell", F.floor(F.col("point") * cells))
        .withColumn("chunk", F.floor(F.col("id") * chunks / F.lit(max(slots, 1))))
    )
    drawn = (
        points.join(by_cell, "cell")
        .where("point >= low and point < high")
        .select("source_number", "chunk", F.col("id").alias("slot"), "blocks", F.lit(1).alias("one"))
    )
    ranked = sum_before(drawn, "source_number", "chunk", [F.col("slot")], "one", "block").where("block < blocks")
    # The points miss a target by a few blocks at most; the end of the mix makes up for them.
    dealt = drawn.groupBy("source_number").agg(F.count(F.lit(1)).alias("dealt"))
    late = (
        shares.join(dealt, "source_number", "left")
        .withColumn("dealt", F.coalesce("dealt", F.lit(0)))
        .where("dealt < blocks")
        .withColumn("block", F.explode(F.sequence(F.col("dealt"), F.col("blocks") - 1)))
        .withColumn("slot", F.lit(slots) + (F.col("block") - F.col("dealt")) * count + F.col("source_number"))
    )
    columns = ["slot", "source_number", "block"]
    return ranked.select(*columns).unionByName(late.select(*columns))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2,
    block_words: int = 4096,
    carry: bool = False,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> Mix:
    """Mix all documents; sources in code-point order, null last, take ``weights`` in turn.

    The mix has ``share`` times all words, and no source or document gives more than ``most``
    times its own. Sources meet their targets to the word; the last document taken from a
    source may be cut. The order within a source is that of a hash of doc_id, so reruns agree.

    A null or empty text has no words and is never taken. Null and repeated ids are documents
    of their own. An empty table gives an empty mix. With ``carry``, the documents keep all
    their columns in ``row``."""
    tasks = shuffle_tasks(docs.sparkSession)
    columns = [
        F.monotonically_increasing_id().alias("row_id"),
        F.col(doc_id).alias("doc_id"),
        F.col(source).alias("source"),
        word_count(F.col(text)).alias("size"),
    ]
    staged = stage(docs.select(*columns, *([F.struct(*docs.columns).alias("row")] if carry else [])), "mix")
    sources = stage(source_targets(staged, weights, share, most), "mix-sources")
    known = staged.join(sources, staged["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    line = known.where("size > 0").select("row_id", "doc_id", "source_number", "source_size", "goal", "size")
    line = line.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(4 * tasks)))
    placed = sum_before(line, "source_number", "chunk", [F.xxhash64("doc_id"), F.col("row_id")], "size", "begin")
    taken = (
        placed.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(math.ceil(most) - 1))))
        .withColumn("begin", F.col("begin") + F.col("epoch") * F.col("source_size"))
        .withColumn("end", F.least(F.col("begin") + F.col("size"), F.col("goal")))
        .where("begin < end")
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words))))
        .withColumn("from", F.greatest(F.col("begin"), F.col("block") * block_words))
        .withColumn("to", F.least(F.col("end"), (F.col("block") + 1) * block_words))
    )
    pieces = taken.join(_schedule(sources, block_words, 4 * tasks), ["source_number", "block"]).select(
        "slot", "row_id", "source_number", "epoch",
        (F.col("from") - F.col("begin")).alias("first_word"), (F.col("to") - F.col("from")).alias("words"),
    )
    return Mix(known.drop("source_number", "goal"), pieces)


def mixed_documents(mix: Mix, text: str = "text", length: str = "n_chars") -> DataFrame:
    """The mix as rows, in the order in which its schedule takes them: a document that it takes
    twice stands there twice, and one that it takes in part ends after the last word taken. Needs a
    mix with ``carry``."""
    taken = mix.pieces.groupBy("row_id", "epoch").agg(F.sum("words").alias("words"), F.min("slot").alias("slot"))
    whole = mix.documents.select("row_id", "size", "row").join(taken, "row_id")
    columns = whole.schema["row"].dataType.names
    cut = F.col("words") < F.col("size")
    shorter = F.when(cut, first_words(F.col(f"row.{text}"), F.col("words"))).otherwise(F.col(f"row.{text}"))
    out = {c: F.col("row").getField(c) for c in columns} | {text: shorter}
    if length in columns:
        kind = whole.schema["row"].dataType[length].dataType
        out[length] = F.when(cut, F.length(shorter)).otherwise(F.col(f"row.{length}")).cast(kind)
    order = ["slot", "row_id", "epoch"]
    in_order = whole.repartitionByRange(shuffle_tasks(whole.sparkSession), *order).sortWithinPartitions(*order)
    return in_order.select(*[out[c].alias(c) for c in columns])
