"""SimHash near-duplicates: fingerprints of word shingles, linked by BK-trees.

Two fingerprints that differ in at most ``distance`` bits agree on some choice of the blocks
into which the 64 bits are cut, so fingerprints are sent to a shard for each such choice and
its bits. A shard searches its fingerprints with a BK-tree, in which the children of a node are
keyed by their distance to it, and only edges within the radius can lead to a match. Shards
return links that connect what they found, never all pairs; linked fingerprints then get the
same component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotsight.llm.frames import stage

BITS = 64
SHARD_SIZE = 4096
"""Fingerprints of a shard from which it is split; a task holds twice as many at most, on
average."""

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def simhash(text: str, shingle: int = 4, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased; words are runs without ASCII white space. A text of fewer words is one
    shingle, one without words has the fingerprint zero."""
    from xxhash import xxh64_intdigest

    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *[end + 1 for end in ends]]
    last = ends[shingle - 1 :] or [len(line)]
    hashes = np.array([xxh64_intdigest(line[a:b], seed) for a, b in zip(starts, last)], ">u8")
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


class BKTree:
    """Integers searched by Hamming distance."""

    def __init__(self) -> None:
        self._root: tuple[int, dict] | None = None

    def add(self, value: int, radius: int) -> list[int]:
        """Insert ``value`` and return the values within ``radius`` that were there before."""
        if self._root is None:
            self._root = (value, {})
            return []
        found, open_nodes = [], [self._root]
        while open_nodes:
            other, children = open_nodes.pop()
            away = (value ^ other).bit_count()
            if away <= radius:
                found.append(other)
            for step in range(max(1, away - radius), away + radius + 1):
                if step in children:
                    open_nodes.append(children[step])
        node = self._root
        while away := (value ^ node[0]).bit_count():
            if away not in node[1]:
                node[1][away] = (value, {})
                break
            node = node[1][away]
        return found


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect all values joined by steps of at most ``radius`` bits: at most one
    for each value but the first."""
    tree, parent, links = BKTree(), {v: v for v in values}, []

    def root(v: int) -> int:
        while parent[v] != v:
            parent[v] = v = parent[parent[v]]
        return v

    for value in values:
        for other in tree.add(value, radius):
            a, b = root(value), root(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((value, other))
    return links


def _shards(fingerprints: DataFrame, distance: int, size: int) -> DataFrame:
    """Each fingerprint with the shards it belongs to: table, bits and cell.

    More blocks make smaller shards but more of them; their number follows that of the
    fingerprints, and every choice finds every link."""
    count = fingerprints.count()
    exact = next(
        (k for k in range(2, 8) if 16 << BITS * k // (k + distance) >= count), 8
    )
    edges = [BITS * i // (exact + distance) for i in range(exact + distance + 1)]
    blocks = [sum(1 << b for b in range(a, z)) for a, z in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, exact)]
    signed = [m - (1 << BITS) if m >> BITS - 1 else m for m in masks]
    keys = [F.struct(F.lit(i).alias("table"), F.col("mark").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)]
    sent = fingerprints.select("mark", F.inline(F.array(*keys)))
    # A crowded shard is dealt into parts, and every two parts meet in a cell.
    crowded = sent.groupBy("table", "bits").count().where(F.col("count") > size)
    parts = F.coalesce(F.ceil(F.col("count") / size), F.lit(1))
    part = F.pmod(F.xxhash64("mark"), parts)
    cell = lambda other: F.least(part, other) * parts + F.greatest(part, other)
    return sent.join(crowded, ["table", "bits"], "left").select(
        "mark", "table", "bits", F.explode(F.transform(F.sequence(F.lit(0), parts - 1), cell)).alias("cell")
    )


def fingerprint_links(fingerprints: DataFrame, distance: int, size: int = SHARD_SIZE) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints ``mark`` (signed) at ``distance`` or
    fewer differing bits."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 4), np.int64)
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(np.int64)
            held = np.concatenate([held, rows])
            last = np.flatnonzero((held[:, 1:] != held[-1, 1:]).any(axis=1)) if len(held) else []
            cut = last[-1] + 1 if len(last) else 0
            yield links(held[:cut])
            held = held[cut:]
        yield links(held)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        found: list[tuple[int, int]] = []
        new = np.flatnonzero((rows[1:, 1:] != rows[:-1, 1:]).any(axis=1)) + 1
        starts, ends = np.concatenate([[0], new]), np.concatenate([new, [len(rows)]])
        values = rows[:, 0].astype(np.uint64)
        for k in np.flatnonzero(ends - starts > 1):
            found += shard_links(values[starts[k] : ends[k]].tolist(), distance)
        pairs = np.array(found, np.uint64).reshape(-1, 2).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    keys = ["table", "bits", "cell"]
    shards = _shards(fingerprints, distance, size).repartition(*keys).sortWithinPartitions(*keys, "mark")
    return shards.select("mark", *[F.col(k).cast("long") for k in keys]).mapInArrow(search, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns node and root.

    Alternates between linking larger neighbours, then smaller ones, to the smallest neighbour
    (Kiveris et al., "Connected components in MapReduce and beyond", 2014) until nothing
    changes; a component of n nodes needs about log n rounds. Each round is staged."""
    state = lambda e: e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    edges = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    seen = state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("low"))
        moved = larger.join(smallest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stage(moved.unionByName(smallest.withColumnRenamed("low", "b")).distinct(), "links")
        before, seen = seen, state(edges)
        if seen == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def simhash_of(text: Column, shingle: int = 4) -> Column:
    """The SimHash of a text as a signed integer; null is empty."""

    @F.arrow_udf("long")
    def marks(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py() or "", shingle) for t in texts], np.uint64).view(np.int64))

    return marks(text)


def near_duplicates(
    docs: DataFrame, distance: int = 4, shingle: int = 4, carry: bool = False, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents whose SimHashes differ in at most ``distance`` bits, directly or through
    others.

    Returns doc_id, mark (the fingerprint, as a signed integer), component_id (the smallest
    doc_id of the group) and kept (whether the row stands for its group: it has that id, and the
    smallest such fingerprint). A null or empty text has the fingerprint zero and is linked like
    any other. Repeated rows stay, and all may be kept; a null id names a group only if all its
    ids are null. An empty table gives no rows; other columns are ignored, or with ``carry`` the
    documents keep all their columns in ``row``."""
    columns = [F.struct(*docs.columns).alias("row")] if carry else []
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), simhash_of(F.col(text), shingle).alias("mark"), *columns)
    marked = stage(rows, "simhash")
    distinct = stage(marked.groupBy("mark").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    roots = connected(fingerprint_links(distinct.select("mark"), distance))
    grouped = distinct.join(roots, distinct["mark"] == roots["node"], "left").withColumn("root", F.coalesce("root", "mark"))
    first = F.min(F.struct(F.col("first_id").isNull().alias("none"), "first_id", "mark"))
    lowest = grouped.groupBy("root").agg(first.alias("first"))
    groups = grouped.join(lowest, "root").select("mark", F.col("first.first_id").alias("component_id"), F.col("first.mark").alias("kept_mark"))
    kept = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("mark") == F.col("kept_mark"))
    return marked.join(groups, "mark").select("doc_id", "mark", "component_id", kept.alias("kept"), *["row"] * carry)
