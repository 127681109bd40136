"""Token-id files: frequency-ranked ids in one to four bytes each, control bytes apart.

Documents are encoded in order of their id and gathered into blocks. A block ranks its ids by
frequency, so common ids take one byte, and keeps

- ``ranking``: the ids by rank (little-endian unsigned 32-bit),
- ``control``: two bits for each id, its number of bytes less one, four ids to a byte,
- ``data``: the ranks, least significant byte first, without leading zero bytes,
- the documents' ids and their numbers of tokens.

A control byte tells the lengths of four ranks, so a table of 256 rows turns the control bytes
into positions, and numpy decodes a whole block without a loop. Blocks are rows of Parquet
files, which gives them Spark's commit, compression and splitting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotsight.llm.frames import shuffle_tasks
from lotsight.llm.tokens import encoder

BLOCK_IDS = 1 << 20
"""Ids after which a block is closed; a longer document is a block of its own."""

BLOCKS = (
    "part int, ids_before long, doc_ids array<long>, lengths array<long>, "
    "ranking binary, control binary, data binary"
)

_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
"""Bytes of each of the four ranks that a control byte describes."""


def encode_block(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Ranking, control bytes and data of a block of ids."""
    counts = np.bincount(ids)
    ranking = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank_of = np.zeros(len(counts), "<u4")
    rank_of[ranking] = np.arange(len(ranking))
    ranks = rank_of[ids]
    lengths = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = lengths - 1
    control = np.bitwise_or.reduce(codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8), axis=1)
    written = np.arange(4) < lengths[:, None]
    data = ranks.view(np.uint8).reshape(-1, 4)[written]
    return ranking.astype("<u4").tobytes(), control.astype(np.uint8).tobytes(), data.tobytes()


def decode_block(ranking: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ids of a block."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    starts = np.cumsum(lengths) - lengths
    padded = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(4, np.uint8)]).astype(np.uint32)
    ranks = np.zeros(count, np.uint32)
    for k in range(4):
        ranks |= np.where(lengths > k, padded[np.minimum(starts + k, len(padded) - 1)], 0).astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(ranking, "<u4")[ranks]


def write_id_files(
    docs: DataFrame,
    path: str,
    vocabulary: str,
    end_id: int = 2,
    markers_as_text: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Encode every whole text with a tokenizers file and write the ids to ``path``;
    ``markers_as_text`` is that of ``TokenEncoder``.

    Documents are in ascending order of their id, null ids last, equal ids by text; each is
    followed by ``end_id``. A null or empty text is its end id alone."""
    with open(vocabulary, "rb") as file:
        words = file.read()
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(words, markers_as_text)
        end = np.array([end_id], encode.dtype).tobytes()
        width = encode.dtype.itemsize
        before, held, names, texts = 0, 0, [], []
        part = TaskContext.get().partitionId()

        def block() -> pa.RecordBatch:
            parts = encode_block(np.frombuffer(b"".join(texts), encode.dtype))
            row = [part, before, names, [len(t) // width for t in texts], *parts]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _TYPES)], _NAMES)

        for batch in batches:
            for i, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode.encode(t.as_py()) + end
                if held and held + len(ids) // width > BLOCK_IDS:
                    yield block()
                    before, held, names, texts = before + held, 0, [], []
                names.append(i)
                texts.append(ids)
                held += len(ids) // width
        if held:
            yield block()

    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text").asc()]
    ordered = rows.repartitionByRange(shuffle_tasks(docs.sparkSession), *order).sortWithinPartitions(*order)
    ordered.mapInArrow(encode, BLOCKS).write.parquet(path)


_NAMES = [field.split()[0] for field in BLOCKS.split(", ")]
_TYPES = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``write_id_files``: doc_id, start (ids of all documents before it),
    n_tokens (end id included) and ids (little-endian unsigned 32-bit, as binary)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                part, before, doc_ids, lengths, *parts = (column[k].as_py() for column in batch.columns)
                ends = np.cumsum(lengths)
                ids = decode_block(*parts, int(ends[-1]))
                starts = ends - lengths
                out = [
                    pa.array([part] * len(ends), pa.int32()),
                    pa.array(doc_ids, pa.int64()),
                    pa.array(starts + before, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(out, ["part", "doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row for each task that wrote the files.
    totals = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    moved = totals.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("moved"))
    documents = blocks.mapInArrow(decode, "part int, doc_id long, start long, n_tokens long, ids binary")
    return documents.join(F.broadcast(moved), "part").select(
        "doc_id", (F.col("start") + F.col("moved")).alias("start"), "n_tokens", "ids"
    )
