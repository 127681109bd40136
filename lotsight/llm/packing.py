"""Packs documents into training sequences so that neighbours in a sequence are alike.

A document's token counts are hashed into a signed vector, which is projected to a few
dimensions; its place on a Hilbert curve through that space is its sort key. Documents are
range-sorted along the curve and laid end to end, and the line is cut into sequences.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotsight.llm.frames import shuffle_tasks, stage
from lotsight.llm.tokens import encoder

HASHED_WIDTH = 256
DIMENSIONS = 3
BITS = 16
"""Bits of the curve's key per dimension."""
SLICE = 500
"""Documents whose ids a worker holds before it passes them on."""


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points with integer coordinates below ``2 ** bits``.

    Skilling's transform ("Programming the Hilbert curve", 2004), for all points at once: from
    the highest bit down, the quarter turns of the smaller cubes are undone, then the Gray code
    of the remaining coordinates is the key."""
    x = points.astype(np.int64).copy()
    dimensions = x.shape[1]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for d in range(dimensions):
            upper = (x[:, d] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (x[:, 0] ^ x[:, d]) & low)
            x[:, 0] ^= np.where(upper, low, swap)
            x[:, d] ^= swap
    for d in range(1, dimensions):
        x[:, d] ^= x[:, d - 1]
    flip = np.zeros(len(x), np.int64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[:, -1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip[:, None]
    key = np.zeros(len(x), np.int64)
    for bit in range(bits - 1, -1, -1):
        for d in range(dimensions):
            key = key << 1 | (x[:, d] >> bit & 1)
    return key


class CurvePlacer:
    """Places token counts on the curve; equal counts always get equal places."""

    def __init__(self, vocabulary_size: int):
        random = np.random.default_rng(7)
        self._bucket = random.integers(0, HASHED_WIDTH, vocabulary_size)
        self._sign = random.choice([-1.0, 1.0], vocabulary_size)
        self._projection = random.standard_normal((HASHED_WIDTH, DIMENSIONS))

    def point(self, ids: np.ndarray) -> np.ndarray:
        """Hashed counts of one document, damped by the square root, scaled to length 1 and
        projected."""
        hashed = np.bincount(self._bucket[ids], self._sign[ids], HASHED_WIDTH)
        damped = np.sign(hashed) * np.sqrt(np.abs(hashed))
        return damped / (np.linalg.norm(damped) or 1) @ self._projection

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Coordinates of projected unit vectors are close to normal; the logistic curve spreads
        them over the cells of each dimension."""
        spread = 1 / (1 + np.exp(-1.7 * points))
        return hilbert_key(np.minimum(spread * (1 << BITS), (1 << BITS) - 1), BITS)


def sequences(documents: Iterable[tuple], length: int) -> Iterator[list[tuple]]:
    """Cut ``(doc_id, ids)`` laid end to end into sequences: lists of pieces ``(doc_id, start,
    ids, ids in the document)``.

    All have ``length`` ids but those of the last stretch, which is cut at powers of two and so
    needs no padding either."""
    waiting: deque = deque()
    held = 0

    def take(n: int) -> list[tuple]:
        pieces = []
        while n:
            doc_id, start, ids = waiting.popleft()
            piece = ids[start : start + n]
            pieces.append((doc_id, start, piece, len(ids)))
            n -= len(piece)
            if start + len(piece) < len(ids):
                waiting.appendleft((doc_id, start + len(piece), ids))
        return pieces

    for doc_id, ids in documents:
        if not len(ids):
            continue
        waiting.append((doc_id, 0, ids))
        held += len(ids)
        while held >= length:
            yield take(length)
            held -= length
    for bit in range(held.bit_length() - 1, -1, -1):
        if held >> bit & 1:
            yield take(1 << bit)


def pack_on_curve(
    docs: DataFrame,
    vocabulary: str,
    length: int = 1024,
    end_id: int = 0,
    markers_as_text: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack every document into sequences of ``length`` token ids.

    ``vocabulary`` is the path of a tokenizers file; ``markers_as_text`` is that of ``TokenEncoder``. Each document's ids are followed by
    ``end_id``. Returns one row per piece: doc_id, start (the document's ids before it), length,
    ids (little-endian unsigned 32-bit, as binary), doc_tokens, sequence_id (unique, not dense)
    and offset (place in the sequence, gapless from 0). Every id is in exactly one piece.

    A null or empty text is a document of its end id alone. Repeated rows and repeated or null
    ids are packed as documents of their own. Documents alike in all counts are ordered by a
    hash of their id, so a large group of copies spreads over many tasks. An empty table gives
    no rows; other columns are ignored."""
    with open(vocabulary, "rb") as file:
        words = file.read()
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(words, markers_as_text)
        placer = CurvePlacer(max(encode.size, end_id + 1))
        end = np.array([end_id], encode.dtype).tobytes()
        slices = (batch.slice(first, SLICE) for batch in batches for first in range(0, batch.num_rows, SLICE))
        for some in slices:
            ids = [encode.encode(t.as_py()) + end for t in some.column(1)]
            points = [placer.point(np.frombuffer(i, encode.dtype)) for i in ids]
            keys = placer.keys(np.array(points))
            yield pa.RecordBatch.from_arrays(
                [some.column(0), pa.array(ids, pa.binary()), pa.array(keys, pa.int64())], ["doc_id", "ids", "place"]
            )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = encoder(words, markers_as_text).dtype
        first = TaskContext.get().partitionId() << 33
        documents = (
            (i, np.frombuffer(ids.as_py(), dtype))
            for batch in batches
            for i, ids in zip(batch.column(0).to_pylist(), batch.column(1))
        )
        out: list[tuple] = []
        for number, pieces in enumerate(sequences(documents, length)):
            offset = 0
            for i, start, ids, total in pieces:
                out.append((i, start, len(ids), ids.astype("<u4").tobytes(), total, first + number, offset))
                offset += len(ids)
            if len(out) >= 10_000:
                yield _batch(out)
                out = []
        yield _batch(out)

    placed = stage(rows.mapInArrow(place, "doc_id long, ids binary, place long"), "curve")
    order = ["place", F.xxhash64("doc_id"), "doc_id"]
    along = placed.repartitionByRange(shuffle_tasks(docs.sparkSession), *order).sortWithinPartitions(*order, "ids")
    return along.select("doc_id", "ids").mapInArrow(pack, PIECES)


PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    columns = zip(*rows) if rows else [[]] * len(types)
    names = [field.split()[0] for field in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names)
