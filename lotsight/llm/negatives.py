"""Mines hard negatives: vectors of another label that are nearly as close to an anchor as its
positives are.

Scores are exact inner products of whole numbers, worked out eight dimensions at a time without
multiplying (the method of the "Four Russians"). An anchor has only 256 sums over the subsets of
eight components, so they are tabled once. A candidate's components are cut into bit planes, and the
bits of eight dimensions in a plane are a byte: the number of the subset whose sum that plane adds,
shifted by the plane's weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
"""Anchors, and candidates, that a task scores against each other."""
ANCHORS_AT_ONCE = 32
_LONG = np.iinfo(np.int64)
_SUBSETS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def whole_numbers(vector: Column, scale: int) -> Column:
    """Components as ``floor(scale * x)``; null if the vector is empty or a component is null or
    not finite. Numbers beyond a long count as its end."""
    doubles = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(doubles, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite & (F.size(vector) > 0), F.transform(doubles, lambda x: F.floor(x * scale)))


class BitPlanes:
    """Rows of whole numbers as bytes: eight dimensions of one bit plane each."""

    def __init__(self, rows: np.ndarray):
        width = -rows.shape[1] % 8
        padded = np.pad(rows, ((0, 0), (0, width)))
        highest, lowest = int(rows.max(initial=0)), int(rows.min(initial=0))
        self.largest = max(highest, -lowest)
        bits = max(highest.bit_length(), (~lowest).bit_length())
        # The last plane is the sign, which weighs minus twice as much as the one before it.
        self.planes = [np.packbits((padded >> bit & 1).astype(np.uint8), axis=1).T.copy() for bit in range(bits + 1)]

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Inner products of all rows (down) and ``anchors`` (across). Sums that a long can't hold
        count as its end."""
        groups = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8))).reshape(len(anchors), -1, 8)
        exact = self.largest * int(np.abs(anchors.astype(object)).sum(axis=1).max(initial=0)) > _LONG.max // 4
        kind = object if exact else np.int64
        tables = [_SUBSETS.astype(kind) @ groups[:, g].astype(kind).T for g in range(groups.shape[1])]
        total = None
        for plane in reversed(self.planes):
            added = tables[0][plane[0]]
            for table, bytes_ in zip(tables[1:], plane[1:]):
                added += table[bytes_]
            total = -added if total is None else total * 2 + added
        return np.clip(total, _LONG.min, _LONG.max).astype(np.int64) if exact else total


def _scored(anchors: pd.DataFrame, there: pd.DataFrame) -> Iterator[tuple]:
    """Each anchor with its scores for the rows of a block, which are sorted by id."""
    planes = BitPlanes(np.stack(there["row"].to_numpy()))
    for first in range(0, len(anchors), ANCHORS_AT_ONCE):
        some = anchors.iloc[first : first + ANCHORS_AT_ONCE]
        yield from zip(some.itertuples(), planes.scores(np.stack(some["row"].to_numpy())).T)


def _frame(rows: list[tuple], columns: str) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in columns.split(", ")])


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: int = 256,
    block_rows: int = BLOCK_ROWS,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Hard negatives for training on triplets of anchor, positive and negative.

    An anchor's positives are the ``positives`` rows of its label with the highest scores. For each
    one, its negatives are the ``negatives`` rows of other labels with the highest scores from
    ``least_percent`` to ``most_percent`` of the positive's score. Ties go to the smaller id. Returns
    anchor_id, positive_id, rank (of the negative, from 1), negative_id, positive_score,
    negative_score and positive_rank.

    Rows without id, label or vector take no part, nor do vectors that are empty or hold a null,
    infinite or undefined component. Only vectors of the same length are compared. Rows with the
    anchor's id are never its positives or negatives; of several anchors with one id, the one with
    the lowest label and vector counts, and other repeated rows are rows of their own. An empty
    table gives no rows; other columns are ignored.

    Every anchor is scored against every row, in blocks of ``block_rows``, once for the positives
    and once for the negatives, which need the positives' scores. Copying a row to a task costs far
    less than its thousands of scores there."""

    def known(df: DataFrame) -> DataFrame:
        columns = [F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label")]
        rows = df.select(*columns, whole_numbers(F.col(vector), scale).alias("row")).dropna()
        return rows.withColumn("width", F.size("row"))

    def dealt(df: DataFrame, name: str) -> tuple[DataFrame, int]:
        count = max(1, -(-df.count() // block_rows))
        return df.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(count))), count

    def everywhere(df: DataFrame, name: str, count: int) -> DataFrame:
        return df.withColumn(name, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))))

    first = known(anchors).groupBy("id").agg(F.min(F.struct("label", "row", "width")).alias("a")).select("id", "a.*")
    (asked, groups), (rows, parts) = dealt(first, "group"), dealt(known(vectors), "part")
    keys = ["width", "group", "part"]
    candidates = everywhere(rows, "group", groups).groupBy(*keys)

    near_columns = "anchor_id long, positive_id long, positive_score long"

    def near(wanted: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(wanted) and len(there):
            there = there.sort_values("id", kind="stable")
            ids, labels = there["id"].to_numpy(), there["label"].to_numpy()
            for anchor, scores in _scored(wanted, there):
                alike = np.flatnonzero((labels == anchor.label) & (ids != anchor.id))
                best = alike[np.argsort(-scores[alike], kind="stable")[:positives]]
                found += [(anchor.id, int(ids[i]), int(scores[i])) for i in best]
        return _frame(found, near_columns)

    far_columns = "anchor_id long, positive_rank int, positive_id long, positive_score long, negative_id long, negative_score long"

    def far(wanted: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(wanted) and len(there):
            there = there.sort_values("id", kind="stable")
            ids, labels = there["id"].to_numpy(), there["label"].to_numpy()
            for anchor, scores in _scored(wanted, there):
                others = np.flatnonzero((labels != anchor.label) & (ids != anchor.id))
                others = others[np.argsort(-scores[others], kind="stable")]
                falling = -scores[others]
                for positive in anchor.positives:
                    score = positive["positive_score"]
                    most, least = most_percent * score // 100, -(-least_percent * score // 100)
                    begin, end = np.searchsorted(falling, -most), np.searchsorted(falling, -least, "right")
                    own = anchor.id, positive["positive_rank"], positive["positive_id"], score
                    found += [(*own, int(ids[i]), int(scores[i])) for i in others[begin : min(end, begin + negatives)]]
        return _frame(found, far_columns)

    meet = lambda df: everywhere(df, "part", parts).groupBy(*keys).cogroup(candidates)
    best_first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    close = (
        meet(asked)
        .applyInPandas(near, near_columns)
        .withColumn("positive_rank", F.row_number().over(best_first))
        .where(F.col("positive_rank") <= positives)
        .groupBy("anchor_id")
        .agg(F.collect_list(F.struct("positive_rank", "positive_id", "positive_score")).alias("positives"))
    )
    hardest_first = Window.partitionBy("anchor_id", "positive_rank").orderBy(F.desc("negative_score"), "negative_id")
    return (
        meet(asked.join(close, asked["id"] == close["anchor_id"]).drop("anchor_id"))
        .applyInPandas(far, far_columns)
        .withColumn("rank", F.row_number().over(hardest_first))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score", "positive_rank")
    )
