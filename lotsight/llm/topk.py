"""Exact top-k search by inner product with Fagin's threshold algorithm.

A block of vectors keeps, for each dimension, its rows in order of their value. A query walks
down the lists of its dimensions, from the end that suits the sign of its own value, and scores
every row it meets. What the current places in the lists would score together bounds every row
not met yet, so the search stops once that bound cannot reach the k-th best score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotsight.llm.negatives import whole_numbers

BLOCK_ROWS = 4096
"""Vectors, and queries, that a task searches at once."""
_EXACT = 2**53
"""Whole numbers that doubles hold exactly."""
_LONG = np.iinfo(np.int64)


class SortedLists:
    """Rows of whole numbers, sorted by each dimension; ids are in ascending order."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.rows = ids[order], rows[order]
        self._down = np.argsort(~self.rows, axis=0, kind="stable")
        self._largest = max(int(self.rows.max(initial=0)), -int(self.rows.min(initial=0)))
        self._doubles = self.rows.astype(float)

    def _scores(self, query: np.ndarray, which: np.ndarray) -> np.ndarray:
        most = sum(abs(q) for q in query.tolist()) * self._largest
        if most < _EXACT:
            return (self._doubles[which] @ query.astype(float)).astype(np.int64)
        if most <= _LONG.max:
            return self.rows[which] @ query
        exact = self.rows[which].astype(object) @ query.astype(object)
        return np.clip(exact, _LONG.min, _LONG.max).astype(np.int64)

    def top(self, query: np.ndarray, k: int, without: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows but those with the id ``without``, best first,
        ties by id."""
        used = np.flatnonzero(query)
        weights = query[used]
        met = np.zeros(len(self.ids), bool)
        best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, step = 0, 32
        while depth < len(self.ids):
            end = min(depth + step, len(self.ids))
            lists = np.where(weights > 0, self._down[depth:end, used], self._down[::-1][depth:end, used])
            new = np.unique(lists) if len(used) else np.arange(depth, end)
            new = new[~met[new]]
            met[new] = True
            new = new[self.ids[new] != without] if without is not None else new
            best, scores = np.concatenate([best, new]), np.concatenate([scores, self._scores(query, new)])
            first = np.lexsort((best, ~scores))[:k]
            best, scores = best[first], scores[first]
            bound = sum(int(w) * int(v) for w, v in zip(weights, self.rows[lists[-1], used])) if len(used) else 0
            # An unseen row may tie with the k-th and have a smaller id, so the bound must be below.
            if len(best) == k and scores[-1] > max(bound, _LONG.min):
                break
            depth, step = end, step * 2
        return self.ids[best], scores


def top_matches(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = 1024,
    block_rows: int = BLOCK_ROWS,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, but those with its own
    id: query_id, rank (from 1), vec_id and score, ties to the smaller vec_id.

    Components become whole numbers, ``floor(scale * x)``, so scores are exact; numbers and scores
    beyond a long count as its end. Queries and
    vectors are dealt into blocks of about ``block_rows``, and each pair of blocks is one search.
    Vectors that are null or empty, or hold a null, infinite or undefined component, take no part,
    nor do rows without an id; only vectors of the same length are compared. A repeated id is searched
    once for each of its rows as a candidate, and once in all as a query. Empty tables give no
    rows; other columns are ignored."""

    def blocks(df: DataFrame) -> tuple[DataFrame, int]:
        rows = df.select(F.col(vec_id).cast("long").alias("id"), whole_numbers(F.col(vector), scale).alias("row")).dropna()
        count = max(1, -(-df.count() // block_rows))
        return rows.withColumn("width", F.size("row")).withColumn("own", F.pmod(F.xxhash64("id"), F.lit(count))), count

    (candidates, parts), (asked, groups) = blocks(vectors), blocks(queries)
    asked = asked.dropDuplicates(["id"])
    everywhere = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = asked.withColumnRenamed("own", "group").withColumn("part", everywhere(parts))
    right = candidates.withColumnRenamed("own", "part").withColumn("group", everywhere(groups))

    def search(wanted: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(wanted) and len(there):
            lists = SortedLists(there["id"].to_numpy(), np.stack(there["row"].to_numpy()))
            for i, query in zip(wanted["id"], wanted["row"]):
                ids, scores = lists.top(np.asarray(query), k, i)
                found.append(pd.DataFrame({"query_id": i, "vec_id": ids, "score": scores}))
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return pd.concat(found or [empty])

    keys = ["width", "group", "part"]
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
