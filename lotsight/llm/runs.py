"""Finds stretches of words that repeat over and over, and texts without the repetitions.

A run is a stretch with a period: words that far apart are the same. If a run starts at word i
and has period q, then the text from i and the text from i + q start alike, and no place between
them starts like both. So places are joined into classes by how long their texts agree (Kruskal's
algorithm over the neighbours of a suffix array, longest common prefix first), each class keeps its
places in order, and two places that become neighbours there seed a run if they are no farther
apart than their texts agree.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = "array<struct<start: long, length: long, period: long>>"


def prefix_ranks(words: np.ndarray, least: int) -> list[np.ndarray]:
    """Ranks of all places by their next 1, 2, 4 ... words, until no two are equal.

    Each array ends with a rank below all others, for the end of the text. The list is empty if no
    ``least`` words in a row stand in two places."""
    n, width = len(words), 1
    ranks = [np.append(words + 1, 0).astype(np.int32)]
    while True:
        later = ranks[-1][np.minimum(np.arange(n) + width, n)]
        found, rank = np.unique(ranks[-1][:n] * np.int64(n + 2) + later, return_inverse=True)
        width *= 2
        ranks.append(np.append(rank + 1, 0).astype(np.int32))
        if len(found) == n:
            return ranks if width > least else []


def common_prefixes(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For how many words the texts from places ``a`` and from places ``b`` agree."""
    n, length = len(ranks[0]) - 1, np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        same = ranks[level][np.minimum(a + length, n)] == ranks[level][np.minimum(b + length, n)]
        length += same.astype(np.int64) << level
    return length


def new_neighbours(larger: list[int], smaller: list[int]) -> Iterator[tuple[int, int]]:
    """Pairs of places, one of each ordered set, that are neighbours in their union."""
    for i, place in enumerate(smaller):
        at = bisect_left(larger, place)
        if at and (not i or smaller[i - 1] < larger[at - 1]):
            yield larger[at - 1], place
        if at < len(larger) and (i + 1 == len(smaller) or smaller[i + 1] > larger[at]):
            yield place, larger[at]


def find_runs(words: np.ndarray, least_length: int = 6, least_exponent: int = 4) -> list[tuple[int, int, int]]:
    """Runs of a text as (start, length, period), by start, then period.

    ``words`` has a number from 0 for each different word, below their count. A run has the smallest period of its stretch, can't be
    extended on either side, and is at least ``least_length`` words and ``least_exponent`` (2 or
    more) periods long."""
    enough = lambda period: max(least_length, least_exponent * period)
    # Texts that agree for fewer words than this seed no run that is long enough.
    least = min(enough(q) - q for q in range(1, least_length + 1))
    n = len(words)
    ranks = prefix_ranks(words, least) if n >= enough(1) else []
    if not ranks:
        return []
    order = np.empty(n, np.int64)
    order[ranks[-1][:n] - 1] = np.arange(n)
    agree = common_prefixes(ranks, order[:-1], order[1:])
    links = np.flatnonzero(agree >= least)
    links = links[np.argsort(-agree[links], kind="stable")]
    class_of = {int(i): int(i) for i in np.union1d(links, links + 1)}
    places = {i: [int(order[i])] for i in class_of}

    def root(i: int) -> int:
        while class_of[i] != i:
            class_of[i] = i = class_of[class_of[i]]
        return i

    runs = []
    for link, length in zip(links.tolist(), agree[links].tolist()):
        a, b = root(link), root(link + 1)
        if len(places[a]) < len(places[b]):
            a, b = b, a
        larger, smaller = places[a], places.pop(b)
        for start, again in new_neighbours(larger, smaller):
            period = again - start
            whole = period + length
            if period <= length and whole >= enough(period) and (not start or words[start - 1] != words[again - 1]):
                runs.append((start, whole, period))
        class_of[b] = a
        for place in smaller:
            insort(larger, place)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def kept_words(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of ``n`` words are left if each run keeps its first period only."""
    dropped = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return np.cumsum(dropped[:-1]) == 0


def periodic_runs(
    docs: DataFrame, least_length: int = 6, least_exponent: int = 4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The runs of every text: doc_id, runs (start and length in words, and period; ordered by
    start, then period) and collapsed, the text with the first period of each run only, words
    joined by single spaces.

    Words are what stands between ASCII white space. A null or empty text, or one of fewer than
    ``least_length`` words, has no runs. Texts are searched whole: memory follows the longest text,
    and time stays close to its length also if it is one word over and over. Repeated rows stay; an
    empty table gives no rows; other columns are ignored."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, collapsed = [], []
            for value in batch.column(1):
                words = (value.as_py() or "").encode().split()
                number = {word: i for i, word in enumerate(dict.fromkeys(words))}
                runs = find_runs(np.fromiter(map(number.__getitem__, words), np.int64, len(words)), least_length, least_exponent)
                if runs:
                    words = [words[i] for i in np.flatnonzero(kept_words(len(words), runs))]
                found.append([{"start": s, "length": n, "period": q} for s, n, q in runs])
                collapsed.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _RUNS), pa.array(collapsed, pa.string())], _NAMES)

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(search, f"doc_id long, runs {RUNS}, collapsed string")


_NAMES = ["doc_id", "runs", "collapsed"]
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
