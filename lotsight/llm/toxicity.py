"""Scores toxicity by the nearest labelled examples.

Words and starts of words that are far more common in toxic examples than elsewhere are the
terms of the model. Each example is a TF-IDF vector over them, in an inverted index whose blocks
know the largest weight of each term: a search visits blocks by what they could score at best
and stops when no other block can reach the k-th neighbour, so its cosines are exact. The
neighbours vote with weights that fall with their distance.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotsight.llm.frames import stage

MAX_EXAMPLES = 10_000
"""Labelled documents that the index holds; more are sampled by a hash of their id."""
MAX_TERMS = 4096
MIN_EXCESS = 5.0
"""Standard errors by which toxic examples must use a term more often than all do."""
NEIGHBOURS = 15
BLOCK = 64
"""Examples in a block of the index."""
_STARTS = (4, 5, 6)
_WORD = re.compile(r"[^\W\d_]+")


def word_terms(token: str) -> list[str]:
    """The words of a piece of text without white space, and their starts (marked ``*``)."""
    words = _WORD.findall(token.lower())
    return [*words, *(f"{w[:n]}*" for w in words for n in _STARTS if len(w) >= n)]


class TermFinder:
    """Counts the terms of a vocabulary in texts; remembers the terms of words it has seen."""

    def __init__(self, terms: list[str], max_words: int = 150_000):
        self._number = {t: i for i, t in enumerate(terms)}
        self._max_words = max_words
        self._known: dict[str, tuple[int, ...]] = {}

    def count(self, text: str) -> Counter:
        words = text.split()
        known = self._known
        if len(known) > self._max_words:
            known.clear()
        for word in set(words).difference(known):
            known[word] = tuple(self._number[t] for t in word_terms(word) if t in self._number)
        return Counter(t for terms in filter(None, map(known.__getitem__, words)) for t in terms)


class ExampleIndex:
    """Labelled TF-IDF vectors, searched by cosine.

    ``examples`` has (id, terms, counts, label); ``idf`` a weight for each term. Examples without
    terms can't be neighbours; their mean label is the score of texts without terms."""

    def __init__(self, examples: list[tuple], idf: np.ndarray):
        self._idf = idf
        told = sorted((e for e in examples if len(e[1])), key=lambda e: (e[1][0], e[0] is None, e[0] or 0))
        silent = [e[3] for e in examples if not len(e[1])]
        toxic = sum(e[3] for e in examples)
        self.prior = (toxic + 0.5) / (len(examples) + 1)
        self.silent = (sum(silent) + self.prior) / (len(silent) + 1)
        self.ids, self.labels = [e[0] for e in told], np.array([e[3] for e in told], float)
        count = -(-len(told) // BLOCK)
        self._largest = np.zeros((len(idf), count), np.float32)
        self._postings: list[dict[int, tuple[np.ndarray, np.ndarray]]] = []
        for b in range(count):
            lists: dict[int, list[tuple[int, float]]] = {}
            for place, (_, terms, counts, _) in enumerate(told[b * BLOCK : (b + 1) * BLOCK]):
                for t, w in zip(terms, self.weigh(terms, counts)):
                    lists.setdefault(int(t), []).append((place, w))
                    self._largest[t, b] = max(self._largest[t, b], np.nextafter(np.float32(w), np.float32(2)))
            self._postings.append({t: tuple(map(np.array, zip(*p))) for t, p in lists.items()})

    def weigh(self, terms, counts) -> np.ndarray:
        """A TF-IDF vector of length 1."""
        weights = (1 + np.log(np.asarray(counts, float))) * self._idf[np.asarray(terms, int)]
        return weights / np.linalg.norm(weights)

    def nearest(self, terms, counts, k: int) -> list[tuple[int, float]]:
        """Places and cosines of the ``k`` nearest examples, ties by place."""
        weights = self.weigh(terms, counts)
        most = weights @ self._largest[np.asarray(terms, int)]
        best: list[tuple[float, int]] = []
        for b in np.argsort(-most, kind="stable"):
            if most[b] <= 0 or len(best) == k and most[b] < -best[-1][0]:
                break
            scores = np.zeros(BLOCK)
            for t, w in zip(terms, weights):
                if t in self._postings[b]:
                    places, values = self._postings[b][t]
                    scores[places] += w * values
            best = sorted(best + [(-scores[i], int(b) * BLOCK + int(i)) for i in np.flatnonzero(scores)])[:k]
        return [(place, -score) for score, place in best]

    def score(self, terms, counts, k: int) -> tuple[float, list[tuple[int, float]]]:
        """Votes weighted by ``1 / (distance + 0.1)``, with one vote at the overall rate."""
        near = self.nearest(terms, counts, k) if len(terms) else []
        if not near:
            return self.silent, near
        votes = np.array([1 / (1.1 - min(s, 1.0)) for _, s in near])
        toxic = votes @ self.labels[[place for place, _ in near]]
        return float((toxic + self.prior) / (votes.sum() + 1)), near


def _examples(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """At most ``most`` labelled ids, chosen by hash; an id with two labels is toxic."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    present = docs.select("doc_id").distinct()
    return known.join(present, "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def toxic_terms(texts: DataFrame, most: int = MAX_TERMS, excess: float = MIN_EXCESS) -> list[str]:
    """The terms that mark toxic texts best. ``texts`` has text and toxic; each task counts its
    texts first, so Spark only adds up the tasks' counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                having[toxic].update({t for word in set(text.split()) for t in word_terms(word)})
        for toxic, found in enumerate(having):
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64()), pa.array([toxic] * len(found), pa.int64())],
                ["term", "texts", "toxic"],
            )

    size, toxic = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < size:
        return []
    rate = toxic / size
    counts = texts.select("text", F.col("toxic").cast("int")).mapInArrow(count, "term string, texts long, toxic long")
    found = counts.groupBy("term").agg(F.sum("texts").alias("n"), F.sum(F.col("texts") * F.col("toxic")).alias("bad"))
    score = (F.col("bad") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))
    chosen = found.withColumn("excess", score).where(F.col("excess") >= excess)
    return [r[0] for r in chosen.orderBy(F.desc("excess"), "term").limit(most).collect()]


@dataclass(frozen=True)
class ToxicityModel:
    """The terms, and the index over the examples; both have bounded sizes."""

    terms: list[str]
    index: ExampleIndex


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, doc_id: str = "doc_id", text: str = "text"
) -> ToxicityModel:
    """Learn from the documents that ``labels`` (doc_id, toxic) names.

    At most ``max_examples`` labelled documents are used, chosen by a hash of their id, and at
    most ``MAX_TERMS`` terms. How rare a term is comes from all documents. Null ids and labels
    teach nothing; of repeated ids the first text counts, and the document is toxic if any of its
    labels says so. Without toxic examples there are no terms, and all texts score alike."""
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    chosen = _examples(rows, labels.select("doc_id", F.col("toxic").cast("int")), max_examples)
    first = rows.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))
    learnt = stage(first, "toxic-examples")
    terms = toxic_terms(learnt.select("text", "toxic"))

    def having(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, texts, total = TermFinder(terms), Counter(), 0
        for batch in batches:
            total += batch.num_rows
            for text in batch.column(0):
                texts.update(finder.count(text.as_py()).keys())
        texts[-1] = total
        yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in (texts.keys(), texts.values())], ["term", "texts"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = TermFinder(terms)
        for batch in batches:
            found = [sorted(finder.count(text.as_py()).items()) for text in batch.column(1)]
            columns = [pa.array([[pair[k] for pair in f] for f in found], pa.list_(pa.int32())) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, batch.column(2)], ["doc_id", "terms", "counts", "toxic"])

    counts = rows.select("text").mapInArrow(having, "term long, texts long").groupBy("term").agg(F.sum("texts"))
    texts = dict(map(tuple, counts.collect()))
    total = texts.pop(-1, 0)
    idf = np.array([math.log((2 + total) / (1 + texts.get(t, 0))) for t in range(len(terms))])
    examples = learnt.mapInArrow(describe, "doc_id long, terms array<int>, counts array<int>, toxic int").collect()
    return ToxicityModel(terms, ExampleIndex([tuple(r) for r in examples], idf))


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column, neighbours: int = NEIGHBOURS) -> Column:
    """The score of a text, from 0 to 1 (higher is likelier toxic), and its evidence: the nearest
    examples with cosine and label. A null or empty text, or one without any term, gets the rate
    of such examples and no evidence."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("score double, evidence array<struct<doc_id: long, cosine: double, toxic: int>>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index, finder = shared.value.index, TermFinder(shared.value.terms)
        for texts in batches:
            found = (sorted(finder.count(t.as_py() or "").items()) for t in texts)
            scores = [index.score([t for t, _ in f], [n for _, n in f], neighbours) for f in found]
            evidence = [
                [{"doc_id": index.ids[i], "cosine": s, "toxic": int(index.labels[i])} for i, s in near] for _, near in scores
            ]
            yield pa.StructArray.from_arrays(
                [pa.array([s for s, _ in scores], pa.float64()), pa.array(evidence, _EVIDENCE)], ["score", "evidence"]
            )

    return scored(text)


_EVIDENCE = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())]))
