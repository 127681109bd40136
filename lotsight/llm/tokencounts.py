"""Token counts under a unigram model, scored once for each shared start of words.

The best segmentation of a word into vocabulary pieces is found by dynamic programming over its
prefixes, and a prefix scores the same in every word that starts with it. So the distinct words
of many texts form a trie, each node of which is scored once; the node where a word ends holds
its number of tokens.
"""

from __future__ import annotations

import functools
import math
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 500_000
"""Words whose counts a Python worker remembers."""
_START = "▁"
"""Marks the start of a word in the vocabulary."""
_UNKNOWN = 10.0
"""How much less likely than the rarest piece a character outside the vocabulary is."""


class UnigramCounter:
    """Counts tokens with the pieces of a sentencepiece vocabulary file.

    Vocabulary files list pieces by falling frequency, so a piece's probability follows from its
    rank by Zipf's law. A character that no piece covers costs a token for each of its bytes."""

    def __init__(self, vocabulary: bytes, max_words: int = MAX_WORDS):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=vocabulary)
        usable = [
            pieces.id_to_piece(i)
            for i in range(len(pieces))
            if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))
        ]
        total = math.log(sum(1 / rank for rank in range(1, len(usable) + 1)))
        self.scores = {piece: -math.log(rank) - total for rank, piece in enumerate(usable, 1)}
        self.unknown = min(self.scores.values()) - _UNKNOWN
        self._longest = max(map(len, usable))
        self._counts: dict[str, int] = {}
        self._max_words = max_words

    def _learn(self, words: Iterable[str]) -> None:
        """Count new words in depth-first order of their trie: sorted words visit each node once,
        and ``best`` and ``tokens`` hold the path from the root to the current one."""
        scores, longest, known = self.scores.get, self._longest, self._counts
        best, tokens, before = [0.0], [0], ""
        for word in sorted(words):
            path = _START + word
            shared = len(os.path.commonprefix((before, path)))
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(path) + 1):
                top = best[end - 1] + self.unknown
                count = tokens[end - 1] + len(path[end - 1].encode())
                for start in range(max(0, end - longest), end):
                    score = scores(path[start:end])
                    if score is not None and best[start] + score > top:
                        top, count = best[start] + score, tokens[start] + 1
                best.append(top)
                tokens.append(count)
            known[word] = tokens[-1]
            before = path

    def count(self, texts: list[list[str]]) -> list[int]:
        """Tokens of each text, given as its words."""
        if len(self._counts) > self._max_words:
            self._counts.clear()
        new = set().union(*texts).difference(self._counts)
        self._learn(new)
        return [sum(map(self._counts.__getitem__, words)) for words in texts]


@functools.lru_cache(maxsize=2)
def counter(vocabulary: bytes) -> UnigramCounter:
    """The counter of a vocabulary, kept by the Python worker from task to task."""
    return UnigramCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Count the words and tokens of every whole text: doc_id, n_words and n_tokens.

    ``vocabulary`` is the path of a sentencepiece file. Words are split at white space. A null or
    empty text has none. Repeated rows and null ids stay as they are; an empty table gives no
    rows; other columns are ignored. Texts never leave their task."""
    with open(vocabulary, "rb") as file:
        pieces = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = counter(pieces)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                texts = [(t or "").split() for t in batch.column(1).to_pylist()]
                columns = [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(model.count(texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_tokens"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_words long, n_tokens long")
