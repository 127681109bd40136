"""Token ids of whole texts with a public vocabulary, as compact little-endian bytes.

A byte-level BPE vocabulary splits a text into pre-tokens before it merges bytes, and a split
always falls between a visible character and the white space after it. So a text's ids are its
words' ids, one after the other, and a word needs encoding only once per task. ``TokenEncoder``
keeps the words it has seen in a table of bounded size; texts that hold a marker of the vocabulary,
and vocabularies that split differently, are encoded whole instead. Both ways give the ids of ``Tokenizer.encode``.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np

MAX_WORDS = 600_000
"""Words an encoder remembers; at about 200 bytes each, this bounds its memory."""

_SPACES = "\t-\r \x85\xa0  -     　"
_RUN = re.compile(f"[{_SPACES}]*[^{_SPACES}]+|[{_SPACES}]+")
_OPEN_END = re.compile(f"[{_SPACES.replace(' ', '', 1)}] ")
_APART = "\x02"
"""Stands before what was parted from the word before it without a space."""
_MARK = re.compile(r"[\r\n!-&(-/:-@\[-`{-~](?:(?<=[^\W_][^\r\n])(?=[ \r\n]|\Z)|(?<=\S[\r\n])[\r\n]*)")
"""Where words part without a space. ASCII punctuation between a letter or digit and a space or line
end, but no apostrophe, is always a pre-token of its own, and so is what ends at a line's end. So
``word`` and ``word,`` need only one place in a table, and the last word of a line none with the next."""


def default_vocabulary(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TokenEncoder:
    """Encodes texts with one vocabulary file; ``dtype`` is the width of an id in the bytes.

    A marker of the vocabulary that stands in a text, such as ``<|endoftext|>``, gets the marker's
    id, as the tokenizers library does it, or with ``markers_as_text`` the ids of its characters, so
    that no text can forge the end of a document."""

    def __init__(self, vocabulary: bytes, max_words: int = MAX_WORDS, markers_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary.decode())
        self._tokenizer.encode_special_tokens = markers_as_text
        settings = json.loads(vocabulary)
        self._apart = [_APART, *(token["content"] for token in settings.get("added_tokens") or [])]
        splitter = settings.get("pre_tokenizer") or {}
        self._by_word = (
            settings["model"]["type"] == "BPE"
            and settings.get("normalizer") is None
            and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
        )
        self.size = self._tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self._max_words = max_words
        self._after_space: dict[str, bytes] = {}
        self._as_is: dict[str, bytes] = {}
        self._after_gap = np.zeros(self.size, bool)
        """Ids whose text starts with a space."""
        if self._by_word:
            vocabulary = self._tokenizer.get_vocab()
            self._after_gap[[i for token, i in vocabulary.items() if token[0] == "Ġ"]] = True

    def _pack(self, ids) -> bytes:
        return np.array(ids, self.dtype).tobytes()

    def _whole(self, text: str) -> bytes:
        return self._pack(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of a space and each word after it.

        They are encoded as one text, in which each starts with the only id that starts with a
        space."""
        known = self._after_space
        (found,) = self._tokenizer.encode_batch_fast([" " + " ".join(words)], add_special_tokens=False)
        ids = np.array(found.ids, self.dtype)
        width, packed = self.dtype.itemsize, ids.tobytes()
        ends = (np.flatnonzero(self._after_gap[ids]) * width).tolist()
        ends.append(len(packed))
        known.update(zip(words, map(packed.__getitem__, map(slice, ends, ends[1:]))))

    def _plain(self, run: str) -> bytes:
        ids = self._as_is.get(run)
        if ids is None:
            ids = self._as_is[run] = self._whole(run)
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, ``dtype`` each."""
        if not self._by_word:
            return self._whole(text)
        if len(self._after_space) + len(self._as_is) > self._max_words:
            # Frequent words are met early, so the older half is worth more than the newer one.
            for table in (self._after_space, self._as_is):
                for word in list(table)[len(table) // 2 :]:
                    del table[word]
        if any(sign in text for sign in self._apart):
            return self._whole(text)
        first, *words = _MARK.sub(f" {_APART}\\g<0>", text).split(" ")
        known = self._after_space
        ids = list(map(known.get, words))
        last = b""
        if None in ids or first != first.rstrip() or not first:
            if words and words[-1] != words[-1].rstrip():
                word = words.pop()
                last = self._whole(word[1:] if word[0] == _APART else " " + word)
                ids.pop()
            new = {word for word, found in zip(words, ids) if found is None}
            if not first or "" in new or _OPEN_END.search(" ".join([first, *new, ""])):
                # White space before a space may belong to one pre-token with it.
                return b"".join([self._plain(run) for run in _RUN.findall(text)])
            if new:
                marks = [word for word in new if word[0] == _APART]
                found = self._tokenizer.encode_batch_fast([mark[1:] for mark in marks], add_special_tokens=False)
                known.update({mark: self._pack(each.ids) for mark, each in zip(marks, found)})
                self._learn(list(new.difference(marks)))
                ids = [known[word] if found is None else found for word, found in zip(words, ids)]
        return self._whole(first) + b"".join(ids) + last


@functools.lru_cache(maxsize=2)
def encoder(vocabulary: bytes, markers_as_text: bool = False) -> TokenEncoder:
    """The encoder of a vocabulary, kept by the Python worker from task to task."""
    return TokenEncoder(vocabulary, markers_as_text=markers_as_text)
