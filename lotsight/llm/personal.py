"""Finds personal data in texts, also where it is disguised.

Identifiers are searched twice: in the text as written, and in the text after transducers have
undone common disguises - letters and digits that only look like ASCII, invisible characters,
digits spelled as words, and words that stand for ``@`` and dots. The transducers note which source
characters each new one stands for, so what is found in the plain text is reported by its place in
the source.
"""

from __future__ import annotations

import functools
import itertools
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Cyrillic and Greek letters that look like the ASCII letter after them.
_LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "һ": "h",
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X",
    "ο": "o", "ν": "v", "ι": "i", "Α": "A", "Β": "B", "Ε": "E", "Ζ": "Z", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M",
    "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Υ": "Y", "Χ": "X", "٫": ".", "。": ".", "‐": "-", "‑": "-", "–": "-", "−": "-",
    "\xa0": " ",
}

# Digits from 0 to 9 in English, German, French and Spanish.
_DIGITS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_OF = {word: str(i) for words in _DIGITS for i, word in enumerate(words.split())}

# Endings that tell an address in plain words from a sentence with "at" and "dot".
_ENDINGS = "com org net edu gov info biz io app dev eu uk us ca au de at ch fr be es mx nl it pt pl se"

_NUMBER = "(?:" + "|".join(sorted(_DIGIT_OF, key=len, reverse=True)) + ")"
_DOT = "(?:dot|punkt|point|punto)"
_OPEN, _CLOSE = r"[\[({<]", r"[\])}>]"
_LABEL = "[a-z0-9-]+"
_HIDDEN = "\xad\u200b\u200c\u200d\u2060\ufeff"
_ADDRESS = rf"[ ]at[ ](?:{_LABEL}[ ]{_DOT}[ ])+(?:{_ENDINGS.replace(' ', '|')})\b"

_DISGUISE = re.compile(
    rf"(?P<hidden>[{_HIDDEN}]+)"
    rf"|(?P<at>[ ]?{_OPEN}[ ]?(?:at|@)[ ]?{_CLOSE}[ ]?)"
    rf"|(?P<dot>[ ]?{_OPEN}[ ]?(?:{_DOT}|\.)[ ]?{_CLOSE}[ ]?)"
    # Spelled digits count from two in a row; dots between them belong to the number.
    rf"|(?P<number>\b(?:plus[ ])?{_NUMBER}(?:(?:[ ,-]|[ ]{_DOT}[ ]){_NUMBER})+\b)"
    rf"|(?P<address>(?<=[a-z0-9])(?:[ ]{_DOT}[ ]{_LABEL}){{0,3}}{_ADDRESS})",
    re.I,
)
_PART = re.compile(rf"(?P<plus>plus[ ])|(?P<dot>[ ]{_DOT}[ ])|(?P<digit>{_NUMBER})|(?P<gap>[ ,-])", re.I)
_SIGNS = re.compile(rf"(?P<dot>[ ]{_DOT}[ ])|(?P<at>[ ]at[ ])", re.I)
_MARKED = re.compile(rf"[{_HIDDEN}\[({{<][ ]?(?:at|@|\.|{_DOT}|(?<=[{_HIDDEN}]))")
_SPELLED_ADDRESS = re.compile(_ADDRESS)


@functools.cache
def _spelled_numbers() -> ahocorasick.Automaton:
    """Finds two spelled digits in a row."""
    pairs = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for first, then in itertools.product(_DIGIT_OF, repeat=2):
        for gap in (" ", ",", "-", " dot ", " punkt ", " point ", " punto "):
            pairs.add_word(first + gap + then)
    pairs.make_automaton()
    return pairs


def _may_be_disguised(text: str) -> bool:
    """A quick look for anything that ``_DISGUISE`` could match."""
    text = text.lower()
    return bool(_MARKED.search(text) or _SPELLED_ADDRESS.search(text)) or any(True for _ in _spelled_numbers().iter(text))


class _Plain(dict):
    """A table for ``str.translate``, filled as characters are met: lookalikes, and characters whose
    compatibility form is one ASCII character, such as full-width and mathematical ones."""

    def __missing__(self, code: int) -> int:
        form = _LOOKALIKES.get(chr(code)) or unicodedata.normalize("NFKC", chr(code))
        self[code] = plain = ord(form) if code > 127 and len(form) == 1 and form.isascii() else code
        return plain


_PLAIN = _Plain()


class Transduced:
    """A text without disguises, and the way back from its characters to the source's."""

    def __init__(self, source: str):
        same_length = source if source.isascii() else source.translate(_PLAIN)
        self._at: list[int] = []  # where each written sign stands in the new text
        self._signs: list[tuple[int, int, int]] = []  # the source's span for it, and its length
        pieces, done, size = [], 0, 0
        for start, end, sign in self._edits(same_length):
            pieces += [same_length[done:start], sign]
            size += start - done
            self._at.append(size)
            self._signs.append((start, end, len(sign)))
            size += len(sign)
            done = end
        self.text = "".join([*pieces, same_length[done:]]) if pieces else same_length

    @staticmethod
    def _edits(text: str) -> Iterator[tuple[int, int, str]]:
        if not _may_be_disguised(text):
            return
        for found in _DISGUISE.finditer(text):
            kind, start = found.lastgroup, found.start()
            if kind in ("hidden", "at", "dot"):
                yield start, found.end(), {"hidden": "", "at": "@", "dot": "."}[kind]
                continue
            for part in (_PART if kind == "number" else _SIGNS).finditer(found[0]):
                sign = {"plus": "+", "dot": ".", "at": "@", "gap": ""}.get(part.lastgroup)
                yield start + part.start(), start + part.end(), _DIGIT_OF[part[0].lower()] if sign is None else sign

    def span(self, start: int, end: int) -> tuple[int, int]:
        """The source characters that the new text's characters from start to end stand for."""
        return self._source(start)[0], self._source(end - 1)[1]

    def _source(self, place: int) -> tuple[int, int]:
        k = bisect_right(self._at, place) - 1
        if k < 0:
            return place, place + 1
        start, end, length = self._signs[k]
        if place < self._at[k] + length:
            return start, end
        place += end - self._at[k] - length
        return place, place + 1


_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_emails(text: str) -> list[tuple[int, int]]:
    """Spans of ``name@host.name``. The name is read backwards from its sign, so a long text
    without one costs no more than a look at each character."""
    found, done = [], 0
    for host in _DOMAIN.finditer(text) if "@" in text else ():
        start = host.start()
        while start > done and text[start - 1] in _LOCAL_SIGNS:
            start -= 1
        if start < host.start():
            found.append((start, host.end()))
            done = host.end()
    return found


def passes_luhn(digits: str) -> bool:
    """Whether the last digit of a card number fits the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(found: str) -> str:
    return "".join(c for c in found if "0" <= c <= "9")


def _matches(pattern: re.Pattern, fits: Callable[[str], bool]) -> Callable[[str], list[tuple[int, int]]]:
    return lambda text: [m.span() for m in pattern.finditer(text) if fits(m[0])]


_FINDERS = {
    "email": find_emails,
    "ip": _matches(_IP, lambda found: all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in found.split("."))),
    "card": _matches(_CARD, lambda found: len(found) >= 14 and 14 <= len(_digits(found)) <= 19 and passes_luhn(_digits(found))),
    "phone": _matches(_PHONE, lambda found: 10 <= len(_digits(found)) <= 15),
}


def find_personal(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Spans of personal data as (start, end, number of its kind in ``KINDS``), in code points:
    what the text shows as written, and what disguises hide from that search.

    A hidden span that a written one of its kind covers is left out."""
    written, hidden = [], []
    plain = Transduced(text)
    for k, kind in enumerate(KINDS):
        spans = _FINDERS[kind](text)
        written += [(a, b, k) for a, b in spans]
        if plain.text != text:
            starts = [a for a, _ in spans]
            for a, b in (plain.span(*found) for found in _FINDERS[kind](plain.text)):
                before = bisect_right(starts, a) - 1
                if before < 0 or spans[before][1] < b:
                    hidden.append((a, b, k))
    order = lambda span: (span[0], span[2], span[1])
    return sorted(written, key=order), sorted(hidden, key=order)


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data of every text: doc_id and found, an array of kind (email, ip, card or phone),
    start, end (code points, end exclusive) and disguised, by start, then kind.

    Written identifiers of a kind never overlap; a disguised one may hold a part that reads as
    written. Texts are searched whole; a null or empty text has none. Repeated rows stay; an empty
    table gives no rows; other columns are ignored."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column(1):
                written, hidden = find_personal(value.as_py() or "")
                spans = sorted([(a, k, b, False) for a, b, k in written] + [(a, k, b, True) for a, b, k in hidden])
                found.append([{"kind": KINDS[k], "start": a, "end": b, "disguised": h} for a, k, b, h in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _FOUND)], ["doc_id", "found"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(search, "doc_id long, found array<struct<kind: string, start: long, end: long, disguised: boolean>>")


_FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))
