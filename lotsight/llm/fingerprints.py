"""Homomorphic multiset fingerprints of documents.

Every paragraph is hashed to a wide vector of integers, and a document's fingerprint is the sum
of its paragraphs' vectors, modulo a power of two in each coordinate. So the order of the
paragraphs doesn't matter, and a paragraph can be inserted or deleted by adding or subtracting
its vector, without the rest of the text.

The first coordinates are hashes of whole paragraphs and tell whether two documents are equal.
The others count, for 60 bit positions of a hash, the runs of four words that have the bit set;
from them two fingerprints also tell how alike the documents are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotsight.llm.frames import range_number, shuffle_tasks

_MODULUS_BITS = 60
_MASK = (1 << _MODULUS_BITS) - 1
_WHOLE = 4
"""Coordinates that hash whole paragraphs."""
_LANE_BITS = 30
"""Bits of a counter: more than any text has words."""
_LANES = _MODULUS_BITS // _LANE_BITS
_LANE_MASK = (1 << _LANE_BITS) - 1
_SMALL_BITS = 6
"""Bits of the counters for a few runs, ten to an integer; divides ``_LANE_BITS``."""
_SMALL_RUNS = (1 << _SMALL_BITS) - 1
_SMALL_ONES = sum(1 << i for i in range(0, _MODULUS_BITS, _SMALL_BITS))
_SMALL_IN_LANES = sum(_SMALL_RUNS << _LANE_BITS * i for i in range(_LANES))
_RUN = r"(?=(\S+(?:[^\S\n]+\S+){0,3}))\S+"
"""Consumes one word and captures the run that starts at it."""


def _kept(value: Column) -> Column:
    return value.bitwiseAND(F.lit(_MASK))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: an array of 35 integers below 2 ** 60.

    Paragraphs are lines; the empty text is one empty paragraph. A run starts at every word and
    ends with its line, so the last three runs of a line are shorter."""
    zeros = lambda n: F.array(*[F.lit(0).cast("long")] * n)
    salts = F.array(*[F.lit(i) for i in range(_WHOLE)])
    whole = F.aggregate(
        F.split(text, "\n"),
        zeros(_WHOLE),
        lambda sums, line: F.zip_with(sums, salts, lambda s, salt: _kept(s + _kept(F.xxhash64(salt, line)))),
    )
    runs = F.transform(F.regexp_extract_all(text, F.lit(_RUN), F.lit(1)), lambda run: F.xxhash64(run))
    # The array of one element keeps the runs from being found again for each use.
    return F.concat(whole, F.element_at(F.transform(F.array(runs), _bit_counts), 1))


def _bit_counts(hashes: Column) -> Column:
    """How many hashes have each of 60 bits set, two counters to an integer, and how many there are.

    As many hashes as small counters can hold are added up first, which takes 6 sums a hash
    and not 30."""
    shifts = F.array(*[F.lit(i) for i in range(_SMALL_BITS)])
    right = lambda value, by: F.call_function("shiftright", value, by)
    small = lambda some: F.transform(
        shifts,
        lambda i: F.aggregate(some, F.lit(0).cast("long"), lambda s, h: s + right(h, i).bitwiseAND(F.lit(_SMALL_ONES))),
    )
    widen = lambda x: F.array(*[right(x, F.lit(i)).bitwiseAND(F.lit(_SMALL_IN_LANES)) for i in range(0, _LANE_BITS, _SMALL_BITS)])
    starts = F.sequence(F.lit(1), F.size(hashes) + 1, F.lit(_SMALL_RUNS))
    counts = F.aggregate(
        starts,
        F.array(*[F.lit(0).cast("long")] * _LANE_BITS),
        lambda sums, at: F.zip_with(
            sums, F.flatten(F.transform(small(F.slice(hashes, at, _SMALL_RUNS)), widen)), lambda s, n: s + n
        ),
    )
    return F.concat(counts, F.array(F.size(hashes).cast("long")))


def add(a: Column, b: Column) -> Column:
    """The fingerprint of the paragraphs of both."""
    return F.zip_with(a, b, lambda x, y: _kept(x + y))


def remove(a: Column, b: Column) -> Column:
    """The fingerprint of ``a`` without the paragraphs of ``b``."""
    return F.zip_with(a, b, lambda x, y: _kept(x - y))


def as_text(value: Column) -> Column:
    """A fingerprint as hexadecimal digits, 15 for each coordinate."""
    return F.array_join(F.transform(value, lambda x: F.lpad(F.lower(F.hex(x)), _MODULUS_BITS // 4, "0")), "")


def _leanings(value: Column) -> Column:
    """For each bit position, how many more runs have the bit set than not."""
    total = F.element_at(value, -1)
    lanes = F.slice(value, _WHOLE + 1, _LANE_BITS)
    count = lambda x, k: F.shiftright(x, _LANE_BITS * k).bitwiseAND(F.lit(_LANE_MASK))
    return F.flatten(
        F.transform(lanes, lambda x: F.array(*[(count(x, k) * 2 - total).cast("double") for k in range(_LANES)]))
    )


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of two documents' counts of word runs, from 0 to 1; 1 if the
    fingerprints are equal. The standard error is about 0.13 for unrelated documents and
    shrinks towards 1."""
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)
    x, y = _leanings(a), _leanings(b)
    size = F.sqrt(dot(x, x) * dot(y, y))
    return F.when(a == b, 1.0).when(size > 0, F.least(F.greatest(dot(x, y) / size, F.lit(0.0)), F.lit(1.0))).otherwise(0.0)


def with_next(rows: DataFrame, key: str, columns: list[str], tie: Column) -> DataFrame:
    """Add ``next_<column>`` of the next row in descending order of ``key``, nulls last, then of
    ``tie``; the last row's next is the first.

    Rows are dealt into ranges of the key, and each range also gets the first row of the next,
    so no task sees more than a few ranges."""
    spark = rows.sparkSession
    place = -F.col(key).cast("double")
    ranges = 4 * shuffle_tasks(spark)
    steps = [i / ranges for i in range(1, ranges)]
    bounds = rows.select(place.alias("place")).approxQuantile("place", steps, 0.25 / ranges)
    dealt = rows.withColumn("_range", range_number(place, bounds))
    in_order = Window.orderBy("_range")
    # One row for each range.
    firsts = rows.select(key).withColumn("_range", range_number(place, bounds)).groupBy("_range").agg(F.max(key).alias("_first"))
    firsts = firsts.withColumn(
        "_guest_in", F.coalesce(F.lag("_range").over(in_order), F.max("_range").over(Window.partitionBy()))
    ).withColumnRenamed("_range", "_of")
    met = (F.col("_range") == F.col("_of")) & F.col(key).eqNullSafe(F.col("_first"))
    place_in = lambda where, guest: F.struct(where.alias("_at"), F.lit(guest).alias("_guest"))
    own, guest = place_in(F.col("_range"), 0), place_in(F.col("_guest_in"), 1)
    here = F.when(F.col("_guest_in").isNull(), F.array(own)).otherwise(F.array(own, guest))
    spread = dealt.join(F.broadcast(firsts), met, "left").select(*rows.columns, tie.alias("_tie"), F.inline(here))
    # One window over plain columns, so the rows are shuffled once.
    order = Window.partitionBy("_at").orderBy("_guest", F.col(key).desc_nulls_last(), "_tie")
    following = spread.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return following.where("_guest = 0").drop("_at", "_guest", "_tie")


def edited_pairs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document, the next document and an edit between the two.

    The edit replaces the last third of a text's characters by as many from the start of the
    next document (in descending order of id, after the last the first). Returns doc_id, text,
    edited, and the fingerprints ``mark``, ``edited_mark`` and ``next_mark``.

    A null text is empty. Rows with null ids come last, rows with equal ids are ordered by
    their text; each is a document of its own. A single document is its own next. An empty
    table gives no rows; other columns are ignored."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    marked = with_next(rows.withColumn("mark", fingerprint(F.col("text"))), "doc_id", ["text", "mark"], F.xxhash64("text"))
    length = F.length("text")
    third = F.floor(length / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - third), F.substring("next_text", F.lit(1), third))
    return (
        marked.withColumn("edited", edited)
        .withColumn("edited_mark", fingerprint(F.col("edited")))
        .select("doc_id", "text", "edited", "mark", "edited_mark", "next_mark")
    )
