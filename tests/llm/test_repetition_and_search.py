"""Periodic runs, personal data and hard negatives against brute force, on small rows that the
tests build: nulls, empty and very long texts, ties, repeated rows and ids, and extra columns."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pytest

import corpus_pipeline
from lotsight.llm import html, mixing, negatives, personal, queries, runs, topk, urltree

# Columns besides the first two clash with names that the operators use.
SCHEMA = "doc_id long, text string, runs string, found string, row string"


def _brute_runs(words, least_length, least_exponent):
    found = []
    for q in range(1, len(words)):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            smaller = any(words[start : start + length - d] == words[start + d : start + length] for d in range(1, q))
            if i > start and length >= max(least_length, least_exponent * q) and not smaller:
                found.append((start, length, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(1500):
        n, letters = rng.randrange(60), rng.choice([1, 2, 3, 5])
        words = [rng.randrange(letters) for _ in range(n)]
        if n and rng.random() < 0.6:
            a = rng.randrange(n)
            p = 1 + (n - a) // rng.randint(3, 10)
            words = words[:a] + [words[a + (i - a) % p] for i in range(a, n)]
        number = {w: i for i, w in enumerate(dict.fromkeys(words))}
        for limits in ((6, 4), (2, 2), (10, 3)):
            assert runs.find_runs(np.array([number[w] for w in words], np.int64), *limits) == _brute_runs(words, *limits)


def test_texts_keep_one_period_of_each_run(spark):
    # Made-up texts; the long one says the same three words 40,000 times.
    long = "never " + "a b c " * 40_000 + "again"
    rows = [(1, "x " + "no " * 7 + "y\ty\ny z"), (2, long), (2, long), (3, None), (None, ""), (4, "only five words stand here"), (5, "a " * 5)]
    df = spark.createDataFrame([(*r, "r", "f", "w") for r in rows], SCHEMA).repartition(3)
    found = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in runs.periodic_runs(df).collect()))
    assert found == [
        (0, [], ""),
        (1, [(1, 7, 1)], "x no y y y z"),
        *[(2, [(1, 120_000, 3)], "never a b c again")] * 2,
        (3, [], ""),
        (4, [], "only five words stand here"),
        (5, [], "a a a a a"),
    ]
    assert runs.periodic_runs(df.where("false")).count() == 0


def test_the_strongest_run_is_chosen_exactly(spark):
    # Made-up words: runs of 8/2, 13/3 and 13/3 periods.
    text = "a b " * 4 + "x " + "c d e " * 4 + "c y " + "f g h " * 4 + "f"
    found = {r.doc_id: r for r in queries.run_digests(spark.createDataFrame([(1, text), (2, "")], "doc_id long, text string")).collect()}
    assert tuple(found[1])[1:6] == (3, 9, 13, 3, 4333)
    assert tuple(found[2])[1:6] == (0, None, None, None, None)
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert (found[2].runs_sha256, found[2].collapsed_sha256) == (empty, empty)


_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _fits(kind: str, found: str) -> bool:
    digits = [int(d) for d in re.sub("[^0-9]", "", found)]
    luhn = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
    return {
        "email": True,
        "ip": kind != "ip" or all(int(part) <= 255 for part in found.split(".")),
        "card": 14 <= len(digits) <= 19 and luhn,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def test_written_identifiers_equal_the_patterns():
    rng = random.Random(2)
    # Made-up pieces of addresses and numbers.
    pieces = ["@", ".", ".", "-", "+", "1", "25", "255", "4111111111111111", " ", "a", "é", "_", "(", ")", "0", "x.y", "300"]
    for _ in range(10_000):
        text = "".join(rng.choices(pieces, k=rng.randrange(25)))
        expected = [
            (m.start(), k, m.end())
            for k, kind in enumerate(personal.KINDS)
            for m in re.finditer(_PATTERNS[kind], text)
            if _fits(kind, m[0])
        ]
        assert [(a, k, b) for a, b, k in personal.find_personal(text)[0]] == sorted(expected)


# Made-up addresses and numbers in disguise, each with the source text that must be reported.
@pytest.mark.parametrize(
    "text, kind, hidden",
    [
        ("write to jo (at) mail (dot) net now", "email", "jo (at) mail (dot) net"),
        ("jo dot doe at mail dot example dot com please", "email", "jo dot doe at mail dot example dot com"),
        ("ask jоhn@exаmple.com", "email", "jоhn@exаmple.com"),  # Cyrillic letters
        ("é a​b@c​d.de", "email", "a​b@c​d.de"),
        ("at One nine two dot one six eight dot zero dot one!", "ip", "One nine two dot one six eight dot zero dot one"),
        ("call plus four four two zero seven nine four six zero nine five", "phone", "plus four four two zero seven nine four six zero nine five"),
        ("💳 ４１１１ １１１１ １１１１ １１１１.", "card", "４１１１ １１１１ １１１１ １１１１"),
        ("vier eins eins eins 1111 1111 1111 ok", "card", "vier eins eins eins 1111 1111 1111"),
    ],
)
def test_disguised_identifiers_are_found_in_the_source(text, kind, hidden):
    spans = personal.find_personal(text)[1]
    assert [(personal.KINDS[k], text[a:b]) for a, b, k in spans] == [(kind, hidden)]


def test_plain_words_are_no_identifiers():
    for text in ("look at this dot on the map", "one two three, go", "visit us at example.com", "un deux trois", "[at] [dot]"):
        assert personal.find_personal(text) == ([], [])


def test_spans_of_whole_tables(spark):
    # Made-up addresses at the end of a text of two million characters.
    long = "word " * 400_000 + "b@c.de and d (at) e.fr"
    rows = [(1, "a@b.com 1.2.3.4", "", "", ""), (2, long, "", "", ""), (2, long, "", "", ""), (3, None, "", "", ""), (None, "", "", "", "")]
    df = spark.createDataFrame(rows, SCHEMA)
    found = sorted(
        (r.doc_id or 0, [(x.kind, x.start, x.end, x.disguised) for x in r.found]) for r in personal.personal_data(df).collect()
    )
    far = [("email", 2_000_000, 2_000_006, False), ("email", 2_000_011, 2_000_022, True)]
    assert found == [(0, []), (1, [("email", 0, 7, False), ("ip", 8, 15, False)]), (2, far), (2, far), (3, [])]
    assert personal.personal_data(df.where("false")).count() == 0


def test_bit_planes_score_exactly():
    rng = np.random.default_rng(3)
    for width, size in ((1, 1), (8, 5), (13, 1 << 20), (20, 1 << 40)):
        rows, anchors = (rng.integers(-size, size + 1, (n, width)) for n in (50, 7))
        whole = rows.astype(object) @ anchors.astype(object).T
        assert (negatives.BitPlanes(rows).scores(anchors) == np.clip(whole, -(2**63), 2**63 - 1).astype(np.int64)).all()
    ends = np.array([[-(2**63), 0], [2**63 - 1, 1]])
    assert negatives.BitPlanes(ends).scores(np.array([[0, 5], [1, 0]])).tolist() == [[0, -(2**63)], [5, 2**63 - 1]]


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.integers(-2, 5, 5) / 4).tolist(), int(rng.integers(3))) for i in range(300)]
    rows += [rows[7], rows[7], (301, [1.0] * 4, 0), (350, [1.0] * 4, 0), (302, [1.0] * 4, 1)]
    odd = [(400, None, 1), (401, [1.0, None], 1), (402, [float("nan")] * 5, 1), (403, [float("-inf")] * 5, 0), (None, [9.0] * 5, 1), (450, [9.0] * 5, None), (500, [], 1)]
    df = spark.createDataFrame([(*r, "g", "p", "w") for r in rows + odd], "vec_id long, embedding array<double>, label int, group string, part string, width string")
    expected = []
    score = lambda a, b: int(np.floor(4 * np.array(a[1])) @ np.floor(4 * np.array(b[1])))
    for anchor in (r for r in rows if r[0] % 50 == 0):
        others = sorted(((-score(anchor, r), r[0], r[2]) for r in rows if r[0] != anchor[0] and len(r[1]) == len(anchor[1])))
        for s, i, _ in [o for o in others if o[2] == anchor[2]][:5]:
            hard = [o for o in others if o[2] != anchor[2] and 30 * -s <= 100 * -o[0] <= 90 * -s][:10]
            expected += [(anchor[0], i, rank, o[1], -s, -o[0]) for rank, o in enumerate(hard, 1)]
    for block_rows in (4096, 40):
        found = negatives.hard_negatives(df, df.where("vec_id % 50 = 0"), scale=4, block_rows=block_rows)
        assert sorted(tuple(r)[:6] for r in found.collect()) == sorted(expected)
    assert len(expected) > 100
    assert negatives.hard_negatives(df.where("false"), df).count() == 0


def test_search_takes_vectors_of_any_length_and_size(spark):
    big = 2.0**60
    rows = [(1, [1.0, 2.0]), (2, [3.0, 1.0]), (3, [big, 0.5]), (4, [-big, 0.25]), (5, [1.0, 1.0, 1.0]), (6, [0.0, 4.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in topk.top_matches(df, df.where("vec_id in (1, 3, 5, 6)"), k=9, scale=1024).collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    ends = 2**63 - 1, -(2**63)
    whole = {i: [max(min(int(x * 1024), ends[0]), ends[1]) for x in v] for i, v in rows}
    for query in (1, 3, 6):
        scores = {i: sum(a * b for a, b in zip(whole[query], v)) for i, v in whole.items() if i not in (query, 5)}
        clipped = {i: max(min(s, ends[0]), ends[1]) for i, s in scores.items()}
        assert found[query] == sorted(clipped.items(), key=lambda x: (-x[1], x[0]))
    assert 5 not in found


def test_names_inside_an_article_count_as_a_whole():
    # Made-up page: only the last two blocks of the article are named as something else.
    blocks = '<p class="share-price">One</p><div id="related-work">Two</div><div class="search-results">Three</div>'
    page = f"<article>{blocks}<div class='share'>Four</div><div class='big comments'>Five</div></article><div class='share-bar'>Six</div>"
    lines = html.page_lines(page)
    assert html.main_text(lines, []) == "One\n\nTwo\n\nThree"


def test_pages_of_very_many_lines_are_compared_in_little_memory():
    own, other = ([f"{i}" if i % 3 else f"{i} of {page}" for i in range(40_000)] for page in "ab")
    tracemalloc.start()
    shared = html.common_lines(own, other)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert shared == {i for i in range(40_000) if i % 3}
    assert peak < 40 << 20


def test_very_many_unclosed_tags():
    # Any search through the open tags would take minutes here.
    lines = html.page_lines("<article>" + "<div>x</b>" * 60_000 + "</article>y")
    assert len(lines) == 60_001 and lines[-2].main and not lines[-1].main


def test_deep_segments_are_told_apart(spark):
    urls = [f"http://a.net/p/q/r/s/{kind}/x{i}" for kind in ("ads", "news") for i in range(200)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [f"a.net/p/q/r/s/{kind}/x1" for kind in ("ads", "news")]
    found = urltree.judge_urls(pages, allow=rules[1:], block=rules[:1]).where("verdict = 'block'").collect()
    assert {r.page_id for r in found} == set(range(200))


def test_the_mix_stands_in_the_order_of_its_schedule(spark):
    rows = [(i, "w " * 50, "ab"[i % 2]) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mixed_documents(mixing.mix_sources(docs, weights=(3, 1), share=1.0, block_words=100, carry=True)).collect()
    for first in range(0, 240, 40):  # three of four words come from the first source all along
        assert 26 <= sum(r.source == "a" for r in mixed[first : first + 40]) <= 34


def test_one_document_of_each_group_stays_with_all_its_columns(spark):
    # Columns that clash with names of the operator.
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(2, text, "m2", 5), (1, text, "m1", 6), (1, text, "m1", 6), (3, "something else altogether", "m3", 7), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mark string, copy int")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[3], rows[4]], key=str)
