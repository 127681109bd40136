"""Text operators against brute force, exact round trips and held-out labels, on small rows that
the tests build: nulls, empty texts, repeated rows and ids, ties, and extra columns."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

import corpus_pipeline
from lotsight.llm import fingerprints, html, idfiles, packing, simhash, tokencounts, topk, toxicity, urltree
from lotsight.llm.mixing import mix_sources, mixed_documents
from lotsight.llm.tokens import TokenEncoder, default_vocabulary, encoder

SCHEMA = "doc_id long, text string, source string, place string, mark string, size string"
WORDS = ["alpha", "beta", "it's", "Été", "x1", "the", "of", "日本", "a,b", "don't", "-", "…"]


def _text(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "\n", "  ", "\t"]) for _ in range(n))


# Made-up texts; columns besides the first three clash with names that the operators use.
ROWS = [
    (1, _text(1, 900), "b", "p", "m", "s"),
    (2, _text(2, 40), "a", "p", "m", "s"),
    (2, _text(2, 40), "a", "p", "m", "s"),
    (3, _text(1, 900) + "end", "b", "p", "m", "s"),
    (4, "", None, None, None, None),
    (5, None, None, None, None, None),
    (None, "one word", "c", None, None, None),
    (7, " \n ", "c", None, None, None),
    *[(i, _text(i, i), "b", "p", "m", "s") for i in range(10, 40)],
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def token_ids():
    tokenizer = Tokenizer.from_file(default_vocabulary())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_the_tokenizer(token_ids):
    with open(default_vocabulary(), "rb") as file:
        encode = encoder(file.read())
    odd = [" ", "  a", "a \n", "it's  x", "a b  c", "x\x1c \x1cy", "'tis a'll  b", "ª º² ", "ét́ x_y"]
    odd += ["", " a", "a ", "end\n", "one\n two", "a, b. c), d;\n", "x\x02, y", "don't, 'no'. a1, ²,", "a<|endoftext|> b", "a,\x85 b, "]
    for _ in range(2):  # the second time, all words are known
        for text in [*odd, *[_text(i, 200) for i in range(20)]]:
            assert np.frombuffer(encode.encode(text), encode.dtype).tolist() == token_ids(text), text


def test_words_at_line_ends_are_remembered_apart(token_ids):
    with open(default_vocabulary(), "rb") as file:
        encode = TokenEncoder(file.read())
    words = ["alpha", "beta", "gamma", "delta", "omega"]
    for last, first in itertools.product(words, words):
        for end in ("\n", ".\n", ",\r\n"):
            text = f"so {last}{end}{first} it is{end}"
            assert np.frombuffer(encode.encode(text), "<u2").tolist() == token_ids(text)
    # Each word once after a space and once after either line end, "it", "is" and two signs.
    assert len(encode._after_space) == 3 * len(words) + 4


def test_markers_can_be_ordinary_text(token_ids):
    with open(default_vocabulary(), "rb") as file:
        vocabulary = file.read()
    ids = lambda **options: np.frombuffer(encoder(vocabulary, **options).encode("a <|endoftext|> b"), "<u2").tolist()
    assert 50256 in ids() and 50256 not in ids(markers_as_text=True)


def test_hilbert_curve_visits_neighbours():
    for dimensions, bits in ((2, 4), (3, 3)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        keys = packing.hilbert_key(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_holds_every_id_once(docs, nothing, token_ids):
    pieces = packing.pack_on_curve(docs, default_vocabulary(), length=64).collect()
    by_sequence, by_document = {}, {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append(p)
        by_document.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
    for row in by_sequence.values():
        row.sort(key=lambda p: p.offset)
        assert [p.offset for p in row] == [sum(q.length for q in row[:i]) for i in range(len(row))]
        total = sum(p.length for p in row)
        assert total == 64 or total & total - 1 == 0
    for doc_id, text, *_ in ROWS:
        ids = token_ids(text) + [0]
        copies = sum(r[:2] == (doc_id, text) for r in ROWS)
        found = sorted(by_document[doc_id, len(ids)])
        assert sum(len(i) for _, i in found) == copies * len(ids)
        assert all(i == ids[s : s + len(i)] for s, i in found)
    assert packing.pack_on_curve(nothing, default_vocabulary()).count() == 0


def test_id_files_round_trip(spark, docs, nothing, token_ids, tmp_path):
    idfiles.write_id_files(docs, f"file://{tmp_path}/ids", default_vocabulary())
    rows = idfiles.read_id_files(spark, f"file://{tmp_path}/ids").orderBy("start").collect()
    order = sorted({r[:2] for r in ROWS}, key=lambda r: (r[0] is None, r[0] or 0))
    expected = [(i, token_ids(t) + [2]) for i, t in order for _ in range(sum(r[:2] == (i, t) for r in ROWS))]
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows] == expected
    assert [r.start for r in rows] == [sum(len(ids) for _, ids in expected[:i]) for i in range(len(rows))]
    idfiles.write_id_files(nothing, f"file://{tmp_path}/none", default_vocabulary())
    assert idfiles.read_id_files(spark, f"file://{tmp_path}/none").count() == 0


def test_blocks_with_ranks_of_every_width():
    ids = np.concatenate([np.arange(70_000), np.zeros(5), np.arange(300)]).astype(np.uint32)
    assert (idfiles.decode_block(*idfiles.encode_block(ids), len(ids)) == ids).all()


def test_fingerprints_are_sums_over_paragraphs(spark):
    a, b, both, moved = "one two three\nfour", "five six", "one two three\nfour\nfive six", "five six\nfour\none two three"
    row = spark.createDataFrame([(a, b, both, moved)], "a string, b string, both string, moved string").select(
        *[fingerprints.fingerprint(F.col(c)).alias(c) for c in ("a", "b", "both", "moved")]
    )
    checks = row.select(
        fingerprints.add(F.col("a"), F.col("b")) == F.col("both"),
        fingerprints.remove(F.col("both"), F.col("b")) == F.col("a"),
        F.col("both") == F.col("moved"),
        F.col("a") != F.col("b"),
    )
    assert all(checks.first())


def test_a_word_put_first_leaves_texts_alike(spark):
    text = " ".join(random.Random(4).choices([f"w{i}" for i in range(500)], k=150))
    row = spark.createDataFrame([(text, f"so {text}")], "a string, b string")
    marks = [fingerprints.fingerprint(F.col(c)) for c in ("a", "b")]
    assert row.select(fingerprints.likeness(*marks)).first()[0] > 0.95


def test_fingerprints_count_the_run_at_every_word(spark):
    lines = [_text(3, 700).replace("\n", " ").split(), ["two", "words"], []]
    runs = [(" ".join(line[i : i + 4]),) for line in lines for i in range(len(line))]
    hashes = [r[0] for r in spark.createDataFrame(runs, "run string").select(F.xxhash64("run")).collect()]
    row = spark.createDataFrame([("\n".join(map(" ".join, lines)),)], "text string")
    *counts, total = row.select(fingerprints.fingerprint(F.col("text"))).first()[0][4:]
    assert total == len(runs)
    found = [c >> shift & (1 << 30) - 1 for c in counts for shift in (0, 30)]
    assert sorted(found) == sorted(sum(h >> bit & 1 for h in hashes) for bit in range(60))


def test_edits_take_the_next_document(docs, nothing):
    found = fingerprints.edited_pairs(docs).withColumn("near", fingerprints.likeness(F.col("mark"), F.col("edited_mark"))).collect()
    texts = sorted([(r[0], r[1] or "") for r in ROWS], key=lambda r: (r[0] is None, -(r[0] or 0)))
    expected = []
    for (doc_id, text), (_, after) in zip(texts, texts[1:] + texts[:1]):
        third = len(text) // 3
        expected.append((str(doc_id), text[: len(text) - third] + after[:third]))
    assert sorted((str(r.doc_id), r.edited) for r in found) == sorted(expected)
    assert all(0 <= r.near <= 1 for r in found)
    assert fingerprints.edited_pairs(nothing).count() == 0


def test_bk_tree_finds_all_within_the_radius():
    rng = random.Random(5)
    values = list({rng.getrandbits(12) for _ in range(300)})
    tree = simhash.BKTree()
    for i, value in enumerate(values):
        assert sorted(tree.add(value, 3)) == sorted(v for v in values[:i] if (v ^ value).bit_count() <= 3)


@pytest.mark.parametrize("size", [4096, 7])
def test_links_join_what_brute_force_joins(spark, size):
    rng = random.Random(6)
    values = {rng.getrandbits(64) for _ in range(60)}
    for value in list(values):  # chains of small steps, some of them too long
        for _ in range(4):
            for bit in rng.sample(range(64), rng.choice([2, 4, 5])):
                value ^= 1 << bit
            values.add(value)
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    parent = {v: v for v in values}
    root = lambda v: v if parent[v] == v else root(parent[v])
    for a, b in itertools.combinations(values, 2):
        if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    marks = spark.createDataFrame([(v,) for v in values], "mark long")
    found = dict(map(tuple, simhash.connected(simhash.fingerprint_links(marks, 4, size)).collect()))
    assert {v: found.get(v, v) for v in values} == {v: root(v) for v in values}


def test_near_duplicates_group_copies_and_empty_texts(docs, nothing):
    groups = {}
    for r in simhash.near_duplicates(docs).collect():
        groups.setdefault(r.component_id, []).append(r.doc_id)
    assert sorted(groups[1]) == [1, 3] and sorted(groups[2]) == [2, 2] and sorted(groups[4]) == [4, 5, 7]
    assert groups[None] == [None]
    assert simhash.near_duplicates(nothing).count() == 0


def test_mix_meets_targets(docs, nothing):
    mix = mix_sources(docs, block_words=16, carry=True)
    taken = mix.pieces.groupBy("row_id").agg(F.sum("words").alias("taken"))
    rows = mix.documents.join(taken, "row_id", "left").fillna(0, ["taken"]).collect()
    assert len(rows) == len(ROWS) and all(r.size == len((r.row.text or "").split()) for r in rows)
    assert all(r.taken <= 2 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    total = sum(r.size for r in rows)
    assert abs(sum(r.taken for r in rows) - 1.5 * total) <= 2
    mixed = mixed_documents(mix)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.taken for r in rows)
    assert mix_sources(nothing).pieces.count() == 0


def test_common_lines_are_longest():
    rng = random.Random(7)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randrange(9))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, j in itertools.product(range(len(a)), range(len(b))):
            table[i + 1][j + 1] = table[i][j] + 1 if a[i] == b[j] else max(table[i][j + 1], table[i + 1][j])
        found = [a[i] for i in sorted(html.common_lines(a, b))]
        rest = iter(b)
        assert len(found) == table[-1][-1] and all(x in rest for x in found)


def test_page_text_without_the_site_around_it(spark):
    # Made-up pages: the first two have an article, the last two only a shared frame of lines.
    head = '<script>var t="</p>";</script><nav><a>Home</a></nav><div class="ad">Buy</div>'
    pages = [
        (1, "http://a.b/x/1", f"{head}<article><h1>T &amp; U</h1><p><b>One\n two<br>three<p>Four</article><footer>f"),
        (2, "http://a.b/x/2", f"{head}<article><p>Four</p><div class='comments'><p>Me too</p></div></article>"),
        (3, "http://c.d/1", "<div>Welcome</div><div>First story</div><div>All rights</div>"),
        (4, "http://c.d/2", "<div>Welcome</div><div>Second story</div><div>All rights</div>"),
        (5, None, None),
        (6, "no address", "<p>Cut of<"),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        found = {r.page_id: r.text for r in html.extract_text(df).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == {1: "T & U\n\nOne two three\n\nFour", 2: "Four", 3: "First story", 4: "Second story", 5: "", 6: "Cut of<"}


def test_copies_of_a_page_keep_their_text(spark):
    # Made-up pages without an article: copies on one host and on two, and a page beside copies.
    story = "<div>Welcome</div><div>{} story</div><div>All rights</div>"
    pages = [
        (1, "http://a.b/1", story.format("First")),
        (2, "http://a.b/2", "<div class='ad'>Buy</div>" + story.format("First")),
        (3, "http://a.c/1", story.format("First")),
        (4, "http://c.d/1", story.format("Second")),
        (5, "http://c.d/2", story.format("Second")),
        (6, "http://c.d/3", story.format("Third")),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        found = {r.page_id: r.text for r in html.extract_text(df).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    whole = "Welcome\n\nFirst story\n\nAll rights"
    assert found == {1: whole, 2: whole, 3: whole, 4: "Second story", 5: "Second story", 6: "Third story"}


def test_url_rules_and_templates(spark):
    urls = [f"http://s{i % 3}.Bad.net/ads/{i}" for i in range(300)] + [f"http://s{i % 3}.bad.net/news/{i}.html?x" for i in range(300)]
    urls += [None, "nothing", "http://bad.net", "HTTP://x.bad.net/ads/1x#y"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    rules = {"allow": ["bad.net/news/"], "block": ["s0.bad.net/ads/", "bad.net/ads/1"]}
    rows = {r.page_id: r for r in urltree.judge_urls(pages, **rules).collect()}
    assert len(rows) == len(urls)
    assert (rows[0].host, rows[0].path, rows[0].rule, rows[0].verdict) == ("s0.bad.net", "/ads/0", "s0.bad.net/ads/", "block")
    assert rows[301].rule == "bad.net/news/" and rows[301].verdict == "allow"
    assert rows[2].rule is None and rows[2].verdict == "block"  # learnt from /ads/1...
    assert [(rows[i].host, rows[i].path, rows[i].verdict) for i in (600, 601)] == [("", "", "allow")] * 2
    assert (rows[602].host, rows[602].path, rows[602].rule) == ("bad.net", "", None)


def test_blocked_siblings_condemn_no_clean_urls(spark):
    # /de/ is blocked and /fr/ allowed by rules; /en/ and the other hosts' pages have no rule, and
    # /it/ is a rare section with one allowed page.
    urls = [f"http://a.com/{part}/x{i}/" for part, n in (("de", 300), ("fr", 3), ("en", 200), ("it", 5)) for i in range(n)]
    urls += [f"http://b.net/en/{i}" for i in range(50)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = urltree.judge_urls(pages, allow=["com/fr/", "com/it/x1"], block=["com/de/"])
    assert {r.page_id for r in found.where("verdict = 'block'").collect()} == set(range(300))


def test_toxicity_on_held_out_documents(spark, nothing):
    rng = random.Random(8)  # made-up words stand for insults
    text = lambda toxic: " ".join([rng.choice(WORDS) for _ in range(60)] + [f"grub{rng.choice('abcdef')}"] * toxic)
    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(1000)] + [(None, text(1), 1), (2000, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs.where("doc_id < 700"))
    scored = docs.select("*", toxicity.toxicity(spark, model, F.col("text")).alias("t")).where("doc_id is null or doc_id >= 700")
    assert all((r.t.score >= 0.3) == bool(r.toxic) for r in scored.collect())
    empty = toxicity.fit_toxicity(nothing, docs)
    assert docs.select(toxicity.toxicity(spark, empty, F.col("text"))["score"].alias("s")).where("s = 0.5").count() == len(rows)


def test_all_documents_stay_without_labels(spark, docs, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == len(ROWS)


def test_index_equals_all_cosines():
    rng = np.random.default_rng(9)
    examples = []
    for i in range(400):
        terms = np.sort(rng.choice(12, rng.integers(0, 4), replace=False)).tolist()
        examples.append((i, terms, rng.integers(1, 4, len(terms)).tolist(), int(i % 3 == 0)))
    index = toxicity.ExampleIndex(examples, rng.random(12) + 0.5)
    by_id = {e[0]: e for e in examples}
    for _, terms, counts, _ in examples[:60]:
        if terms:
            query = dict(zip(terms, index.weigh(terms, counts)))
            cosine = lambda e: sum(query.get(t, 0) * w for t, w in zip(e[1], index.weigh(e[1], e[2])))
            best = sorted((cosine(by_id[i]) for i in index.ids), reverse=True)[:15]
            assert np.allclose([s for _, s in index.nearest(terms, counts, 15)], [s for s in best if s > 0])


def test_threshold_search_equals_brute_force(spark):
    rng = np.random.default_rng(10)
    vectors = [(int(i), rng.integers(-3, 4, 5).astype(float).tolist()) for i in range(400)]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0]), (902, [float("nan")] * 5), (903, [float("inf")] * 5), (None, [9.0] * 5)]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in topk.top_matches(df, df.where("vec_id % 50 = 0"), k=7, scale=4, block_rows=64).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    ids, rows = np.array([i for i, _ in vectors]), np.floor(4 * np.array([v for _, v in vectors])).astype(int)
    assert sorted(found) == list(range(0, 400, 50))
    for query, matches in found.items():
        scores = rows @ rows[query]
        order = [i for i in np.lexsort((ids, -scores)) if i != query][:7]
        assert sorted(matches) == [(n, i, scores[i]) for n, i in enumerate(order, 1)]


def test_token_counts_equal_the_unigram_model(docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        counter = tokencounts.UnigramCounter(file.read())
    vocabulary = [("<unk>", 0.0), *counter.scores.items()]
    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=0))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always")
    words = "internationalisation the of alphabetical beta unhappily stationary stations station".split()
    score = lambda pieces: sum(counter.scores[p] for p in pieces)
    for word, count in zip(words, counter.count([[w] for w in words])):
        assert count == len(tokenizer.encode(word).ids), (word, score(tokenizer.encode(word).tokens))
    rows = tokencounts.count_tokens(docs, path).collect()
    assert sorted(r.n_words for r in rows) == sorted(len((r[1] or "").split()) for r in ROWS)
    assert all(r.n_tokens >= r.n_words for r in rows)
    assert tokencounts.count_tokens(nothing, path).count() == 0
