"""Each text operator applied to the tables of a folder, with the parameters used in production.

Most functions take (spark, root), where root holds ``documents``, ``labels``, ``pages`` and
``embeddings`` as Parquet; ``run_digests`` and ``training_triplets`` take such a table itself. They
return one row per document, page, piece or match with digests of what the operator produced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotsight.llm import fingerprints
from lotsight.llm.frames import read
from lotsight.llm.html import extract_text
from lotsight.llm.idfiles import read_id_files, write_id_files
from lotsight.llm.mixing import mix_sources
from lotsight.llm.negatives import hard_negatives
from lotsight.llm.packing import pack_on_curve
from lotsight.llm.personal import KINDS, personal_data
from lotsight.llm.runs import periodic_runs
from lotsight.llm.simhash import near_duplicates
from lotsight.llm.tokencounts import count_tokens
from lotsight.llm.tokens import default_vocabulary
from lotsight.llm.topk import top_matches
from lotsight.llm.toxicity import fit_toxicity, toxicity
from lotsight.llm.urltree import judge_urls
from lotsight.session import new_work_dir

ALLOWED = ("org/", "com/fr/")
BLOCKED = ("example.org/es/", "example.org/en/1", "com/de/")
"""Hosts and paths judged by hand; they also teach the path templates."""
TOXIC_FROM = 0.3
"""Score from which a document counts as toxic."""


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of documents in training sequences of 1024 tokens, alike documents together."""
    pieces = pack_on_curve(read(spark, root, "documents"), default_vocabulary())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edit of it, and how alike they are."""
    pairs = fingerprints.edited_pairs(read(spark, root, "documents"))
    return pairs.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("mark")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_mark")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"),
        fingerprints.likeness(F.col("mark"), F.col("next_mark")).alias("near_next"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    groups = near_duplicates(read(spark, root, "documents"), distance=4, shingle=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("mark")), 16, "0").alias("fingerprint"), "component_id")


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids, written to id files and read back."""
    path = new_work_dir(spark, "token-ids")
    write_id_files(read(spark, root, "documents"), path, default_vocabulary())
    return read_id_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, and from which slot on."""
    mix = mix_sources(read(spark, root, "documents"))
    taken = mix.pieces.groupBy("row_id").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    return mix.documents.join(taken, "row_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source", "first_slot"
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to keep each page, by its URL."""
    return judge_urls(read(spark, root, "pages"), ALLOWED, BLOCKED)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learnt from three quarters of the labels."""
    docs = read(spark, root, "documents")
    model = fit_toxicity(docs, read(spark, root, "labels").where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", toxicity(spark, model, F.col("text")).alias("toxicity"))
    score = F.col("toxicity.score")
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        score.alias("score"),
        (score >= TOXIC_FROM).cast("int").alias("predicted"),
        F.col("toxicity.evidence").alias("evidence"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = read(spark, root, "embeddings")
    return top_matches(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and tokens of every document."""
    return count_tokens(read(spark, root, "documents"), default_vocabulary("piece_bpe_32k.model"))


def _span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: how much of each kind it shows as written, a digest of
    where, and all spans, disguised ones included."""
    found = personal_data(read(spark, root, "documents"))
    written = F.filter("found", lambda s: ~s["disguised"])
    count = lambda spans, kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(written, kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_span_list(written), 256).alias("base_sha256"),
        _span_list(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: s["disguised"])).cast("long").alias("n_disguised"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """The repetitive runs of every document: their number, the run with the most periods, and
    digests of all runs and of the text without repetitions."""
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    strongest = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    found = periodic_runs(docs).withColumn("best", strongest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def training_triplets(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector and its five nearest of the same label."""
    return hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))
