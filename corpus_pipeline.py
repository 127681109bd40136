"""Prepares a corpus for training: drops toxic documents, keeps one document of each group of
near-duplicates, mixes the sources to target weights and packs the rest into sequences.

Each stage takes (spark, docs, root), where root is a folder of Parquet tables, and returns a
DataFrame that the next stage gets as its docs. All but the last return the columns of docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotsight.llm.frames import read, stage
from lotsight.llm.mixing import mix_sources, mixed_documents
from lotsight.llm.packing import pack_on_curve
from lotsight.llm.queries import TOXIC_FROM, held_out
from lotsight.llm.simhash import near_duplicates
from lotsight.llm.tokens import default_vocabulary
from lotsight.llm.toxicity import fit_toxicity, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the nearest labelled examples don't call toxic; all of them if the examples
    teach no terms, since every text would get the same score."""
    model = fit_toxicity(docs, read(spark, root, "labels").where(~held_out(F.col("doc_id"))))
    if not model.terms:
        return docs
    return docs.where(toxicity(spark, model, F.col("text"))["score"] < TOXIC_FROM)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, and one row
    of it if it is repeated."""
    kept = near_duplicates(docs, distance=4, shingle=4, carry=True).where("kept")
    copies = Window.partitionBy("doc_id", "mark").orderBy(F.xxhash64("row"))
    return kept.withColumn("copy", F.row_number().over(copies)).where("copy = 1").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as often as the target weights of their sources ask for, sources in turn."""
    return mixed_documents(mix_sources(docs, carry=True))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sequences of 1024 tokens in which alike documents are together."""
    return pack_on_curve(docs, default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", keep_one_of_each_group),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; each result is written before the next."""
    docs = read(spark, root, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, root), name.replace(" ", "-"))
    return docs
