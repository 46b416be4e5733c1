"""The corpus pipeline: from raw documents to token ids of clean, different ones.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's ``docs``. All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.chunked_bpe import document_encodings
from rollbook.llm.common import hash_bitmap, maybe_in, read_documents, row_key, saved
from rollbook.llm.contamination import contamination
from rollbook.llm.line_dedup import drop_shared_lines
from rollbook.llm.quality import judge_documents
from rollbook.llm.simhash import near_duplicates

#: Rows without an id take one above this from their text.
NO_ID = 1 << 62


def without(docs: DataFrame, rejected: DataFrame, row_id: str | Column = "doc_id", repeated: DataFrame | None = None) -> DataFrame:
    """``docs`` without the rows whose key is in ``rejected``, and with one row for each in ``repeated``.

    Only documents that may be concerned are moved; the others stay where they are.
    """
    rejected = saved(rejected.select("key", F.lit(True).alias("gone")), "rejected_documents")
    named = rejected if repeated is None else rejected.union(saved(repeated.select("key", F.lit(False)), "repeated_documents"))
    bits = docs.sparkSession.sparkContext.broadcast(hash_bitmap(named.select(F.xxhash64("key"))))
    keyed = docs.select(F.struct("*").alias("document"), row_key(row_id, "text").alias("key"))
    concerned = maybe_in(bits, F.xxhash64("key"))
    left = keyed.where(concerned).join(rejected, "key", "left_anti")
    if repeated is not None:
        left = left.dropDuplicates(["key"])
    return left.select("document").union(keyed.where(~concerned).select("document")).select("document.*")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the rules keep.

    Null and empty texts go; repeated rows and rows without an id are judged each by itself.
    """
    return without(docs, judge_documents(docs).where("not kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that earlier documents have.

    ``text`` and ``n_chars`` change where lines are dropped; every row and other column stays.
    """
    lines = drop_shared_lines(docs).select("document", "kept_text", "n_dropped")
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    old = lambda name: F.col("document")[name]
    return lines.select(
        *(F.when(F.col("n_dropped") > 0, new[name]).otherwise(old(name)).alias(name) if name in new else old(name).alias(name) for name in docs.columns)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id.

    Of rows that share this id one stays too. Rows without an id take part as the last ones.
    """
    row_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID) + F.pmod(F.xxhash64("text"), F.lit(NO_ID)))
    found = near_duplicates(docs.select(row_id.alias("doc_id"), "text"))
    first = found.where("key.id = component")
    several = saved(first.groupBy("component").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1"), "repeated_firsts")
    others = first.join(several, "component").where("key <> first")
    return without(docs, found.where("key.id <> component").select("key").union(others.select("key")), row_id, several.select(F.col("first").alias("key")))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no notable part of a benchmark item; those without a text stay."""
    return without(docs, contamination(docs, read_documents(spark, sf_dir, "benchmark")).where("contaminated"))


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the documents that are left, one row for each; a null text is empty."""
    return document_encodings(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("BPE encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is saved before the next stage reads it."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
