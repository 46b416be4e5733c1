"""Benchmark passages in training documents, found by winnowed fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rollbook.llm.common import UPPER, hash_bitmap, in_bitmap, read_documents, row_key, saved

#: Everything but digits, letters and non-ASCII characters parts words; A-Z become a-z.
WORDS = bytes(
    b + 32 if chr(b) in UPPER else b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256)
)
GRAM = 8
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def rolled(values: np.ndarray, n: int) -> np.ndarray:
    """A hash of each ``n`` neighbouring values."""
    out = np.zeros(len(values) - n + 1, np.uint64)
    for i in range(n):
        out = (out ^ (out >> np.uint64(29))) * FACTOR + values[i : len(values) - n + 1 + i]
    return out


def windows(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprint and the hash of each window of ``length`` words.

    The fingerprint is the smallest hash of the word grams inside the window, so two texts
    that share a window always share its fingerprint.
    """
    gram = min(GRAM, length)
    grams, places = rolled(words, gram), len(words) - length + 1
    least = np.minimum.reduce([grams[i : i + places] for i in range(length - gram + 1)])
    return least.view(np.int64), rolled(words, length).view(np.int64)


def word_hashes(text: bytes | None) -> np.ndarray:
    words = (text or b"").translate(WORDS).split()
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def item_windows(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Each different window (length, print, hash) with the sorted ids of its items."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0), batch.column(1), strict=True):
                words = word_hashes(text.as_py())
                if len(words):
                    length = min(window, len(words))
                    prints, hashes = windows(words, length)
                    n = len(prints)
                    yield pa.RecordBatch.from_pydict(
                        {"item": pa.array([item.as_py()] * n, pa.string()), "length": pa.array([length] * n, pa.int32()), "print": prints, "hash": hashes}
                    )

    return (
        items.select(F.col(id_col).cast("string"), F.col(text_col).cast("binary"))
        .mapInArrow(cut, "item string, length int, print bigint, hash bigint")
        .groupBy("length", "print", "hash")
        .agg(F.collect_set("item").alias("items"))
    )


def covered(spans: Column) -> Column:
    """How many words the (start, length) spans, sorted by start, cover together."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def add(so_far: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        new = F.greatest(F.lit(0), end - F.greatest(so_far["end"], span["start"]))
        return F.struct(F.greatest(so_far["end"], end).alias("end"), (so_far["n"] + new).alias("n"))

    return F.aggregate(spans, zero, add, lambda total: total["n"])


def contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    hit_percent: int = 5,
) -> DataFrame:
    """How much of each document stands in benchmark items, by shared windows of words.

    A window is ``window`` consecutive words of an item, or all words of a shorter one.
    Returns ``key`` (the row's :func:`~rollbook.llm.common.row_key`), ``n_words``,
    ``n_hit`` (words inside shared windows), ``items`` (ids of the items, sorted as
    strings) and ``contaminated`` (any hit, and ``hit_percent`` of the words or more).

    Windows whose fingerprint no item has are dropped where the document is read, by a
    bitmap of fixed size; the others meet the items in a join on fingerprint and window.
    Null and empty texts have no words. Items with a null id cause hits but are not
    listed. Repeated documents get equal results, repeated items change nothing. Columns
    other than the named ones are not read.
    """
    known = saved(item_windows(items, item_id_col, item_text_col, window), "item_windows")
    lengths = sorted(row["length"] for row in known.select("length").distinct().collect())
    bitmap = docs.sparkSession.sparkContext.broadcast(hash_bitmap(known.select("print")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("length", pa.int32()), ("start", pa.int32()), ("print", pa.int64()), ("hash", pa.int64())]))
        for batch in batches:
            counts, found = [], []
            for text in batch.column(1):
                words = word_hashes(text.as_py())
                counts.append(len(words))
                own = []
                for length in lengths:
                    if len(words) >= length:
                        prints, hashes = windows(words, length)
                        at = np.flatnonzero(in_bitmap(bitmap.value, prints))
                        own += [
                            {"length": length, "start": s, "print": p, "hash": h}
                            for s, p, h in zip(at.tolist(), prints[at].tolist(), hashes[at].tolist(), strict=True)
                        ]
                found.append(own)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(found, kind)], ["key", "n_words", "windows"])

    key = row_key(id_col, text_col)
    key_type = docs.select(key.alias("key")).schema["key"].dataType.simpleString()
    searched = saved(
        docs.select(key.alias("key"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
            search,
            f"key {key_type}, n_words bigint, windows array<struct<length: int, start: int, print: bigint, hash: bigint>>",
        ),
        "document_windows",
    )
    hits = (
        searched.where(F.size("windows") > 0)
        .dropDuplicates(["key"])
        .select("key", F.inline("windows"))
        .join(known, ["length", "print", "hash"])
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        .select("key", covered(F.col("spans")).cast("long").alias("n_hit"), "items")
    )
    none = F.array().cast("array<string>")
    return searched.join(hits, "key", "left").select(
        "key",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= hit_percent * F.col("n_words")), F.lit(False)).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark hits of each row of ``documents``."""
    found = contamination(read_documents(spark, tables), read_documents(spark, tables, "benchmark"))
    return found.select(
        F.col("key.id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
