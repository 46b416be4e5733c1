"""Removal of long byte strings that stand anywhere else in the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.common import hash_bitmap, in_bitmap, maybe_in, read_documents, row_key, saved

#: Bytes of the gram that names the bucket of a string.
GRAM = 50
#: Strings in a part of a run, about the root of the most that a run can have.
PART = 12
BASE = 0x9E3779B97F4A7C15 | 1
BYTES = np.random.default_rng(1).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Bits of the bitmaps that spare rows from a shuffle.
BITMAP = 1 << 27


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2**64."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


class Hashes:
    """Hashes of any substring of a text, from one running sum."""

    def __init__(self, text: bytes):
        size = 1 << max(17, len(text).bit_length())
        up, self.down = powers(size)
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(BYTES[np.frombuffer(text, np.uint8)] * up[: len(text)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def each(self, length: int) -> np.ndarray:
        """The hash of every substring of ``length`` bytes."""
        n = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:n]) * self.down[:n])


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


@dataclass
class Strings:
    """The strings of a fixed length in a text, as runs that share a bucket.

    The bucket of a string hashes bytes that equal strings have at equal places, wherever
    they stand. A run is the starts ``start`` to ``start + n - 1``; ``gram`` is the place
    of its gram with the smallest hash and ``whole`` the hash of all bytes it covers.
    """

    hashes: Hashes
    length: int
    start: np.ndarray
    n: np.ndarray
    gram: np.ndarray
    bucket: np.ndarray

    @property
    def whole(self) -> np.ndarray:
        return self.hashes.of(self.start, self.start + self.n - 1 + self.length).view(np.int64)

    def where(self, wanted: np.ndarray) -> Strings:
        kept = (x[wanted] for x in (self.start, self.n, self.gram, self.bucket))
        return Strings(self.hashes, self.length, *kept)

    def starts(self) -> np.ndarray:
        """The start of every string."""
        return np.repeat(self.start - np.cumsum(self.n) + self.n, self.n) + np.arange(self.n.sum())

    def parts(self) -> Strings:
        """The same strings in shorter runs, cut at fixed distances from the gram.

        A part's bucket is the hash of the bytes that all strings at its distances share.
        """
        start, gram = self.starts(), np.repeat(self.gram, self.n)
        near = (gram - start) // PART * PART
        first = np.flatnonzero(np.diff(gram, prepend=-1) | np.diff(near, prepend=-1))
        n = np.diff(np.append(first, len(start)))
        start, gram, near = start[first], gram[first], near[first]
        shared = self.hashes.of(gram - near, gram - near - PART + 1 + self.length)
        return Strings(self.hashes, self.length, start, n, gram, shared.view(np.int64))


def strings(text: bytes | None, length: int) -> Strings | None:
    """All strings of a text, in the buckets of their grams with the smallest hash."""
    if text is None or len(text) < length:
        return None
    hashes = Hashes(text)
    grams = hashes.each(GRAM)
    place = np.arange(len(grams), dtype=np.uint64)
    least = (grams & np.uint64(0xFFFFFF0000000000)) | place
    span, width = 1, length - GRAM + 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if width > span:
        least = np.minimum(least[: span - width], least[width - span :])
    at = (least & np.uint64(0xFFFFFFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.diff(at, prepend=-1))
    n = np.diff(np.append(start, len(at)))
    return Strings(hashes, length, start, n, at[start], grams[at[start]].view(np.int64))


def place_hash(text_hash: int, row: int, start: np.ndarray) -> np.ndarray:
    """A hash that names a place in the corpus."""
    return mixed(start.astype(np.uint64) * np.uint64(BASE) + np.uint64((text_hash ^ row * BASE) % (1 << 64))).view(np.int64)


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts elsewhere.

    Texts are taken as UTF-8; strings never cross documents and are judged on the input.
    Returns ``document`` (all input columns as a struct), ``kept`` (the remaining bytes),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs), one row per row.

    Strings are sorted into buckets by their smallest gram. First the buckets are
    counted; only strings in buckets met twice go on, as runs of neighbours. Runs that
    repeat as a whole are settled by counting them. One copy of each different run in a
    bucket with several is cut into parts, which are settled alike. What is then left,
    the few strings around the edges of repeats, is settled string by string.

    Null and empty texts have nothing to remove. Rows that repeat an id and its text, or
    texts under null ids, repeat each other like any other documents.
    """
    id_hash = F.xxhash64(id_col)
    source = docs.select(row_key(id_col, text_col).alias("key"), id_hash.alias("row"), F.col(text_col).cast("binary").alias("text"))
    context = docs.sparkSession.sparkContext
    key_type = source.schema["key"].dataType.simpleString()

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_buckets = [f.bucket for t in batch.column(0) if (f := strings(t.as_py(), length))]
            if all_buckets:
                bucket, n = np.unique(np.concatenate(all_buckets), return_counts=True)
                yield pa.RecordBatch.from_pydict({"bucket": bucket, "n": n})

    met_twice = (
        source.select("text").mapInArrow(count_buckets, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).where("n > 1")
    )
    sent: list[Broadcast] = []

    def broadcast(hashes: DataFrame) -> Broadcast:
        sent.append(context.broadcast(hash_bitmap(hashes, BITMAP)))
        return sent[-1]

    buckets = broadcast(met_twice.select("bucket"))

    def listed(columns: str, label: str, describe: Callable[[Strings, Callable], dict[str, np.ndarray]]) -> DataFrame:
        """Save what ``describe`` gives for each text's strings in buckets met twice."""

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (whole.slice(at, 512) for whole in batches for at in range(0, len(whole), 512)):
                keys, found_in, out = batch.column(0), [], []
                for i, (text_hash, row, text) in enumerate(zip(keys.field(1).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True)):
                    if (found := strings(text.as_py(), length)) is None:
                        continue
                    found = found.where(in_bitmap(buckets.value, found.bucket))
                    if len(found.start):
                        out.append(describe(found, partial(place_hash, text_hash, row)))
                        found_in.append(np.full(len(out[-1]["start"]), i))
                if out:
                    together = {name: np.concatenate([one[name] for one in out]) for name in out[0]}
                    yield pa.RecordBatch.from_pydict({"key": keys.take(pa.array(np.concatenate(found_in))), **together})

        return saved(source.mapInArrow(rows, f"key {key_type}, {columns}"), label)

    def described(found: Strings, place: Callable) -> dict[str, np.ndarray]:
        return {"start": found.start, "n": found.n, "bucket": found.bucket, "whole": found.whole, "place": place(found.start)}

    def settled(runs: DataFrame, label: str) -> tuple[DataFrame, Broadcast]:
        """Runs that repeat as a whole, and where one copy of each still unclear run stands."""
        classes = saved(runs.groupBy("bucket", "whole").agg(F.count("*").alias("copies"), F.min("place").alias("place")), f"{label}_classes")
        unclear = classes.groupBy("bucket").count().where("count > 1").select("bucket")
        places = broadcast(classes.join(unclear, "bucket", "left_semi").select("place"))
        copied = classes.where("copies > 1").select("bucket", "whole")
        return runs.join(copied, ["bucket", "whole"], "left_semi").select("key", "start", "n"), places

    def unclear_parts(found: Strings, place: Callable) -> Strings:
        return found.where(in_bitmap(unclear_runs.value, place(found.start))).parts()

    def each_string(found: Strings, place: Callable) -> dict[str, np.ndarray]:
        parts = unclear_parts(found, place)
        start = parts.where(in_bitmap(unclear_places.value, place(parts.start))).starts()
        # The hash of the first half as well, for with one of 64 bits different strings would meet in a large corpus.
        of = lambda size: found.hashes.of(start, start + size).view(np.int64)
        return {"start": start, "hash": of(length), "half": of(length // 2)}

    run_columns = "start bigint, n bigint, bucket bigint, whole bigint, place bigint"
    copied_runs, unclear_runs = settled(listed(run_columns, "repeat_runs", described), "run")
    parts = listed(run_columns, "repeat_parts", lambda found, place: described(unclear_parts(found, place), place))
    copied_parts, unclear_places = settled(parts, "part")
    edges = listed("start bigint, hash bigint, half bigint", "repeat_strings", each_string)
    repeated = saved(edges.groupBy("hash", "half").count().where("count > 1").select("hash", "half"), "repeated_strings")
    # Only strings that may be repeated are moved to meet those that are.
    again = maybe_in(broadcast(repeated.select("hash")), F.col("hash"))
    copied_strings = edges.where(again).join(repeated, ["hash", "half"], "left_semi").select("key", "start", F.lit(1).cast("long").alias("n"))
    starts = saved(
        copied_runs.union(copied_parts).union(copied_strings).groupBy("key").agg(F.collect_set(F.struct("start", "n")).alias("runs")),
        "repeated_starts",
    )
    for bitmap in sent:  # all they were for is saved; Python workers would keep them
        bitmap.destroy()
    cut = F.arrow_udf(lambda texts, found: removed(texts, found, length), "struct<kept: binary, n_removed: bigint, n_spans: bigint>")
    text = F.coalesce(F.col("document")[text_col].cast("binary"), F.lit(b""))
    # Texts that surely hold no repeat stay where they are; the others move to meet theirs.
    keyed = docs.select(F.struct("*").alias("document"), row_key(id_col, text_col).alias("key"))
    touched = maybe_in(context.broadcast(hash_bitmap(starts.select(F.xxhash64("key")))), F.xxhash64("key"))
    none = F.lit(None).cast(starts.schema["runs"].dataType).alias("runs")
    return (
        keyed.where(touched)
        .join(starts, "key", "left")
        .union(keyed.where(~touched).select("key", "document", none))
        .select("document", F.octet_length(text).cast("long").alias("n_bytes"), cut(text, "runs").alias("cut"))
        .select("document", "n_bytes", "cut.*")
    )


def removed(texts: pa.Array, runs: pa.Array, length: int) -> pa.Array:
    """Each text without the bytes that the strings starting in its runs cover."""
    kept, n_removed, n_spans = [], [], []
    for text, found in zip(texts, runs, strict=True):
        text = text.as_py()
        if found.is_valid and len(found):
            start, n = (found.values.field(i).to_numpy() for i in (0, 1))
            edges = np.zeros(len(text) + 1, np.int64)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + n - 1 + length, -1)
            gone = np.cumsum(edges[:-1]) > 0
            n_removed.append(int(gone.sum()))
            n_spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
        else:
            kept.append(text)
            n_removed.append(0)
            n_spans.append(0)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64())], ["kept", "n_removed", "n_spans"])


def repeat_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Removed bytes and a digest of the rest for each row of ``documents``."""
    return drop_repeats(read_documents(spark, tables)).select(
        F.col("document.doc_id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
