"""Removal of word passages that an earlier document already has.

Every window of consecutive words is compared with those of all other documents, but a
window is never sent around by itself while a cheaper step can settle it:

1. The windows of a text are named by the gram in them with the smallest hash. Equal windows
   have equal names, and neighbours mostly share one, so a text becomes a few *runs* of windows.
2. A count-min sketch counts the names: each task adds up its own cells, the merged cells are
   broadcast as bits. An estimate is never too low, so a name with an estimate of one has no
   repeated window.
3. The other runs are grouped exactly: whole runs first, then, one copy of each different run
   under a name, window by window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.common import hash_bitmap, maybe_in, read_documents, row_key, saved

#: Words of the grams that name windows.
GRAM = 16
#: Cells in each of the sketch's two rows; both rows are broadcast as 16 MB of bits.
CELLS = 1 << 26
#: Bytes of text that are hashed together.
TOGETHER = 1 << 18
FACTOR = 0x9E3779B97F4A7C15
LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: Rows without an id count as the last ones.
LAST = (1 << 63) - 1


@lru_cache(maxsize=4)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``FACTOR`` and of its inverse modulo 2**64."""
    out = []
    for factor in (FACTOR, pow(FACTOR, -1, 1 << 64)):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


class Sums:
    """Hashes of any stretch of a sequence of numbers, from one running sum."""

    def __init__(self, numbers: np.ndarray):
        up, self.down = powers(max(TOGETHER, 1 << len(numbers).bit_length()))
        self.sums = np.zeros(len(numbers) + 1, np.uint64)
        np.cumsum(numbers * up[: len(numbers)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(32))


class Words:
    """The hashed words of several texts, one after the other."""

    def __init__(self, texts: pa.BinaryArray):
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        ends -= ends[0]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~SPACES[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[ends] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        stops = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        hashes = np.zeros(len(starts), np.uint64)
        done = 0
        while done < len(starts):  # a piece of the bytes at a time, so that a long text takes little memory
            to = max(done + 1, int(np.searchsorted(stops, starts[done] + TOGETHER, "right")))
            at = starts[done]
            piece = Sums(LETTERS[data[at : stops[to - 1]]])
            hashes[done:to] = piece.of(starts[done:to] - at, stops[done:to] - at)
            done = to
        self.sums = Sums(hashes)
        #: Where the words of each text begin, and the end of the last one's.
        self.first = np.searchsorted(starts, ends)

    def runs(self, length: int) -> dict[str, np.ndarray]:
        """The windows of ``length`` words as runs that share a name.

        ``text`` and ``start`` tell where a run begins, ``n`` is its number of windows,
        ``name`` the hash of their gram and ``whole`` that of all words they cover.
        """
        total = int(self.first[-1])
        if total < length:
            return {name: np.zeros(0, np.int64) for name in ("text", "start", "n", "name", "whole")}
        place = np.arange(total - GRAM + 1)
        grams = self.sums.of(place, place + GRAM)
        least = (grams & np.uint64(0xFFFFFF0000000000)) | place.astype(np.uint64)
        span, width = 1, length - GRAM + 1
        while 2 * span <= width:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        if width > span:
            least = np.minimum(least[: span - width], least[width - span :])
        at = (least & np.uint64(0xFFFFFFFFFF)).astype(np.int64)
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        windows = np.flatnonzero(text[: len(at)] == text[length - 1 :])
        at = at[windows]
        new = np.flatnonzero(np.diff(at, prepend=-1))
        n = np.diff(np.append(new, len(at)))
        start = windows[new]
        whole = self.sums.of(start, start + n - 1 + length)
        return {
            "text": text[start],
            "start": start - self.first[text[start]],
            "n": n,
            "name": grams[at[new]].view(np.int64),
            "whole": whole.view(np.int64),
        }


def slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, about ``TOGETHER`` bytes of the binary column at a time."""
    for batch in batches:
        texts = batch.column(column)
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + TOGETHER, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def drop_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Remove every word covered by a window whose words also start in a document with a smaller id.

    Windows have ``length`` words, separated by ASCII white space, and never cross documents;
    they are judged on the input, not on what is left. Returns ``document`` (all input columns
    as a struct), ``n_words``, ``n_removed`` and ``kept`` (the other words, joined by one
    space), one row per row.

    Null and empty texts have no words. Ids are whole numbers; rows without one come after
    all others, and rows with the same id don't remove each other's words. An empty table
    gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    source = docs.select(row_key(id_col, text_col).alias("key"), F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("place"), text.alias("text"))
    key_type = source.schema["key"].dataType.simpleString()

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            found = Words(batch.column(2)).runs(length)
            rows = batch.select([0, 1]).take(pa.array(found.pop("text")))
            yield pa.RecordBatch.from_arrays([*rows.columns, *map(pa.array, found.values())], ["key", "place", *found])

    every_run = saved(source.mapInArrow(find_runs, f"key {key_type}, place bigint, start bigint, n bigint, name bigint, whole bigint"), "passage_runs")
    sketch = broadcast_sketch(every_run.select("name"))
    runs = every_run.where(counted_twice(sketch, F.col("name")))

    # Whole runs: all their windows are repeated if an earlier document has the same run.
    group = ["name", "whole"]
    classes = saved(runs.groupBy(*group).agg(F.min("place").alias("first"), F.max("place").alias("last")), "passage_classes")
    copied = runs.join(classes.where("first < last").select(*group, "first"), group).where("place > first").select("key", "start", "n")

    # Single windows: where runs under one name differ, the first copy of each may still
    # share some of its windows with an earlier one.
    unclear = classes.groupBy("name").agg(F.count("*").alias("runs")).where("runs > 1").select("name")
    apart = classes.join(unclear, "name", "left_semi").select(*group, F.col("first").alias("place"))
    open_runs = runs.join(apart, [*group, "place"], "left_semi").groupBy("key").agg(F.collect_set(F.struct("start", "n", "name")).alias("runs"))
    open_texts, touched = meeting(source, saved(open_runs, "passage_open_runs"))
    windows = saved(
        open_texts.where("runs IS NOT NULL").select("key", "place", "text", "runs")
        .mapInArrow(window_hashes(length), f"key {key_type}, place bigint, start bigint, name bigint, hash bigint"),
        "passage_windows",
    )
    again = windows.groupBy("name", "hash").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    single = windows.join(again, ["name", "hash"]).where("place > first").select("key", "start", F.lit(1).cast("long").alias("n"))

    gone = saved(copied.union(single).groupBy("key").agg(F.collect_set(F.struct("start", "n")).alias("runs")), "passage_starts")
    for bits in (sketch, touched):  # all they were for is saved; Python workers would keep them
        bits.destroy()
    keyed = docs.select(F.struct("*").alias("document"), row_key(id_col, text_col).alias("key"), text.alias("text"))
    cut = F.arrow_udf(lambda texts, runs: without_passages(texts, runs, length), "struct<n_words: bigint, n_removed: bigint, kept: binary>")
    return meeting(keyed, gone)[0].select("document", cut("text", "runs").alias("cut")).select(
        "document", "cut.n_words", "cut.n_removed", F.col("cut.kept").cast("string").alias("kept")
    )


def cells(hashes: Column) -> list[Column]:
    """A hash's cell in each row of the sketch."""
    return [F.pmod(hashes, F.lit(CELLS)), F.pmod(F.shiftright(hashes, 32), F.lit(CELLS)) + CELLS]


def broadcast_sketch(hashes: DataFrame) -> Broadcast:
    """The cells of a count-min sketch of the one column of ``hashes`` that count two or more."""
    counts = hashes.select(F.explode(F.array(*cells(F.col(hashes.columns[0])))).alias("cell")).groupBy("cell").count()
    return hashes.sparkSession.sparkContext.broadcast(hash_bitmap(counts.where("count > 1").select("cell"), 2 * CELLS))


def counted_twice(sketch: Broadcast, hashes: Column) -> Column:
    """False where the sketch shows that a hash is there only once."""
    first, second = cells(hashes)
    return maybe_in(sketch, first) & maybe_in(sketch, second)


def meeting(rows: DataFrame, found: DataFrame) -> tuple[DataFrame, Broadcast]:
    """``rows`` with the ``runs`` found for their ``key``, null without any.

    Only rows that may have some, by the broadcast bits, are moved to meet them.
    """
    bits = rows.sparkSession.sparkContext.broadcast(hash_bitmap(found.select(F.xxhash64("key"))))
    touched = maybe_in(bits, F.xxhash64("key"))
    none = F.lit(None).cast(found.schema["runs"].dataType).alias("runs")
    return rows.where(touched).join(found, "key", "left").select(*rows.columns, "runs").union(rows.where(~touched).select("*", none)), bits


def window_hashes(length: int) -> Callable:
    """A function for batches of texts with runs that gives each window of the runs and its hash."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            words, runs = Words(batch.column(2)), batch.column(3)
            start, n, name = (runs.flatten().field(i).to_numpy() for i in range(3))
            text = np.repeat(np.repeat(np.arange(len(batch)), runs.value_lengths().to_numpy()), n)
            start = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
            at = start + words.first[text]
            rows = batch.select([0, 1]).take(pa.array(text))
            found = words.sums.of(at, at + length).view(np.int64)
            columns = [*rows.columns, pa.array(start), pa.array(np.repeat(name, n)), pa.array(found)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "place", "start", "name", "hash"])

    return hashes


def without_passages(texts: pa.Array, runs: pa.Array, length: int) -> pa.Array:
    """The words of each text but those that the windows starting in its runs cover."""
    n_words, n_removed, kept = [], [], []
    for text, found in zip(texts, runs, strict=True):
        words = text.as_py().split()
        n_words.append(len(words))
        if found.is_valid:
            start, n = (found.values.field(i).to_numpy() for i in (0, 1))
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + n - 1 + length, -1)
            words = [word for word, covered in zip(words, np.cumsum(edges[:-1]).tolist(), strict=True) if not covered]
        n_removed.append(n_words[-1] - len(words))
        kept.append(b" ".join(words))
    return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary())], ["n_words", "n_removed", "kept"])


def passage_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Removed words and a digest of the others for each row of ``documents``."""
    return drop_passages(read_documents(spark, tables)).select(
        F.col("document.doc_id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
