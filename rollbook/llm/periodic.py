"""Stretches of a text that repeat themselves, such as a phrase said over and over.

Words are read in order. A diagonal is a lag at which the latest words equal earlier ones;
each word's earlier occurrences lengthen the diagonals that are active or open new ones, and
a diagonal that ends long enough gives a run at once. Only occurrences that can belong to a
run open a diagonal: those whose context, the last 8, 16, 32, ... words, was last seen at a
distance between half its length and its length. So a word adds at most one lag per context
length, however frequent it is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least so many words, and its period at least so many times.
LEAST_WORDS = 24
LEAST_TIMES = 3
#: Words of the shortest context; every run holds its period and this context together.
CONTEXT = LEAST_WORDS // LEAST_TIMES


def may_repeat(words: Sequence[bytes]) -> bool:
    """False if no context of a text occurs twice, so that it can't have a run."""
    if len(words) < LEAST_WORDS:
        return False
    grams = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    span, factor = 1, 0x9E3779B97F4A7C15
    while span < CONTEXT:
        grams = grams[:-span] * np.uint64(factor) + grams[span:]
        span, factor = 2 * span, factor * factor % (1 << 64)
    grams.sort()
    return bool((grams[1:] == grams[:-1]).any())


def recurrences(words: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Words at which a context ends that was last seen at a lag it can prove.

    Gives, per context length, the places, the lags and that length. The context of a word
    inside a run was last seen exactly one period before, if it is at least that long.
    """
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    names = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    span = 1
    while LEAST_TIMES * (span // 2) < len(words) and len(names):
        if span >= CONTEXT:
            order = np.argsort(names, kind="stable")
            again = names[order[1:]] == names[order[:-1]]
            if not again.any():
                return
            at, lag = order[1:][again], np.diff(order)[again]
            proved = (lag <= span) & ((lag > span // 2) | (span == CONTEXT))
            yield at[proved] + span - 1, lag[proved], span
        if len(names) <= span:
            return
        names = np.unique(names[:-span] * len(words) + names[span:], return_inverse=True)[1]
        span *= 2


def periodic_runs(words: Sequence[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start, then period.

    A run can't be lengthened by a neighbouring word without losing its period.
    """
    if not may_repeat(words):
        return []
    found = [(at, lag, np.full(len(at), span)) for at, lag, span in recurrences(words)]
    if not found:
        return []
    at, lag, span = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(at, kind="stable")
    active: dict[int, tuple[int, int]] = {}  # lag: last word, words matched up to it
    runs = []

    def end(lag: int, last: int, matched: int) -> None:
        if lag + matched >= max(LEAST_WORDS, LEAST_TIMES * lag):
            runs.append((last - matched - lag + 1, lag + matched, lag))

    for word, back, context in zip(at[order].tolist(), lag[order].tolist(), span[order].tolist(), strict=True):
        last, matched = active.get(back, (-1, 0))
        if matched and last == word - 1:
            active[back] = word, matched + 1
            continue
        if matched:
            end(back, last, matched)
        active[back] = word, context
    for back, (last, matched) in active.items():
        end(back, last, matched)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [word for word, gone in zip(words, np.cumsum(edges[:-1]).tolist(), strict=True) if not gone]


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The runs of each text, and its words without their repeats.

    Returns ``document`` (all input columns as a struct), ``runs`` (structs of ``start``,
    ``length`` and ``period`` in words, by start, then period) and ``kept`` (the other words,
    joined by one space). Words are separated by ASCII white space.

    Null and empty texts have no words. Each row is judged by itself, so repeated rows and
    null or repeated ids don't matter; an empty table gives an empty result.
    """

    def collapse(texts: pa.Array) -> pa.Array:
        runs, kept = [], []
        for text in texts:
            words = (text.as_py() or b"").split()
            runs.append(periodic_runs(words))
            kept.append(b" ".join(collapsed(words, runs[-1])))
        offsets = np.cumsum([0, *map(len, runs)])
        numbers = np.array([run for one in runs for run in one], np.int64).reshape(-1, 3)
        each = pa.StructArray.from_arrays([pa.array(column) for column in numbers.T.copy()], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), each)
        return pa.StructArray.from_arrays([lists, pa.array(kept, pa.binary())], ["runs", "kept"])

    found = F.arrow_udf(collapse, "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, kept: binary>")
    return docs.select(F.struct("*").alias("document"), found(F.col(text_col).cast("binary")).alias("found")).select(
        "document", "found.runs", F.col("found.kept").cast("string").alias("kept")
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Number and digest of the runs of each document, the most repeated one, and a digest of the rest.

    Of runs that repeat their period equally often, the first counts. ``exponent_milli`` is
    a thousand times that number, rounded down.
    """
    runs, strongest = F.col("runs"), F.col("strongest")
    more = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    return (
        collapse_runs(docs)
        .withColumn("strongest", F.reduce("runs", F.try_element_at("runs", F.lit(1)), more))
        .select(
            F.col("document.doc_id").alias("doc_id"),
            F.size(runs).cast("long").alias("n_runs"),
            "strongest.start",
            "strongest.length",
            "strongest.period",
            F.floor(1000 * strongest["length"] / strongest["period"]).cast("long").alias("exponent_milli"),
            F.sha2(F.array_join(F.transform(runs, lambda run: F.concat(line(run), F.lit("\n"))), ""), 256).alias("runs_sha256"),
            F.sha2("kept", 256).alias("collapsed_sha256"),
        )
    )
