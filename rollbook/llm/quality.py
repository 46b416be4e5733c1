"""Quality rules judged per document and per host."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rollbook.llm.common import WHITE_SPACE, read_documents, row_key, saved

SYMBOLS = "#*$%&|<>"
WINDOW = 8


@dataclass(frozen=True)
class Limits:
    """When a document or a host fails.

    The first two reject a document by themselves. The next two only count as failures
    of its host, and against a document whose host is rejected. A host is rejected if
    its shrunk failure rate exceeds ``host_failure_rate``.
    """

    min_words: int = 20
    repeated_percent: int = 30
    symbol_percent: int = 10
    duplicate_line_percent: int = 30
    host_failure_rate: float = 0.5


def repeated_words(words: Sequence[bytes]) -> int:
    """Words inside 8-word windows that occur twice or more, the first ones included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    windows = zip(*(words[i : i + n] for i in range(WINDOW)), strict=True)
    hashes = np.fromiter(map(hash, windows), dtype=np.int64, count=n)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    if not same.any():
        return 0
    at = np.union1d(order[1:][same], order[:-1][same])
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[at] += 1
    edges[at + WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def measure(text: bytes | None) -> tuple[int, int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines, repeated words and lines with a word."""
    if not text:
        return 0, 0, 0, 0, 0, 0
    words = text.split()
    joined = text.translate(None, WHITE_SPACE.encode())
    continuing = len(joined) - len(joined.translate(None, bytes(range(0x80, 0xC0))))
    symbols = len(joined) - len(joined.translate(None, SYMBOLS.encode()))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(joined) - continuing,
        symbols,
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
    )


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def text_measures(texts: pa.Array) -> pa.Array:
    rows = [measure(text.as_py()) for text in texts]
    columns = zip(*rows, strict=True) if rows else [[] for _ in MEASURES]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(MEASURES))


def base_failed(limits: Limits) -> Column:
    too_short = F.col("n_words") < limits.min_words
    return too_short | (100 * F.col("n_repeat_words") > limits.repeated_percent * F.col("n_words"))


def beta_prior(n_hosts: int, n_docs: int, n_failed: int, squares: float, spread: float) -> tuple[float, float | None]:
    """Mean of the hosts' failure rates and its weight in documents, None if they don't differ.

    ``squares`` sums the hosts' squared sizes, ``spread`` their failures times their rates.
    """
    mean = n_failed / n_docs if n_docs else 0.0
    beyond_one_host = n_docs - squares / n_docs - (n_hosts - 1) if n_docs else 0.0
    if not 0 < mean < 1 or beyond_one_host <= 1e-9 * n_docs:
        return mean, None
    differing = (spread - n_docs * mean**2) / (mean * (1 - mean)) - (n_hosts - 1)
    share = differing / beyond_one_host  # correlation of two documents of one host
    return (mean, max(1 / share - 1, 0.0)) if share > 1e-9 else (mean, None)


def host_verdicts(judged: DataFrame, limits: Limits) -> DataFrame:
    """Per host: documents, failures, the shrunk failure rate and whether it is rejected.

    ``judged`` has host and failed. The hosts' counts give a beta distribution by its moments;
    each host's rate is the mean after its own documents are added, so hosts with few
    documents stay near the overall rate. Rates of small hosts differ by chance alone: only
    what they differ beyond that counts for the distribution. If nothing is left, as with one
    document a host, every host takes the overall rate.
    """
    hosts = judged.groupBy("host").agg(
        F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed")
    )
    size = F.col("n_docs").cast("double")
    counts = hosts.agg(F.count("*"), F.sum("n_docs"), F.sum("n_failed"), F.sum(size * size), F.sum(F.col("n_failed") * F.col("n_failed") / size)).first()
    mean, weight = beta_prior(*(number or 0 for number in counts))
    if weight is None:
        shrunk = F.lit(mean)
    else:
        shrunk = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    return hosts.withColumn("failure_rate", shrunk).withColumn(
        "host_rejected", F.col("failure_rate") > limits.host_failure_rate
    )


def judge_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    limits: Limits = Limits(),
) -> DataFrame:
    """The measures, ``base_failed`` and ``kept`` of each row of ``docs``, with its ``key``.

    A document is dropped if it fails a base rule, or if its host is rejected and it breaks
    any of the rules; a clean document of a rejected host stays. ``key`` is the row's
    :func:`~rollbook.llm.common.row_key`.

    Null and empty texts have no words and fail. Rows with a null host form one host.
    Repeated rows are judged, and counted for their host, each by itself. An empty table
    gives an empty result. Columns other than the three named ones are not read.
    """
    symbols = 100 * F.col("n_symbols") > limits.symbol_percent * F.col("word_chars")
    lines = 100 * F.col("n_dup_lines") > limits.duplicate_line_percent * F.col("n_lines")
    judged = saved(
        docs.select(
            row_key(id_col, text_col).alias("key"),
            F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
            text_measures(F.col(text_col).cast("binary")).alias("m"),
        )
        .select("key", "host", "m.*")
        .withColumn("base_failed", base_failed(limits))
        .withColumn("failed", F.col("base_failed") | symbols | lines),
        "document_measures",
    )
    verdicts = saved(host_verdicts(judged, limits), "host_verdicts")
    return judged.join(verdicts.select("host", "host_rejected"), "host").withColumn(
        "kept", ~F.col("base_failed") & ~(F.col("host_rejected") & F.col("failed"))
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict for each row of ``documents``."""
    return judge_documents(read_documents(spark, tables)).select(
        F.col("key.id").alias("doc_id"),
        *MEASURES[:5],
        "base_failed",
        "kept",
    )
