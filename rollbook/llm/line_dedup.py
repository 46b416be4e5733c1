"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.common import UPPER, WHITE_SPACE, read_documents, row_key, saved


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    bare = F.trim(line, F.lit(WHITE_SPACE))
    plain = F.length(bare) == F.octet_length(bare)
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, UPPER, UPPER.lower()))


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 10,
    min_documents: int = 2,
) -> DataFrame:
    """Drop lines found in ``min_documents`` documents or more, except in the first.

    Lines are compared by :func:`line_key`; keys under ``min_chars`` code points always
    stay. The document with the smallest id keeps its lines, repeats included. Returns
    ``document`` (all input columns as a struct), ``kept_text``, ``n_lines`` (before)
    and ``n_dropped``, one row per input row.

    A null or empty text is one empty line. A row with a null id counts as no document:
    it loses the lines that ``min_documents`` documents with ids share and owns none.
    Repeated rows of an id count as one document and get equal results.

    Only line hashes are shuffled to find shared lines; the texts move once, to meet
    the positions to drop. The shared lines are saved first, so that the join with them
    can split a line that very many documents hold over several tasks.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.split(text, "\n", -1)
    key = line_key(F.col("line"))
    hashed = saved(
        docs.select(row_key(id_col, text_col).alias("key"), F.posexplode(lines).alias("pos", "line"))
        .select("key", "pos", key.alias("line_key"))
        .where(F.length("line_key") >= min_chars)
        .select("key", "pos", F.xxhash64("line_key").alias("h1"), F.xxhash64(F.lit(1), "line_key").alias("h2")),
        "line_hashes",
    )
    shared = saved(
        hashed.where("key.id is not null")
        .groupBy("h1", "h2", F.col("key.id").alias("id"))
        .agg(F.lit(1).alias("one"))
        .groupBy("h1", "h2")
        .agg(F.min("id").alias("owner"), F.count("id").alias("n_documents"))
        .where(F.col("n_documents") >= min_documents),
        "shared_lines",
    )
    drops = (
        hashed.join(shared, ["h1", "h2"])
        .where(~F.col("key.id").eqNullSafe(F.col("owner")))
        .groupBy("key")
        .agg(F.collect_set("pos").alias("drops"))
    )
    positions = F.sequence(F.lit(0), F.col("n_lines") - 1)
    kept = F.array_except(positions, F.coalesce("drops", F.array().cast("array<int>")))
    return (
        docs.select(F.struct("*").alias("document"), row_key(id_col, text_col).alias("key"))
        .join(drops, "key", "left")
        .withColumn("lines", F.split(F.coalesce(F.col("document")[text_col], F.lit("")), "\n", -1))
        .withColumn("n_lines", F.size("lines"))
        .withColumn("kept", kept)
        .select(
            "document",
            F.when(F.col("drops").isNull(), F.coalesce(F.col("document")[text_col], F.lit("")))
            .otherwise(F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n"))
            .alias("kept_text"),
            F.col("n_lines").cast("long").alias("n_lines"),
            (F.col("n_lines") - F.size("kept")).cast("long").alias("n_dropped"),
        )
    )


def line_dedup_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Line counts and a digest of the kept text for each row of ``documents``."""
    return drop_shared_lines(read_documents(spark, tables)).select(
        F.col("document.doc_id").alias("doc_id"),
        "n_lines",
        "n_dropped",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )
