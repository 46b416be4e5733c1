"""Content-addressed web archive: payloads stored once, record headers apart."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.common import read_documents
from rollbook.sources.tables import new_location

CRLF = "\r\n"


@dataclass(frozen=True)
class Archive:
    """The two tables of an archive, as Parquet folders."""

    headers: str
    payloads: str


def write_archive(
    pages: DataFrame, path: str, min_revisit_bytes: int = 100, captured: str = "2024-01-01T00:00:00Z"
) -> Archive:
    """Archive ``pages`` (page_id, url, html) under the new folder ``path``.

    ``payloads`` holds each different payload once, by its SHA-256. ``headers`` holds a
    WARC/1.1 header block for each page, with the HTTP header that opens its content. Of
    pages with equal payloads of ``min_revisit_bytes`` or more, the one with the smallest
    page_id is a response and the others are revisits that refer to it; smaller payloads
    are always responses.

    A null html is an empty payload and a null url leaves its header out. Rows that repeat
    the smallest id are all responses. A page with a null id is a revisit where a page
    with an id has its payload, else a response. Other columns are ignored.
    """
    archive = Archive(f"{path}/headers", f"{path}/payloads")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "digest", F.sha2("payload", 256)
    )
    pages.groupBy("digest").agg(
        F.any_value("payload").alias("payload"), F.min("page_id").alias("first_page")
    ).write.parquet(archive.payloads)
    firsts = pages.sparkSession.read.parquet(archive.payloads).select("digest", "first_page")
    revisit = (
        (F.col("n_bytes") >= min_revisit_bytes)
        & F.col("first_page").isNotNull()
        & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    )
    pages.select("page_id", "url", "digest", F.octet_length("payload").alias("n_bytes")).join(
        firsts, "digest"
    ).select(
        "page_id", "digest", _header(revisit, captured).alias("header")
    ).write.parquet(archive.headers)
    return archive


def _header(revisit: Column, captured: str) -> Column:
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
    record_id = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"),
        line("Content-Length", F.col("n_bytes").cast("string")),
        F.lit(CRLF),
    )
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("n_bytes"))
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(F.col("page_id"))),
        line("WARC-Date", F.lit(captured)),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, line("WARC-Refers-To", record_id(F.col("first_page")))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", length.cast("string")),
        F.lit(CRLF),
        http,
    )


def read_archive(spark: SparkSession, archive: Archive) -> DataFrame:
    """Every record of the archive, put together again from its header and payload.

    Gives page_id, record_type, refers_to (page_id of the response a revisit points to),
    payload, payload_bytes, payload_digest and ``record`` (the bytes a WARC file holds).
    The digest of each stored payload is computed anew and a difference fails the job.
    """
    field = lambda pattern: F.regexp_extract("header", f"(?md)^{pattern}", 1)
    actual = F.sha2("payload", 256)
    payloads = spark.read.parquet(archive.payloads).select(
        "digest",
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(actual == F.col("digest"), actual)
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))
        .alias("payload_digest"),
    )
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    refers_to = F.nullif(field(r"WARC-Refers-To: <urn:page:(-?\d+)>"), F.lit(""))
    return (
        spark.read.parquet(archive.headers)
        .withColumn("digest", field(r"WARC-Payload-Digest: sha256:([0-9a-f]{64})"))
        .join(payloads, "digest")
        .withColumn("record_type", field(r"WARC-Type: (\w+)"))
        .select(
            "page_id",
            "record_type",
            refers_to.cast("long").alias("refers_to"),
            "payload",
            "payload_bytes",
            "payload_digest",
            F.concat(F.encode("header", "UTF-8"), body, F.lit(b"\r\n\r\n")).alias("record"),
        )
    )


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive the table ``pages`` and list its records as read back, with a digest of each whole record."""
    pages = read_documents(spark, tables, "pages")
    archive = write_archive(pages, new_location(spark, "web_archive"))
    return read_archive(spark, archive).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        F.octet_length("record").cast("long").alias("record_bytes"),
        F.sha2("record", 256).alias("record_sha256"),
    )
