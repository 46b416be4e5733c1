"""A changelog table written from streaming micro-batches.

Each micro-batch writes the rows it changed into its own folder
``<table>/batch_id=<n>``, overwriting that folder if the batch is replayed after a
failure, so a restart neither loses nor duplicates a batch. The current table is
read by keeping, for each key, the row of the latest batch (or the row that wins an
order defined by the data). Writing is proportional to the changed rows, never to the
whole table, which keeps micro-batches cheap when the table is large.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"


def batch_writer(table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch as one changelog part."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/{BATCH_COLUMN}={batch_id}")

    return write


def read_parts(spark: SparkSession, table: str) -> DataFrame | None:
    """All changelog parts, or None when no batch has been written yet."""
    try:
        return spark.read.parquet(table)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


def latest_rows(
    spark: SparkSession, table: str, keys: Sequence[str], columns: Sequence[str], schema: str
) -> DataFrame:
    """Per key, the row written by the latest batch; ``columns`` in that order."""
    parts = read_parts(spark, table)
    if parts is None:
        return spark.createDataFrame([], schema)
    rest = [c for c in columns if c not in keys]
    newest = F.max_by(F.struct(*rest), F.col(BATCH_COLUMN)).alias("_row")
    return parts.groupBy(*keys).agg(newest).select(
        *[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in columns]
    )


def run_available(query_builder: Callable[[], StreamingQuery]) -> None:
    """Start a query that processes everything available, and wait until it stops."""
    query = query_builder()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def stream_options(stream: DataFrame, checkpoint: str, table: str):
    """A writer with the checkpoint and changelog sink attached."""
    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(table))
        .trigger(availableNow=True)
    )
