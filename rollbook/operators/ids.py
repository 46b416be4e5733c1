"""Deterministic, distributed row ids for new rows.

New store rows need ids above every existing one. ``monotonically_increasing_id``
depends on the physical partitioning, so a recomputed task after a lost executor or
a restarted job could hand out different ids. Instead each row is hashed on its key
into one of a fixed number of buckets and numbered within its bucket by key order;
the id interleaves the buckets: ``start + (position - 1) * buckets + bucket``. Ids
are unique, depend only on the set of rows, need a single shuffle by bucket and no
global ordering or offset table. They are not dense, which nothing requires.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ID_BUCKETS = 1024  # fixed so that the same rows get the same ids on every run


def next_id(df: DataFrame, id_col: str) -> int:
    """One above the largest id in ``df`` (1 for an empty table)."""
    top = df.agg(F.max(id_col).alias("m")).collect()[0]["m"]
    return 1 if top is None else int(top) + 1


def assign_ids(
    df: DataFrame,
    key_cols: Sequence[str],
    id_col: str,
    start: int,
    buckets: int = ID_BUCKETS,
    lanes: int = 1,
    lane: int = 0,
) -> DataFrame:
    """Give every row of ``df`` a unique id of at least ``start``, reproducibly.

    ``key_cols`` must identify a row; ids then depend only on the set of rows. With
    ``lanes`` > 1 the ids of call ``lane`` are ``lane`` modulo ``lanes`` above
    ``start``, so several calls sharing one ``start`` never collide.
    """
    keys = [F.col(c) for c in key_cols]
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets))
    within = Window.partitionBy("_bucket").orderBy(*[k.asc_nulls_first() for k in keys])
    return (
        df.withColumn("_bucket", bucket)
        .withColumn("_pos", F.row_number().over(within))
        .withColumn(
            id_col,
            (
                F.lit(start)
                + ((F.col("_pos").cast("bigint") - 1) * F.lit(buckets) + F.col("_bucket")) * F.lit(lanes)
                + F.lit(lane)
            ).cast("bigint"),
        )
        .drop("_bucket", "_pos")
    )
