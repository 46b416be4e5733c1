"""Approximate aggregates and reproducible sampling over the daily feed.

These are the cheap variants for the largest tables: HyperLogLog++ distinct counts
and Greenwald-Khanna quantile sketches, both merged from per-task partial states, so
a hot school is summarised by many tasks. Sampling decides per row from a hash of
the row's key and the seed, so the sample does not depend on partitioning or task
retries and is the same on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 2**63 - 1  # xxhash64 values folded into [0, 2^63 - 1)


def approx_students_per_school(daily: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct students per school (HyperLogLog++)."""
    return daily.groupBy("school").agg(
        F.approx_count_distinct("person_id", rsd=relative_sd).alias("students")
    )


def approx_rate_quantiles_by_school(daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of student attendance rates per school.

    A student's rate is ``1 - sum(absence) / max(day_no)`` per (person, calendar,
    school); pairs whose absences are all NULL are skipped. ``n`` is exact.
    """
    rates = (
        daily.groupBy("person_id", "calendar_id", "school")
        .agg(F.sum("absence").alias("_absent"), F.max("day_no").alias("_days"))
        .where(F.col("_absent").isNotNull() & (F.col("_days") != 0))
        .select("school", (F.lit(1.0) - F.col("_absent").cast("double") / F.col("_days")).alias("_rate"))
    )
    q = F.percentile_approx("_rate", [0.1, 0.5, 0.9], accuracy)
    return rates.groupBy("school").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "school", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")
    )


def sample_pairs(
    daily: DataFrame, fraction: float = 0.01, seed: int = 42, keys: tuple[str, ...] = ("school", "person_id")
) -> DataFrame:
    """Distinct ``keys`` pairs, each kept with probability ``fraction``.

    The decision is a hash of the pair and ``seed`` compared with ``fraction``; the
    same input and seed always give the same sample.
    """
    pairs = daily.select(*keys).distinct()
    if fraction >= 1:
        return pairs
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(_HASH_RANGE))
    return pairs.where(draw < F.lit(int(fraction * _HASH_RANGE)))
