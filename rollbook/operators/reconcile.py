"""Reconcile a summary that should hold one row per student but does not.

Students with several extracted rows ("conflicts") are removed and come back only
through three survivorship rules:

* rule A (:func:`survive_latest_primary`): keep every row dated later than some
  sibling at a different primary school;
* rule B (:func:`survive_lowest_secondary`): for a student with a primary school and
  two secondary programs, keep the row with the lower secondary rate, its program
  renamed to the merged name;
* rule C (:func:`promote_secondary`): for a student without a primary school, the
  higher-rate program becomes the primary block and the lower stays secondary.

The rules overlap and are not exclusive, so a student can keep several rows, and a
student no rule keeps vanishes (:func:`dropped_students` lists them).

Scale: every "is there a sibling that ..." test is answered from per-student
aggregates (partial aggregation before the shuffle), never by pairing rows, so a
student number holding a large share of all rows costs no more than its row count.
Only rule C's output is made of pairs; that join is restricted to distinct block
values and to the other program, so it only produces rows of the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.text import text_key
from rollbook.sources.schemas import SUMMARY_COLUMNS, block

PROGRAMS: tuple[str, ...] = ("Academy", "Campus")  # secondary programs the rules pair up
MERGED_NAME = "Central"  # school name given to merged programs

_SN = "_sn"


def extract_summary(summary: DataFrame) -> DataFrame:
    """The fifteen letter columns of rows naming a primary or a secondary school id."""
    return summary.select(*SUMMARY_COLUMNS).where(
        F.col("primary_school_id").isNotNull() | F.col("secondary_school_id").isNotNull()
    )


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumn(_SN, text_key("student_number"))


def conflict_keys(extracted: DataFrame) -> DataFrame:
    """Student number keys (trailing spaces removed) found on two or more rows.

    A NULL student number is never a conflict.
    """
    return (
        extracted.select(text_key("student_number").alias(_SN))
        .where(F.col(_SN).isNotNull())
        .groupBy(_SN)
        .count()
        .where(F.col("count") > 1)
        .select(_SN)
    )


def conflicting_records(extracted: DataFrame) -> DataFrame:
    """Every extracted row (repeats kept) of a student that appears more than once."""
    return _keyed(extracted).join(conflict_keys(extracted), _SN, "left_semi").drop(_SN)


def unique_records(extracted: DataFrame, conflicts: DataFrame | None = None) -> DataFrame:
    """Extracted rows of students that appear once, plus rows without a number.

    ``conflicts`` may pass :func:`conflicting_records` already written.

    Rows without a number bypass the anti-join: they can never conflict, and NULL
    join keys would all be sent to a single task.
    """
    numbered = _keyed(extracted).where(F.col(_SN).isNotNull())
    keys = conflict_keys(extracted) if conflicts is None else _keyed(conflicts).select(_SN).distinct()
    single = numbered.join(keys, _SN, "left_anti").drop(_SN)
    return single.unionByName(extracted.where(F.col("student_number").isNull()).select(*SUMMARY_COLUMNS))


def _other_group_extreme(
    rows: DataFrame, group: str, value: str, smallest: bool
) -> DataFrame:
    """Per (student, group): the extreme ``value`` found in the student's *other* groups.

    ``rows`` carries the student key and a non-NULL ``group`` and ``value``. The values
    are first reduced to one per (student, group) by aggregation; the window then
    only sees one row per distinct group of a student, however many rows it had.
    Returns (student key, group, ``_other``), ``_other`` NULL when no other group exists.
    """
    reduce = F.min if smallest else F.max
    per_group = rows.groupBy(_SN, group).agg(reduce(value).alias("_v"))
    student = Window.partitionBy(_SN)
    best = reduce(F.struct(F.col("_v"), F.col(group))).over(student)
    per_group = per_group.withColumn("_best", best)
    runner_up = reduce(F.when(F.col(group) != F.col("_best")[group], F.col("_v"))).over(student)
    return per_group.select(
        _SN,
        group,
        F.when(F.col(group) != F.col("_best")[group], F.col("_best._v"))
        .otherwise(runner_up)
        .alias("_other"),
    )


def survive_latest_primary(conflicts: DataFrame, collation: str | None = None) -> DataFrame:
    """Rule A: distinct rows dated later than some sibling at a different primary school.

    Comparisons with NULL are false: rows with a NULL school or date neither survive
    nor help another row survive. Three schools on three dates keep the two later rows.
    School names are compared under ``collation``, by default with case.
    """
    school = "_school"
    dated = (
        _keyed(conflicts)
        .withColumn(school, text_key("primary_school", collation))
        .where(F.col(school).isNotNull() & F.col("primary_nine_date").isNotNull())
    )
    earliest_elsewhere = _other_group_extreme(dated, school, "primary_nine_date", smallest=True)
    return (
        dated.join(earliest_elsewhere, [_SN, school])
        .where(F.col("primary_nine_date") > F.col("_other"))
        .select(*SUMMARY_COLUMNS)
        .distinct()
    )


def _listed_programs(conflicts: DataFrame, programs: Sequence[str], collation: str | None = None) -> DataFrame:
    """Rows at one of ``programs``; ``_program`` is its listed name, however the row spells it."""
    school = text_key("secondary_school", collation)
    listed = [F.when(school == text_key(F.lit(p), collation), F.lit(p.rstrip(" "))) for p in programs]
    return (
        _keyed(conflicts)
        .withColumn("_program", F.coalesce(*listed))
        .where(F.col("_program").isNotNull() & F.col("secondary_rate").isNotNull())
    )


def survive_lowest_secondary(
    conflicts: DataFrame,
    programs: Sequence[str] = PROGRAMS,
    merged_name: str = MERGED_NAME,
    collation: str | None = None,
) -> DataFrame:
    """Rule B: rows with a primary school whose listed program has a sibling at another
    listed program with a higher secondary rate; the program is renamed ``merged_name``.

    The sibling's primary block is not examined. Equal or NULL rates keep nothing.
    """
    listed = _listed_programs(conflicts, programs, collation)
    highest_elsewhere = _other_group_extreme(listed, "_program", "secondary_rate", smallest=False)
    return (
        listed.where(F.col("primary_school").isNotNull())
        .join(highest_elsewhere, [_SN, "_program"])
        .where(F.col("secondary_rate") < F.col("_other"))
        .withColumn("secondary_school", F.lit(merged_name))
        .select(*SUMMARY_COLUMNS)
        .distinct()
    )


def promote_secondary(
    conflicts: DataFrame,
    programs: Sequence[str] = PROGRAMS,
    merged_name: str = MERGED_NAME,
    collation: str | None = None,
) -> DataFrame:
    """Rule C: pair a row without a primary school with each sibling at another listed
    program and a lower rate. The row's secondary block becomes the primary block,
    the sibling's block stays secondary, and both schools are named ``merged_name``.
    """
    listed = _listed_programs(conflicts, programs, collation)
    secondary = block("secondary")
    names = [p.rstrip(" ") for p in programs]
    # Each upper row looks for partners only at the other programs: an equi-join on
    # (student, program) instead of comparing every pair of a student's rows.
    others = F.filter(F.array(*[F.lit(n) for n in names]), lambda p: p != F.col("_program"))
    upper = (
        listed.where(F.col("primary_school").isNull())
        .select(_SN, "student_number", "last_name", "first_name", "_program", *secondary)
        .distinct()
        .withColumn("_partner_program", F.explode(others))
        .drop("_program")
    )
    lower = listed.select(
        F.col(_SN),
        F.col("_program").alias("_partner_program"),
        *[F.col(c).alias(f"_b_{c}") for c in secondary],
    ).distinct()
    pairs = upper.join(lower, [_SN, "_partner_program"]).where(
        F.col("secondary_rate") > F.col("_b_secondary_rate")
    )
    promoted: list[Column] = [F.col("student_number"), F.col("last_name"), F.col("first_name")]
    promoted.append(F.lit(merged_name).alias("primary_school"))
    promoted += [F.col(s).alias(p) for s, p in zip(secondary[1:], block("primary")[1:])]
    promoted.append(F.lit(merged_name).alias("secondary_school"))
    promoted += [F.col(f"_b_{c}").alias(c) for c in secondary[1:]]
    return pairs.select(*promoted).distinct()


def survivors(
    conflicts: DataFrame,
    programs: Sequence[str] = PROGRAMS,
    merged_name: str = MERGED_NAME,
    collation: str | None = None,
) -> DataFrame:
    """Distinct union of the rows the three rules return."""
    return (
        survive_latest_primary(conflicts, collation)
        .unionByName(survive_lowest_secondary(conflicts, programs, merged_name, collation))
        .unionByName(promote_secondary(conflicts, programs, merged_name, collation))
        .distinct()
    )


def reconcile_summary(
    extracted: DataFrame,
    programs: Sequence[str] = PROGRAMS,
    merged_name: str = MERGED_NAME,
    collation: str | None = None,
    conflicts: DataFrame | None = None,
) -> DataFrame:
    """Unique rows as they are, plus what the rules return for conflicting students.

    The conflicting rows are few and each rule reads them; ``conflicts`` may pass them
    already written.
    """
    found = conflicting_records(extracted) if conflicts is None else conflicts
    return unique_records(extracted, conflicts).unionByName(survivors(found, programs, merged_name, collation))


def rule_matches(
    conflicts: DataFrame,
    reconciled: DataFrame,
    programs: Sequence[str] = PROGRAMS,
    merged_name: str = MERGED_NAME,
) -> DataFrame:
    """Per conflicting student number: its row count, which rules keep it and how
    many rows it ends with in ``reconciled``."""
    def kept(rule_rows: DataFrame, flag: str) -> DataFrame:
        return rule_rows.select("student_number").distinct().withColumn(flag, F.lit(True))

    per_student = conflicts.groupBy("student_number").agg(F.count(F.lit(1)).alias("conflicting_rows"))
    output_rows = reconciled.where(F.col("student_number").isNotNull()).groupBy(
        "student_number"
    ).agg(F.count(F.lit(1)).alias("output_rows"))
    out = per_student
    for rule_rows, flag in (
        (survive_latest_primary(conflicts), "kept_by_a"),
        (survive_lowest_secondary(conflicts, programs, merged_name), "kept_by_b"),
        (promote_secondary(conflicts, programs, merged_name), "kept_by_c"),
    ):
        out = out.join(kept(rule_rows, flag), "student_number", "left")
    out = out.join(output_rows, "student_number", "left")
    return out.select(
        "student_number",
        "conflicting_rows",
        *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in ("kept_by_a", "kept_by_b", "kept_by_c")],
        F.coalesce(F.col("output_rows"), F.lit(0)).cast("bigint").alias("output_rows"),
    )


def dropped_students(
    conflicts: DataFrame,
    programs: Sequence[str] = PROGRAMS,
    merged_name: str = MERGED_NAME,
) -> DataFrame:
    """Conflicting student numbers that no rule keeps, so a run writes nothing for them."""
    kept = survivors(conflicts, programs, merged_name).select("student_number").distinct()
    gone = conflicts.join(kept, "student_number", "left_anti")
    copies = gone.groupBy(*SUMMARY_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.groupBy("student_number").agg(
        F.min("last_name").alias("last_name"),
        F.min("first_name").alias("first_name"),
        F.sum("_copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
