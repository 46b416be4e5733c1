"""Reports that explain what a refresh will do with the summary and the persons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import text_key
from rollbook.operators.attributes import current_persons
from rollbook.operators.backfill import current_enrollment

# Integer letter fields and the widths of their text.
INTEGER_FIELDS: tuple[tuple[int, str, int], ...] = (
    (4130, "primary_school_id", 3),
    (4124, "primary_scheduled_days", 3),
    (4131, "secondary_school_id", 3),
    (4129, "secondary_scheduled_days", 20),
)


def summary_block_profile(summary: DataFrame) -> DataFrame:
    """Rows, students and NULL numbers per combination of filled primary name,
    primary id and secondary id."""
    return summary.groupBy(
        F.col("primary_school").isNotNull().alias("has_primary_school"),
        F.col("primary_school_id").isNotNull().alias("has_primary_id"),
        F.col("secondary_school_id").isNotNull().alias("has_secondary_id"),
    ).agg(
        F.count(F.lit(1)).alias("summary_rows"),
        F.countDistinct("student_number").alias("students"),
        F.count(F.when(F.col("student_number").isNull(), 1)).alias("null_numbers"),
    )


def width_overflow_values(reconciled: DataFrame) -> DataFrame:
    """Reconciled integers whose text is wider than their letter field."""
    entries = F.array(
        *[
            F.struct(F.lit(attr).alias("attribute_id"), F.col(col).alias("raw_value"), F.lit(width).alias("_w"))
            for attr, col, width in INTEGER_FIELDS
        ]
    )
    return (
        reconciled.select("student_number", F.inline(entries))
        .where(F.col("raw_value").isNotNull() & (F.length(F.col("raw_value").cast("string")) > F.col("_w")))
        .select("student_number", "attribute_id", "raw_value")
        .distinct()
    )


def identity_person_mismatch(person: DataFrame, identity: DataFrame) -> DataFrame:
    """Persons whose current identity row belongs to another person id."""
    ident = identity.select(
        F.col("identity_id").alias("current_identity_id"),
        F.col("person_id").alias("identity_person_id"),
    )
    return (
        person.join(ident, "current_identity_id")
        .where(F.col("identity_person_id") != F.col("person_id"))
        .select("person_id", "student_number", "current_identity_id", "identity_person_id")
    )


def orphan_summary_students(
    reconciled: DataFrame, person: DataFrame, identity: DataFrame
) -> DataFrame:
    """Reconciled student numbers no person with a current identity carries."""
    students = (
        reconciled.where(F.col("student_number").isNotNull())
        .groupBy("student_number")
        .agg(F.count(F.lit(1)).alias("summary_rows"))
        .withColumn("_sn", text_key("student_number"))
    )
    idents = identity.select(F.col("identity_id").alias("current_identity_id"), F.lit(True).alias("_ident"))
    numbered = person.where(F.col("student_number").isNotNull())
    # Persons without a current identity skip the join (NULL keys would meet in one task).
    pointing = numbered.where(F.col("current_identity_id").isNotNull()).join(
        idents, "current_identity_id", "left"
    )
    unset = numbered.where(F.col("current_identity_id").isNull()).withColumn("_ident", F.lit(None).cast("boolean"))
    per_number = (
        pointing.unionByName(unset)
        .groupBy(text_key("student_number").alias("_sn"))
        .agg(F.max(F.coalesce(F.col("_ident"), F.lit(False))).alias("_resolvable"))
    )
    joined = students.join(per_number, "_sn", "left").where(
        F.col("_resolvable").isNull() | ~F.col("_resolvable")
    )
    return joined.select(
        "student_number",
        F.when(F.col("_resolvable").isNull(), "no person").otherwise("no current identity").alias("reason"),
        "summary_rows",
    )


def backfill_gaps(
    reconciled: DataFrame,
    totals: DataFrame,
    primary: DataFrame,
    secondary: DataFrame,
) -> DataFrame:
    """Students needing a backfill that get none, per block, with the reason.

    ``totals`` holds the daily totals per student from which ``primary`` and ``secondary``,
    the backfill figures of the same run, were made.
    """
    fed = totals.select("_sn").distinct().withColumn("_fed", F.lit(True))

    def gaps(needs: F.Column, block: str, figures: DataFrame) -> DataFrame:
        wanted = (
            reconciled.where(F.col("student_number").isNotNull() & needs)
            .select("student_number")
            .distinct()
            .withColumn("_sn", text_key("student_number"))
        )
        got = figures.select(text_key("student_number").alias("_sn")).distinct()
        return (
            wanted.join(got, "_sn", "left_anti")
            .join(fed, "_sn", "left")
            .select(
                "student_number",
                F.lit(block).alias("block"),
                F.when(F.col("_fed").isNull(), "no daily rows")
                .otherwise("no current enrollment")
                .alias("reason"),
            )
        )

    return gaps(F.col("primary_school").isNull(), "primary", primary).unionByName(
        gaps(F.col("secondary_school_id").isNull(), "secondary", secondary)
    )


def shared_student_numbers(
    reconciled: DataFrame, person: DataFrame, identity: DataFrame, enrollment: DataFrame
) -> DataFrame:
    """Persons given letter values under a student number that another person also carries.

    ``persons`` counts all who carry the number, with or without a current identity;
    ``enrolled`` tells whether the person has a current enrollment that letters report on.
    """
    carried = person.where(F.col("student_number").isNotNull()).select(
        "person_id", "student_number", text_key("student_number").alias("_sn")
    )
    shared = carried.groupBy("_sn").agg(F.count(F.lit(1)).alias("persons")).where(F.col("persons") > 1)
    summarised = reconciled.where(F.col("student_number").isNotNull()).select(text_key("student_number").alias("_sn"))
    enrolled = (
        current_enrollment(enrollment)
        .where(F.col("service_type").isin("P", "S"))
        .select("person_id", F.lit(True).alias("_enrolled"))
        .distinct()
    )
    return (
        carried.join(shared, "_sn")
        .join(summarised, "_sn", "left_semi")
        .join(current_persons(person, identity), "person_id", "left_semi")
        .join(enrolled, "person_id", "left")
        .select(
            "person_id", "student_number", "persons", F.coalesce("_enrolled", F.lit(False)).alias("enrolled")
        )
    )
