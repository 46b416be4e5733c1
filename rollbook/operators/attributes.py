"""Letter attributes: the spec, the unpivot of wide rows, and person resolution.

A :class:`LetterAttribute` names an attribute id and the expression that formats its
value from a wide row. Unpivoting is one ``inline`` over an array of structs (a
single Generate over the input, not one scan per attribute), followed by
``distinct``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.formats import format_date_us, format_decimal, format_int, format_percent
from rollbook.functions.text import text_key


@dataclass(frozen=True)
class LetterAttribute:
    """One attribute of the letter screen.

    ``value`` builds the formatted text from the columns of a wide row. An
    ``insert_only`` attribute is written when missing but never overwritten.
    """

    attribute_id: int
    value: Callable[[], Column]
    insert_only: bool = False


def _col(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


def _const(text: str) -> Callable[[], Column]:
    return lambda: F.lit(text)


# Attribute ids of the attendance letter screen, in screen order; the
# last one is the term marker, which is inserted as '1' and never updated.
SUMMARY_LETTER: tuple[LetterAttribute, ...] = (
    LetterAttribute(4134, _col("primary_school")),
    LetterAttribute(4130, lambda: format_int("primary_school_id", 3)),
    LetterAttribute(4125, lambda: format_date_us("primary_nine_date")),
    LetterAttribute(4122, lambda: format_percent("primary_rate", 6)),
    LetterAttribute(4123, lambda: format_decimal("primary_absent_days")),
    LetterAttribute(4124, lambda: format_int("primary_scheduled_days", 3)),
    LetterAttribute(4539, _col("secondary_school")),
    LetterAttribute(4131, lambda: format_int("secondary_school_id", 3)),
    LetterAttribute(4126, lambda: format_date_us("secondary_nine_date")),
    LetterAttribute(4127, lambda: format_percent("secondary_rate", 6)),
    LetterAttribute(4128, lambda: format_decimal("secondary_absent_days")),
    LetterAttribute(4129, lambda: format_int("secondary_scheduled_days", 20)),
    LetterAttribute(4132, _const("1"), insert_only=True),
)

# Figures computed from daily records for a missing primary block.
PRIMARY_BACKFILL: tuple[LetterAttribute, ...] = (
    LetterAttribute(4134, _col("school")),
    LetterAttribute(4122, _col("att_rate")),
    LetterAttribute(4123, _col("absent_days")),
    LetterAttribute(4124, _col("days_scheduled")),
    LetterAttribute(4132, _const("1"), insert_only=True),
)

# Figures computed from daily records for a missing secondary block.
SECONDARY_BACKFILL: tuple[LetterAttribute, ...] = (
    LetterAttribute(4539, _col("school")),
    LetterAttribute(4127, _col("att_rate")),
    LetterAttribute(4128, _col("absent_days")),
    LetterAttribute(4129, _col("days_scheduled")),
    LetterAttribute(4132, _const("1"), insert_only=True),
)

LETTER_IDS: tuple[int, ...] = tuple(a.attribute_id for a in SUMMARY_LETTER)


def insert_only_ids(spec: Sequence[LetterAttribute]) -> list[int]:
    return [a.attribute_id for a in spec if a.insert_only]


def _entries(spec: Sequence[LetterAttribute]) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(a.attribute_id).cast("int").alias("attribute_id"),
                a.value().cast("string").alias("value"),
            )
            for a in spec
        ]
    )


def unpivot_attributes(
    wide: DataFrame, spec: Sequence[LetterAttribute], key: str = "student_number"
) -> DataFrame:
    """Wide rows to distinct (key, attribute_id, value) rows; NULL values are kept."""
    return wide.select(F.col(key), F.inline(_entries(spec))).distinct()


def summary_attributes(
    reconciled: DataFrame, spec: Sequence[LetterAttribute] = SUMMARY_LETTER
) -> DataFrame:
    """The formatted letter attributes of each reconciled summary row."""
    return unpivot_attributes(reconciled, spec)


def current_persons(person: DataFrame, identity: DataFrame) -> DataFrame:
    """Persons with a student number whose current identity row exists.

    Returns the student number key, the person's id, the identity's person id (which
    can differ from the person's) and the identity's names.
    """
    p = person.where(F.col("student_number").isNotNull() & F.col("current_identity_id").isNotNull())
    i = identity.select(
        F.col("identity_id"),
        F.col("person_id").alias("identity_person_id"),
        "last_name",
        "first_name",
    )
    return p.join(i, p["current_identity_id"] == i["identity_id"]).select(
        text_key(p["student_number"]).alias("_sn"),
        p["person_id"],
        "identity_person_id",
        "last_name",
        "first_name",
    )


def resolve_person(attrs: DataFrame, person: DataFrame, identity: DataFrame) -> DataFrame:
    """Attach every person carrying the row's student number and a current identity.

    Student numbers match ignoring trailing spaces. Rows with no such person vanish;
    a reused student number yields one row per person.
    """
    keyed = attrs.where(F.col("student_number").isNotNull()).withColumn(
        "_sn", text_key("student_number")
    )
    return keyed.join(current_persons(person, identity), "_sn").select(
        "student_number",
        "person_id",
        "identity_person_id",
        "last_name",
        "first_name",
        "attribute_id",
        "value",
    )


def offered_values(
    wide: DataFrame, spec: Sequence[LetterAttribute], person: DataFrame, identity: DataFrame
) -> DataFrame:
    """Distinct (person_id, identity_person_id, attribute_id, value) that wide rows offer.

    These are the values of :func:`resolve_person` without numbers and names. Wide rows are
    shuffled by student before they are unpivoted, so the many attribute rows stay in place.
    """
    keyed = wide.where(F.col("student_number").isNotNull()).withColumn("_sn", text_key("student_number"))
    persons = current_persons(person, identity).select("_sn", F.struct("person_id", "identity_person_id").alias("_who"))
    return (
        keyed.join(persons, "_sn")
        .repartition("_sn")
        .select("_sn", "_who", F.inline(_entries(spec)))
        .distinct()
        .select("_who.*", "attribute_id", "value")
    )
