"""Reports over the attribute store: letter views, format checks and health audits.

All of them are aggregations keyed by person or attribute with map-side partial
aggregation, or joins on keys; the one ranking (most frequent values) splits each
attribute into hash buckets first, so a single attribute with a huge number of
distinct values is ranked by many tasks before a final, bounded merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.attributes import LETTER_IDS
from rollbook.operators.hygiene import LETTER_SCREEN, in_scope, scope_catalog

# Wide letter columns by attribute id, in screen order.
LETTER_COLUMNS: tuple[tuple[str, int], ...] = (
    ("primary_school", 4134),
    ("prime_school_id", 4130),
    ("nine_date_primary", 4125),
    ("ab_percent_prime", 4122),
    ("absent_days_prime", 4123),
    ("schedule_day_prime", 4124),
    ("secondary_school", 4539),
    ("second_school_id", 4131),
    ("nine_date_secondary", 4126),
    ("ab_percent_second", 4127),
    ("absent_days_second", 4128),
    ("schedule_day_second", 4129),
    ("current_term", 4132),
)

# Text format each letter attribute must carry.
LETTER_FORMATS: dict[str, tuple[int, ...]] = {
    "integer": (4130, 4131, 4124, 4129, 4132),
    "date": (4125, 4126),
    "percent": (4122, 4127),
    "decimal": (4123, 4128),
    "name": (4134, 4539),
}

_WHITE = "[ \\t\\n\\x0B\\f\\r]"


def letter_rows(store: DataFrame) -> DataFrame:
    return store.where(F.col("attribute_id").isin(list(LETTER_IDS)))


def letter_values_wide(store: DataFrame) -> DataFrame:
    """One row per person holding a letter row; per attribute the value of the row with
    the highest custom_id among rows with a non-NULL value."""
    latest = [
        F.max(
            F.when(
                (F.col("attribute_id") == attr) & F.col("value").isNotNull(),
                F.struct("custom_id", "value"),
            )
        )["value"].alias(name)
        for name, attr in LETTER_COLUMNS
    ]
    return letter_rows(store).groupBy("person_id").agg(*latest)


def letter_print_roster(store: DataFrame, person: DataFrame, identity: DataFrame) -> DataFrame:
    """Wide letter values with the student number and current names (trailing spaces
    removed) of persons whose current identity exists."""
    wide = letter_values_wide(store)
    owners = person.select("person_id", "student_number", "current_identity_id")
    names = identity.select(
        F.col("identity_id").alias("current_identity_id"),
        F.rtrim("last_name").alias("last_name"),
        F.rtrim("first_name").alias("first_name"),
    )
    return (
        wide.join(owners, "person_id")
        .join(names, "current_identity_id")
        .select(
            "person_id",
            F.rtrim("student_number").alias("student_number"),
            "last_name",
            "first_name",
            *[name for name, _ in LETTER_COLUMNS],
        )
    )


def _format_ok(fmt: str) -> F.Column:
    v = F.col("value")
    if fmt == "integer":
        return v.rlike("^[0-9]+\\z") | (v == "*")
    if fmt == "date":
        return v.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}\\z") & F.try_to_date(v, "MM/dd/yyyy").isNotNull()
    if fmt == "percent":
        return v.rlike("^-?[0-9]+\\.[0-9]{2}%\\z")
    if fmt == "decimal":
        return v.rlike("^-?[0-9]+\\.[0-9]{2}\\z")
    return (v != "") & ~v.rlike(f"^{_WHITE}") & ~v.rlike(f"{_WHITE}$")


def letter_value_format_check(store: DataFrame) -> DataFrame:
    """Non-NULL letter values that break their attribute's text format."""
    expected = F.lit(None).cast("string")
    ok = F.lit(None).cast("boolean")
    for fmt, ids in LETTER_FORMATS.items():
        hit = F.col("attribute_id").isin(list(ids))
        expected = F.when(hit, F.lit(fmt)).otherwise(expected)
        ok = F.when(hit, _format_ok(fmt)).otherwise(ok)
    return (
        letter_rows(store)
        .where(F.col("value").isNotNull())
        .select("custom_id", "person_id", "attribute_id", "value", expected.alias("expected"), ok.alias("_ok"))
        .where(~F.col("_ok"))
        .drop("_ok")
    )


def top_values(
    rows: DataFrame, group: str, value: str, k: int, buckets: int = 64
) -> DataFrame:
    """The ``k`` most frequent values per ``group``: (group, rank, value, row_count).

    Ties on the count rank by value ascending. Counting is one aggregation; ranking
    first keeps the top ``k`` per (group, hash bucket of value), then ranks at most
    ``buckets * k`` rows per group.
    """
    counts = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("row_count"))
    order = [F.col("row_count").desc(), F.col(value).asc()]
    bucketed = counts.withColumn("_bucket", F.pmod(F.xxhash64(value), F.lit(buckets)))
    local = bucketed.withColumn(
        "_r", F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order))
    ).where(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        group, F.col("rank").cast("int").alias("rank"), value, "row_count"
    )


def top_letter_values(
    store: DataFrame, catalog: DataFrame, k: int = 5, screen: str = LETTER_SCREEN
) -> DataFrame:
    """Most frequent non-NULL stored values of each in-scope attribute."""
    rows = in_scope(store, catalog, screen).where(F.col("value").isNotNull())
    return top_values(rows, "attribute_id", "value", k)


def attribute_scope_profile(
    store: DataFrame, catalog: DataFrame, screen: str = LETTER_SCREEN
) -> DataFrame:
    """Per in-scope catalog attribute: rows, persons, NULL values, duplicated keys and
    last write; attributes without rows report zeros."""
    per_key = (
        in_scope(store, catalog, screen)
        .groupBy("attribute_id", "person_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count(F.when(F.col("value").isNull(), 1)).alias("_nulls"),
            F.max("updated_at").alias("_last"),
        )
    )
    stats = per_key.groupBy("attribute_id").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("persons"),
        F.sum("_nulls").alias("null_values"),
        F.count(F.when(F.col("_rows") > 1, 1)).alias("duplicate_keys"),
        F.max("_last").alias("last_update"),
    )
    return scope_catalog(catalog, screen).join(stats, "attribute_id", "left").select(
        "attribute_id",
        "name",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("rows", "persons", "null_values", "duplicate_keys")
        ],
        "last_update",
    )


def district_stamp_anomalies(
    store: DataFrame, catalog: DataFrame, district_id: int, screen: str = LETTER_SCREEN
) -> DataFrame:
    """In-scope rows whose district is NULL or not the installation's."""
    return (
        in_scope(store, catalog, screen)
        .where(F.col("district_id").isNull() | (F.col("district_id") != district_id))
        .select(
            "custom_id",
            "person_id",
            "attribute_id",
            "district_id",
            F.lit(district_id).cast("int").alias("expected_district"),
        )
    )


def orphan_store_rows(store: DataFrame, person: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows pointing at no person, at an attribute missing from the catalog, or both."""
    persons = person.select("person_id", F.lit(True).alias("_has_person"))
    attrs = catalog.select("attribute_id", F.lit(True).alias("_has_attr")).distinct()
    flagged = store.join(persons, "person_id", "left").join(attrs, "attribute_id", "left")
    no_person = F.col("_has_person").isNull()
    no_attr = F.col("_has_attr").isNull()
    reason = (
        F.when(no_person & no_attr, "neither")
        .when(no_person, "no person")
        .when(no_attr, "no attribute")
    )
    return flagged.where(no_person | no_attr).select(
        "custom_id", "person_id", "attribute_id", "value", reason.alias("reason")
    )


def stale_letter_values(store: DataFrame, resolved: DataFrame) -> DataFrame:
    """Letter rows of persons the run gives no values at all."""
    written = resolved.select("person_id").distinct()
    return letter_rows(store).join(written, "person_id", "left_anti").select(
        "custom_id", "person_id", "attribute_id", "value", "updated_at"
    )
