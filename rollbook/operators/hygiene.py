"""Attribute-store hygiene: scope, duplicate audits, ghost removal and NULL purge.

A screen's attributes are the catalog rows of one ``object``: one id per field that
people fill in on that screen, whatever the number of students. The ids are collected
once and applied as an ``attribute_id IN (...)`` filter, which Parquet scans push down.

Ghosted duplicates are later copies of a row that repeats the same person (the
current identity's), the same attribute *name* (two ids can share a name) and an
equal non-NULL value (trailing spaces ignored, case counts); the earliest row id is
kept. Only keys (person, attribute id) holding two or more rows are examined, and
persons without a current identity are left alone. The keep-the-earliest rule is a
``min`` per group plus a join on row id, so no group is ever paired with itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import text_key

LETTER_SCREEN = "Attendance Letter Information"  # catalog object of the letter screen


def scope_catalog(catalog: DataFrame, screen: str = LETTER_SCREEN) -> DataFrame:
    """Catalog rows whose object is exactly ``screen``."""
    return catalog.where(F.col("object") == screen).select("attribute_id", "name")


def scope_ids(catalog: DataFrame, screen: str = LETTER_SCREEN) -> list[int]:
    """Attribute ids of the screen's fields, ascending."""
    rows = scope_catalog(catalog, screen).select("attribute_id").distinct().collect()
    return sorted(r["attribute_id"] for r in rows)


def in_scope(
    store: DataFrame, catalog: DataFrame, screen: str = LETTER_SCREEN, ids: list[int] | None = None
) -> DataFrame:
    """Store rows whose attribute belongs to ``screen``; columns unchanged.

    ``ids`` may pass :func:`scope_ids` already collected.
    """
    return store.where(F.col("attribute_id").isin(scope_ids(catalog, screen) if ids is None else ids))


def duplicate_keys(
    store: DataFrame, catalog: DataFrame, screen: str = LETTER_SCREEN, ids: list[int] | None = None
) -> DataFrame:
    """In-scope (person_id, attribute_id) holding two or more rows, with ``att_count``."""
    return (
        in_scope(store, catalog, screen, ids)
        .groupBy("person_id", "attribute_id")
        .agg(F.count(F.lit(1)).alias("att_count"))
        .where(F.col("att_count") > 1)
    )


def duplicate_details(
    store: DataFrame,
    catalog: DataFrame,
    person: DataFrame,
    identity: DataFrame,
    screen: str = LETTER_SCREEN,
    ids: list[int] | None = None,
) -> DataFrame:
    """Every stored row of a duplicated key, with the current identity's person id and
    names, the attribute name and the key's row count. Persons without a current
    identity are left out."""
    ids = scope_ids(catalog, screen) if ids is None else ids
    dups = duplicate_keys(store, catalog, screen, ids)
    rows = in_scope(store, catalog, screen, ids).join(dups, ["person_id", "attribute_id"])
    names = scope_catalog(catalog, screen).select("attribute_id", F.col("name").alias("attribute"))
    owners = person.select("person_id", "current_identity_id").where(
        F.col("current_identity_id").isNotNull()
    )
    ident = identity.select(
        F.col("identity_id").alias("current_identity_id"),
        F.col("person_id").alias("identity_person_id"),
        "last_name",
        "first_name",
    )
    return (
        rows.join(names, "attribute_id")
        .join(owners, "person_id")
        .join(ident, "current_identity_id")
        .select(
            F.col("identity_person_id").alias("person_id"),
            "last_name",
            "first_name",
            "custom_id",
            "attribute",
            "value",
            "att_count",
        )
    )


def ghost_ids(details: DataFrame, collation: str | None = None) -> DataFrame:
    """(custom_id, kept_custom_id) of every ghosted copy among ``details`` rows.

    Attribute names and values are compared under ``collation``, by default with case.
    """
    name = F.col("attribute") if collation is None else text_key("attribute", collation)
    valued = details.where(F.col("value").isNotNull()).select(
        "custom_id", "person_id", name.alias("_name"), text_key("value", collation).alias("_v")
    )
    group = ["person_id", "_name", "_v"]
    kept = valued.groupBy(*group).agg(F.min("custom_id").alias("kept_custom_id"))
    return (
        valued.join(kept, group)
        .where(F.col("custom_id") > F.col("kept_custom_id"))
        .select("custom_id", "kept_custom_id")
    )


def remove_rows(store: DataFrame, doomed: DataFrame) -> DataFrame:
    """``store`` without the rows whose custom_id appears in ``doomed``."""
    return store.join(doomed.select("custom_id"), "custom_id", "left_anti").select(*store.columns)


def purge_null_values(
    store: DataFrame, catalog: DataFrame, screen: str = LETTER_SCREEN, ids: list[int] | None = None
) -> DataFrame:
    """``store`` without in-scope rows whose value is NULL (an empty string is not)."""
    scope = F.col("attribute_id").isin(scope_ids(catalog, screen) if ids is None else ids)
    return store.where(~(scope & F.col("value").isNull()))


def clean_store(
    store: DataFrame,
    catalog: DataFrame,
    person: DataFrame,
    identity: DataFrame,
    screen: str = LETTER_SCREEN,
    collation: str | None = None,
    ghosts: DataFrame | None = None,
) -> DataFrame:
    """Remove ghosted duplicates and in-scope NULL values, both judged on ``store``.

    ``ghosts`` may pass :func:`ghost_ids` already written.
    """
    ids = scope_ids(catalog, screen)
    if ghosts is None:
        ghosts = ghost_ids(duplicate_details(store, catalog, person, identity, screen, ids), collation)
    return purge_null_values(remove_rows(store, ghosts), catalog, screen, ids)
