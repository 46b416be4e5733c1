"""Groups of persons that student numbers and identities tie together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import text_key
from rollbook.sources.tables import new_location, write_snapshot


def person_ties(person: DataFrame, identity: DataFrame, feeds: list[DataFrame]) -> DataFrame:
    """Pairs (``a``, ``b``) of different persons that are tied.

    Persons with one student number are each tied to the lowest of them, not to each other,
    so a number that very many carry gives no more pairs than persons.
    """
    numbered = person.select("person_id", "student_number")
    for feed in feeds:
        numbered = numbered.union(feed.select("person_id", "student_number").distinct())
    carriers = numbered.select("person_id", text_key("student_number").alias("number")).where("person_id IS NOT NULL AND number <> ''").distinct()
    lowest = carriers.groupBy("number").agg(F.min("person_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    by_number = carriers.join(lowest, "number").select(F.col("person_id").alias("a"), "b")
    owners = identity.select(F.col("identity_id").alias("current_identity_id"), F.col("person_id").alias("b"))
    by_identity = person.join(owners, "current_identity_id").select(F.col("person_id").alias("a"), "b")
    return by_number.union(by_identity).where("a <> b").distinct()


def tied_groups(ties: DataFrame) -> DataFrame:
    """Every person of ``ties`` with its ``group_id``, the lowest person it reaches, and the group's size.

    In each round a person joins whichever of itself and its neighbours comes first in an
    order drawn anew, and ties are carried over to those joined. On average a fixed share of the
    persons disappears from the ties per round, so a long chain takes few rounds. Rounds
    are written to the checkpoint folder.
    """
    base = new_location(ties.sparkSession, "tied-groups")
    ties = write_snapshot(ties, f"{base}/ties-0")
    members = ties.select("a").union(ties.select("b")).distinct().select(F.col("a").alias("person_id"), F.col("a").alias("head"))
    turn = 0
    while not ties.isEmpty():
        turn += 1
        both = ties.union(ties.select("b", "a"))
        place = lambda name: F.struct(F.xxhash64(name, F.lit(turn)).alias("drawn"), F.col(name).alias("to"))
        joined = both.groupBy("a").agg(F.min(place("b")).alias("first")).select("a", F.least("first", place("a"))["to"].alias("to"))
        joined = write_snapshot(joined, f"{base}/joined-{turn}")
        to = lambda name: joined.select(F.col("a").alias(name), F.col("to").alias(f"{name}_to"))
        members = write_snapshot(
            members.join(to("head"), "head", "left").select("person_id", F.coalesce("head_to", "head").alias("head")), f"{base}/members-{turn}"
        )
        moved = ties.join(to("a"), "a").join(to("b"), "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
        ties = write_snapshot(moved.where("a <> b").distinct(), f"{base}/ties-{turn}")
    groups = members.groupBy("head").agg(F.min("person_id").alias("group_id"), F.count("*").alias("persons"))
    return members.join(groups, "head").select("person_id", "group_id", "persons")
