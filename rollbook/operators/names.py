"""School names that are spelled nearly alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def name_counts(tables: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """How often each name stands in the given columns, without trailing spaces; each table is read once."""
    names = None
    for table, columns in tables:
        found = table.select(F.explode(F.array(*(F.rtrim(c) for c in columns))).alias("name")).where("name <> ''").groupBy("name").count()
        names = found if names is None else names.union(found)
    return names.groupBy("name").agg(F.sum("count").alias("name_rows"))


def segment(text: Column, length: Column, parts: int, number: int, shift: int = 0) -> Column:
    """The ``number``-th of ``parts`` equal parts of a text of ``length`` characters, read ``shift`` further on."""
    start = F.floor(length * number / parts)
    return F.substring(text, (start + shift + 1).cast("int"), (F.floor(length * (number + 1) / parts) - start).cast("int"))


def near_names(counts: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs of different names at most ``max_distance`` edits apart, whatever their case.

    The shorter of two such names has ``max_distance`` + 1 parts, of which an edit can change
    one each; so one part stands unchanged in the longer name, at most ``max_distance``
    characters further to either side. Names that share such a part are compared, no others.
    """
    parts = max_distance + 1
    names = counts.withColumn("low", F.lower("name")).withColumn("n", F.length("low"))
    own = names.select("*", F.inline(F.array(*(
        F.struct(F.col("n").alias("length"), F.lit(i).alias("part"), segment(F.col("low"), F.col("n"), parts, i).alias("letters"))
        for i in range(parts)
    ))))
    shifts = range(-max_distance, max_distance + 1)
    probes = F.flatten(F.transform(
        F.sequence(F.greatest(F.lit(1), F.col("n") - max_distance), F.col("n")),
        lambda length: F.array(*(
            F.struct(length.alias("length"), F.lit(i).alias("part"), segment(F.col("low"), length, parts, i, shift).alias("letters"))
            for i in range(parts) for shift in shifts
        )),
    ))
    # A place before the text's start would be counted from its end; such probes only cost a comparison.
    longer = names.select(F.col("name").alias("b"), F.col("low").alias("b_low"), F.col("name_rows").alias("b_rows"), F.inline(F.array_distinct(probes)))
    pairs = own.join(longer, ["length", "part", "letters"]).where((F.col("name") != F.col("b")))
    distance = F.levenshtein("low", "b_low", max_distance)
    first = F.col("name") < F.col("b")
    return (
        pairs.select(
            F.least("name", "b").alias("name"),
            F.greatest("name", "b").alias("other_name"),
            distance.alias("distance"),
            F.when(first, F.col("name_rows")).otherwise(F.col("b_rows")).alias("name_rows"),
            F.when(first, F.col("b_rows")).otherwise(F.col("name_rows")).alias("other_name_rows"),
        )
        .where("distance >= 0")
        .distinct()
    )
