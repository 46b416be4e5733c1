"""Clusters against the same steps in plain Python, over made-up vectors."""

from __future__ import annotations

import hashlib
import math
import random

from rollbook.llm.clustering import cluster_digests, cluster_vectors

SCHEMA = "vec_id bigint, embedding array<double>, cluster string, id string"


def plain_clusters(rows, k=8, rounds=10, dims=64):
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows if v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    places = [v for _, v in sorted(whole, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:k]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v: min((apart(v, place), number) for number, place in enumerate(places))
    for _ in range(rounds):
        members = [[] for _ in places]
        for _, v in whole:
            members[nearest(v)[1]].append(v)
        places = [[sum(c) // len(m) for c in zip(*m, strict=True)] if m else place for m, place in zip(members, places, strict=True)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in whole), places


def vectors(rng, n):
    middles = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(5)]
    return [(i, [x + rng.gauss(0, 0.6) for x in rng.choice(middles)], "c", "i") for i in range(n)]


def test_matches_plain_rounds(spark, tmp_path):
    rng = random.Random(2)
    rows = vectors(rng, 300)
    rows += [rows[5]] * 40 + [(900, [0.5] * 64, None, None), (901, [0.5] * 64, None, None)]
    bad = [(1000, None, "", ""), (1001, [], "", ""), (1002, [0.1] * 63, "", ""), (1003, [0.1] * 63 + [None], "", "")]
    bad += [(1004 + i, [0.1] * 63 + [x], "", "") for i, x in enumerate((math.nan, math.inf, -math.inf))]
    table = spark.createDataFrame(rows + bad, SCHEMA).repartition(3)
    found, places = cluster_vectors(table)
    expected, expected_places = plain_clusters(rows)
    assert sorted(map(tuple, found.collect())) == expected
    assert places == expected_places

    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    digests = cluster_digests(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in digests) == expected
    for row in digests:
        assert row.inertia == sum(d for _, _, d in expected)
        assert row.cluster_inertia == sum(d for _, c, d in expected if c == row.cluster)
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, places[row.cluster])).encode()).hexdigest()


def test_ties_equal_vectors_and_few_rows(spark, tmp_path):
    same = [(i, [0.25] * 64, None, None) for i in range(20)]
    found, places = cluster_vectors(spark.createDataFrame(same, SCHEMA))
    assert {(r.cluster, r.distance) for r in found.collect()} == {(0, 0)} and len(places) == 8
    few = vectors(random.Random(1), 3) + [(None, [0.0] * 64, None, None)]
    found, places = cluster_vectors(spark.createDataFrame(few, SCHEMA))
    assert len(places) == 4 and {r.distance for r in found.collect()} == {0}
    table = spark.createDataFrame([], SCHEMA)
    assert cluster_vectors(table)[0].count() == 0
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert cluster_digests(spark, str(tmp_path)).count() == 0
