from __future__ import annotations

import random

import numpy as np
import pandas as pd
import xxhash

from rollbook.llm import simhash
from rollbook.llm.components import connected


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(str.maketrans("\t\n\x0b\x0c\r", " " * 5)).split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius=4):
    """Smallest reachable id by comparing all pairs."""
    group = {i: i for i in prints}
    for _ in prints:
        for i, p in prints.items():
            group[i] = min(group[j] for j, q in prints.items() if (p ^ q).bit_count() <= radius)
    return group


def test_components_match_all_pairs(make_docs):
    rng = random.Random(4)
    base = ["Word%d" % rng.randint(0, 50) for _ in range(300)]
    texts = [None, "", " \t", "one", "One", "two words", "é\x85x É"]
    for _ in range(60):
        words = list(base) if rng.random() < 0.6 else [str(rng.random()) for _ in range(40)]
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    docs = make_docs([*enumerate(texts), (None, texts[9]), (8, texts[8])])
    expected = plain_components(prints)
    for most in (20_000, 5):
        rows = simhash.near_duplicates(docs, most_in_shard=most).collect()
        assert len(rows) == len(texts) + 2
        for row in rows:
            if row.key.id is None:
                assert row.component is None
            else:
                assert row["print"] % (1 << 64) == prints[row.key.id]
                assert row.component == expected[row.key.id]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_trees_find_every_neighbour():
    rng = np.random.default_rng(1)
    prints = np.unique(rng.integers(0, 1 << 62, 40, dtype=np.uint64)[:, None] ^ (np.uint64(1) << rng.integers(0, 64, (40, 12), dtype=np.uint64)))
    rows = pd.DataFrame({"node": np.arange(len(prints)), "print": prints.view(np.int64), "shard": prints.view(np.int64) % 3})
    trees = simhash.Trees(rows["shard"].to_numpy(), prints)
    got = {(int(a), int(b)) for x, y in trees.near(np.arange(len(prints)), 4) for a, b in zip(x, y, strict=True)}
    shard = rows["shard"].tolist()
    assert got == {(i, j) for i in range(len(prints)) for j in range(i) if shard[i] == shard[j] and int(prints[i] ^ prints[j]).bit_count() <= 4}


def test_connected(spark):
    path = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 150), (200, 100)]
    got = {r.node: r.component for r in connected(spark.createDataFrame(path, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in [*range(100, 140), 150, 200]}
