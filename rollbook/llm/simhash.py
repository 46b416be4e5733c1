"""Near-duplicate documents by SimHash fingerprints and BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from rollbook.llm.common import UPPER, read_documents, row_key, saved
from rollbook.llm.components import connected

LOWER_CASE = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())
#: Shingles whose bits are counted at once.
BLOCK = 100_000


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a text: bits set in over half the hashes of its shingles."""
    words = (text or b"").translate(LOWER_CASE).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    bounds = zip(starts[: len(words) - span].tolist(), ends[span:].tolist(), strict=True)
    n = len(words) - span
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in bounds), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        octets = hashes[at : at + BLOCK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(sum(1 << bit for bit in np.flatnonzero(2 * counts > n).tolist()))


def fingerprints(text: str, shingle_words: int) -> Column:
    """The SimHash of a text column as a signed long."""

    def each(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t.as_py(), shingle_words) for t in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return F.arrow_udf(each, LongType())(F.col(text).cast("binary"))


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


class Trees:
    """A BK-tree for each shard of fingerprints.

    The children of a node are keyed by their distance to it (0 to 64). All trees grow
    together, one level at a time: the first fingerprint in each place becomes a node.
    """

    def __init__(self, shards: np.ndarray, prints: np.ndarray):
        self.prints = prints
        _, first, place = np.unique(shards, return_index=True, return_inverse=True)
        self.root = first[place]
        at, left = self.root.copy(), np.arange(len(prints))
        keys, children = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(left := left[left != at[left]]):
            key = at[left] * 65 + distance(prints[left], prints[at[left]])
            found, first, place = np.unique(key, return_index=True, return_inverse=True)
            keys.append(found)
            children.append(left[first])
            at[left] = left[first][place]
        order = np.argsort(np.concatenate(keys))
        self.keys, self.children = np.concatenate(keys)[order], np.concatenate(children)[order]

    def near(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, node) within ``radius``, following only edges that can lead there."""
        nodes = self.root[queries]
        while len(queries):
            apart = distance(self.prints[queries], self.prints[nodes])
            hit = (apart <= radius) & (nodes < queries)
            yield queries[hit], nodes[hit]
            low = np.searchsorted(self.keys, nodes * 65 + np.maximum(apart - radius, 0))
            high = np.searchsorted(self.keys, nodes * 65 + np.minimum(apart + radius, 64), "right")
            n = high - low
            edge = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            queries, nodes = np.repeat(queries, n), self.children[edge]


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the groups that the pairs (a, b) link one label, the smallest member."""
    while True:
        x, y = labels[a], labels[b]
        differ = x != y
        if not differ.any():
            return
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels != labels[labels]).any():
            labels[:] = labels[labels]


def shard_links(rows: pd.DataFrame, radius: int, most_pairs: int = 2_000_000) -> pd.DataFrame:
    """Links (a, b) that join every node to the smallest one it reaches inside its shard."""
    rows = rows.sort_values("node", ignore_index=True)
    prints = rows["print"].to_numpy(np.int64).view(np.uint64)
    shards, sizes = np.unique(rows["shard"].to_numpy(), return_inverse=True, return_counts=True)[1:]
    trees, labels = Trees(shards, prints), np.arange(len(rows))
    load = np.cumsum(sizes[shards]) // most_pairs
    for some in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(load)) + 1):
        for a, b in trees.near(some, radius):
            merge(labels, a, b)
    nodes = rows["node"].to_numpy()
    linked = labels != np.arange(len(rows))
    return pd.DataFrame({"a": nodes[linked], "b": nodes[labels[linked]]})


def sharded(prints: DataFrame, n: int, radius: int, most_in_shard: int) -> DataFrame:
    """Put each fingerprint in shards so that any two within ``radius`` bits share one.

    The 64 bits are cut into ``radius + same`` blocks; two such fingerprints agree in
    ``same`` of them at least, so there is a shard for each choice of ``same`` blocks and
    each content. ``same`` grows with ``n`` so that shards of spread fingerprints stay
    small. A shard above ``most_in_shard`` is cut in parts, and each pair of parts is a
    shard of its own.
    """
    same = next(s for s in range(1, 65 - radius) if n >> 64 * s // (radius + s) <= 200)
    edges = [64 * i // (radius + same) for i in range(radius + same + 1)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(blocks, same)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shard = [F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)]
    spread = prints.select("node", "print", F.explode(F.array(*shard)).alias("shard"))
    large = saved(
        spread.groupBy("shard")
        .count()
        .where(F.col("count") > most_in_shard)
        .select("shard", F.ceil(F.col("count") / most_in_shard).alias("parts")),
        "large_shards",
    )
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    other = F.explode(F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != F.col("part")))
    whole = spread.join(large, "shard", "left_anti").select("node", "print", "shard")
    cut = (
        spread.join(large, "shard")
        .withColumn("part", part)
        .select("node", "print", "shard", "part", other.alias("other"))
        .select("node", "print", F.xxhash64("shard", F.least("part", "other"), F.greatest("part", "other")).alias("shard"))
    )
    return whole.union(cut)


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    radius: int = 4,
    most_in_shard: int = 20_000,
) -> DataFrame:
    """The ``print`` (long) and ``component`` of each row of ``docs``, with its ``key``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked; the
    component is the smallest document id reachable. Equal fingerprints are compared once,
    as the smallest id that has them. ``key`` is the row's
    :func:`~rollbook.llm.common.row_key`.

    Texts without words, null or empty, have fingerprint zero and are linked like others.
    A row with a null id links nothing and its component is null. Repeated rows get equal
    results. Columns other than the two named ones are not read.
    """
    printed = saved(
        docs.select(row_key(F.col(id_col).cast("long"), text_col).alias("key"), fingerprints(text_col, shingle_words).alias("print")),
        "fingerprints",
    )
    prints = saved(
        printed.where("key.id is not null").groupBy("print").agg(F.min("key.id").alias("node")), "different_fingerprints"
    )
    n = prints.count()
    rows = sharded(prints, n, radius, most_in_shard)
    n_tasks = max(1, n * 15 // 100_000)
    links = rows.groupBy(F.pmod("shard", F.lit(n_tasks)).alias("task")).applyInPandas(
        lambda group: shard_links(group, radius), "a bigint, b bigint"
    )
    components = connected(links)
    classes = saved(
        prints.join(components, prints["node"] == components["node"], "left").select(
            "print", F.coalesce(components["component"], prints["node"]).alias("component")
        ),
        "fingerprint_components",
    )
    return printed.join(classes, "print", "left").select(
        "key", "print", F.when(F.col("key.id").isNotNull(), F.col("component")).alias("component")
    )


def near_duplicate_components(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and component of each row of ``documents``."""
    return near_duplicates(read_documents(spark, tables)).select(
        F.col("key.id").alias("doc_id"),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
