"""Removed passages against comparing every window; all texts are made up."""

from __future__ import annotations

import random
from hashlib import sha256

from rollbook.llm import passages
from rollbook.llm.passages import drop_passages, passage_digests


def expected(rows, length=50):
    words = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, own in words:
        for at in range(len(own) - length + 1):
            window = tuple(own[at : at + length])
            first[window] = min(first.get(window, i), i)
    out = []
    for i, own in words:
        gone = set()
        for at in range(len(own) - length + 1):
            if first[tuple(own[at : at + length])] < i:
                gone |= set(range(at, at + length))
        out.append((i, len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode()))
    return sorted(out)


def made():
    rng = random.Random(9)
    text = lambda n: "".join(rng.choice(["the", "é", "of", "x", "Ç.", "1"]) + rng.choice([" ", " ", "\n", " \t"]) for _ in range(n))
    base = text(900).split()
    texts = [None, "", " \n", "one", "so " * 49, "so " * 50, "so " * 51, "so " * 300, " ".join(base), " ".join(base)]
    for _ in range(80):
        at = rng.randrange(850)
        part = base[at : at + rng.randint(40, 200)]
        for _ in range(rng.choice([0, 0, 1, 3])):
            part[rng.randrange(len(part))] = "changed"
        texts.append(text(rng.randint(0, 60)) + " " + " ".join(part) + " " + text(rng.randint(0, 60)))
    rng.shuffle(texts)
    return list(enumerate(texts)) + [(7, texts[30]), (7, texts[31])]


def test_matches_comparing_every_window(spark, make_docs, tmp_path):
    rows = made()
    docs = make_docs(rows).selectExpr("*", "1 AS key", "2 AS runs", "3 AS place")
    got = sorted((r.document.doc_id, r.n_words, r.n_removed, r.kept) for r in drop_passages(docs).collect())
    assert got == expected(rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    digests = sorted((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in passage_digests(spark, str(tmp_path)).collect())
    assert digests == sorted((i, n, gone, sha256(kept.encode()).hexdigest()) for i, n, gone, kept in expected(rows))


def test_a_full_sketch_and_small_pieces_lose_nothing(make_docs, monkeypatch):
    monkeypatch.setattr(passages, "CELLS", 1 << 15)
    rows = made()
    got = sorted((r.document.doc_id, r.n_words, r.n_removed, r.kept) for r in drop_passages(make_docs(rows)).collect())
    assert got == expected(rows)


def test_rows_without_an_id_come_last_and_empty_table(make_docs):
    text = " ".join(f"word{i}" for i in range(60))
    docs = make_docs([(None, text), (None, text), (3, text), (3, text), (4, "new " + text)])
    got = sorted((r.document.doc_id or 99, r.n_removed) for r in drop_passages(docs).collect())
    assert got == [(3, 0), (3, 0), (4, 60), (99, 60), (99, 60)]
    assert drop_passages(docs.limit(0)).count() == 0


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    import numpy as np
    import pyarrow as pa

    rng = random.Random(1)
    texts = pa.array([b" ".join(b"w%d" % rng.randrange(99) for _ in range(3000)), b"", b"x" * 5000 + b" y"], pa.binary())
    whole = passages.Words(texts).runs(50)
    monkeypatch.setattr(passages, "TOGETHER", 512)
    pieces = passages.Words(texts).runs(50)
    assert all(np.array_equal(whole[name], pieces[name]) for name in whole)
