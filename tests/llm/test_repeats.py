from __future__ import annotations

import random
from collections import Counter

from rollbook.llm.repeats import drop_repeats


def expected(texts, length=200):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        out.append((bytes(b for b, g in zip(d, gone, strict=True) if not g), sum(gone), spans))
    return out


def test_matches_counting_every_string(make_docs):
    rng = random.Random(8)
    words = lambda n: " ".join(rng.choice(["th", "ing", "é", "on", "er", "a", "Ç."]) for _ in range(n))
    base = words(900)
    texts = [None, "", "x" * 199, "y" * 200, "z" * 201, "ab" * 300, base, base]
    for _ in range(60):
        a = rng.randint(0, 1500)
        texts.append(words(rng.randint(0, 90)) + base[a : a + rng.randint(150, 500)] + words(rng.randint(0, 90)))
    texts += [texts[20], base[:199], base[5:206]]
    ids = [*range(len(texts))]
    rows = drop_repeats(make_docs([*zip(ids, texts, strict=True)])).collect()
    got = {r.document.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in rows}
    assert got == dict(enumerate(expected(texts)))


def test_repeated_rows_null_ids_and_empty_table(make_docs):
    text = " ".join(f"word{i}" for i in range(80))
    docs = make_docs([(1, text), (1, text), (None, "only " + text[::-1]), (2, None)])
    got = sorted((r.document.doc_id or 0, r.n_removed) for r in drop_repeats(docs).collect())
    assert got == [(0, 0), (1, len(text)), (1, len(text)), (2, 0)]
    assert drop_repeats(docs.limit(0)).count() == 0
