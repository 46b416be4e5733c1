from __future__ import annotations

import random
from collections import defaultdict

from rollbook.llm.line_dedup import drop_shared_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(texts):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    owners = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            owners[key(line)].add(i)
    out = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        gone = lambda line: len(key(line)) >= 10 and len(owners[key(line)]) > 1 and min(owners[key(line)]) != i
        kept = [line for line in lines if not gone(line)]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_matches_a_plain_count(make_docs):
    rng = random.Random(3)
    pool = ["Shared line %d here" % i for i in range(6)] + ["short", "", "  SHARED line 1 here\t", "École du matin", "école du matin", "a" * 5000]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(0, 9))) for _ in range(60)] + [None, "", "\n\n"]
    got = {r.document.doc_id: (r.kept_text, r.n_lines, r.n_dropped) for r in drop_shared_lines(make_docs(texts)).collect()}
    assert got == expected(texts)


def test_null_ids_repeated_rows_and_clashing_columns(make_docs):
    rows = [(None, "a line that is shared"), (1, "a line that is shared"), (1, "a line that is shared"), (2, "a line that is shared")]
    docs = make_docs(rows).withColumnsRenamed({"lang": "key", "source": "lines"})
    got = sorted((r.document.doc_id or -1, r.kept_text) for r in drop_shared_lines(docs).collect())
    assert got == [(-1, ""), (1, "a line that is shared"), (1, "a line that is shared"), (2, "")]


def test_empty_table(make_docs):
    assert drop_shared_lines(make_docs([])).count() == 0
