from __future__ import annotations

import random
import re

from rollbook.llm.contamination import contamination


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        theirs = words(item_text)
        n = min(13, len(theirs))
        wanted = {tuple(theirs[i : i + n]) for i in range(len(theirs) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in wanted:
                hit |= set(range(i, i + n))
                found |= {str(item)} - {"None"}
    return len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)


def test_matches_a_plain_search(spark, make_docs):
    rng = random.Random(6)
    word = lambda: rng.choice(["alpha", "Beta", "é", "42", "x_y", "it's"])
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([1, 3, 12, 13, 14, 40, 60, 60, 0])]
    items += [(70, items[5][1]), (None, items[6][1]), (71, None), (5, items[5][1])]
    texts = [None, "", "..."]
    for _ in range(80):
        text = " ".join(rng.choice(["alpha", "gamma", "zeta", "42"]) for _ in range(rng.randint(0, 60)))
        theirs = (rng.choice(items)[1] or "").split(" ")
        start = rng.randint(0, 20)
        texts.append(text + " , " + "\n".join(theirs[start : start + rng.randint(5, 50)]).upper().replace("É", "é"))
    texts.append("alpha " * 30000)
    docs = make_docs([*enumerate(texts), (None, texts[5]), (7, texts[7])])
    for some in (items, [i for i in items if len(words(i[1])) > 12], []):
        table = spark.createDataFrame([(i, t, 1) for i, t in some], "item_id bigint, text string, length int")
        rows = contamination(docs, table).collect()
        assert len(rows) == len(texts) + 2
        for row in rows:
            text = texts[5 if row.key.id is None else row.key.id]
            if len(text or "") < 10000:
                assert (row.n_words, row.n_hit, row["items"], row.contaminated) == expected(text, some)
    assert contamination(docs.limit(0), table).count() == 0
