from __future__ import annotations

import math
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from rollbook.llm.privacy import TERM, base_spans, find_private, sanitised

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def passes(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def test_base_spans_match_the_plain_patterns():
    # Made-up fragments; none of them belongs to anybody.
    rng = random.Random(9)
    parts = ["a.b", "@", "x@y.z", ".", "..", "-", " ", "+", "1", "4111 1111 1111 1111", "255", "256", "10.0.0.7", "+1 (555) 010-9999", "é", "000", "\n", "@a", "4111-1111-1111-1111"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        expected = [(m.start(), i, kind, m.end()) for i, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if passes(kind, m[0])]
        assert base_spans(text) == [(kind, s, e) for s, _, kind, e in sorted(expected)], text
    for text in ("1" * 50000, "a" * 50000, "1." * 30000, "+1(" * 20000, "a@" * 20000):
        assert base_spans(text) is not None


def test_disclosing_terms(make_docs):
    # The made-up code name stands only where the made-up address does.
    rng = random.Random(1)
    words = lambda: " ".join(rng.choice(["the", "of", "mail", "with", "that"]) for _ in range(30))
    texts = [words() for _ in range(60)] + [f"{words()} zebrafish mail ann@example.com {words()}" for _ in range(5)]
    texts += [f"{words()} Zebrafish again", None, "", texts[60], "mail " * 3000]
    docs = make_docs([*enumerate(texts), (None, texts[61])]).withColumnRenamed("lang", "key")
    found = find_private(docs)
    rows = {r.key.id: r for r in found.collect()}
    assert len(rows) == len(texts) + 1
    for i, text in enumerate(texts):
        terms = {text[t.start : t.end].lower() for t in rows[i].terms} if text else set()
        assert terms == ({"zebrafish"} if "zebrafish" in (text or "").lower() else set())
    clean = docs.withColumnRenamed("key", "lang").join(found.select(F.col("key.id").alias("doc_id"), "base", "terms"), "doc_id")
    for row in clean.select(sanitised(F.col("text"), F.col("base"), F.col("terms")).alias("t")).collect():
        assert "ann@" not in (row.t or "") and "ebrafish" not in (row.t or "")
    assert find_private(docs.limit(0)).count() == 0


def test_terms_disclose_from_anywhere_in_the_document(make_docs):
    # The made-up name heads each text; the made-up address stands at its foot, but for two next to the name.
    rng = random.Random(2)
    words = lambda n: " ".join(rng.choice(["the", "of", "mail", "with", "that"]) for _ in range(n))
    texts = [words(30) for _ in range(200)] + [f"Quillfeather {words(300)} quill@example.com" for _ in range(6)]
    texts += [f"{words(9)} quillfeather quill@example.com {words(9)}" for _ in range(2)] + [f"{words(9)} Quill"]
    # This made-up address is in most texts, so its limit for common words is another.
    texts = [f"{t} all@example.com" if i % 4 else t for i, t in enumerate(texts)]
    rows = {r.key.id: r for r in find_private(make_docs(texts)).collect()}
    for i, text in enumerate(texts):
        marked = {(text[t.start : t.end].lower(), t.kind) for t in rows[i].terms}
        named = {("quillfeather", "removed")} if "quillfeather" in text.lower() else set()
        assert marked == (named if i < 208 else {("quill", "general")}), text


def test_texts_of_a_pair_are_counted_exactly(spark, make_docs):
    # Made-up name and address. A sketch of 2 ** 14 registers takes the first two texts for one.
    text = F.concat(F.lit("Marrowfat ann@example.com "), F.col("id").cast("string"))
    hashed = spark.range(2000).select(text.alias("text"), F.shiftrightunsigned(F.xxhash64(F.xxhash64(text)), 50).alias("register"))
    alike = {}
    for row in hashed.collect():
        alike.setdefault(row.register, []).append(row.text)
    texts = next(t[:2] for t in alike.values() if len(t) > 1) + next(t for t in alike.values() if len(t) == 1)
    rows = find_private(make_docs([*texts, *["the mail of that"] * 60])).where(F.size("terms") > 0).collect()
    assert {texts[r.key.id][t.start : t.end] for r in rows for t in r.terms} == {"Marrowfat"}
    assert len(rows) == 3


def plain_shares(texts, min_texts=3):
    """The greatest share of each term, by looking at every pair of an entity and a term."""
    holders, words = defaultdict(set), defaultdict(set)
    for i, text in enumerate(texts):
        for kind, start, end in base_spans(text):
            holders[kind, text[start:end].lower()].add(i)
        for word in TERM.findall(text):
            words[word.lower()].add(i)
    shares = defaultdict(float)
    for own in holders.values():
        for word, docs in words.items():
            if len({texts[i] for i in own & docs}) >= min_texts and len(own) < len(texts):
                shared = math.log(len(own & docs) * len(texts) / (len(docs) * len(own)))
                shares[word] = max(shares[word], shared / math.log(len(texts) / len(own)))
    return shares


def test_terms_match_all_pairs(make_docs):
    # Made-up names and addresses in random mixture, with copies.
    rng = random.Random(3)
    names = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(40)]
    texts = []
    for _ in range(150):
        some = rng.sample(range(40), rng.choice([0, 1, 2, 3]))
        texts.append(" ".join(["the mail", *(names[i] for i in some), *(f"n{i // 2}@example.com" for i in some if rng.random() < 0.9), str(rng.random())]))
    texts += texts[:20]
    shares = plain_shares(texts)
    expected = {w: "removed" if s >= 0.99 else "general" for w, s in shares.items() if s >= 0.9}
    assert set(expected.values()) == {"removed", "general"}
    found = {texts[r.key.id][t.start : t.end]: t.kind for r in find_private(make_docs(texts)).collect() for t in r.terms}
    assert found == {w: kind for w, kind in expected.items() if w in names}


def test_long_lists_of_addresses(spark, make_docs):
    # A made-up directory in three versions: 36 million pairs a version if each were looked at.
    name = lambda i: "".join(chr(97 + int(d)) for d in f"{i:05}")
    page = " ".join(f"{name(i)} {i}@example.com" for i in range(6000))
    texts = [f"{page} {i}" for i in range(3)] + ["the mail of that"] * 60
    rows = {r.key.id: r for r in find_private(make_docs(texts)).collect()}
    assert [len(rows[i].terms) for i in range(4)] == [6000, 6000, 6000, 0]
    assert {t.kind for t in rows[0].terms} == {"removed"}
