"""The digest tables over whole ``documents`` and ``pages``, against plain Python over the same made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from array import array
from collections import Counter

import pytest
import xxhash
from tokenizers import Tokenizer

from rollbook.llm import archive, chunked_bpe, contamination, line_dedup, privacy, quality, repeats, simhash, token_files
from tests.llm.conftest import DOCS
from tests.llm.test_repeats import expected as without_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Addresses and numbers are made up.
ODD = ["a.b@example.org", "x@y", "10.0.0.1", "10.0.0.256", "4111 1111 1111 1111", "4111 1111 1111 1112", "+49 (30) 1234-5678", "+1 2", "École", "#*$", "42"]


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(5)
    some = [f"Word{i}" for i in range(300)] + ODD * 3
    say = lambda n: " ".join(rng.choice(some) for _ in range(n))
    lines, items = [say(12) for _ in range(15)], [("b2", say(30)), ("b10", say(13)), ("b1", "Short Item here"), ("b3", None)]
    texts = [None, "", " \n\t", "one", "short item HERE", say(400)]
    for _ in range(70):
        parts = [say(rng.randint(0, 25)) for _ in range(3)] + rng.sample(lines, 2) + ([rng.choice(items[:3])[1]] if rng.random() < 0.3 else [])
        rng.shuffle(parts)
        texts.append(rng.choice(["\n", "\n \n"]).join(parts))
    texts += [texts[10], texts[11] + "!", texts[5]]
    folder = tmp_path_factory.mktemp("corpus")
    docs = {3 * i + 1: text for i, text in enumerate(texts)}
    rows = [(i, t, "en", f"host{i % 4}", len(t or "")) for i, t in docs.items()]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), docs, dict(items)


def found(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: tuple(r)[1:] for r in rows}


def test_fingerprints(spark, corpus):
    folder, docs, _ = corpus
    prints = {}
    for i, text in docs.items():
        words = WORD.findall((text or "").translate(PLAIN))
        hashes = [xxhash.xxh64(" ".join(words[a : a + 4]).encode(), seed=42).intdigest() for a in range(max(len(words) - 3, min(len(words), 1)))]
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {i: i for i in docs}
    for _ in docs:
        before = dict(group)
        for i, one in prints.items():
            group[i] = min(group[j] for j, other in prints.items() if (one ^ other).bit_count() <= 4)
        if group == before:
            break
    assert found(simhash.near_duplicate_components(spark, folder), "fingerprint", "component_id") == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_base_spans_of_personal_data(spark, corpus):
    folder, docs, _ = corpus
    digits = lambda text: re.sub("[^0-9]", "", text)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    expected = {}
    for i, text in docs.items():
        spans = [(m.start(), k, f"{name}:{m.start()}:{m.end()}") for k, (name, (pattern, good)) in enumerate(kinds.items()) for m in re.finditer(pattern, text or "") if good(m[0])]
        counts = Counter(k for _, k, _ in spans)
        expected[i] = (*(counts[k] for k in range(4)), sha(",".join(s for *_, s in sorted(spans))))
    got = found(privacy.private_spans(spark, folder), "n_email", "n_ip", "n_card", "n_phone", "base_sha256")
    assert got == expected and all(any(row[k] for row in got.values()) for k in range(4))


def test_base_measures_of_quality(spark, corpus):
    folder, docs, _ = corpus
    expected = {}
    for i, text in docs.items():
        words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = [tuple(words[a : a + 8]) for a in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {a + k for a, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
                       len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    rows = found(quality.quality_verdicts(spark, folder), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    assert {i: row[:-1] for i, row in rows.items()} == expected
    assert not any(kept and failed for *_, failed, kept in rows.values())


def test_shared_lines(spark, corpus):
    folder, docs, _ = corpus
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(PLAIN)
    first, holders = {}, Counter()
    for i, text in docs.items():
        for k in {key(line) for line in (text or "").split("\n")}:
            first.setdefault(k, i)
            holders[k] += 1
    expected = {}
    for i, text in docs.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(k := key(line)) < 10 or holders[k] < 2 or first[k] == i]
        expected[i] = len(lines), len(lines) - len(kept), sha("\n".join(kept))
    assert found(line_dedup.line_dedup_digests(spark, folder), "n_lines", "n_dropped", "kept_sha256") == expected


def test_benchmark_passages(spark, corpus):
    folder, docs, items = corpus
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(PLAIN))
    windows = {item: {tuple(w[a : a + 13]) for a in range(max(len(w) - 12, 1))} for item, text in items.items() if (w := words(text))}
    expected = {}
    for i, text in docs.items():
        own, hit, met = words(text), set(), set()
        for item, wanted in windows.items():
            for size in {len(w) for w in wanted}:
                for a in range(len(own) - size + 1):
                    if tuple(own[a : a + size]) in wanted:
                        hit |= set(range(a, a + size))
                        met.add(item)
        expected[i] = len(own), len(hit), len(met), sha(",".join(sorted(met))), bool(hit) and 20 * len(hit) >= len(own)
    got = found(contamination.contaminated_documents(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert got == expected and any(row[-1] for row in got.values())


def test_tokens(spark, corpus):
    folder, docs, _ = corpus
    tokenizer = lambda name: Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    byte, word = tokenizer("byte_bpe_50k.json"), tokenizer("word_bpe_49k.json")
    start, files, digests = 0, {}, {}
    for i, text in docs.items():
        ids = [*byte.encode(text or "", add_special_tokens=False).ids, 0]
        files[i] = start, len(ids), zlib.crc32(array("I", ids).tobytes())
        start += len(ids)
        ids = word.encode(text or "", add_special_tokens=False).ids
        digests[i] = len(ids), sha(array("I", ids).tobytes()), sha(word.decode(ids, skip_special_tokens=False))
    assert found(token_files.token_file_digests(spark, folder), "start", "n_tokens", "ids_crc32") == files
    assert found(chunked_bpe.encoding_digests(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == digests


def test_repeated_strings(spark, corpus):
    folder, docs, _ = corpus
    expected = {i: (len((t or "").encode()), n, spans, sha(kept)) for (i, t), (kept, n, spans) in zip(docs.items(), without_repeats(docs.values()), strict=True)}
    assert found(repeats.repeat_digests(spark, folder), "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_whole_records_of_pages(spark, tmp_path):
    pages = [(7, "http://a/7", "<p>same</p>" * 20), (2, "http://a/2", "<p>same</p>" * 20), (5, None, None)]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    made = archive.read_archive(spark, archive.write_archive(spark.createDataFrame(pages, "page_id bigint, url string, html string"), f"{tmp_path}/archive"))
    records = {r.page_id: bytes(r.record) for r in made.collect()}
    got = {r.page_id: (r.record_bytes, r.record_sha256, r.record_type) for r in archive.archived_pages(spark, str(tmp_path)).collect()}
    assert got == {i: (len(record), sha(record), "revisit" if i == 7 else "response") for i, record in records.items()}
