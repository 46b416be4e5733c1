from __future__ import annotations

import random
import re

from rollbook.llm.quality import Limits, host_verdicts, judge_documents, measure


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    seen, covered = {}, set()
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i : i + 8]), []).append(i)
    for at in seen.values():
        if len(at) > 1:
            covered |= {i + k for i in at for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), len(lines))


def test_measures_match_a_plain_count():
    rng = random.Random(5)
    for size in [0, 1, 7, 8, 9, 30, 400] * 20:
        text = "".join(rng.choice(["a", "b ", "é\t", "# ", "\n", "\x85", "\xa0x ", " 😀"]) for _ in range(size))
        assert measure(text.encode()) == expected(text)
    assert measure(None) == expected(None)


def test_host_verdicts(spark):
    clean = " ".join(f"word{i}" for i in range(40))
    symbols = " ".join(f"w{i}##" for i in range(40))
    rows = [(i, symbols if i % 10 else clean, "bad") for i in range(100)]
    rows += [(100 + i, symbols if i == 0 else clean, "good") for i in range(100)]
    rows += [(200 + i, clean, f"host{i}") for i in range(50)] + [(300, "too short", "good"), (301, None, None), (None, clean, None), (200, clean, "host0")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").selectExpr("*", "1 AS host", "2 AS failed")
    got = {r.key.id: r.kept for r in judge_documents(docs).collect()}
    assert len(got) == len({r[0] for r in rows})
    for doc, text, host in rows:
        assert got[doc] == (text == clean or (text == symbols and host == "good")), doc
    assert judge_documents(docs.limit(0)).count() == 0


def plain_verdicts(hosts, limit=0.5):
    """Hosts (documents, failures) that are rejected, by the same moments in plain numbers."""
    n, x = sum(h[0] for h in hosts), sum(h[1] for h in hosts)
    mean = x / n
    differ = sum(size * (failed / size - mean) ** 2 for size, failed in hosts) / (mean * (1 - mean)) - (len(hosts) - 1)
    room = n - sum(size**2 for size, _ in hosts) / n - (len(hosts) - 1)
    share = differ / room if room > 1e-9 * n else 0
    if share <= 1e-9:
        return [mean > limit] * len(hosts)
    weight = max(1 / share - 1, 0)
    return [(failed + mean * weight) / (size + weight) > limit for size, failed in hosts]


def test_hosts_with_few_documents_are_not_judged_by_them(spark):
    rng = random.Random(12)
    small = [(1, int(i % 10 == 0)) for i in range(200)]
    mixed = small + [(5, rng.randint(0, 2)) for _ in range(40)] + [(1000, rng.randint(50, 150)) for _ in range(20)] + [(1000, 950)]
    for hosts in (small, mixed, [(3, 3), (3, 0)]):
        rows = [(f"h{i}", k < failed) for i, (size, failed) in enumerate(hosts) for k in range(size)]
        found = {r.host: r.host_rejected for r in host_verdicts(spark.createDataFrame(rows, "host string, failed boolean"), Limits()).collect()}
        assert [found[f"h{i}"] for i in range(len(hosts))] == plain_verdicts(hosts)
    assert not any(plain_verdicts(small))
    verdicts = plain_verdicts(mixed)
    assert verdicts[-1] and not any(verdicts[:-1])
