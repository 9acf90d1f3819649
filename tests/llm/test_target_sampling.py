"""Resampling towards a target, against a plain version over small rows."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

from fleetwatch.llm import target_sampling

SCHEMA = "doc_id bigint, text string, score string, rank int"


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def expected(docs, targets, percent):
    """Every document's weight, score and rank, with one sort of all of them."""
    s, t = (Counter(b for x in texts for b in features(x)[1]) for texts in
            ([d[1] for d in docs], targets))
    n_s, n_t = sum(s.values()) + 10000, sum(t.values()) + 10000
    out = []
    for doc_id, text in docs:
        n_words, found = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t)))
                     for b in found)
        h = int(sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        out.append([doc_id, len(found), weight, score, n_words])
    fit = sorted((-r[3], r[0]) for r in out if r[4] >= 20)
    ranks = {d: k + 1 for k, (_, d) in enumerate(fit[:percent * len(fit) // 100])}
    return {r[0]: (*r[1:4], ranks.get(r[0])) for r in out}


def prose(rnd, words, letters="abdeimnoü"):
    """Invented words."""
    return " ".join("".join(rnd.choice(letters) for _ in range(rnd.randint(1, 3)))
                    for _ in range(words))


def test_resampling_equals_a_plain_version(spark):
    rnd = random.Random(3)
    docs = [(k, prose(rnd, rnd.randint(0, 60))) for k in range(300)]
    docs += [(300, None), (301, ""), (302, "A-B_c9\x00É é x"), (303, prose(rnd, 60_000))]
    targets = [prose(rnd, 40, "abd") for _ in range(20)] + [None, ""]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], SCHEMA)
    target = spark.createDataFrame([(x,) for x in targets], "text string")
    for percent in (5, 50, 100):
        got = target_sampling.resample(table, target, percent).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == expected(docs, targets, percent)
        assert len(got) == len(docs)


def test_repeated_rows_ties_and_empty_tables(spark):
    text = " ".join(["same"] * 30)
    table = spark.createDataFrame([(1, text)] * 6 + [(None, text)] * 4, "doc_id bigint, text string")
    target = spark.createDataFrame([("same words",)], "text string")
    got = target_sampling.resample(table, target, percent=30).collect()
    assert len(got) == 10
    assert sorted(r.rank for r in got if r.rank is not None) == [1, 2, 3]
    assert target_sampling.resample(table.limit(0), target).count() == 0
    assert target_sampling.resample(table, target.limit(0)).count() == 10


def test_cutoff_over_the_whole_range(spark):
    values = [-(1 << 62), -5, -5, 0, 7, 7, 7, (1 << 62)]
    rows = spark.createDataFrame([(v,) for v in values], "v bigint")
    for k in range(1, len(values) + 1):
        assert target_sampling.least_drawn(rows, "v", k) == sorted(values)[-k]
