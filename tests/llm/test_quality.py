"""The learned score on held-out rows, and the rules against a plain count."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from fleetwatch.llm import quality_model, quality_rules

DOCS = "doc_id bigint, text string, score string"


def sample(rnd, good):
    """Invented prose, or invented junk of symbols and repeated words."""
    words = [rnd.choice(["the", "gate", "reads", "a", "value", "of", "every", "sensor", "and",
                         "reports", "it", "within", "seconds"]) for _ in range(rnd.randint(5, 150))]
    if good:
        return " ".join(words).capitalize() + "."
    return rnd.choice([" ".join(w + "$$$" for w in words), "buy now " * len(words),
                       " ".join(words).upper() + "!!!"])


def test_score_tells_good_from_bad_on_held_out_rows(spark):
    rnd = random.Random(6)
    labels = [(d, int(rnd.random() < 0.6)) for d in range(600)]
    docs = spark.createDataFrame([(d, sample(rnd, y), "x") for d, y in labels], DOCS)
    table = spark.createDataFrame([*labels, (None, 1), (5, None), (9999, 0)],
                                  "doc_id bigint, quality int")
    model = quality_model.train(docs, table)
    got = quality_model.score_documents(docs, model).collect()
    held = [r for r in got if r.held_out]
    assert 60 < len(held) < 180
    assert sum(r.predicted == labels[r.doc_id][1] for r in held) > 0.95 * len(held)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    kept = quality_model.keep_good(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(r.predicted for r in got)
    odd = spark.createDataFrame([(None, None, None), (1, "", None), (1, "", None)], DOCS)
    assert quality_model.score_documents(odd, model).where("score IS NOT NULL").count() == 3


def test_training_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, "a b", "")], DOCS)
    model = quality_model.train(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert quality_model.score_documents(docs, model).first().score == 0.5


WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall


def counted(text):
    words = WORDS(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1
                for k in range(3)}
    lines = [x for x in text.split("\n") if WORDS(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_rule_counts_equal_plain_counts(spark):
    rnd = random.Random(7)
    texts = ["", None, " \t\n", "a b c", "a b c a b c", "x x x x x", "ü 🙂 ## é b\n\n#", "l\nl\n\nl\nm",
             "the sensor reads " * 3000,
             *[" ".join(rnd.choice("abc") for _ in range(rnd.randint(0, 40))) for _ in range(40)],
             *[sample(rnd, rnd.random() < 0.5) for _ in range(40)]]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS)
    for r in quality_rules.judge(docs).collect():
        expected = counted(texts[r.doc_id] or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 50 or 2 * expected[4] > expected[0])
        assert not (r.base_failed and r.kept)
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_repeated_words_of_a_very_long_text(spark):
    text = " ".join(map(str, range(4_000_000))) + " a b c a b c"
    counts = spark.createDataFrame([(text,)], "text string").select(
        quality_rules.let(F.split("text", " "), quality_rules.repeated_words).alias("n"))
    assert counts.first().n == 6


def test_rules_keep_prose_and_reject_junk(spark):
    rnd = random.Random(8)
    prose = " ".join("".join(rnd.choice("aeinrst") for _ in range(rnd.randint(2, 9))) + " the"
                     for _ in range(60))
    junk = " ".join(w + "$$$" for w in prose.split())
    docs = spark.createDataFrame([(1, prose, ""), (2, junk, ""), (3, prose.upper(), "")], DOCS)
    assert {r.doc_id: r.kept for r in quality_rules.judge(docs).collect()} == {
        1: True, 2: False, 3: False}
