"""Tokenizing and word counting."""

from collections import Counter

from fleetwatch.functions.text import split_tokens, word_count_line
from fleetwatch.plans.text import tokens, word_count


def test_separators_and_empty_tokens(spark):
    lines = spark.createDataFrame(
        [(1, 1, "a  b "), (1, 2, ""), (1, 3, "x\r\ny\rz\nw"), (1, 4, "tab\there"),
         (1, 5, "Word word word,")], "doc_id long, line_no long, line string")
    got = {(r.line_no, r.position): r.token for r in tokens(lines).collect()}
    assert [got[(1, i)] for i in range(1, 5)] == ["a", "", "b", ""]
    assert got[(2, 1)] == "" and (2, 2) not in got
    assert [got[(3, i)] for i in range(1, 5)] == ["x", "y", "z", "w"]
    assert got[(4, 1)] == "tab\there"
    assert [got[(5, i)] for i in range(1, 4)] == ["Word", "word", "word,"]


def test_word_count_matches_python(spark):
    # made-up text lines for the test
    text = ["the cat  sat", "The cat's hat ", "", "café café", "été été"]
    lines = spark.createDataFrame([(1, i, t) for i, t in enumerate(text)],
                                  "doc_id long, line_no long, line string")
    got = {r.word: r["count"] for r in word_count(lines).collect()}
    import re
    expected = Counter(tok for t in text for tok in re.split("\r\n|[ \r\n]", t))
    assert got == dict(expected)
    assert sum(got.values()) == sum(expected.values())


def test_word_count_line_escaping(spark):
    df = spark.createDataFrame([("it's", 2), ("back\\slash", 1)], "word string, count long")
    got = [r[0] for r in df.select(word_count_line("word", "count")).collect()]
    assert got == ["('it\\'s', 2)", "('back\\\\slash', 1)"]


def test_split_tokens_keeps_trailing_empty(spark):
    df = spark.createDataFrame([("a b ",)], "line string")
    assert df.select(split_tokens("line")).first()[0] == ["a", "b", ""]
