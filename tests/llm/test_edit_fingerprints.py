"""Fingerprints of invented texts, before and after edits."""

import random

import numpy as np

from fleetwatch.llm import edit_fingerprints as edits


def plain_fingerprint(text):
    """One walk, a step at a time."""
    shared, marks, at = edits.walks(), [0] * edits.SLOTS, 0
    chars = [ord(c) % 255 + 1 for c in text] + [0]
    taken = dict(shared.samples)
    step = 1
    while chars[at]:
        for slot in taken.get(step, ()):
            marks[slot] = int(shared.codes[chars[at], chars[at + 1]])
        at += int(shared.moves[step % edits.PERIOD][chars[at]])
        step += 1
    return marks


def prose(rnd, letters=300, alphabet="abdeimnoäж \0"):
    return "".join(rnd.choice(alphabet) for _ in range(letters))


def test_walks_side_by_side_equal_single_steps():
    rnd = random.Random(5)
    texts = [prose(rnd, rnd.randint(0, 400)) for _ in range(edits.ALONE * 3)] + ["", "é", prose(rnd, 30_000)]
    assert edits.walks().fingerprints(texts).tolist() == [plain_fingerprint(t) for t in texts]


def test_likeness_follows_the_edits():
    rnd = random.Random(6)
    texts = [prose(rnd, 1500, "abcdefghij ") for _ in range(100)]

    def share(change):
        marks = edits.walks().fingerprints(texts + [change(t) for t in texts])
        return float(np.median((marks[:100] == marks[100:]).mean(axis=1)))

    assert share(lambda t: t[:700] + "x" + t[700:]) > 0.95
    assert share(lambda t: t[:50] + t[53:]) > 0.9
    assert 0.55 < share(lambda t: t[:1000] + prose(rnd, 500, "klmnop")) < 0.8
    assert share(lambda t: prose(rnd, 1500, "abcdefghij ")) < 0.1


def test_search_equals_comparing_all_fingerprints(spark):
    rnd = random.Random(7)
    texts = [prose(rnd, 2000, "abcdefghij ") for _ in range(30)]
    docs = [(k, t, 1) for k, t in enumerate(texts)] + [(0, texts[0], 1), (None, None, 1), (40, "", 1)]
    known = edits.with_fingerprints(spark.createDataFrame(docs, "doc_id bigint, text string, mark2 int"),
                                    mark="text")
    assert known.columns == ["doc_id", "mark2", "mark"]
    marks = {r.doc_id: bytes(r.mark) for r in known.collect()}
    assert known.count() == 33 and marks[None] == marks[40] == bytes(edits.SLOTS)
    asked = edits.with_fingerprints(spark.createDataFrame(
        [(t[:900] + "x" + t[900:],) for t in texts[:10]] + [(prose(rnd, 2000),)], "text string"), mark="text")
    found = [(bytes(r.query_mark), bytes(r.mark)) for r in edits.find_alike(asked, known).collect()]

    def like(a, b):
        return (np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)).mean() >= edits.LIKE

    queries = [bytes(r.mark) for r in asked.collect()]
    assert len(found) == len(set(found)) >= 5
    assert set(found) == {(a, b) for a in queries for b in marks.values() if like(a, b)}
    assert edits.find_alike(asked.limit(0), known).count() == 0
