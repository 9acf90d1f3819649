"""Removal of repeated lines and strings, and near-duplicate groups, against brute force."""

import random

import numpy as np
import pytest

from fleetwatch.llm import line_blocks, near_duplicates, repeated_strings

DOCS = "doc_id bigint, text string"


def prose(rnd, words):
    """Invented words; no real text is needed."""
    return " ".join("".join(rnd.choice("abdeimnoé") for _ in range(rnd.randint(2, 8)))
                    for _ in range(words))


def strings_by_hand(rows, depth=repeated_strings.DEPTH):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - depth + 1):
            if raw[i:i + depth] in seen:
                gone[i:i + depth] = True
            seen.add(raw[i:i + depth])
        out[doc_id] = bytes(b for b, g in zip(raw, gone) if not g)
    return out


def test_strings_equal_brute_force(spark):
    rnd = random.Random(5)
    passages = [prose(rnd, 40) for _ in range(5)]
    rows = [(d, " ".join(rnd.choice([prose(rnd, rnd.randint(1, 40)), rnd.choice(passages),
                                     rnd.choice(passages)[rnd.randint(0, 50):]])
                         for _ in range(rnd.randint(0, 8)))) for d in range(80)]
    rows += [(100, None), (101, ""), (102, "a" * 3000), (103, "b" * 99), (104, rows[3][1]),
             (105, rows[3][1]), (106, prose(rnd, 60_000) + passages[0])]
    got = repeated_strings.remove_repeats(spark.createDataFrame(rows, DOCS).repartition(3)).collect()
    expected = strings_by_hand([(d, t or "") for d, t in rows])
    assert {r.doc_id: bytes(r.kept) for r in got} == expected
    assert all(r.n_removed == r.n_bytes - len(r.kept) == sum(b - a for a, b in r.spans) for r in got)


def test_strings_of_odd_rows(spark):
    text = prose(random.Random(1), 50)
    rows = [(None, text), (1, text), (1, text), (2, text)]
    got = repeated_strings.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, len(r.kept) > 0) for r in got) == [
        (0, True), (1, True), (1, True), (2, False)]
    assert repeated_strings.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_repeated_rows_of_different_batches_count_once(spark):
    rnd = random.Random(3)
    shared = prose(rnd, 60)
    first, second = prose(rnd, 40) + shared, prose(rnd, 40) + shared[7:]
    rows = [(1, first), (1, first), (2, second), (2, second)]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    kept = []
    for records in ("1", before):
        spark.conf.set(size, records)
        got = repeated_strings.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()
        kept.append(sorted((r.doc_id, bytes(r.kept)) for r in got))
    expected = strings_by_hand(dict(rows).items())
    assert kept[0] == kept[1] == sorted((d, expected[d]) for d, _ in rows)


def test_repeated_blocks_are_cut_from_the_later_document(spark):
    rnd = random.Random(2)
    first, second = ([prose(rnd, 12) for _ in range(5)] for _ in range(2))
    own = [prose(rnd, 30) for _ in range(6)]
    short = prose(rnd, 5)
    rows = [
        (1, "\n".join([short, *first, own[0], *second])),
        (2, "\n".join([short, own[1], *second, own[2], "", *first])),   # changed places
        (3, "\n".join([own[3], " " + first[0] + "\r", "", *first[1:3]])),  # white space differs
        (4, short + "\n" + own[4]),                                     # shares a short line only
        (5, "\n".join([short, own[1], *second, own[2], "", *first])),   # a copy
        (6, None), (7, ""), (None, first[0])]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS + ", `a.b` string, cuts int")
    got = {r.doc_id: r for r in line_blocks.remove_repeated_blocks(docs).collect()}
    assert got[1].text == rows[0][1] and got[4].text == rows[3][1] and got[None].text == first[0]
    assert got[2].text == "\n".join([short, own[1], own[2], ""])
    assert got[3].text == own[3] and got[3].removed_lines == 4
    assert got[5].text == "" and got[6].text is None and got[7].text == ""
    kept = line_blocks.without_repeated_blocks(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3, 4, 6, 7, None}
    assert line_blocks.remove_repeated_blocks(docs.limit(0)).count() == 0


def test_rows_of_one_document_id_or_of_none_are_compared(spark):
    rnd = random.Random(7)
    a, b, c, own = (prose(rnd, 40) for _ in range(4))
    rows = [(1, a), (1, a), (1, a + "\n" + own), (2, b), (None, b), (None, c), (None, c)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    got = line_blocks.remove_repeated_blocks(docs).collect()
    left = [line for r in got for line in r.text.split("\n") if line]
    assert len(got) == len(rows) and sorted(left) == sorted([a, b, c, own])
    assert {r.text for r in got if r.doc_id == 2} == {b}


def test_every_shared_run_is_found():
    rnd = np.random.default_rng(3)
    for _ in range(300):
        a, b = (rnd.integers(0, 6, rnd.integers(1, 25)) for _ in range(2))
        words = np.arange(6) * 3 + 4
        gone = np.zeros(len(a), bool)
        for i, j in line_blocks.common_blocks(a, words[a], b, words[b]):
            gone[i:j] = True
            assert any((a[i:j] == b[k:k + j - i]).all() for k in range(len(b) - (j - i) + 1))
        for i in range(len(a)):
            for j in range(i + 1, len(a) + 1):
                if words[a[i:j]].sum() >= line_blocks.MIN_WORDS and any(
                        (a[i:j] == b[k:k + j - i]).all() for k in range(len(b) - (j - i) + 1)):
                    assert gone[i:j].all()


def groups_by_hand(marks):
    root = dict(zip(marks, marks))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in marks:
        for b in marks:
            if (a ^ b).bit_count() <= near_duplicates.RADIUS:
                root[find(a)] = find(b)
    return {m: find(m) for m in marks}


def test_near_duplicate_groups_equal_brute_force(spark):
    rnd = random.Random(4)
    texts = [prose(rnd, 90) for _ in range(20)]
    for text in texts[:12]:
        for _ in range(4):
            words = text.split()
            words[rnd.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [texts[0].upper().replace("É", "é"), "", " \n", "one", "one two three"]
    rows = [*enumerate(texts), (500, None), (501, texts[1]), (501, texts[1])]
    marks = {d: near_duplicates.fingerprint(t or "") for d, t in rows}
    group = groups_by_hand(sorted(set(marks.values())))
    first = {}
    for d in sorted(marks):
        first.setdefault(group[marks[d]], d)
    docs = spark.createDataFrame(rows, DOCS)
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    assert all(r.component_id == first[group[marks[r.doc_id]]] for r in got)
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert {r.doc_id for r in kept.collect()} == set(first.values())
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [(0, 63), (12, 13), (5, 5), (25, 51)])
def test_some_mask_ignores_any_two_bits(bits):
    flipped = sum({1 << b for b in bits})
    assert any(m & flipped == 0 for m in near_duplicates.covering_masks())


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rnd = random.Random(6)
    a, b, c, d = (prose(rnd, 60) for _ in range(4))
    rows = [(1, a), (5, a), (5, b), (7, c), (7, c), (None, c), (None, d), (None, d)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], DOCS + ", `a.b` string").repartition(3)
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id or 0, r.text) for r in kept.collect())) == sorted(
        [(1, a), (5, b), (7, c), (0, d)])
