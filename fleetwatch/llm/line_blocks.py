"""Passages that documents repeat line by line, deleted from all but the first of them.

A run of whole lines with ``MIN_WORDS`` words or more is rare enough to tell that two
documents overlap.  Each document is paired with the first one that holds such a run,
so a passage that thousands of documents share gives one pair for each of them and not
one for every two.  The two are then aligned as in patience diff, and the aligned blocks
are deleted from the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .tables import numbered, stored, text_or_empty, text_slices

MIN_WORDS = 20


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def runs(lines: np.ndarray, words: np.ndarray) -> list[tuple[int, int, int]]:
    """The shortest runs of at least ``MIN_WORDS`` words from and up to every line.

    As (hash, first line, line after the last).
    """
    total = np.append(0, np.cumsum(words))
    starts = np.arange(len(lines))
    after = np.searchsorted(total, total[:-1] + MIN_WORDS)
    before = np.searchsorted(total, total[1:] - MIN_WORDS, side="right") - 1
    ends = sorted({*zip(starts[after <= len(lines)].tolist(), after[after <= len(lines)].tolist()),
                   *zip(before[before >= 0].tolist(), (starts + 1)[before >= 0].tolist())})
    return [(signed(xxh64_intdigest(lines[a:b].tobytes())), a, b) for a, b in ends]


def line_table(rows: DataFrame) -> DataFrame:
    """(place, lines, words, numbers, runs): the lines with words, as hashes."""
    source = rows.select("place", text_or_empty("row.text").alias("text"))
    kind = source.schema["place"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            found = []
            for text in piece.column("text").to_pylist():
                all_lines = [x.strip() for x in text.split("\n")]
                numbers = [i for i, x in enumerate(all_lines) if x]
                lines = np.array([signed(xxh64_intdigest(all_lines[i])) for i in numbers], np.int64)
                words = np.array([len(all_lines[i].split()) for i in numbers], np.int64)
                found.append((lines, words, numbers,
                              list({h for h, _, _ in runs(lines, words)}) if len(lines) else []))
            yield pa.record_batch({
                "place": piece.column("place"),
                **{c: pa.array(x, pa.list_(pa.int64()))
                   for c, x in zip(("lines", "words", "numbers", "runs"), zip(*found))}})

    return source.mapInArrow(run, f"place {kind}, lines array<bigint>, "
                             "words array<bigint>, numbers array<bigint>, runs array<bigint>")


def overlapping(lines: DataFrame) -> DataFrame:
    """(place, first): documents and the first document holding one of their runs."""
    held = lines.select("place", F.explode("runs").alias("run"))
    first = held.groupBy("run").agg(F.min("place").alias("first"), F.max("place").alias("last")
                                    ).where("first < last").select("run", "first")
    return held.join(first, "run").where("place > first").select("place", "first").distinct()


def longest_rise(values: list[int]) -> list[int]:
    """Indices of a longest strictly increasing subsequence."""
    tails, at, before = [], [], []
    for i, v in enumerate(values):
        k = bisect_left(tails, v)
        before.append(at[k - 1] if k else -1)
        if k == len(tails):
            tails.append(v)
            at.append(i)
        else:
            tails[k], at[k] = v, i
    chain, i = [], at[-1] if at else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def common_blocks(later: np.ndarray, later_words: np.ndarray, earlier: np.ndarray,
                  earlier_words: np.ndarray) -> list[tuple[int, int]]:
    """Blocks of ``later``, as (first line, line after the last), that ``earlier`` has too.

    Runs that both share are aligned by the longest sequence that rises in both, and
    each grows over equal lines on either side.  What is left is aligned again, which
    finds blocks that changed places.
    """
    place = {h: a for h, a, _ in reversed(runs(earlier, earlier_words))}
    open_runs = [(a, b, place[h]) for h, a, b in runs(later, later_words) if h in place]
    blocks = []
    while open_runs:
        reach = 0
        for i in longest_rise([p for _, _, p in open_runs]):
            a, b, p = open_runs[i]
            if b <= reach:
                continue
            q = p + b - a
            while a > reach and p > 0 and later[a - 1] == earlier[p - 1]:
                a, p = a - 1, p - 1
            while b < len(later) and q < len(earlier) and later[b] == earlier[q]:
                b, q = b + 1, q + 1
            blocks.append((a, b))
            reach = b
        gone = np.zeros(len(later) + 1, np.int64)
        for a, b in blocks:
            gone[a:b] = 1
        left = np.append(0, np.cumsum(1 - gone))
        open_runs = [x for x in open_runs if left[x[1]] > left[x[0]]]
    return blocks


def repeated_blocks(lines: DataFrame) -> DataFrame:
    """(place, first, blocks): line numbers (from, to) that ``first`` holds as well."""
    pairs = overlapping(lines).join(lines.select("place", "lines", "words", "numbers"), "place")
    earlier = lines.select(F.col("place").alias("first"), F.col("lines").alias("first_lines"),
                           F.col("words").alias("first_words"))
    both = pairs.join(earlier, "first")
    kind = lines.schema["place"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c) for c in ("lines", "words", "first_lines", "first_words")]
            found = []
            for k, numbers in enumerate(batch.column("numbers").to_pylist()):
                blocks = common_blocks(*(c[k].values.to_numpy() for c in columns))
                found.append([[numbers[a], numbers[b - 1]] for a, b in blocks])
            yield pa.record_batch({**{c: batch.column(c) for c in ("place", "first")},
                                   "blocks": pa.array(found, pa.list_(pa.list_(pa.int64())))})

    return both.mapInArrow(
        run, f"place {kind}, first {kind}, blocks array<array<bigint>>")


def cut_rows(docs: DataFrame) -> DataFrame:
    """(row, text, removed_lines): every row with the text that is left of it."""
    rows = numbered(docs)
    lines = stored(line_table(rows), "document_lines")
    cuts = repeated_blocks(lines).groupBy("place").agg(
        F.array_distinct(F.flatten(F.collect_set("blocks"))).alias("cuts"))
    own = F.split("row.text", "\n")
    kept = F.filter(own, lambda _, i: ~F.exists("cuts", lambda c: i.between(c[0], c[1])))
    joined = rows.join(cuts, "place", "left").withColumn("kept", F.when(
        F.col("cuts").isNotNull(), kept))
    return joined.select("row", F.coalesce(F.array_join("kept", "\n"), "row.text").alias("text"),
                         F.coalesce(F.size(own) - F.size("kept"), F.lit(0)).alias("removed_lines"))


def with_text(rows: DataFrame, columns: list[str], *more: str) -> DataFrame:
    return rows.select(*["text" if c == "text" else F.col("row")[c].alias(c) for c in columns], *more)


def remove_repeated_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated blocks of lines cut from ``text``, and ``removed_lines``.

    A block goes if it has at least ``MIN_WORDS`` words and an earlier document
    has the same lines in a row, whatever the white space around lines and the blank
    lines between them.  An exact copy is left with an empty text.

    Documents are in the order of doc_id.  Each row counts as a document of its own, even if
    rows share a doc_id; those without one come last.  Null and empty texts stay as they are.
    All columns are kept, but for one already named ``removed_lines``, which is replaced.
    """
    return with_text(cut_rows(docs), [c for c in docs.columns if c != "removed_lines"],
                     "removed_lines")


def without_repeated_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated blocks cut; a document of which nothing is left goes."""
    left = cut_rows(docs).where("removed_lines = 0 OR text RLIKE '[^ \t\r\n]'")
    return with_text(left, docs.columns)
