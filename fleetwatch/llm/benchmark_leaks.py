"""Documents that hold a benchmark item, word for word or nearly so.

Every document is read in windows as long as an item.  A window and an item match
if their weighted shingle similarity is 0.8 or more: five-word shingles, each
weighted by how often it occurs, shared weight over joint weight.

* A window can only match if most of its shingles occur in some item, so windows
  with fewer known shingles than the similarity needs are passed over.
* The others get a SimHash fingerprint.  A multi-index finds all items of that
  length within ``RADIUS`` bits: the 64 bits are cut into eight blocks, and of two
  fingerprints within the radius some block differs in at most two bits, so each
  item is filed in every block under all values up to two bits away.
* The similarity of these candidates is then computed exactly.

Items are handed to the tasks in groups of bounded size, whatever their number.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import text_or_empty, text_slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BITS, BLOCKS = 64, 8
RADIUS = 23  # under 3 * BLOCKS: some block then differs in at most two bits
GROUP_CHARS = 4_000_000

words_of = re.compile(r"\w+").findall


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_codes(word_ids: np.ndarray) -> np.ndarray:
    """A code for every run of five words; a shorter text is one run."""
    n = min(SHINGLE_WORDS, len(word_ids))
    codes = np.zeros(len(word_ids) - n + 1, np.uint64)
    for i in range(n):
        codes = mixed(codes + word_ids[i:i + len(codes)] + np.uint64(1))
    return codes


def signs(codes: np.ndarray) -> np.ndarray:
    """(codes, 64) array of the codes' bits as -1 and 1."""
    bits = np.unpackbits(np.ascontiguousarray(codes).view(np.uint8), bitorder="little")
    return bits.reshape(-1, BITS).astype(np.int32) * 2 - 1


def packed(sums: np.ndarray) -> np.ndarray:
    """(rows, 8) bytes of the fingerprints whose bits have a positive sum."""
    return np.packbits(sums > 0, axis=1, bitorder="little")


def similarity(a: Counter, b: Counter) -> float:
    shared = sum((a & b).values())
    return shared / (sum(a.values()) + sum(b.values()) - shared)


NEAR = np.array([0, *(1 << i for i in range(8)),
                 *((1 << i) | (1 << j) for i, j in combinations(range(8), 2))], np.uint8)


class ItemIndex:
    """Benchmark items by length in words, with fingerprints filed by block."""

    def __init__(self, item_ids: list, texts: list[str]):
        words = [words_of(t.lower()) for t in texts]
        self.word_ids = {w: i + 1 for i, w in enumerate(sorted(set().union(*words)))}
        by_length: dict[int, list] = {}
        for item, own in zip(item_ids, words):
            if own:
                codes = shingle_codes(self.encode(own))
                by_length.setdefault(len(own), []).append((item, codes))
        self.known = np.unique(np.concatenate([c for x in by_length.values() for _, c in x])
                               ) if by_length else np.zeros(0, np.uint64)
        self.lengths = {}
        for length, items in sorted(by_length.items()):
            marks = packed(np.stack([signs(c).sum(axis=0) for _, c in items]))
            filed = np.zeros((BLOCKS, 256, len(items)), bool)
            for k, mark in enumerate(marks):
                for block in range(BLOCKS):
                    filed[block, mark[block] ^ NEAR, k] = True
            self.lengths[length] = ([i for i, _ in items], [Counter(c.tolist()) for _, c in items],
                                    marks, filed)

    def encode(self, words: list[str]) -> np.ndarray:
        return np.array([self.word_ids.get(w, 0) for w in words], dtype=np.uint64)

    def matches(self, text: str) -> dict:
        """The best match of each item found: {item: (similarity, first word, words)}."""
        ids = self.encode(words_of(text.lower()))
        if not np.any(ids):
            return {}
        codes = shingle_codes(ids)
        place = np.minimum(np.searchsorted(self.known, codes), len(self.known) - 1)
        is_known = self.known[place] == codes
        if not is_known.any():
            return {}
        hits = np.concatenate([[0], np.cumsum(is_known)])
        found: dict = {}
        for length, (items, counts, marks, filed) in self.lengths.items():
            of_item = max(1, length - SHINGLE_WORDS + 1)
            size = min(of_item, len(codes))
            # shared / (size + of_item - shared) >= SIMILARITY, solved for shared
            need = SIMILARITY * (size + of_item) / (1 + SIMILARITY)
            starts = np.flatnonzero(hits[size:] - hits[:-size] >= need - 1e-9)
            for part in np.split(starts, np.flatnonzero(np.diff(starts) > size) + 1):
                if not len(part):
                    continue
                sums = np.concatenate([np.zeros((1, BITS), np.int64), np.cumsum(
                    signs(codes[part[0]:part[-1] + size]), axis=0, dtype=np.int64)])
                at = part - part[0]
                own = packed(sums[at + size] - sums[at])
                near = filed[0, own[:, 0]]
                for block in range(1, BLOCKS):
                    near = near | filed[block, own[:, block]]
                for row, k in zip(*np.nonzero(near)):
                    if np.bitwise_count(own[row] ^ marks[k]).sum() > RADIUS:
                        continue
                    start = int(part[row])
                    s = similarity(Counter(codes[start:start + size].tolist()), counts[k])
                    if s >= SIMILARITY and (-s, start) < found.get(items[k], (0,))[:2]:
                        found[items[k]] = (-s, start, min(length, len(ids)))
        return {item: (-s, start, n) for item, (s, start, n) in found.items()}


def item_groups(items: DataFrame, chars: int = GROUP_CHARS) -> Iterator[pd.DataFrame]:
    """The items in groups of about ``chars`` characters, one group on the driver at a time."""
    usable = items.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    total = usable.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n = 1 + total // chars
    for k in range(n):
        yield usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).toPandas()


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity, first_word, n_words) of every item found in a document.

    Words are runs of letters and digits, whatever their case.  One row tells the
    best place of an item in a document, the first of equals.  An item of fewer than
    five words is too common to tell a leak: it matches only a document that has no other
    words.  Null and empty texts match nothing; an
    item_id that repeats is reported once a document.  Repeated documents are reported
    each.
    """
    source = docs.select("doc_id", text_or_empty().alias("text"))
    kinds = [source.schema["doc_id"].dataType.simpleString(),
             items.schema["item_id"].dataType.simpleString()]
    schema = (f"doc_id {kinds[0]}, item_id {kinds[1]}, similarity double, first_word bigint, "
              "n_words bigint")
    found = None
    for group in item_groups(items):
        shared = docs.sparkSession.sparkContext.broadcast(
            (group["item_id"].tolist(), group["text"].tolist()))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(*shared.value)
            kind = None
            for piece in text_slices(batches):
                kind = kind or piece.schema.field("doc_id").type
                rows = [(doc, item, *match)
                        for doc, text in zip(*(piece.column(c).to_pylist() for c in ("doc_id", "text")))
                        for item, match in index.matches(text).items()] if index.lengths else []
                if rows:
                    cols = list(zip(*rows))
                    yield pa.record_batch({
                        "doc_id": pa.array(cols[0], kind), "item_id": cols[1],
                        "similarity": cols[2], "first_word": cols[3], "n_words": cols[4]})

        part = source.mapInArrow(run, schema)
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item, whatever their doc_id."""
    leaks = find_leaks(docs.select(F.xxhash64("text").alias("doc_id"), "text"), items)
    gone = leaks.select(F.col("doc_id").alias("leaked_text")).distinct()
    return docs.join(gone, F.xxhash64(docs["text"]) == gone["leaked_text"], "left_anti")
