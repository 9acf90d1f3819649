"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints within ``RADIUS`` bits are found by covering hashing: the 64 bits
are cut into blocks, and each table ignores another choice of ``RADIUS`` blocks.
Two fingerprints that differ in no more bits than that collide in the table that
ignores the blocks with the differing bits, so no pair is missed.

Fingerprints that collide are then linked exactly and without comparing pairs:
two of them differ in at most two bits just when some value lies at most one bit
away from both.  So each is filed under itself and its 64 neighbours, and all
that meet under one value, 65 at most, are linked.  Equal fingerprints count once
throughout, so a large group of copies costs as much as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .components import components
from .tables import numbered, stored, text_or_empty, text_slices, without

SHINGLE_WORDS = 3
HASH_SEED = 42
BITS = 64
RADIUS = 2
BLOCKS = 5
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, n: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's n-word shingles; 0 for a text without words.

    Case of A-Z is ignored, repeated shingles count each time, and a text of fewer
    words is one shingle.  A bit is set if it is set in over half of the hashes.
    """
    words = text.encode().lower().split()  # for bytes, both know ASCII only
    if not words:
        return 0
    shingles = list(map(b" ".join, zip(*(words[i:] for i in range(n))))) or [b" ".join(words)]
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(shingles), HASHES_AT_ONCE):
        hashes = np.array([xxh64_intdigest(s, HASH_SEED) for s in shingles[i:i + HASHES_AT_ONCE]],
                          dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(shingles), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, n: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) with the 64 bits as a signed integer."""
    source = docs.select("doc_id", text_or_empty().alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            marks = np.array([fingerprint(t, n) for t in piece.column("text").to_pylist()],
                             dtype=np.uint64)
            yield pa.record_batch({"doc_id": piece.column("doc_id"),
                                   "fingerprint": marks.view(np.int64)})

    return source.mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def covering_masks(radius: int = RADIUS, blocks: int = BLOCKS) -> list[int]:
    """Bit masks, as signed integers, such that any ``radius`` bits are all clear in one of them."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    ignored = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [(1 << BITS) - 1 - sum(pair) for pair in combinations(ignored, radius)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def colliding(marks: DataFrame) -> DataFrame:
    """The distinct fingerprints that share a covering table's bucket with another one."""
    keys = F.array(*[F.struct(F.lit(i).alias("t"), F.col("fingerprint").bitwiseAND(m).alias("key"))
                     for i, m in enumerate(covering_masks())])
    filed = marks.select("fingerprint", F.explode(keys).alias("k"))
    shared = filed.groupBy("k").agg(F.min("fingerprint").alias("low"), F.max("fingerprint")
                                    .alias("high")).where("low < high").select("k")
    return filed.join(shared, "k", "left_semi").select("fingerprint").distinct()


def links(marks: DataFrame) -> DataFrame:
    """(a, b): fingerprints at most two bits apart, each with the least that it meets."""
    near = F.array(F.col("fingerprint"), *[
        F.col("fingerprint").bitwiseXOR((1 << i) - ((1 << BITS) if i == BITS - 1 else 0))
        for i in range(BITS)])
    met = (colliding(marks).select("fingerprint", F.explode(near).alias("value"))
           .groupBy("value").agg(F.collect_list("fingerprint").alias("all")).where("size(all) > 1"))
    return (met.select(F.explode("all").alias("a"), F.array_min("all").alias("b"))
            .where("a != b").distinct())


def near_duplicate_groups(docs: DataFrame, n: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    ``component_id`` is the smallest doc_id among all documents that can be reached
    over fingerprints at most two bits apart.  Texts without words, null ones too,
    have the fingerprint 0 and are linked like any other.  Each row of a repeated
    doc_id is fingerprinted by its own text.  A null doc_id never names a group
    unless the group has no other.  An empty table gives no rows.
    """
    marked = stored(fingerprints(docs, n), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
                      "distinct_fingerprints")
    found = components(links(distinct)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(found, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    by_mark = rooted.join(named, "root").select("fingerprint", "component_id")
    return marked.join(by_mark, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, n: int = SHINGLE_WORDS) -> DataFrame:
    """One row of each group of near-duplicates: that of the smallest doc_id.

    Rows are told apart even if they share a doc_id or have none; the latter come last.
    All columns are returned as they are.
    """
    rows = numbered(docs).withColumn("number", F.col("place.number"))
    groups = near_duplicate_groups(
        rows.select(F.col("place").alias("doc_id"), F.col("row.text").alias("text")), n)
    others = groups.where("doc_id != component_id").select("doc_id.number")
    return without(rows, others, "number").select("row.*")
