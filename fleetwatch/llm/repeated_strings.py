"""Removal of byte strings that already occurred earlier in the corpus.

Every 100-byte string is a suffix seen to that depth.  Suffixes are sorted into buckets
by their first bytes, and a bucket's identifier is refined by the identifier found at a
later offset: two buckets of 8 bytes give one of 16, two of those one of 32, and so on up
to 100 bytes.  The new identifiers are what the next step reads, so a depth is never
compared byte by byte.

Only few suffixes travel.  The 100-byte strings at neighbouring places share the same
smallest 32-byte bucket for about thirty places; such a run of places is one row:

1. Rows are grouped by that bucket.  A run whose whole bytes occurred earlier is repeated
   in full.  A bucket with one kind of run only is finished.
2. What is left are the ends of repeated passages.  Their bytes are compared string by
   string with the others of their bucket.
3. Each document gets its repeated places and is cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored, text_or_empty, text_slices

DEPTH = 100
FIRST = 8
ANCHOR = 32
INDEX_BITS = 20
BLOCK_BYTES = 1 << 18
SLICE_BYTES = 16 << 20
KEY = ["doc_id", "version"]


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def refined(ids: np.ndarray, offset: int) -> np.ndarray:
    """Bucket identifiers of ``offset`` more bytes, from the identifiers ``offset`` later."""
    return mixed(ids[:-offset], ids[offset:])


def buckets(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of the 32-byte and of the 100-byte string at every place of ``raw``."""
    first = np.lib.stride_tricks.sliding_window_view(raw, FIRST)
    ids = np.ascontiguousarray(first).view("<u8").ravel()
    anchors = refined(refined(ids, 8), 16)
    return anchors, refined(refined(anchors, 32), DEPTH - 64)


def smallest(ids: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        ids, span = np.minimum(ids[:-span], ids[span:]), 2 * span
    return np.minimum(ids[:len(ids) - (width - span)], ids[width - span:]) if span < width else ids


def runs_of(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of places whose 100-byte strings share the smallest anchor.

    Returns (text, start, places, anchor bucket, identifier of all bytes of the run).
    """
    step = BLOCK_BYTES - DEPTH + 1
    pieces = [(k, at, t[at:at + BLOCK_BYTES]) for k, t in enumerate(texts)
              for at in range(0, len(t) - DEPTH + 1, step)]
    found, waiting, size = [], [], 0
    for piece in [*pieces, None]:
        if piece is None or size + len(piece[2]) > 2 * BLOCK_BYTES:
            if waiting:
                found.append(_runs(waiting))
            waiting, size = [], 0
        if piece:
            waiting.append(piece)
            size += len(piece[2])
    if not found:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    return tuple(np.concatenate(x) for x in zip(*found))


def _runs(pieces: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
    raw = np.frombuffer(b"".join(p[2] for p in pieces), np.uint8)
    anchors, strings = buckets(raw)
    mask = np.uint64((1 << INDEX_BITS) - 1)
    # The place in the low bits makes the first of equal anchors the smallest.
    least = smallest((anchors & ~mask) | np.arange(len(anchors), dtype=np.uint64),
                     DEPTH - ANCHOR + 1)
    ends = np.cumsum([len(p[2]) for p in pieces])
    begins = ends - [len(p[2]) for p in pieces]
    whole = np.ones(len(least) + 1, bool)  # places whose string lies within one text
    for end in ends[:-1].tolist():
        whole[end - DEPTH + 1:end] = False
    whole[-1] = False
    at = (least & mask).astype(np.int64)
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1]) | ~whole[:-2]
    start = np.flatnonzero(new & whole[:-1])
    edge = np.flatnonzero(np.append(new, True) | ~whole)
    stop = edge[np.searchsorted(edge, start, side="right")]
    anchor, n = at[start], stop - start
    shape = (anchor - start) * DEPTH + n  # which places around the anchor the run has
    content = mixed(mixed(strings[start], strings[stop - 1]), shape.astype(np.uint64))
    own = np.searchsorted(ends, start, side="right")
    text, base = (np.array([p[i] for p in pieces], np.int64) for i in (0, 1))
    return text[own], base[own] + start - begins[own], n, anchors[anchor], content


def _source(docs: DataFrame) -> DataFrame:
    """Documents under a key that tells rows of one doc_id apart by their text."""
    return docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("version"),
        text_or_empty().alias("text"))


def find_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, version, start, places, anchor, content, known) of all runs.

    Of equal runs in one slice of texts the earliest is compared with the rest of the
    corpus; the others are ``known`` to be repeated, joined where they touch, and spread
    by a scattered anchor, so a large group of copies adds few rows to its buckets.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches, limit=SLICE_BYTES):
            doc, version = (piece.column(c).to_numpy() for c in KEY)
            text, start, n, anchor, content = runs_of(
                piece.column("text").cast(pa.binary()).to_pylist())
            order = np.lexsort((start, version[text], doc[text], content, anchor))
            text, start, n, anchor, content = (x[order] for x in (text, start, n, anchor, content))
            same = np.zeros(len(text), bool)
            same[1:] = (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1])
            head = np.maximum.accumulate(np.where(same, 0, np.arange(len(text))))
            known = same & ((doc[text] != doc[text[head]]) | (version[text] != version[text[head]])
                            | (start != start[head]))
            repeats = joined(text[known], start[known], start[known] + n[known])
            fresh = ~known
            of = np.concatenate([text[fresh], repeats[0]])
            scattered = (repeats[0] + repeats[1]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            yield pa.record_batch({
                "doc_id": doc[of], "version": version[of],
                "start": np.concatenate([start[fresh], repeats[1]]),
                "places": np.concatenate([n[fresh], repeats[2] - repeats[1]]),
                "anchor": np.concatenate([anchor[fresh], scattered]).view(np.int64),
                "content": np.concatenate([content[fresh], scattered]).view(np.int64),
                "known": np.arange(len(of)) >= fresh.sum()})

    return _source(docs).mapInArrow(run, "doc_id bigint, version bigint, start bigint, "
                                    "places bigint, anchor bigint, content bigint, known boolean")


def joined(group: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ranges of each group, put together where they touch or overlap."""
    order = np.lexsort((start, group))
    group, start, stop = group[order], start[order], stop[order]
    if not len(group):
        return group, start, stop
    _, number = np.unique(group, return_inverse=True)
    shift = number * (int(stop.max()) + 2)  # groups then lie apart on one line
    reach = np.maximum.accumulate(stop + shift)
    new = np.append(True, (start + shift)[1:] > reach[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(group)) - 1
    return group[first], start[first], reach[last] - shift[first]


def sort_buckets(runs: DataFrame) -> DataFrame:
    """The runs that are repeated in full, and those whose bucket holds other runs too (``open``)."""
    order = ["anchor", "content", *KEY, "start"]
    bucket = Window.partitionBy("anchor")
    equal = Window.partitionBy("anchor", "content").orderBy(*KEY, "start")
    ranked = (runs.repartition("anchor").sortWithinPartitions(*order)
              .withColumn("mixed", F.min("content").over(bucket) != F.max("content").over(bucket))
              .withColumn("place", F.rank().over(equal)))
    repeated = F.col("known") | (F.col("place") > 1)
    return ranked.where(repeated | F.col("mixed")).select(
        *KEY, "start", "places", "anchor", (~repeated).alias("open"))


def open_bytes(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """The bytes of the open runs."""
    wanted = marks.where("open").groupBy(*KEY).agg(
        F.collect_set(F.struct("start", "places", "anchor")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            text = piece.column("text").cast(pa.binary()).to_pylist()
            runs = piece.column("runs")
            of = np.repeat(np.arange(piece.num_rows), runs.value_lengths().to_numpy())
            start, places, anchor = runs.flatten().flatten()
            stop = start.to_numpy() + places.to_numpy() + DEPTH - 1
            parts = [text[k][a:b] for k, a, b in zip(of.tolist(), start.to_pylist(), stop.tolist())]
            yield pa.record_batch({**{c: piece.column(c).take(pa.array(of)) for c in KEY},
                                   "start": start, "anchor": anchor,
                                   "raw": pa.array(parts, pa.binary())})

    return _source(docs).join(wanted, KEY).mapInArrow(
        run, "doc_id bigint, version bigint, start bigint, anchor bigint, raw binary")


def compare_strings(opened: DataFrame) -> DataFrame:
    """(doc_id, version, start, places): strings of open runs that an earlier run holds too."""
    order = ["anchor", *KEY, "start"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen, before = None, np.zeros(0, np.uint64), None
        for batch in batches:
            table = {c: batch.column(c).to_numpy() for c in order}
            again = np.zeros(batch.num_rows, bool)  # equal rows of the input
            again[1:] = np.logical_and.reduce([x[1:] == x[:-1] for x in table.values()])
            again[:1] = before == [x[0] for x in table.values()]
            before = [x[-1] for x in table.values()]
            if again.all():
                continue
            raw = batch.column("raw").filter(pa.array(~again)).to_pylist()
            anchor, doc, version, start = (x[~again] for x in table.values())
            size = np.array([len(x) for x in raw])
            row = np.repeat(np.arange(len(raw)), size - DEPTH + 1)
            places = np.arange(len(row)) - np.repeat(np.cumsum(size - DEPTH + 1) - size + DEPTH - 1,
                                                     size - DEPTH + 1)
            _, strings = buckets(np.frombuffer(b"".join(raw), np.uint8))
            ids = mixed(anchor.view(np.uint64)[row], strings[(np.cumsum(size) - size)[row] + places])
            _, first, back = np.unique(ids, return_index=True, return_inverse=True)
            repeated = (first[back] < np.arange(len(ids))) | np.isin(ids, seen)
            own = ids[anchor[row] == anchor[-1]]
            seen = np.union1d(seen, own) if last == anchor[-1] else np.unique(own)
            last = anchor[-1]
            of, begin, end = joined(row[repeated], places[repeated], places[repeated] + 1)
            yield pa.record_batch({"doc_id": doc[of], "version": version[of],
                                   "start": start[of] + begin, "places": end - begin})

    return opened.repartition("anchor").sortWithinPartitions(*order).mapInArrow(
        run, "doc_id bigint, version bigint, start bigint, places bigint")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, spans, kept) of every row's text as UTF-8.

    A byte goes if it lies in a 100-byte string that also starts earlier: in a document
    of smaller doc_id, or before in the same one.  Strings are judged on the input, may
    overlap, and never cross documents.  ``spans`` are the removed ranges (first byte,
    end), ``kept`` is what is left, joined.

    A null text counts as empty.  Rows without a doc_id are kept whole and remove
    nothing elsewhere.  Different texts under one doc_id count as documents of their
    own in a fixed order; equal rows count as one document and get equal results.
    """
    marks = stored(sort_buckets(find_runs(docs)), "string_buckets")
    ends = compare_strings(open_bytes(docs, marks))
    spans = (marks.where("NOT open").select(*KEY, "start", "places").unionByName(ends)
             .groupBy(*KEY).agg(F.collect_list(F.struct("start", "places")).alias("repeats")))
    source = docs.select("doc_id", F.xxhash64("text").alias("version"),
                         text_or_empty().alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            texts = piece.column("text").cast(pa.binary()).to_pylist()
            cut = [_cut(t, r) for t, r in zip(texts, piece.column("repeats"))]
            yield pa.record_batch({
                "doc_id": piece.column("doc_id"),
                "n_bytes": pa.array([len(t) for t in texts], pa.int64()),
                "n_removed": pa.array([len(t) - len(k) for t, (_, k) in zip(texts, cut)], pa.int64()),
                "spans": pa.array([s for s, _ in cut], pa.list_(pa.list_(pa.int64()))),
                "kept": pa.array([k for _, k in cut], pa.binary())})

    return source.join(spans, KEY, "left").mapInArrow(
        run, f"doc_id {kind}, n_bytes bigint, n_removed bigint, spans array<array<bigint>>, "
             "kept binary")


def _cut(text: bytes, repeats: pa.ListScalar) -> tuple[list[list[int]], bytes]:
    if not repeats.is_valid:
        return [], text
    start, places = (x.to_numpy() for x in repeats.values.flatten())
    _, begin, end = joined(np.zeros(len(start), np.int64), start, start + places + DEPTH - 1)
    keep = zip([0, *end.tolist()], [*begin.tolist(), len(text)])
    return np.stack([begin, end], axis=1).tolist(), b"".join(text[a:b] for a, b in keep)
