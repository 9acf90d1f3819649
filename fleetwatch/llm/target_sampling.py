"""Draw the documents that look most like a target set, with some randomness.

Importance resampling in the manner of Xie et al., "Data Selection for Language
Models via Importance Resampling" (2023).  Runs of one to three words are counted
in a fixed number of buckets, over all documents and over all target texts.  Each
bucket gets a gain, the log ratio of its two frequencies, and a document weighs the
sum of its features' gains.  Gumbel noise on top makes the highest scores a random
draw without replacement in proportion to the weights.

The lowest score drawn is found by counting: the range that holds it is cut into
parts, one job counts the documents above each cut, and the search goes on in one
part.  Documents that tie there are settled by doc_id in the same way.  No sort of
the corpus is needed; only the drawn documents are put in order, to rank them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .packing import part_bases
from .tables import stored, text_or_empty, text_slices

BUCKETS = 10_000
LONGEST_RUN = 3
MIN_WORDS = 20
PERCENT = 5
SEED = 42
CUTS = 31
NO_DOCUMENT = (1 << 63) - 1

#: Bytes of words stay, A-Z in lower case; every other ASCII character becomes a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122
                   else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


def buckets_of(words: list[bytes]) -> np.ndarray:
    """The bucket of every run of one to three words, repeats included.

    A checksum goes on from that of the run without its last word.
    """
    sums = list(map(crc32, words))
    spaced = [b" " + w for w in words]
    found = [np.array(sums, np.int64)]
    for n in range(1, LONGEST_RUN):
        sums = list(map(crc32, islice(spaced, n, None), sums))
        found.append(np.array(sums, np.int64))
    return np.concatenate(found) % BUCKETS


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all rows fall in each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for piece in text_slices(batches):
            for text in piece.column("text").to_pylist():
                total += np.bincount(buckets_of(words_of(text)), minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.record_batch({"bucket": seen, "n": total[seen]})

    counts = texts.select(text_or_empty().alias("text")).mapInArrow(run, "bucket bigint, n bigint")
    whole = np.zeros(BUCKETS, np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        whole[row["bucket"]] = row["n"]
    return whole


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log ratio of the smoothed frequencies, rounded down."""
    n_corpus, n_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * n_corpus / ((s + 1) * n_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id, seed: int = SEED) -> int:
    """Gumbel noise in thousandths, the same each time for one document."""
    drawn = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def scores(docs: DataFrame, gain: np.ndarray, seed: int = SEED) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of every row."""
    source = docs.select("doc_id", text_or_empty().alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            counted = []
            for text in piece.column("text").to_pylist():
                words = words_of(text)
                found = buckets_of(words)
                counted.append((len(words), len(found), int(gain[found].sum())))
            n_words, n_features, weight = np.array(counted, np.int64).reshape(-1, 3).T
            luck = [noise(x, seed) for x in piece.column("doc_id").to_pylist()]
            yield pa.record_batch({"doc_id": piece.column("doc_id"), "n_words": n_words,
                                   "n_features": n_features, "weight": weight,
                                   "score": weight + np.array(luck, np.int64)})

    return source.mapInArrow(
        run, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint, score bigint")


def least_drawn(rows: DataFrame, column: str, k: int) -> int:
    """The greatest value that at least ``k`` rows reach in an integer column.

    Each job counts the rows above ``CUTS`` cuts through the remaining range, so a
    range of 64 bits takes 13 jobs at most.  ``rows`` holds ``k`` rows or more.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        step = -(-(high - low) // (CUTS + 1))
        cuts = list(range(low + step, high + 1, step))
        reached = rows.agg(*[F.count_if(F.col(column) >= cut) for cut in cuts]).first()
        above = sum(n >= k for n in reached)
        low, high = ([low] + cuts)[above], (cuts + [high + 1])[above] - 1
    return low


def highest(rows: DataFrame, k: int, order: list[str]) -> DataFrame:
    """The ``k`` rows with the greatest values in ``order``, later columns settling ties."""
    drawn = F.lit(False)
    tied = F.lit(True)
    for column in order:
        cutoff = least_drawn(rows.where(tied), column, k)
        above, tied_here = tied & (F.col(column) > cutoff), tied & (F.col(column) == cutoff)
        k_above, k_tied = rows.agg(F.count_if(above), F.count_if(tied_here)).first()
        drawn, tied, k = drawn | above, tied_here, k - k_above
        if k == k_tied:
            break
    return rows.where(drawn | tied)


def ranked(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with ``rank``, 1 for the first in ``order``."""
    spread = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id()
    # Stored, as another run could cut the ranges elsewhere.
    placed = stored(spread.select("*", F.shiftright(place, 33).alias("part"), place.bitwiseAND(
        (1 << 33) - 1).alias("place"), F.lit(1).alias("one")), "ranked_rows")
    return placed.join(F.broadcast(part_bases(placed, "one")), "part").withColumn(
        "rank", F.col("base") + F.col("place") + 1).drop("part", "place", "one", "base")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT,
             min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row of ``docs``.

    ``percent`` of the rows with at least ``min_words`` words are drawn, rounded
    down, the highest scores first and the smaller doc_id first among equal ones;
    ``rank`` is null for the others.  ``target`` needs a text column only.

    Null and empty texts have no features and weigh 0.  Rows that repeat a doc_id are
    scored and drawn each by itself; one without a doc_id comes last among equal
    scores.  Without target texts the rarer features weigh more.  An empty table gives
    no rows.  ``doc_id`` must be an integer.
    """
    gain = gains(feature_counts(docs), feature_counts(target))
    numbered = scores(docs, gain, seed).select(
        "*", (-F.coalesce("doc_id", F.lit(NO_DOCUMENT))).alias("tie"),
        (-F.monotonically_increasing_id()).alias("number"))
    scored = stored(numbered, "importance_scores")
    fit = scored.where(F.col("n_words") >= min_words)
    k = percent * fit.count() // 100
    drawn = highest(fit, k, ["score", "tie", "number"]) if k else fit.limit(0)
    ranks = ranked(drawn.select("score", "tie", "number"), F.desc("score"), F.desc("tie"),
                   F.desc("number")).select("number", "rank")
    return scored.join(ranks, "number", "left").select(
        "doc_id", "n_features", "weight", "score", "rank")
