"""A learned document-quality score from statistics of the whole text.

The model sees how a text is written, never where it comes from: neither the
document's id, source and language nor its labels are inputs of a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .boosting import Trees, fit
from .tables import text_or_empty, text_slices

#: Most labelled documents used for fitting; those with the smallest hash of their id.
TRAINING_DOCUMENTS = 20_000
THRESHOLD = 0.3
FOLDS = 5

LOWER, UPPER, DIGIT, SPACE, END_MARK, SYMBOL, OTHER = range(7)


def _kinds() -> np.ndarray:
    """The kind of every byte; bytes of non-ASCII letters count as OTHER."""
    kinds = np.full(256, OTHER)
    kinds[33:127] = SYMBOL
    for chars, kind in ((b"abcdefghijklmnopqrstuvwxyz", LOWER), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", UPPER),
                        (b"0123456789", DIGIT), (b" \t\n\r\x0b\x0c", SPACE), (b".,!?;:'\"", END_MARK)):
        kinds[list(chars)] = kind
    return kinds


KINDS = _kinds()
N_STATISTICS = OTHER + 1 + 9


def statistics(text: str) -> np.ndarray:
    """Shares of character kinds, lengths and repetition; all zero for a text without words."""
    raw = text.encode()
    words = raw.split()
    if not words:
        return np.zeros(N_STATISTICS)
    kinds = np.bincount(KINDS[np.frombuffer(raw, np.uint8)], minlength=OTHER + 1) / len(raw)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    n = len(words)
    return np.array([
        *kinds, np.log1p(len(raw)), np.log1p(n), len(raw) / n, np.log1p(n / len(lines)),
        len(set(words)) / np.sqrt(n), sum(map(eq, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines), raw.count(b"!") / n,
        len(set(zip(words, words[1:], words[2:]))) / n])


def sampled_labels(labels: DataFrame, label: str, limit: int) -> DataFrame:
    """(doc_id, label) of at most ``limit`` labelled documents outside the held-out fold."""
    usable = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    return (usable.select("doc_id", F.col(label).alias("label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that is never learned from."""
    text = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return F.crc32(F.encode(text, "UTF-8")) % FOLDS == 0


def train(docs: DataFrame, labels: DataFrame, label: str = "quality",
          limit: int = TRAINING_DOCUMENTS) -> Trees:
    """Fit the model to labelled documents; ``limit`` bounds what reaches the driver.

    Rows that share a doc_id count once, with their least text and label.
    """
    # At most ``limit`` ids and labels are broadcast.
    known = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels(labels, label, limit)), "doc_id").groupBy("doc_id").agg(
            F.min("text").alias("text"), F.min("label").cast("double").alias("label"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            rows = [statistics(t) for t in piece.column("text").to_pylist()]
            yield pa.record_batch({"x": rows, "y": piece.column("label")})

    rows = known.select("text", "label").mapInArrow(run, "x array<double>, y double").toPandas()
    x = np.stack(rows["x"]) if len(rows) else np.zeros((0, N_STATISTICS))
    order = np.lexsort((rows["y"].to_numpy(), *x.T))  # rows arrive in any order
    return fit(x[order], rows["y"].to_numpy()[order])


def quality_score(model: Trees, text: Column) -> Column:
    """Probability that a text is of good quality."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack([statistics(t) for t in texts])) if len(texts) else [])

    return score(text)


def score_documents(docs: DataFrame, model: Trees) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row.

    ``score`` runs from 0 to 1 and ``predicted`` is 1 from 0.3 on.  Null and empty
    texts are scored as texts without words.  Repeated rows score alike, and a row
    without a doc_id is scored and passed on.
    """
    scored = docs.select("doc_id", held_out().alias("held_out"),
                         quality_score(model, text_or_empty()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good(docs: DataFrame, model: Trees) -> DataFrame:
    """``docs`` without the rows that the model rejects; all columns stay as they are."""
    return docs.where(quality_score(model, text_or_empty()) >= THRESHOLD)
