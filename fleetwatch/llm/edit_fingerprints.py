"""Fixed-size fingerprints of texts that stay alike when the texts are edited a little.

Each text is read by a random walk, the edit embedding of Chakraborty, Goldenberg and
Koucky, "Streaming algorithms for embedding and computing edit distance" (2016).  At
every step the walk stays at a character or goes on to the next one; the step's number
and the character decide, so all walks share their random choices.  After an insertion
or deletion two walks soon meet at the same character again and stay together.  Edit
distance between texts so becomes Hamming distance between the characters read.

A fingerprint samples 128 steps of the walk.  Each slot ranks all steps in a random
order of its own and takes the first among those that the text lasts for, so texts of
similar length mostly sample the same steps, whatever that length is.  Four slots make a
band.  Texts that agree in a whole band are candidates, which all slots then verify.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from .tables import text_or_empty, text_slices

SLOTS = 128
BAND_SLOTS = 4
LIKE = 0.8
SEED = 42
PERIOD = 1 << 12  # steps after which the random choices repeat
LAST_STEP = 1 << 40
BATCH_BYTES = 16 << 20
ALONE = 64  # so few walks are faster one by one than side by side
STEPS_AT_ONCE = 128


class Walks:
    """The random choices that all walks share."""

    def __init__(self, seed: int = SEED):
        rnd = np.random.default_rng(seed)
        #: 1 to go on, 0 to stay, by step and character; the end of a text is never left.
        self.moves = rnd.integers(0, 2, (PERIOD, 256), np.uint8)
        self.moves[:, 0] = 0
        self.rows = [row.tobytes() for row in self.moves]
        #: What a slot holds for a character and the one after it.
        self.codes = rnd.integers(0, 256, (256, 256), np.uint8)
        # After step s, the next one to come first in a random order is s / u for a uniform u.
        taken = defaultdict(list)
        for slot in range(SLOTS):
            step = 1
            while step < LAST_STEP:
                taken[step].append(slot)
                step = int(step / (1 - rnd.random())) + 1
        #: (step, slots that take it in place of their earlier one), in order.
        self.samples = sorted(taken.items())

    def alone(self, text: bytes, at: int, k: int, marks: np.ndarray) -> None:
        """Finish the walk over one text, which stands at the step of sample ``k``."""
        moves = islice(cycle(self.rows), self.samples[k][0] % PERIOD, None)
        for (step, slots), (following, _) in zip(islice(self.samples, k, None),
                                                 islice(self.samples, k + 1, None)):
            if not text[at]:
                break
            marks[slots] = self.codes[text[at], text[at + 1]]
            for row in islice(moves, following - step):
                at += row[text[at]]

    def fingerprints(self, texts: list[str]) -> np.ndarray:
        """One row of slots for each text; all 0 for an empty one."""
        marks = np.zeros((len(texts), SLOTS), np.uint8)
        coded = [characters(t) for t in texts]
        ends = np.cumsum([len(c) for c in coded])
        chars = np.concatenate([*coded, np.zeros(1, np.uint8)])
        at = ends - [len(c) for c in coded]
        own = np.arange(len(texts))
        for k, (step, slots) in enumerate(self.samples):
            going = chars[at] > 0
            at, own = at[going], own[going]
            if len(own) < ALONE:
                break
            marks[own[:, None], slots] = self.codes[chars[at], chars[at + 1]][:, None]
            following = self.samples[k + 1][0]
            for s in range(step, following):
                at += self.moves[s % PERIOD][chars[at]]
                if not s % STEPS_AT_ONCE:
                    going = chars[at] > 0
                    at, own = at[going], own[going]
        for start, n in zip(at.tolist(), own.tolist()):
            first = int(ends[n]) - len(coded[n])
            self.alone(coded[n].tobytes() + b"\0", start - first, k, marks[n])
        return marks


def characters(text: str) -> np.ndarray:
    """The text's code points as 1 to 255, and a 0 at the end."""
    points = (np.frombuffer(text.encode("latin-1"), np.uint8) if text.isascii() else
              np.frombuffer(text.encode("utf-32-le"), "<u4"))
    return np.append((points % 255 + 1).astype(np.uint8), np.uint8(0))


@lru_cache(maxsize=1)
def walks() -> Walks:
    return Walks()


def with_fingerprints(rows: DataFrame, **texts: str) -> DataFrame:
    """``rows`` with the binary fingerprint of each text column named, in place of the texts.

    ``with_fingerprints(docs, mark="text")`` puts the column ``mark`` in place of
    ``text``.  Whole texts are read.  Equal texts have equal fingerprints; null counts as
    empty.  Rows are treated one by one, so ids may repeat or be null.
    """
    kept = [c for c in rows.columns if c not in texts.values()]
    schema = StructType([rows.schema[c] for c in kept])
    for mark in texts:
        schema.add(mark, BinaryType(), False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches, next(iter(texts.values())), BATCH_BYTES):
            marks = (walks().fingerprints(piece.column(t).to_pylist()) for t in texts.values())
            yield pa.record_batch([*(piece.column(c) for c in kept), *(pa.array(
                [m.tobytes() for m in rows_of], pa.binary()) for rows_of in marks)], schema.names)

    read = rows.select(*kept, *[text_or_empty(t).alias(t) for t in texts.values()])
    return read.mapInArrow(run, schema)


def likeness(a: str, b: str) -> Column:
    """Share of the slots in which two fingerprints agree."""
    same = F.filter(F.sequence(F.lit(1), F.lit(SLOTS)),
                    lambda i: F.substring(a, i, F.lit(1)) == F.substring(b, i, F.lit(1)))
    return F.size(same) / SLOTS


def bands(mark: str) -> Column:
    """The bands of a fingerprint, each with its number."""
    return F.transform(F.sequence(F.lit(0), F.lit(SLOTS // BAND_SLOTS - 1)), lambda i: F.struct(
        i.alias("band"), F.substring(mark, i * BAND_SLOTS + 1, F.lit(BAND_SLOTS)).alias("slots")))


def find_alike(queries: DataFrame, docs: DataFrame, least: float = LIKE) -> DataFrame:
    """(query_mark, mark, likeness): fingerprints of ``docs`` like those of ``queries``.

    Both tables have a column ``mark``.  Each distinct fingerprint counts once, so copies
    cost nothing; join ``mark`` to get the rows that have it.
    """
    asked = queries.select(F.col("mark").alias("query_mark")).distinct()
    known = docs.select("mark").distinct()
    met = asked.select("query_mark", F.explode(bands("query_mark")).alias("band")).join(
        known.select("mark", F.explode(bands("mark")).alias("band")), "band")
    found = met.select("query_mark", "mark").distinct()
    return found.withColumn("likeness", likeness("query_mark", "mark")).where(
        F.col("likeness") >= least)
