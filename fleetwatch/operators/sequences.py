"""Ordered per-key sequences without putting a whole key into one task.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so a
gateway or bus partition holding a third of the data would be sorted and
scanned by a single core.  These helpers keep every window partition bounded:

1. ``number_rows`` gives each row its 1-based position within its key.  Rows
   are first grouped into coarse *buckets* that are monotone in the order (an
   hour of time, a range of offsets).  Bucket sizes are counted with a partial
   aggregate, turned into starting offsets on that small table, and each row's
   position is its bucket's start plus its rank inside the bucket.  Only one
   bucket of one key ever sits in a window partition.
2. ``chunk_rows`` cuts each key's positions into fixed-size chunks and copies
   the last ``halo`` rows of every chunk into the next one, so frames such as
   "the ten previous rows" or "the previous row" are exact inside a chunk.
3. ``carry_across_chunks`` finishes prefix operations (running max, last
   non-null) by folding the per-chunk summaries over the small chunk table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir

ORD = "_ord"
CHUNK = "_chunk"
HALO = "_halo"
DEFAULT_CHUNK_ROWS = 1 << 18


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` kept in the shared checkpoint folder, for plans that use it more than once."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence, bucket: Column,
                out: str = ORD) -> DataFrame:
    """Add ``out``: the row's 1-based position within ``keys`` following ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a key.
    """
    keys = list(keys)
    b = computed_once(df.withColumn("_bucket", bucket))
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_bucket_rows"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = counts.select(*keys, "_bucket",
                           F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0))
                           .alias("_bucket_start"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return computed_once(b.join(starts, keys + ["_bucket"])
                         .withColumn(out, F.col("_bucket_start") + F.row_number().over(inside))
                         .drop("_bucket", "_bucket_start"))


def chunk_rows(df: DataFrame, halo: int = 0, size: int = DEFAULT_CHUNK_ROWS,
               ord_col: str = ORD) -> DataFrame:
    """Tag rows with ``_chunk``; the last ``halo`` rows of a chunk also go to the next.

    Copies carry ``_halo = true`` and must be dropped after the windowed step.
    """
    if halo >= size:
        raise ValueError("chunk size must exceed the halo")
    pos = F.col(ord_col) - 1
    chunk = F.floor(pos / size).cast("bigint")
    if halo == 0:
        return df.withColumn(CHUNK, chunk).withColumn(HALO, F.lit(False))
    in_tail = (pos % size) >= (size - halo)
    tags = F.when(in_tail, F.array(F.struct(chunk.alias("c"), F.lit(False).alias("h")),
                                   F.struct((chunk + 1).alias("c"), F.lit(True).alias("h")))
                  ).otherwise(F.array(F.struct(chunk.alias("c"), F.lit(False).alias("h"))))
    return (df.withColumn("_tag", F.explode(tags))
            .withColumn(CHUNK, F.col("_tag.c")).withColumn(HALO, F.col("_tag.h"))
            .drop("_tag"))


def chunk_window(keys: Sequence[str], ord_col: str = ORD):
    """Window over one chunk of one key, in sequence order."""
    return Window.partitionBy(*keys, CHUNK).orderBy(ord_col)


def carry_across_chunks(df: DataFrame, keys: Sequence[str], summary: Column,
                        combine: str = "max", out: str = "_carry") -> DataFrame:
    """Add ``out``: ``summary`` folded over all earlier chunks of the key.

    ``summary`` is an aggregate over the own (non-halo) rows of one chunk.
    ``combine`` is ``"max"`` or ``"last"`` (last non-null, by chunk).
    The per-chunk table has one row per chunk, so this fold is cheap.
    """
    keys = list(keys)
    per_chunk = df.where(~F.col(HALO)).groupBy(*keys, CHUNK).agg(summary.alias("_s"))
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    folded = (F.max("_s") if combine == "max" else F.last("_s", ignorenulls=True)).over(earlier)
    carry = per_chunk.select(*keys, CHUNK, folded.alias(out))
    return df.join(carry, keys + [CHUNK], "left")


def previous_values(df: DataFrame, keys: Sequence[str], value: str, n: int,
                    out: str = "previous", size: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``out``: the ``n`` values just before each row, oldest first (fewer near the start).

    ``df`` must already carry ``_ord``.
    """
    chunked = chunk_rows(df, halo=n, size=size)
    frame = chunk_window(keys).rowsBetween(-n, -1)
    return (chunked.withColumn(out, F.collect_list(value).over(frame))
            .where(~F.col(HALO)).drop(CHUNK, HALO))


def run_starts(df: DataFrame, keys: Sequence[str], starts, track: Sequence[str] = (),
               size: int = DEFAULT_CHUNK_ROWS, out: str = "run_start") -> DataFrame:
    """Add ``out``: the position of the latest run start at or before each row.

    ``starts(prev, has_prev)`` returns a boolean Column; ``prev(name)`` is the
    value of column ``name`` on the previous row of the key and ``has_prev`` is
    false on the key's first row.  ``track`` lists the columns read through
    ``prev``.
    """
    keys = list(keys)
    chunked = chunk_rows(df, halo=1, size=size)
    w = chunk_window(keys)
    for c in track:
        chunked = chunked.withColumn(f"_prev_{c}", F.lag(c).over(w))
    chunked = chunked.withColumn("_has_prev", F.lag(F.lit(True)).over(w).isNotNull())
    chunked = chunked.withColumn(
        "_is_start", starts(lambda c: F.col(f"_prev_{c}"), F.col("_has_prev")))
    own = chunked.where(~F.col(HALO))
    start_pos = F.when(F.col("_is_start"), F.col(ORD))
    running = F.max(start_pos).over(chunk_window(keys).rowsBetween(Window.unboundedPreceding, 0))
    own = own.withColumn("_within", running)
    own = carry_across_chunks(own, keys, F.max(start_pos), "max", "_carry")
    return (own.withColumn(out, F.coalesce("_within", "_carry"))
            .drop(CHUNK, HALO, "_within", "_carry", "_is_start", "_has_prev",
                  *[f"_prev_{c}" for c in track]))


def running_max_before(df: DataFrame, keys: Sequence[str], value: str, out: str,
                       size: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``out``: max of ``value`` over the earlier rows of the key (null on the first)."""
    keys = list(keys)
    chunked = chunk_rows(df, halo=0, size=size)
    within = F.max(value).over(chunk_window(keys).rowsBetween(Window.unboundedPreceding, -1))
    chunked = chunked.withColumn("_within", within)
    chunked = carry_across_chunks(chunked, keys, F.max(value), "max", "_carry")
    both = F.when(F.col("_within").isNull(), F.col("_carry")).when(
        F.col("_carry").isNull(), F.col("_within")).otherwise(F.greatest("_within", "_carry"))
    return chunked.withColumn(out, both).drop(CHUNK, HALO, "_within", "_carry")


def last_non_null(df: DataFrame, keys: Sequence[str], value: str, out: str,
                  size: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``out``: the latest non-null ``value`` at or before each row of the key."""
    keys = list(keys)
    chunked = chunk_rows(df, halo=0, size=size)
    within = F.last(value, ignorenulls=True).over(
        chunk_window(keys).rowsBetween(Window.unboundedPreceding, 0))
    chunked = chunked.withColumn("_within", within)
    chunked = carry_across_chunks(
        chunked, keys, F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(ORD))),
        "last", "_carry")
    return chunked.withColumn(out, F.coalesce("_within", "_carry")).drop(
        CHUNK, HALO, "_within", "_carry")
