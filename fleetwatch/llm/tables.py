"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_dir

SLICE_BYTES = 4 << 20


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    It is then not computed again for each use, nor when an executor is lost.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """(place, row): every row of ``docs`` with a place of its own in the order of doc_id.

    Rows that share a doc_id have places next to each other; those without one come last.
    """
    # Stored, as the numbers would differ if the rows were computed again.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("number"),
                              F.struct("*").alias("row")), "numbered_documents")
    doc_id = F.col("row.doc_id")
    return rows.select(F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), F.xxhash64(
        "row.text").alias("version"), "number").alias("place"), "row")


def without(docs: DataFrame, rejected: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose key is not in ``rejected``; null keys stay."""
    gone = rejected.select(F.col(key).alias("rejected_key")).distinct()
    return docs.join(gone, docs[key] == gone["rejected_key"], "left_anti")


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes in each piece, or list items.

    A longer text stands alone, so Python objects made from one piece stay small.
    """
    for batch in batches:
        values = batch.column(column)
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        size = pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size.astype(np.int64)) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
