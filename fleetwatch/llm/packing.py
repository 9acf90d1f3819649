"""Packing documents into training sequences of one fixed length.

All documents are laid end to end and the stream is cut every ``length``
tokens, so only the last sequence of all needs padding.  Where a document lies
in that stream follows from two passes: the first encodes the documents and
counts the tokens of each task, then a running sum over those few totals gives
every task its place, and the second pass cuts.  No text or token is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored
from .tokens import ID_BYTES, encode_documents

SEQUENCE_LENGTH = 2048
END_ID = 1


def part_bases(parts: DataFrame, size: str) -> DataFrame:
    """(part, base): the sum of ``size`` over all earlier parts.

    ``parts`` may hold many rows a part; the running sum sees one row for each.
    """
    totals = parts.groupBy("part").agg(F.sum(size).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))


def pack(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH,
         end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document that lies in one sequence.

    Columns: doc_id; start, the document's tokens before the piece; length; ids,
    the piece's token ids; doc_tokens, with the end id; sequence_id; offset, the
    piece's place in its sequence.

    Every row of ``docs`` is packed, also those that repeat or have no doc_id.  A
    null or empty text gives one piece holding the end id.  Other columns are not
    read.  No rows give no pieces.
    """
    tokens = stored(encode_documents(docs, tokenizer_path, end_id), "packing_tokens")
    # One row for each task of the first pass, so the broadcast side stays small.
    placed = tokens.join(F.broadcast(part_bases(tokens, "n_tokens")), "part").withColumn(
        "at", F.col("base") + F.col("part_offset"))
    last = F.col("at") + F.col("n_tokens") - 1
    cut = placed.select("doc_id", "ids", "n_tokens", "at", F.explode(F.sequence(
        F.floor(F.col("at") / length), F.floor(last / length))).alias("sequence_id"))
    first = F.col("sequence_id") * length
    pieces = cut.withColumn("start", F.greatest(first - F.col("at"), F.lit(0))).withColumn(
        "length", F.least(first + length - F.col("at"), F.col("n_tokens")) - F.col("start"))
    ids = F.substring("ids", (F.col("start") * ID_BYTES + 1).cast("int"),
                      (F.col("length") * ID_BYTES).cast("int"))
    return pieces.select("doc_id", "start", "length", ids.alias("ids"),
                         F.col("n_tokens").alias("doc_tokens"), "sequence_id",
                         (F.col("at") + F.col("start") - first).alias("offset"))


def sequences(pieces: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0) -> DataFrame:
    """(sequence_id, ids): whole sequences, the last one padded with ``pad_id``.

    A sequence has at most ``length`` pieces, so groups stay small.
    """
    joined = F.aggregate(F.array_sort(F.collect_list(F.struct("offset", "ids"))),
                         F.lit(b"").cast("binary"), lambda whole, x: F.concat(whole, x["ids"]))
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return pieces.groupBy("sequence_id").agg(
        F.rpad(joined, F.lit(length * ID_BYTES), padding).alias("ids"))
