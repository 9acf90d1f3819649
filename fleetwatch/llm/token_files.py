"""Token ids as flat binary files that a training loader can map into memory.

Documents are ordered by doc_id.  Each task writes one set of three files:

* ``.ids``  unsigned little-endian integers, 16 bits wide if the vocabulary
  fits, else 32, all documents end to end;
* ``.off``  unsigned 64-bit offsets, one more than there are documents: document
  k has the ids from offset k up to offset k + 1;
* ``.doc``  signed 64-bit document ids (the lowest integer stands for null).

A small table lists the files.  Every attempt of a task writes files of its own
and only those of finished tasks are listed, so a lost executor leaves unlisted
files but no wrong data.  A running sum over the files' totals gives the number
of ids before each file.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .packing import part_bases
from .tables import stored, text_or_empty, text_slices
from .tokens import encoder_for, read_definition

END_ID = 0
NO_DOCUMENT = np.iinfo(np.int64).min
FILES_SCHEMA = "part int, path string, width int, n_docs bigint, n_tokens bigint"
ROWS_AT_ONCE = 4096


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a local or mounted folder or a store's address."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str,
                      end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` into files under ``folder``; returns the table that lists them.

    Every row is written, in ascending doc_id order (null first, rows of the same
    doc_id next to each other); a null text counts as empty and has the end id
    alone.  An empty table writes no files.  ``doc_id`` must be an integer.
    """
    definition = read_definition(tokenizer_path)
    wide = max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1) > 1 << 16
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, kind = encoder_for(shared.value), "<u4" if wide else "<u2"
        store, root = open_folder(folder)
        part, total, n_docs, files = TaskContext.get().partitionId(), 0, 0, None
        name = f"{root}/part-{part:05d}-{uuid.uuid4().hex}"
        for piece in text_slices(batches):
            if files is None:
                store.create_dir(root, recursive=True)
                files = [store.open_output_stream(f"{name}.{x}") for x in ("ids", "off", "doc")]
                files[1].write(np.zeros(1, "<u8").tobytes())
            ids, ends = encoder.encode(piece.column("text"), end_id)
            files[0].write(ids.astype(kind).tobytes())
            files[1].write((total + ends).astype("<u8").tobytes())
            files[2].write(piece.column("doc_id").to_numpy(zero_copy_only=False)
                           .astype("<i8").tobytes())
            total, n_docs = total + int(ends[-1]), n_docs + len(ends)
        if files is not None:
            for f in files:
                f.close()
            yield pa.record_batch({
                "part": pa.array([part], pa.int32()), "path": [name],
                "width": pa.array([int(kind[-1])], pa.int32()), "n_docs": [n_docs],
                "n_tokens": [total]})

    source = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_DOCUMENT))
                         .alias("doc_id"), text_or_empty().alias("text"))
    ordered = source.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(run, FILES_SCHEMA), "token_file_list")


def map_ids(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file's integers: mapped into memory where the store is a local or mounted folder."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=kind, mode="r")
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read(), dtype=kind)


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the listed files.

    ``start`` counts the ids of all documents before it; the checksum is over the
    document's ids as unsigned little-endian 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_folder(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            ids = map_ids(store, row["path"] + ".ids", f"<u{row['width']}")
            offsets = map_ids(store, row["path"] + ".off", "<u8")
            doc_ids = map_ids(store, row["path"] + ".doc", "<i8")
            for k in range(0, len(doc_ids), ROWS_AT_ONCE):
                own = np.asarray(doc_ids[k:k + ROWS_AT_ONCE])
                at = offsets[k:k + len(own) + 1].astype(np.int64)
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes())
                        for a, b in zip(at.tolist(), at[1:].tolist())]
                yield pa.record_batch({
                    "doc_id": pa.array(own, mask=own == NO_DOCUMENT),
                    "start": row["base"] + at[:-1], "n_tokens": np.diff(at),
                    "ids_crc32": pa.array(sums, pa.int64())})

    # The list has one row a file.  A fixed number of partitions keeps Spark from putting so
    # few rows into one task, so files are read side by side.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = files.join(F.broadcast(part_bases(files, "n_tokens")), "part").repartition(tasks, "part")
    return spread.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
