"""Token ids of whole texts, from a tokenizer of the ``tokenizers`` library.

Byte-level BPE never joins a word with the white space or punctuation after
it.  Texts are therefore cut at those places, every distinct piece is encoded
once per Python worker, and a text's ids are its pieces' ids put together.
Cutting and putting together go by whole Arrow columns, so Python handles each
distinct piece of a batch and not every word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from .tables import text_or_empty, text_slices

PIECE_BYTES = 170  # what Python needs for a remembered piece besides its characters and ids
ID_BYTES = 4  # ids travel as unsigned little-endian 32-bit integers

SPACE, WORD, MARK = range(3)
#: The tokenizer's white space.  Python counts the separators from \x1c to \x1f too.
SPACES = "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200b)))


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """SPACE, WORD (letters and numbers) or MARK for every code point."""
    kinds = np.array([WORD if unicodedata.category(chr(c))[0] in "LN" else MARK
                      for c in range(0x110000)], np.uint8)
    kinds[[ord(c) for c in SPACES]] = SPACE
    return kinds


def piece_starts(text: bytes) -> np.ndarray:
    """Byte places in UTF-8 ``text`` where a word, marks or the white space before them start."""
    points = np.frombuffer(text.decode().encode("utf-32-le"), "<u4")
    kinds = character_kinds()[points]
    starts = (kinds[1:] != kinds[:-1]) & (kinds[:-1] != SPACE)
    # An apostrophe can belong to the letters after it ('s, 'll).
    starts &= (points[:-1] != ord("'")) | (kinds[1:] != WORD)
    places = np.flatnonzero(starts) + 1
    if len(points) == len(text):
        return places
    return np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)[places]


class PieceEncoder:
    """Encodes texts to id bytes, remembering distinct pieces of up to ``capacity`` bytes."""

    def __init__(self, definition: str, capacity: int = 192 << 20):
        self.tokenizer = Tokenizer.from_str(definition)
        #: Written in a text, these stand for one token each, so such a text is not cut.
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.capacity, self.held = capacity, 0
        self.known: dict[str, bytes] = {}

    def pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The pieces of all ``texts`` and, for each text and the end, how many come before it."""
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = (texts.buffers()[2] or pa.py_buffer(b""))[int(ends[0]):int(ends[-1])]
        ends = ends - ends[0]
        cuts = piece_starts(data.to_pybytes())
        whole = reduce(np.logical_or, [pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
                                       for token in self.added], np.zeros(len(texts), bool))
        if whole.any():
            cuts = cuts[~whole[np.searchsorted(ends, cuts, "right") - 1]]
        marked = np.zeros(len(data) + 1, bool)
        marked[cuts] = marked[ends] = True
        cuts = np.flatnonzero(marked)
        pieces = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1,
                                       [None, pa.py_buffer(cuts.astype(np.int64)), data])
        return pieces, np.searchsorted(cuts, ends)

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces that are not yet known."""
        if self.held > self.capacity:
            self.known, self.held = {}, 0
        new = [piece for piece in pieces if piece not in self.known]
        if new:
            found = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, dtype="<u4").tobytes()
            counts = np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(new))
            start = 0
            for piece, end in zip(new, (np.cumsum(counts) * ID_BYTES).tolist()):
                self.known[piece] = ids[start:end]
                start = end
            self.held += len(ids) + sum(map(len, new)) + PIECE_BYTES * len(new)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, ends): the ids of all ``texts`` end to end, and where each text's ids end.

        ``end_id`` follows every text.
        """
        pieces, firsts = self.pieces(texts.cast(pa.large_string()))
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn(distinct)
        known = pa.array([self.known[piece] for piece in distinct], pa.large_binary())
        found = known.take(coded.indices)
        ids = np.frombuffer(found.buffers()[2] or b"", "<u4")
        ends = np.frombuffer(found.buffers()[1], np.int64)[firsts[1:]] // ID_BYTES
        return np.insert(ids[:int(ends[-1])], ends, end_id), ends + np.arange(1, len(ends) + 1)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> PieceEncoder:
    """The worker's encoder; later tasks in the same Python process reuse what it knows."""
    return PieceEncoder(definition)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """(doc_id, ids, n_tokens, part, part_offset) of every row, in scan order.

    ``ids`` ends with ``end_id``; a null text has that id alone.  ``part`` is the
    task and ``part_offset`` the number of ids before the row in that task.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    source = docs.select("doc_id", text_or_empty().alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, offset = encoder_for(definition.value), TaskContext.get().partitionId(), 0
        for piece in text_slices(batches):
            ids, ends = encoder.encode(piece.column("text"), end_id)
            starts = np.concatenate(([0], ends))
            packed = pa.Array.from_buffers(pa.binary(), len(ends), [
                None, pa.py_buffer((starts * ID_BYTES).astype(np.int32)), pa.py_buffer(ids)])
            yield pa.record_batch({
                "doc_id": piece.column("doc_id"), "ids": packed, "n_tokens": np.diff(starts),
                "part": np.full(len(ends), part, np.int32), "part_offset": offset + starts[:-1]})
            offset += int(ends[-1])

    return source.mapInArrow(
        run, f"doc_id {kind}, ids binary, n_tokens bigint, part int, part_offset bigint")
