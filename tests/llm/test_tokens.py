"""Packing and token files, against the tokenizer itself."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fleetwatch.llm import packing, token_files, tokens
from fleetwatch.session import work_dir

TEXTS = ["The gate's reading isn't valid, it'll be read again.", "", None, "  two  spaces\n\n\ttab ",
         "Über 20 Geräte_x #*** <|endoftext|> \x1c odd", "word " * 5000, "日本語 и русский 🙂", "a b"]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def expected(tokenizer):
    own = Tokenizer.from_file(tokenizer)
    return [own.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def documents(spark):
    return spark.createDataFrame([(7 * k % 8, t, k) for k, t in enumerate(TEXTS)],
                                 "doc_id bigint, text string, ids int").repartition(3)


def test_whole_columns_are_encoded_as_the_tokenizer_does(tokenizer):
    """The texts are made up of parts that are easily cut wrongly."""
    own = Tokenizer.from_file(tokenizer)
    parts = ["a", "b'", "'s", "'ll", "!", "  ", " ", "\n", "é", "’", "日本", "，", "\x1c", "\xa0", "\u3000",
             "x1", "_", "<|endoftext|>", "🙂", "e\u0301", "²", "\x85"]
    texts = [a + b + c for a in parts for b in parts for c in parts] + [""]
    column, encoder = pa.array(["skipped", *texts]), tokens.PieceEncoder(tokens.read_definition(tokenizer))
    ids, ends = encoder.encode(column.slice(1), end_id=7)
    found = [part.tolist() for part in np.split(ids, ends)]
    assert found == [e.ids + [7] for e in own.encode_batch(texts, add_special_tokens=False)] + [[]]
    ids, ends = encoder.encode(pa.array(["", ""]), end_id=7)
    assert (ids.tolist(), ends.tolist()) == ([7, 7], [1, 2])


def test_packing_gives_all_tokens_back(spark, tokenizer, expected):
    pieces = packing.pack(documents(spark), tokenizer, length=100).collect()
    for k, ids in enumerate(expected):
        own = sorted((p for p in pieces if p.doc_id == 7 * k % 8), key=lambda p: p.start)
        assert [int(i) for p in own for i in np.frombuffer(p.ids, "<u4")] == ids + [packing.END_ID]
        assert all(p.doc_tokens == len(ids) + 1 for p in own)
    at = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == at.get(p.sequence_id, 0)
        at[p.sequence_id] = p.offset + p.length
    assert sorted(at.values())[1:] == [100] * (len(at) - 1)


def test_sequences_are_padded(spark, tokenizer):
    pieces = packing.pack(documents(spark), tokenizer, length=128)
    got = packing.sequences(pieces, 128, pad_id=9).orderBy("sequence_id").collect()
    assert {len(r.ids) for r in got} == {512}
    assert np.frombuffer(got[-1].ids, "<u4")[-1] == 9
    assert packing.pack(documents(spark).limit(0), tokenizer).count() == 0


def test_token_files_are_read_back_in_order(spark, tokenizer, expected):
    folder = work_dir(spark, "token_files_test")
    files = token_files.write_token_files(documents(spark), tokenizer, folder)
    got = token_files.read_token_files(files, folder).orderBy("doc_id").collect()
    start = 0
    for doc_id, ids in sorted((7 * k % 8, ids) for k, ids in enumerate(expected)):
        raw = np.array(ids + [token_files.END_ID], "<u4").tobytes()
        assert got[doc_id] == (doc_id, start, len(ids) + 1, zlib.crc32(raw))
        start += len(ids) + 1


def test_token_files_of_odd_rows(spark, tokenizer):
    rows = [(None, "x"), (3, "y"), (3, "y")]
    folder = work_dir(spark, "token_files_test")
    files = token_files.write_token_files(
        spark.createDataFrame(rows, "doc_id bigint, text string"), tokenizer, folder)
    got = token_files.read_token_files(files, folder).orderBy("start").collect()
    assert [(r.doc_id, r.start) for r in got] == [(None, 0), (3, 2), (3, 4)]
    empty = token_files.write_token_files(documents(spark).limit(0), tokenizer, folder)
    assert token_files.read_token_files(empty, folder).count() == 0
