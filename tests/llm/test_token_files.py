"""Token files: exact round trips. All texts here are made up for the tests."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from staypick.llm import token_files
from staypick.llm.token_files import BLOCK, CodeFile, WordEncoder, encode_codes, read_token_ids, write_token_files

TOKENIZER = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
TEXTS = [
    None, "", " \n\t", "It's the Fox's den, isn't it?", "a\x1cb\x85c d", "É é ΣΑΣ İstanbul…. ''s 42nd x≠y",
    "<|endoftext|> <|startoftext|>", "word " * 30_000, "日本語 text-with_marks!!! 3.14", "don't DON'T 're'll", "same", "same",
]


def test_any_range_of_ids_reads_as_it_was_stored():
    draw = np.random.default_rng(1)
    ids = np.concatenate((draw.integers(0, 300, 2000), draw.integers(0, 2**32, 700), np.zeros(BLOCK), [255, 256, 2**32 - 1])).astype(np.uint32)
    codes = CodeFile(pa.BufferReader(encode_codes(ids)))
    for start, stop in [(0, len(ids)), (0, 0), (len(ids), len(ids)), *np.sort(draw.integers(0, len(ids) + 1, (300, 2))).tolist()]:
        assert (codes.ids(start, stop) == ids[start:stop]).all()
    with pytest.raises(IndexError):
        codes.ids(0, len(ids) + 1)
    assert CodeFile(pa.BufferReader(encode_codes(ids[:0]))).n_ids == 0


def test_word_by_word_gives_the_ids_of_whole_texts():
    plain = Tokenizer.from_file(TOKENIZER)
    want = [plain.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    for by_word in (True, False):
        sizes, ids = WordEncoder(TOKENIZER, by_word).encode(pa.array(TEXTS))
        assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == want


@pytest.mark.parametrize("file_ids", [5, 1 << 24])
def test_documents_are_stored_in_order_and_read_back(spark, tmp_path, monkeypatch, file_ids):
    monkeypatch.setattr(token_files, "FILE_IDS", file_ids)
    rows = [(int(i), t, "clash", 7) for i, t in zip(np.random.default_rng(2).permutation(len(TEXTS)), TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string, start int").repartition(3)
    index = write_token_files(docs, str(tmp_path / "ids"), TOKENIZER, end_id=1)
    got = {r.doc_id: r for r in read_token_ids(index, str(tmp_path / "ids")).collect()}
    plain, start = Tokenizer.from_file(TOKENIZER), 0
    assert len(got) == len(rows)
    for doc_id, text, *_ in sorted(rows):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = got[doc_id]
        assert (own.start, own.n_tokens, zlib.crc32(own.ids)) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_rows_with_one_id_or_none_are_all_stored_and_empty_tables_have_no_index(spark, tmp_path):
    docs = spark.createDataFrame([(3, "a b"), (3, "a"), (None, "c"), (3, "a b")], "doc_id long, text string")
    index = write_token_files(docs, str(tmp_path / "some"), TOKENIZER, end_id=1)
    rows = read_token_ids(index, str(tmp_path / "some")).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 3, 3, 3] and sorted(r.n_tokens for r in rows) == [2, 2, 3, 3]
    index = write_token_files(docs.limit(0), str(tmp_path / "none"), TOKENIZER, end_id=1)
    assert read_token_ids(index, str(tmp_path / "none")).count() == 0
