"""Token files: exact round trips of ids, places of documents, damaged and missing blocks."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from linewise.llm import queries, token_files
from linewise.llm.id_coding import BLOCK, DamagedBlock, decode_blocks, encode_blocks


def _model() -> str:
    return queries.vocabulary("byte_bpe_50k.json")


def _ids_of(text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_str(_model())
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("ids", [
    [], [0], [65_535] * 300, list(range(BLOCK)), [7, 8, 9] * 900,
    np.random.default_rng(3).integers(0, 65_536, BLOCK), np.random.default_rng(4).geometric(0.01, 2_000),
], ids=["none", "one", "largest", "rising", "cycle", "random", "skewed"])
def test_block_round_trip(ids):
    ids = np.array(ids, np.int64)
    alone = encode_blocks([ids])
    beside_others = encode_blocks([np.arange(50), ids, np.zeros(9, np.int64)])
    for coded in (alone, beside_others[1:2]):
        assert decode_blocks(coded)[0].tolist() == ids.tolist()
    assert [len(b) for b in decode_blocks(beside_others)] == [50, len(ids), 9]


def test_repeated_ids_take_little_room():
    ids = np.tile(np.random.default_rng(5).integers(0, 50_000, 100), 40)
    assert len(encode_blocks([ids])[0]) < len(ids) // 2


def test_damaged_blocks_are_noticed():
    coded = encode_blocks([np.arange(500)])[0]
    for damaged in (coded[:-9], coded[:8], b"XXXX" + coded[4:], coded[:40] + bytes([coded[40] ^ 1]) + coded[41:]):
        with pytest.raises(DamagedBlock):
            decode_blocks([damaged])
    with pytest.raises(ValueError):
        encode_blocks([np.array([65_536])])


def test_stretches_have_the_library_s_ids():
    # Made up for the test: white space, punctuation and letters side by side.
    texts = ["", " ", "one, two. Two\nthree's don't 'tis", " Größe,* naïve\u0301 中文。 x1 ½", "a  b   c \n d ", "\u00a0x\u2003 y\t z",
             "end <|endoftext|> one,", "Two one, (two.) \U0001f600! ...", "it's' 'll' ##one## _a_ $", "a\U00031350b"] * 2
    tokenizer, library = token_files.ByteTokenizer(_model()), Tokenizer.from_str(_model())
    for some in (pa.array(texts), pa.array(texts[::-1]).slice(3)):  # the second time, most are remembered
        found = [ids.tolist() for ids in tokenizer.encode_batch(some)]
        assert found == [library.encode(t, add_special_tokens=False).ids for t in some.to_pylist()]


def test_documents_keep_their_ids_and_order(spark):
    # Made up for the test: nulls, repeats, a special token's string and a text of several blocks.
    texts = {5: "A first text.", 2: None, 9: "", 7: "naïve  café\n\n\tend ", 3: "word wort " * 6_000,
             1: "before <|endoftext|> after", 4: "A first text.", 8: "​ 　x 12345's"}
    rows = [(text, doc, "x") for doc, text in texts.items()]
    docs = spark.createDataFrame(rows, "text string, doc_id bigint, ids string")
    path = token_files.write_tokens(docs, _model())
    found = {r.id: r for r in token_files.read_tokens(spark, path).collect()}
    assert found.keys() == texts.keys()
    start = 0
    for doc in sorted(texts):
        ids = _ids_of(texts[doc])
        row = found[doc]
        assert (row.ids, row.start, row.n_tokens) == (ids, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_null_and_repeated_ids_each_have_a_place(spark):
    docs = spark.createDataFrame([(None, "b"), (1, "a"), (1, "a"), (1, "c"), (None, None)], "doc_id int, text string")
    found = token_files.read_tokens(spark, token_files.write_tokens(docs, _model())).orderBy("start").collect()
    assert [r.id for r in found] == [None, None, 1, 1, 1]
    assert sorted(tuple(r.ids) for r in found) == sorted(tuple(_ids_of(t)) for t in ("b", "a", "a", "c", None))
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert token_files.read_tokens(spark, token_files.write_tokens(docs, _model())).count() == 0


def test_missing_block_is_noticed(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words " * 9_000)], "doc_id bigint, text string")
    blocks = spark.read.parquet(token_files.write_tokens(docs, _model()))
    assert blocks.count() > 2
    for kept in ("block != 1", "block = 0"):
        path = f"{tmp_path}/{kept[-1]}"
        blocks.where(kept).write.parquet(path)
        with pytest.raises(Exception, match="missing"):
            token_files.read_tokens(spark, path).collect()


def test_query_on_a_table(spark, tmp_path):
    texts = ["One.", "Two two.", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.token_files_read_back(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [r.n_tokens for r in found] == [len(_ids_of(t)) for t in texts]
    assert found[0].asDict().keys() == {"doc_id", "start", "n_tokens", "ids_crc32"}
