"""Token ids equal the tokenizer library's; packing places each of them once."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linewise.llm import queries
from linewise.llm.bpe import encode_documents
from linewise.llm.packing import pack_documents

TEXTS = [
    None, "", " ", "   ", "  a", "a  b   c \n d\n\n e", "aaaaaaaaaaaaa", "x<|endoftext|> y  <|endoftext|><|startoftext|>",
    "'s don't I'LL  \t\n", "\x1c a\x1d b", "é x   y", "日本語 テキスト 123 ４５", "😀😀 x", "\x85 a\x85b", "ΑΣ ΣΑΣ Σ İK ſ",
    "é ́x", "word " * 9_000, "z" * 3_000, "The end.", "The end.",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 3 else None, t, 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id INT, text STRING, n_tokens INT").repartition(3)


def test_ids_and_decoded_texts_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = encode_documents(docs, queries.vocabulary("byte_bpe_50k.json")).collect()
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert len(found) == len(TEXTS)
    for r in found:
        ids = library.encode(TEXTS[3 if r.doc_id is None else r.doc_id] or "", add_special_tokens=False).ids
        assert (r.ids, r.n_tokens, r.ids_sha256) == (ids, len(ids), digest(",".join(map(str, ids))))
        assert r.decoded_sha256 == digest(library.decode(ids, skip_special_tokens=False))
    assert encode_documents(docs.limit(0), queries.vocabulary("byte_bpe_50k.json")).count() == 0


def test_each_token_lies_in_one_piece_and_sequences_are_full(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    many = docs.where("doc_id is not null").unionByName(docs.where("doc_id > 3").select(
        (F.col("doc_id") + 100).alias("doc_id"), "text", "n_tokens")).repartition(2)
    pieces = pack_documents(many, queries.vocabulary("word_bpe_49k.json"), length=256, buffer_tokens=2_000).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == p.length > 0 and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert len(by_doc) == many.count()
    for doc_id, own in by_doc.items():
        own.sort(key=lambda p: p.start)
        ids = [i for p in own for i in p.ids]
        assert ids == [*library.encode(TEXTS[doc_id % 100] or "", add_special_tokens=False).ids, 2]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own[:-1])]).tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    sizes = []
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own[:-1])]).tolist()
        sizes.append(sum(p.length for p in own))
    assert max(sizes) <= 256 and sum(256 - s for s in sizes) < 2 * 256  # less than a sequence a task
    assert pack_documents(docs.limit(0), queries.vocabulary("word_bpe_49k.json")).count() == 0
