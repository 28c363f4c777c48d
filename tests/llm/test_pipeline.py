"""Each stage of the corpus pipeline on small tables with odd rows, and all of them in turn."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, n_chars bigint, n_words string, row int"


def _prose(seed: int, words: int = 120) -> str:
    pick = random.Random(seed)
    text = [f"{pick.choice('bcdfgh')}{pick.choice('aeiou')}{pick.choice('lmnrst')}{pick.randrange(90)}" for _ in range(words)]
    return "\n".join(" ".join(text[i : i + 12]) + "." for i in range(0, words, 12))


def _docs(spark, texts):
    rows = [(i, t, "en", None if t is None else len(t), "kept", 7) for i, t in texts]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with ``documents`` and ``labels``; symbols stand for low quality."""
    folder = str(tmp_path_factory.mktemp("tables"))
    shared = _prose(999, 48)
    texts = [(i, _prose(i)) for i in range(60)]
    texts += [(i, _prose(i).replace(" ", " # $ ")) for i in range(60, 90)]
    texts += [(100, _prose(3)), (3, _prose(3)), (101, None), (102, ""), (103, "too short"), (None, _prose(200))]
    texts += [(104, _prose(104) + "\n\n" + shared + "\n\n  - end"), (105, shared + "\n" + _prose(105))]
    texts += [(106, _prose(106) + "\nWrite to someone@example.org today.")]
    _docs(spark, texts).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(90)] + [(None, 1, 0), (101, 1, 0)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def _run(spark, tables, name, docs=None):
    docs = spark.read.parquet(f"{tables}/documents.parquet") if docs is None else docs
    return dict(corpus_pipeline.STAGES)[name](spark, docs, tables)


def test_quality_rules_drop_bad_documents_only(spark, tables):
    kept = _run(spark, tables, "quality rules")
    ids = sorted(r.doc_id if r.doc_id is not None else -1 for r in kept.collect())
    assert ids == sorted([*range(60), 100, 3, -1, 104, 105, 106])


def test_one_near_duplicate_stays(spark, tables):
    ids = [r.doc_id for r in _run(spark, tables, "near duplicates").select("doc_id").collect()]
    assert ids.count(3) == 1 and 100 not in ids and len([i for i in ids if i in (101, 102)]) == 1
    assert {*range(60), None} <= {*ids}


def test_cuts_leave_the_rest_as_it_was(spark, tables):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").where("doc_id > 100").collect()}
    found = {r.doc_id: r for r in _run(spark, tables, "repeated passages").where("doc_id > 100").collect()}
    assert found[104].text == _prose(104) + "\n\n- end" and found[105].text == _prose(105)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in found.values())
    assert {i: found[i].text for i in (101, 102, 103, 106)} == {i: docs[i] for i in (101, 102, 103, 106)}


def test_personal_data_is_masked(spark, tables):
    found = {r.doc_id: r.text for r in _run(spark, tables, "personal data").where("doc_id > 100").collect()}
    assert found[106] == _prose(106) + "\nWrite to <EMAIL> today." and found[101] is None and found[102] == ""


def test_stages_keep_columns_and_take_empty_tables(spark, tables):
    docs = _docs(spark, [])
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, tables)
        assert out.count() == 0
        if name != "packing":
            assert out.dtypes == docs.dtypes


def test_all_stages_in_turn(spark, tables):
    pieces = corpus_pipeline.run(spark, tables)
    ids = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert ids == {*range(60), None, 104, 105, 106}
