"""Ranked search against a plain scorer over small corpora."""

from __future__ import annotations

import math
import random
import re

import pytest

from linewise.llm import queries, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _ranked(docs: list[tuple], items: list[tuple], top: int = 10) -> set[tuple]:
    """Every document scored for every item, one by one."""
    bags = [(doc, _terms(text)) for doc, text in docs]
    n_docs, total = sum(bool(b) for _, b in bags), sum(len(b) for _, b in bags)
    out = set()
    for item, text in items:
        scored = []
        for doc, bag in bags:
            score = 0
            for term in _terms(text):
                if term in bag:
                    df = sum(term in b for _, b in bags)
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                    tf, m = bag.count(term), 100 - 75 + (75 * len(bag) * n_docs) // total
                    score += weight * ((1_000_000_000 * tf) // (1000 * tf + 8 * m))
            if score > 0:
                scored.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:top], 1)}
    return out


def _tables(spark, docs, items):
    return (spark.createDataFrame([(t, d, 1) for d, t in docs], "text string, doc_id bigint, score int"),
            spark.createDataFrame(items, "item_id int, text string"))


@pytest.mark.parametrize("seed", range(4))
def test_matches_plain_scores(spark, seed):
    pick = random.Random(seed)
    words = ["The", "of", "Éclair", "x2", "don't", "ÄB", "a", "日本", "low-key", "zz", "q", "tree", "İst"]
    text = lambda n: " ".join(pick.choice(words) for _ in range(n))
    docs = [(i, text(pick.choice([1, 3, 3, 8, 30]))) for i in range(150)]
    docs += [(i, docs[i % 7][1]) for i in range(150, 260)] + [(900, None), (901, ""), (902, "-- !!"), (903, "the " * 5_000)]
    items = [(i, text(pick.choice([1, 4, 12]))) for i in range(12)] + [(50, None), (51, "..."), (52, "unseen"), (53, "the The THE")]
    found = search.rank_documents(*_tables(spark, docs, items)).collect()
    assert {tuple(r) for r in found} == _ranked(docs, items) and len(found) == len({(r.item_id, r.rank) for r in found})


def test_terms_are_the_pattern_matches():
    text = "".join(map(chr, range(1, 0x250))) + " A1b2 ΣΑΣ \x85x y"
    assert [t.decode() for t in search.terms(text)] == _terms(text)


def test_query_blocks_give_the_same_answers(spark, monkeypatch):
    docs = [(i, f"apple {'pear ' * (i % 5)} plum{i % 3}") for i in range(40)]
    items = [(i, f"pear plum{i % 3} apple") for i in range(6)]
    monkeypatch.setattr(search, "QUERY_TERMS", 7)
    assert {tuple(r) for r in search.rank_documents(*_tables(spark, docs, items), top=3).collect()} == _ranked(docs, items, 3)


def test_very_long_queries_stay_exact(spark, monkeypatch):
    docs, items = [(1, "one two"), (2, "two"), (3, "three")], [(1, "one two " * 300)]
    monkeypatch.setattr(search, "EXACT", 1)  # as if sums were beyond double precision
    assert {tuple(r) for r in search.rank_documents(*_tables(spark, docs, items)).collect()} == _ranked(docs, items)


def test_repeated_rows_and_missing_ids(spark):
    docs, items = [(5, "red"), (5, "red"), (None, "red"), (1, "red blue"), (2, "green"), (3, "green")], [(1, "red"), (1, "red")]
    found = search.rank_documents(*_tables(spark, docs, items)).orderBy("rank").collect()
    assert [(r.rank, r.doc_id) for r in found] == [(1, 5), (2, 5), (3, None), (4, 1)]


def test_empty_tables(spark):
    assert search.rank_documents(*_tables(spark, [], [(1, "a")])).count() == 0
    assert search.rank_documents(*_tables(spark, [(1, "a")], [])).count() == 0
    assert search.rank_documents(*_tables(spark, [(1, None)], [(1, "a")])).count() == 0


def test_query_on_tables(spark, tmp_path):
    docs, items = _tables(spark, [(1, "Tall tree"), (2, "tree"), (3, "bush")], [(7, "tall tree")])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    found = queries.benchmark_matches(spark, str(tmp_path))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == _ranked([(1, "Tall tree"), (2, "tree"), (3, "bush")], [(7, "tall tree")])
