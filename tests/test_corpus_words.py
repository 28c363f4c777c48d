"""Trends, spelling suggestions and daily sets of counts; words and counts are made up for the test."""

import itertools
from datetime import date

import pytest

from linewise.operators.corpus_words import suggest_spellings, trending_words
from linewise.plans.daily_counts import DailyCounts
from linewise.plans.file_search import FileIndex
from linewise.session import fresh_dir


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spellings_equal_all_pairs(spark):
    words = ["".join(w) for size in (3, 4, 5) for w in itertools.product("aß𝄞", repeat=size)]
    counts = {w: (i * 7919) % 97 % 41 + 1 for i, w in enumerate(words)} | {"x" * 5000: 1}
    want = {}
    for w, n in counts.items():
        near = [(-m, v) for v, m in counts.items() if min(len(w), len(v)) >= 4 and m >= 10 * n and _one_edit(w, v)]
        if near:
            want[w] = (n, min(near)[1], -min(near)[0])
    got = suggest_spellings(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(want) > 20
    assert {r["word"]: (r["n"], r["suggestion"], r["suggestion_n"]) for r in got} == want
    assert len(got) == len(want)


def test_no_words(spark):
    none = spark.createDataFrame([], "day date, word string, n long")
    assert suggest_spellings(none).collect() == []
    assert trending_words(none).collect() == []


def test_later_text_leaves_earlier_trends(spark):
    rows = [(date(2026, 1, d), w, (d * len(w)) % 5 + 1) for d in (1, 2, 3, 4) for w in ("a", "bb", "ccc", "dddd")]
    every, early = ({tuple(r) for r in trending_words(spark.createDataFrame(part, "day date, word string, n long")).collect()}
                    for part in (rows, rows[:12]))
    assert early and early == {r for r in every if r[0] < date(2026, 1, 4)}


def test_daily_sets_merge_without_loss(spark):
    store = DailyCounts(fresh_dir(spark, "test-daily"))

    def day(d, **counts):
        return spark.createDataFrame([(date(2026, 1, d), w, n) for w, n in counts.items()], "day date, word string, n long")

    def stored():
        return {(r["day"].day, r["word"]): r["n"] for r in store.read(spark).collect()}

    assert stored() == {} and not store.merge_before(spark, date(2026, 1, 3))
    for d in (1, 2, 3, 4):
        store.write(day(d, a=d, b=1))
    store.write(day(4, a=40))  # a day written again
    assert store.merge_before(spark, date(2026, 1, 3))
    merged = {(2, "a"): 3, (2, "b"): 2, (3, "a"): 3, (3, "b"): 1, (4, "a"): 40}
    assert stored() == merged
    assert [p[-27:] for p in store.covered(spark)] == ["since=2026-01-01/day=2026-01-01"[-27:], "since=2026-01-02/day=2026-01-02"[-27:]]
    assert not store.merge_before(spark, date(2026, 1, 3)) and stored() == merged
    with pytest.raises(ValueError):
        store.write(day(1, a=1))
    assert store.merge_before(spark, date(2026, 1, 5))
    assert stored() == {(4, "a"): 46, (4, "b"): 3}


def test_search_answers_each_query_once(spark):
    index = FileIndex(fresh_dir(spark, "test-index"))
    index.write(spark.createDataFrame([(1, "Red fox"), (1, None), (2, "red red dog"), (3, "—")], "file_id long, line string"))
    entries = spark.createDataFrame([("fox RED",), ("red, fox",), ("!",), (None,), ("cat",), ("dog",)], "word string")
    got = [tuple(r)[:3] for r in index.search(entries).orderBy("query", "rank").collect()]
    assert got == [("dog", 1, 2), ("fox red", 1, 1), ("fox red", 2, 2)]
    assert len(index.search(entries, k=1).collect()) == 2


def test_an_index_of_no_text(spark):
    index = FileIndex(fresh_dir(spark, "test-index"))
    index.write(spark.createDataFrame([], "file_id long, line string"))
    assert index.search(spark.createDataFrame([("a",)], "word string")).collect() == []
