"""Word operators against brute-force counts over built lines."""

from collections import Counter, defaultdict

import regex

from linewise.operators import words as W

WORD = regex.compile(r"[\p{L}\p{N}_']+")

# Made-up lines for the test: repeated rows, nulls, case variants, one hot word.
ROWS = [
    (1, 1, "The cat and THE dog"),
    (1, 2, "the the the the"),
    (1, 2, "the the the the"),
    (1, 3, None),
    (1, 4, ""),
    (2, 1, "Cat cat CAT càt"),
    (2, 2, "ΟΔΟΣ οδος"),
    (2, 3, "don't Don't DON'T"),
    (3, 1, "   "),
    (4, 1, "İz iz"),
] + [(5, i, "hot hot cold") for i in range(1, 200)]


def _lines(spark):
    return spark.createDataFrame(ROWS, "file_id BIGINT, line_no BIGINT, line STRING")


def _brute(fold, per_file=False):
    c = Counter()
    for f, _, s in ROWS:
        for w in WORD.findall(s or ""):
            w = w.lower() if fold else w
            c[(f, w) if per_file else w] += 1
    return c


def test_count_words_folded_and_cased(spark):
    lines = _lines(spark)
    for fold in (True, False):
        got = {r["word"]: r["n"] for r in W.count_words(lines, fold=fold).collect()}
        assert got == dict(_brute(fold))


def test_count_words_per_file(spark):
    got = {(r["file_id"], r["word"]): r["n"]
           for r in W.count_words(_lines(spark), keys=["file_id"]).collect()}
    assert got == dict(_brute(True, per_file=True))


def test_pairs_and_sum_per_key(spark):
    lines = _lines(spark)
    pairs = W.pair_lower_with_one(lines)
    assert pairs.columns == ["key", "one"]
    assert pairs.count() == sum(_brute(True).values())
    got = {r["key"]: r["total"] for r in W.sum_per_key(pairs).collect()}
    assert got == dict(_brute(True))
    assert {r["key"] for r in W.pair_with_one(lines).collect()} == set(_brute(False))


def test_word_count_lines(spark):
    got = {r["line"] for r in W.word_count_lines(_lines(spark)).collect()}
    assert got == {f"{w}: {n}" for w, n in _brute(True).items()}


def test_tokenize_words_positions(spark):
    got = sorted((r["file_id"], r["line_no"], r["pos"], r["token"])
                 for r in W.tokenize_words(_lines(spark)).collect())
    want = sorted((f, ln, i, w) for f, ln, s in ROWS for i, w in enumerate(WORD.findall(s or "")))
    assert got == want


def test_token_totals_per_file(spark):
    got = {r["file_id"]: (r["tokens"], r["distinct_cased"], r["distinct_folded"])
           for r in W.token_totals_per_file(_lines(spark)).collect()}
    want = {}
    by_file = defaultdict(list)
    for f, _, s in ROWS:
        by_file[f].extend(WORD.findall(s or ""))
    for f, toks in by_file.items():
        want[f] = (len(toks), len(set(toks)), len({t.lower() for t in toks}))
    assert got == want
    assert got[3] == (0, 0, 0)


def test_case_variant_words(spark):
    got = {(r["folded"], r["form"]): (r["n"], r["folded_n"])
           for r in W.case_variant_words(_lines(spark)).collect()}
    cased = _brute(False)
    forms = defaultdict(dict)
    for w, n in cased.items():
        forms[w.lower()][w] = n
    want = {(f, w): (n, sum(m.values())) for f, m in forms.items() if len(m) >= 2 for w, n in m.items()}
    assert got == want
    assert ("the", "THE") in got and ("don't", "DON'T") in got


def test_word_counts_per_landing_day(spark):
    import datetime as dt

    files = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 1, 23, 59)), (2, dt.datetime(2026, 1, 2, 0, 0)),
         (5, dt.datetime(2026, 1, 1, 1, 0))],
        "file_id BIGINT, landed_at TIMESTAMP",
    )
    got = {(str(r["day"]), r["word"]): r["n"]
           for r in W.word_counts_per_landing_day(_lines(spark), files).collect()}
    day = {1: "2026-01-01", 2: "2026-01-02", 5: "2026-01-01"}
    want = Counter()
    for f, _, s in ROWS:
        if f in day:
            for w in WORD.findall(s or ""):
                want[(day[f], w.lower())] += 1
    assert got == dict(want)
