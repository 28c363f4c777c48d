"""Property tests: tokens, count totals and multiset-preserving operators."""

from collections import Counter

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linewise.functions.text import tokens
from linewise.operators import batching, merge, words
from linewise.operators.redistribute import reshuffle

WORD = regex.compile(r"[\p{L}\p{N}_']+")

# Letters, digits and punctuation the JVM and Python classify alike, plus
# separators that matter: space, tab, CR, apostrophes, U+FEFF.
_ALPHABET = st.sampled_from(list("aZ\u00e99_' \t\r-\u2019\ufeff\u0130\u00df\u03a3\u03c2\u0663\u00bdx"))
_LINE = st.one_of(st.none(), st.text(_ALPHABET, max_size=24))
_SETTINGS = settings(max_examples=20, deadline=None,
                     suppress_health_check=[HealthCheck.function_scoped_fixture])


@_SETTINGS
@given(st.lists(_LINE, max_size=30))
def test_tokens_match_python(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i INT, s STRING")
    got = {r[0]: r[1] for r in df.select("i", tokens("s")).collect()}
    for i, s in enumerate(lines):
        assert got[i] == (None if s is None else WORD.findall(s))


@_SETTINGS
@given(st.lists(_LINE, max_size=30))
def test_counts_sum_to_token_total(spark, lines):
    df = spark.createDataFrame([(1, i, s) for i, s in enumerate(lines)],
                               "file_id BIGINT, line_no BIGINT, line STRING")
    total = sum(len(WORD.findall(s or "")) for s in lines)
    for fold in (True, False):
        counts = words.count_words(df, fold=fold).collect()
        assert sum(r["n"] for r in counts) == total


_ROW = st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-5, 5),
                 st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)))


@_SETTINGS
@given(st.lists(_ROW, max_size=60), st.integers(1, 7))
def test_union_reshuffle_batches_keep_multiset(spark, rows, size):
    data = [(i, k, p, v) for i, (k, p, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "element_id BIGINT, collection STRING, position BIGINT, value_int BIGINT")
    want = Counter(data)
    assert Counter(tuple(r) for r in merge.union_all([df, df]).collect()) == want + want
    assert Counter(tuple(r) for r in reshuffle(df, 3).collect()) == want
    batched = batching.collect_batches(df, key="collection", order=["position", "element_id"],
                                       id_col="element_id", size=size).collect()
    assert sorted(i for r in batched for i in r["ids"]) == sorted(d[0] for d in data)
    assert all(1 <= r["size"] <= size for r in batched)


_TEXT_LINE = st.text(st.sampled_from(list("ab \t\ré\ufeff\U0001F600")), max_size=8)


@_SETTINGS
@given(st.lists(_TEXT_LINE, max_size=25), st.integers(1, 5), st.integers(0, 4))
def test_framed_and_plain_shards_round_trip(spark, lines, parts, max_lines):
    from linewise.session import fresh_dir
    from linewise.sinks import text as sink

    df = spark.createDataFrame([(s,) for s in lines], "value STRING").repartition(parts)
    head, foot = ["h"], sink.footer_lines("s")
    framed = fresh_dir(spark, "prop-framed")
    sink.write_text_framed(df, framed, header=head, footer=foot)
    back = sink.read_framed(spark, framed, header=head, footer=foot).collect()
    assert Counter(r["value"] for r in back) == Counter(lines)
    shards = [r[0] for r in spark.read.text(framed, wholetext=True).collect()]
    assert shards and all(t.startswith("h\n") and t.endswith("\n\nthanks for reading,\ns\n") for t in shards)

    plain = fresh_dir(spark, "prop-plain")
    sink.write_text_shards(df, plain, max_lines=max_lines or None)
    assert Counter(r[0] for r in sink.read_shards(spark, plain).collect()) == Counter(lines)
    if max_lines:
        sizes = [r[0].count("\n") for r in spark.read.text(plain, wholetext=True).collect()]
        assert all(n <= max_lines for n in sizes)


@_SETTINGS
@given(st.lists(_ROW, max_size=80), st.integers(1, 9))
def test_row_numbers_match_brute_force(spark, rows, parts):
    data = [(i, k, p, v) for i, (k, p, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "element_id BIGINT, collection STRING, position BIGINT, value_int BIGINT")
    got = {r["element_id"]: r["rn"] for r in
           batching.number_within(df, ["collection"], ["position", "element_id"], partitions=parts).collect()}
    want = {}
    for key in {d[1] for d in data}:
        ordered = sorted((d[2], d[0]) for d in data if d[1] == key)
        want.update({eid: rn for rn, (_, eid) in enumerate(ordered)})
    assert got == want


_KEYED_ROWS = st.lists(
    st.tuples(st.one_of(st.none(), st.sampled_from(["a", "b", "c"])), st.text("xy \r", max_size=3)),
    max_size=40,
)


@settings(max_examples=200, deadline=None)
@given(_KEYED_ROWS, st.lists(st.integers(0, 7), min_size=1, max_size=8))
def test_frame_runs_match_a_brute_force_framing(rows, sizes):
    import itertools

    import pyarrow as pa

    from linewise.sinks.text import _shards

    # Rows as a task sees them after a local sort by key (nulls first),
    # cut into batches of the drawn sizes, empty batches included.
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or ""))
    batches, start = [], 0
    for size in itertools.cycle([*sizes, 1]):
        if start >= len(rows) and batches:
            break
        chunk = rows[start:start + size]
        start += size
        batches.append(pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in chunk], pa.string()), pa.array([v for _, v in chunk], pa.string())],
            names=["key", "value"]))

    out = list(_shards(["H"], ["", "F"], key_type=pa.string())(iter(batches)))
    got = [(k, line) for b in out for k, v in zip(b.column(0).to_pylist(), b.column(1).to_pylist())
           for line in v.split("\n")]
    expected = []
    for key, group in itertools.groupby(rows, key=lambda r: r[0]):
        expected += [(key, "H"), *group, (key, ""), (key, "F")]
    assert got == expected
