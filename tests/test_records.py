"""Routing, merging, typed values, flat map and redistribution on built rows."""

import os
import uuid

from pyspark.sql import functions as F

from linewise.operators import merge, routing
from linewise.operators.flatmap import flat_map_rows, tab_fields
from linewise.operators.redistribute import reshuffle
from linewise.session import fresh_dir

# Integers (negative, zero, null), text that looks like a number, and None.
ROWS = [
    (1, "numbers", 1, 4, None),
    (2, "numbers", 2, -3, None),
    (3, "numbers", 3, 0, None),
    (4, "mixed", 1, None, "8"),
    (5, "mixed", 2, 8, None),
    (6, "mixed", 3, None, None),
    (7, "mixed", 4, None, ""),
    (8, "numbers", 4, 9_223_372_036_854_775_807, None),
    (9, "numbers", 5, 9_223_372_036_854_775_807, None),
]
SCHEMA = "element_id BIGINT, collection STRING, position BIGINT, value_int BIGINT, value_str STRING"


def _el(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_route_tagged_overlapping(spark):
    rules = {"even": routing.is_even(), "odd": routing.is_odd(), "main": routing.is_odd(), "nothing": None}
    got = sorted((r["tag"], r["element_id"]) for r in routing.route_tagged(_el(spark), rules).collect())
    want = sorted([(t, e) for e, _, _, v, _ in ROWS if v is not None
                   for t in (["even"] if v % 2 == 0 else ["odd", "main"])])
    assert got == want
    outs = routing.outputs(routing.route_tagged(_el(spark), rules), list(rules))
    assert list(outs) == ["even", "odd", "main", "nothing"]
    assert outs["nothing"].count() == 0


def test_route_exclusive_first_match(spark):
    v = F.col("value_int")
    rules = {"main": None, "even": v.isNotNull() & routing.is_even(),
             "odd": v.isNotNull() & routing.is_odd(), "text": F.col("value_str").isNotNull()}
    got = {r["element_id"]: r["tag"] for r in routing.route_exclusive(_el(spark), rules).collect()}
    assert got == {1: "even", 2: "odd", 3: "even", 4: "text", 5: "even", 7: "text", 8: "odd", 9: "odd"}
    kept = routing.route_exclusive(_el(spark), rules, keep_unmatched=True)
    assert kept.filter(F.col("tag").isNull()).count() == 1


def test_write_by_tag_keeps_empty_outputs(spark):
    rules = {"main": routing.is_odd(), "even": routing.is_even(), "never": None}
    out = fresh_dir(spark, "test-routes")
    folders = routing.write_by_tag(routing.route_tagged(_el(spark).select("element_id", "value_int"), rules),
                                   list(rules), out)
    counts = {t: spark.read.parquet(f).count() for t, f in folders.items()}
    assert counts == {"main": 3, "even": 3, "never": 0}
    assert spark.read.parquet(folders["never"]).columns == ["element_id", "value_int"]


def test_routed_sums_are_exact(spark):
    rules = {"odd": routing.is_odd(), "even": routing.is_even(), "none": None}
    got = {r["tag"]: (r["n"], int(r["total"])) for r in routing.routed_sums(_el(spark), rules).collect()}
    assert got == {"odd": (3, -3 + 2 * 9_223_372_036_854_775_807), "even": (3, 12), "none": (0, 0)}


def test_routed_counts_by_type(spark):
    got = {r["tag"]: (r["n"], r["distinct_values"])
           for r in routing.routed_counts(_el(spark), ["bigint", "string", "void", "double"]).collect()}
    assert got == {"bigint": (6, 5), "string": (2, 2), "void": (1, 0), "double": (0, 0)}


def test_typed_union_never_coerces(spark):
    el = _el(spark)
    got = sorted(tuple(r) for r in merge.union_typed([(el, "value_int"), (el, "value_str")], "element_id").collect())
    assert (4, "8", "string") in got and (5, "8", "bigint") in got and (7, "", "string") in got
    assert len(got) == 8


def test_audit_lines(spark):
    got = {r["element_id"]: r["log"] for r in merge.audit(_el(spark)).collect()}
    assert got[2] == "Rx: -3 (bigint)"
    assert got[4] == "Rx: 8 (string)"
    assert got[6] == "Rx: null (void)"
    assert got[7] == "Rx:  (string)"


def test_merge_logged_and_type_counts(spark):
    el = _el(spark)
    parts = [el.filter(F.col("collection") == c) for c in ("numbers", "mixed")]
    assert merge.merge_logged(parts).count() == len(ROWS)
    got = {(r["collection"], r["value_type"]): r["n"] for r in merge.type_counts(el).collect()}
    assert got == {("numbers", "bigint"): 5, ("mixed", "string"): 2, ("mixed", "bigint"): 1, ("mixed", "void"): 1}


def test_union_all_keeps_duplicates(spark):
    el = _el(spark)
    assert merge.union_all([el, el, el.limit(0)]).count() == 2 * len(ROWS)


def test_tab_fields():
    assert list(tab_fields(None)) == []
    assert list(tab_fields("a\t \tb\r\t\tc")) == [(0, "a"), (2, "b"), (4, "c")]
    assert list(tab_fields("   ")) == []


def test_flat_map_rows(spark):
    df = spark.createDataFrame([(1, "a\tb"), (2, None), (3, ""), (4, "x\t\ty\r")], "k BIGINT, line STRING")
    out = flat_map_rows(df, tab_fields, "k BIGINT, idx INT, field STRING", inputs=["line"], keep=["k"])
    assert sorted(tuple(r) for r in out.collect()) == [(1, 0, "a"), (1, 1, "b"), (4, 0, "x"), (4, 2, "y")]


def test_reshuffle_spreads_evenly(spark):
    df = spark.range(0, 10_000, 1, 1)
    spread = reshuffle(df, 16)
    assert spread.rdd.getNumPartitions() == 16
    sizes = spread.rdd.glom().map(len).collect()
    assert max(sizes) - min(sizes) <= 1
    assert sorted(r[0] for r in spread.collect()) == list(range(10_000))


def test_consume_each_feeds_every_output(spark):
    rules = {"main": routing.is_odd(), "even": routing.is_even(), "odd": routing.is_odd(), "none": None}
    tagged = routing.route_tagged(_el(spark).select("element_id", "value_int"), rules)
    log = F.concat(F.lit("Rx: "), F.col("value_int").cast("string"))
    seen = fresh_dir(spark, "test-consumed").removeprefix("file:")
    os.makedirs(seen)

    def note(tag, lines, context):
        with open(os.path.join(seen, f"{tag}-{uuid.uuid4().hex}"), "w") as out:
            out.write("\n".join(lines))

    # Dropping the log column later still runs each consumer, in one step for all.
    narrowed = routing.consume_each(tagged, log, consumer=note).select("element_id")
    assert len(narrowed.collect()) == 9
    rows = {}
    for name in os.listdir(seen):
        with open(os.path.join(seen, name)) as part:
            rows.setdefault(name.split("-")[0], []).extend(part.read().split("\n"))
    assert set(rows) == {"main", "even", "odd"}
    assert sorted(rows["even"]) == sorted(["Rx: 4", "Rx: 0", "Rx: 8"])
    assert sorted(rows["main"]) == sorted(rows["odd"]) == sorted(["Rx: -3"] + ["Rx: 9223372036854775807"] * 2)


def test_from_values_keeps_each_type(spark):
    from linewise.sources.collections import from_values, mixed_collection

    df = from_values(spark, [1, "8", 8, None, "", -(2**63)])
    got = [tuple(r) for r in df.orderBy("position").collect()]
    assert got == [(0, 1, None), (1, None, "8"), (2, 8, None), (3, None, None), (4, None, ""), (5, -(2**63), None)]
    typed = mixed_collection(df.withColumn("element_id", F.col("position")).withColumn("collection", F.lit("c")))
    assert [r["value_type"] for r in typed.orderBy("position").collect()] == \
        ["bigint", "string", "bigint", "void", "string", "bigint"]
    try:
        from_values(spark, [1.5])
    except TypeError:
        return
    raise AssertionError("a float was accepted")


def test_scans_are_spread_only_when_the_session_asks(spark):
    from linewise.operators.redistribute import SCAN_PARTITIONS, spread_scan

    one = spark.range(0, 100, 1, 1)
    assert spread_scan(one) is one
    spark.conf.set(SCAN_PARTITIONS, "4")
    try:
        sizes = spread_scan(one).rdd.glom().map(len).collect()
    finally:
        spark.conf.unset(SCAN_PARTITIONS)
    assert sizes == [25] * 4


def test_audited_elements_pass_through_unchanged(spark):
    passed, audit_rows = merge.audited(_el(spark), fresh_dir(spark, "test-audited"))
    assert sorted(passed.collect(), key=str) == sorted(_el(spark).collect(), key=str)
    assert sorted(r["element_id"] for r in audit_rows.collect()) == [r[0] for r in ROWS]


def test_every_declared_output_is_delivered(spark):
    rules = {"even": routing.is_even(), "nothing": None}
    tagged = routing.route_tagged(_el(spark).select("element_id", "value_int"), rules)
    outs = routing.deliver(tagged, list(rules), fresh_dir(spark, "test-delivered"))
    assert {tag: df.count() for tag, df in outs.items()} == {"even": 3, "nothing": 0}
    assert outs["nothing"].columns == ["tag", "element_id", "value_int"]


def test_every_routed_line_is_in_the_workers_log(tmp_path):
    """A session of its own, since workers write to the log of the process that starts them."""
    import os
    import subprocess
    import sys

    script = """
from pyspark.sql import SparkSession, functions as F
from linewise.operators import routing
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
rows = spark.range(12).select((F.col("id") - 4).alias("value_int"))
tagged = routing.route_tagged(rows, routing.parity_router())
line = F.concat(F.lit("Rx: "), F.col("value_int"), F.lit(" (bigint)"))
assert routing.consume_each(tagged, line).count() == 18
"""
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=300,
                          env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}, cwd=tmp_path)
    assert done.returncode == 0, done.stderr[-2000:]
    found, tag = [], None
    for text in done.stderr.splitlines():
        if "output " in text and " rows" in text:
            tag = text.split("output ")[1].split()[0]
        elif "Rx: " in text:
            found.append((tag, int(text.split("Rx: ")[1].split()[0])))
    odd = [v for v in range(-4, 8) if v % 2]
    assert sorted(found) == sorted([("odd", v) for v in odd] + [("main", v) for v in odd] + [("even", v) for v in range(-4, 8, 2)])
