"""The small in-memory inputs of the classic demos, end to end."""

from pyspark.sql import functions as F

from linewise.operators import batching, merge, routing
from linewise.sources.collections import create_range, from_values


def _as_records(df):
    return df.withColumn("element_id", F.col("position")).withColumn("collection", F.lit("demo"))


def test_overlapping_and_exclusive_tags(spark):
    values = create_range(spark, 1, 6).select(F.col("value").alias("value_int"))
    rules = {"even": routing.is_even(), "odd": routing.is_odd(), "main": routing.is_odd()}
    outs = routing.outputs(routing.route_tagged(values, rules), list(rules))
    got = {t: sorted(r["value_int"] for r in df.collect()) for t, df in outs.items()}
    assert got == {"even": [2, 4], "odd": [1, 3, 5], "main": [1, 3, 5]}

    exclusive = {"main": None, "even": routing.is_even(), "odd": routing.is_odd()}
    outs = routing.outputs(routing.route_exclusive(values, exclusive), list(exclusive))
    got = {t: sorted(r["value_int"] for r in df.collect()) for t, df in outs.items()}
    assert got == {"main": [], "even": [2, 4], "odd": [1, 3, 5]}


def test_mixed_types_merge(spark):
    first = _as_records(from_values(spark, [1, 2, 3, 4, 5]))
    second = _as_records(from_values(spark, ["6", "7", 8, "9", "10"]).withColumn(
        "position", F.col("position") + 5))
    merged = merge.merge_logged([first, second])
    counts = {r["value_type"]: r["count"] for r in merged.groupBy("value_type").count().collect()}
    assert counts == {"bigint": 6, "string": 4}
    logs = {r["log"] for r in merged.collect()}
    assert "Rx: 8 (bigint)" in logs and "Rx: 9 (string)" in logs


def test_bundles_see_each_value_once(spark):
    values = create_range(spark, 0, 1000, num_partitions=4)
    log = batching.bundle_log(values, id_col="value", value="value").collect()
    seen = [int(v) for r in log for v in r["values"]]
    assert sorted(seen) == list(range(1000)) and sum(seen) == 499_500
    passed = batching.process_bundles(values, value="value")
    assert passed.agg(F.sum("value")).first()[0] == 499_500


def test_lifecycle_passes_values_unchanged(spark):
    values = create_range(spark, 1, 6, num_partitions=1)
    out = batching.process_with_lifecycle(values, value="value")
    assert [r["value"] for r in out.orderBy("value").collect()] == [1, 2, 3, 4, 5]
