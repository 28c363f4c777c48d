"""Operators hand on values, keys and tags exactly as they came."""

import logging

from pyspark.sql import functions as F

from linewise.operators import batching, calls, routing
from linewise.operators.flatmap import flat_map_rows

BIG = 9007199254740993  # the first integer that a double can't hold


def test_nullable_integers_survive_python_steps(spark):
    rows = spark.createDataFrame([(BIG, "a b"), (None, "c"), (1, None)], "n BIGINT, t STRING")
    out = flat_map_rows(rows, lambda n, t: [(n, w) for w in (t or "").split()], "k BIGINT, n BIGINT, w STRING",
                        inputs=["n", "t"], keep=["n"]).collect()
    assert sorted(map(tuple, out), key=str) == sorted([(BIG, BIG, "a"), (BIG, BIG, "b"), (None, None, "c")], key=str)


class Broken:
    """A made-up client that answers one request and fails on others."""

    def get(self, request, timeout_s, attempt):
        if request == "ok":
            return calls.Reply(200, "fine")
        raise RuntimeError(f"no {request}")


def test_every_failed_call_is_a_row(spark):
    rows = spark.createDataFrame([(BIG, "ok"), (None, "bad")], "n BIGINT, t STRING")
    out = calls.call_per_row(rows, request=F.col("t"), client_factory=Broken, keep=("n",)).collect()
    assert sorted(map(tuple, out), key=str) == sorted([
        (BIG, 1, 200, "fine", "ok"), (None, 1, None, "RuntimeError: no bad", "client_error")], key=str)
    spaced = calls.call_with_retries(calls.HttpClient(), "http://localhost/a b", calls.RetryPolicy())
    assert spaced.outcome == "client_error"


def test_request_addresses_are_encoded(spark):
    url = spark.createDataFrame([("a b&é", 7)], "v STRING, n INT").select(
        calls.with_parameters("https://host/echo", q="v", n=F.col("n").cast("string"))).first()[0]
    assert url == "https://host/echo?q=a+b%26%C3%A9&n=7"


def test_null_keys_are_numbered(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), (None, 4)], "k STRING, v INT")
    out = batching.number_within(rows, ["k"], ["v"]).collect()
    assert sorted((r.v, r.rn) for r in out) == [(1, 0), (2, 1), (3, 0), (4, 1)]


def test_tags_with_escaped_characters_reach_their_folder(spark, tmp_path):
    tagged = spark.createDataFrame([("a=b", 1), ("50%", 2), ("a b", 3)], "tag STRING, v INT")
    folders = routing.write_by_tag(tagged, ["a=b", "50%", "a b", "x/y"], str(tmp_path / "out"))
    found = {name: [r.v for r in spark.read.parquet(f"file://{folder}").collect()] for name, folder in folders.items()}
    assert found == {"a=b": [1], "50%": [2], "a b": [3], "x/y": []}


def test_default_hook_logs_every_value(caplog):
    with caplog.at_level(logging.INFO, logger="linewise.batching"):
        batching._log_buffer("bundle")([*range(batching.LOGGED_VALUES), "last", None], {"partition": 1, "batch": 2})
    said = [r.args[3] for r in caplog.records]
    assert sum(said, []) == [*range(batching.LOGGED_VALUES), "last", None]
