"""Per-row calls with retries against a fake service built in the test."""

import os
import urllib.parse
from datetime import date

import pytest

from linewise.operators import calls
from linewise.plans.backlog import Backlog
from linewise.session import fresh_dir

import pyspark.sql.functions as F


class ScriptedClient:
    """Answers from a script per request: a list of statuses, None = timeout."""

    SCRIPT = {
        "a": [200],
        "b": [500, 503, 200],
        "c": [404],
        "d": [None, None, None, None],
        "e": [429, 500, 500, 200],
    }

    def get(self, request, timeout_s, attempt):
        status = self.SCRIPT.get(str(request).rsplit("/", 1)[-1], [200])[attempt - 1]
        if status is None:
            raise calls.CallTimeout("no answer")
        return calls.Reply(status, f"{request}#{attempt}")


def test_call_with_retries():
    policy = calls.RetryPolicy(max_attempts=3, timeout_ms=100)
    client = ScriptedClient()
    got = {k: calls.call_with_retries(client, k, policy) for k in ScriptedClient.SCRIPT}
    assert got["a"] == calls.CallResult(1, 200, "a#1", calls.OK)
    assert got["b"] == calls.CallResult(3, 200, "b#3", calls.OK)
    assert got["c"] == calls.CallResult(1, 404, "c#1", calls.HTTP_ERROR)
    assert got["d"] == calls.CallResult(3, None, None, calls.TIMEOUT)
    assert got["e"] == calls.CallResult(3, 500, "e#3", calls.HTTP_ERROR)


def test_call_per_row_and_outcome_counts(spark):
    df = spark.createDataFrame([(i, k) for i, k in enumerate("abcdeabcde")], "id BIGINT, k STRING")
    out = calls.call_per_row(
        df, request=F.concat(F.lit("http://service.invalid/"), F.col("k")),
        client_factory=ScriptedClient, policy=calls.RetryPolicy(3, 100),
        concurrency=4, keep=("id", "k"),
    )
    rows = {r["id"]: r for r in out.collect()}
    assert len(rows) == 10
    assert rows[1]["attempts"] == 3 and rows[1]["status"] == 200 and rows[1]["outcome"] == "ok"
    assert rows[3]["status"] is None and rows[3]["outcome"] == "timeout"
    counts = {(r["outcome"], r["status"]): (r["elements"], r["attempts"])
              for r in calls.outcome_counts(out).collect()}
    assert counts == {("ok", 200): (4, 8), ("http_error", 404): (2, 2),
                      ("http_error", 500): (2, 6), ("timeout", None): (2, 6)}


def test_calls_on_a_stream_restart_exactly_once(spark):
    from linewise.streaming import jobs

    work = fresh_dir(spark, "test-stream-calls")
    landing = f"{work}/landing"

    def stream():
        src = spark.readStream.schema("id BIGINT, k STRING").option("maxFilesPerTrigger", 1).parquet(landing)
        called = calls.call_per_row(
            src, request=F.concat(F.lit("http://service.invalid/"), F.col("k")),
            client_factory=ScriptedClient, policy=calls.RetryPolicy(3, 100), concurrency=2, keep=("id",),
        )
        jobs.run_until_done(jobs.start_append(called, f"{work}/out"), f"{work}/checkpoint")

    rounds = [[(i, k) for i, k in enumerate("abcde")], [(10 + i, k) for i, k in enumerate("edcba")]]
    for rows in rounds:
        spark.createDataFrame(rows, "id BIGINT, k STRING").coalesce(1).write.mode("append").parquet(landing)
        stream()
    stream()
    out = {r["id"]: r["outcome"] for r in spark.read.parquet(f"{work}/out").collect()}
    assert spark.read.parquet(f"{work}/out").count() == 10
    assert out == {0: "ok", 1: "ok", 2: "http_error", 3: "timeout", 4: "http_error",
                   10: "http_error", 11: "timeout", 12: "http_error", 13: "ok", 14: "ok"}


def test_percent_encoding_is_that_of_urls(spark):
    texts = [" 8", "a+b*c~d", "%7E+%20", "é日\n", "-._~", "", "&=?/#"]
    rows = spark.createDataFrame([(t,) for t in texts], "t STRING").select("t", calls.percent_encoded("t")).collect()
    assert {t: e for t, e in rows} == {t: urllib.parse.quote(t, safe="-._~") for t in texts}


class CountingClient(ScriptedClient):
    """Notes each request as a new file of ``folder``."""

    def __init__(self, folder):
        self.folder = folder

    def get(self, request, timeout_s, attempt):
        name = f"{str(request).rsplit('/', 1)[-1]}-{attempt}-{os.urandom(6).hex()}"
        with open(os.path.join(self.folder, name), "w"):
            return super().get(request, timeout_s, attempt)


def _made(folder):
    return sorted(name.rsplit("-", 1)[0] for name in os.listdir(folder))


def test_rows_that_share_a_target_share_one_call(spark, tmp_path):
    folder = str(tmp_path)
    rows = [(i, "abca"[i % 4]) for i in range(40)] + [(50, "d"), (41, None), (42, None)]
    df = spark.createDataFrame(rows, "id BIGINT, k STRING").repartition(6)

    def call(targets):
        return calls.call_per_row(targets, request=F.coalesce("target", F.lit("none")), policy=calls.RetryPolicy(3, 100),
                                  client_factory=lambda: CountingClient(folder), keep=("target", "caller_id"))

    out = calls.call_once_per_target(df, target=F.col("k"), caller="id", call=call, keep=("id",))
    found = {r.id: r for r in out.collect()}
    out.count()  # a further action calls nothing
    assert _made(folder) == ["a-1", "b-1", "b-2", "b-3", "c-1", "d-1", "d-2", "d-3", "none-1"]
    assert {i: r.target for i, r in found.items()} == dict(rows)
    assert {r.target: r.caller_id for r in found.values()} == {"a": 0, "b": 1, "c": 2, "d": 50, None: 41}
    assert {r.target: (r.attempts, r.status, r.outcome) for r in found.values()} == {
        "a": (1, 200, "ok"), "b": (3, 200, "ok"), "c": (1, 404, "http_error"), "d": (3, None, "timeout"), None: (1, 200, "ok")}


def test_backlog_calls_only_new_and_pending_items(spark, tmp_path):
    folder, backlog = str(tmp_path), Backlog(fresh_dir(spark, "test-backlog"), "STRING")
    due = {date(2026, 1, 5): "ab", date(2026, 1, 6): "cd", date(2026, 1, 7): "", date(2026, 1, 9): "e"}
    expected = {date(2026, 1, 5): ["a-1", "b-1"], date(2026, 1, 6): ["b-2", "c-1", "d-1"],
                date(2026, 1, 7): ["b-3", "d-2"], date(2026, 1, 9): ["d-3", "e-1"]}

    def run(day, items):
        before = _made(folder)
        new = spark.createDataFrame([(i, f"http://service.invalid/{i}") for i in items], "id STRING, request STRING")
        done = backlog.run(new, day, lambda: CountingClient(folder), timeout_ms=100)
        after = _made(folder)
        for name in before:
            after.remove(name)
        return done, after

    assert backlog.read(spark).count() == 0
    for day, items in due.items():
        assert run(day, items) == (True, expected[day])
        assert run(day, items) == (False, [])
    state = {r.id: (r.attempts, r.last_run.day, r.status, r.outcome) for r in backlog.read(spark).collect()}
    assert state == {"a": (1, 5, 200, "ok"), "b": (3, 7, 200, "ok"), "c": (1, 6, 404, "http_error"),
                     "d": (3, 9, None, "pending"), "e": (1, 9, 429, "pending")}
    assert run(date(2026, 1, 5), "x") == (False, [])
    with pytest.raises(ValueError):
        run(date(2026, 1, 8), "x")
