"""Records matched by time, against plain loops; rows are made up for the test."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from linewise.operators import timeline
from linewise.session import fresh_dir
from linewise.sources.tables import SCHEMAS, stream_table
from linewise.streaming import jobs

START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def _feed(n, seed, values=3):
    """Records of a few hot values over three days, some at one time, some twice."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        at = START + timedelta(minutes=15 * draw.randrange(300))
        number, word = draw.choice([(draw.randrange(values), None), (None, str(draw.randrange(values))), (None, None)])
        rows.append((i, draw.choice(["left", "right", "side"]), number, word, at, at))
    return rows + draw.sample(rows, n // 10)


def _answers(rows):
    once = {r[0]: r for r in rows}.values()
    found = {}
    for left in once:
        if left[1] != "left":
            continue
        fits = [(r[4] - left[4], r[0]) for r in once if r[1] == "right" and r[2:4] == left[2:4] != (None, None)
                and timedelta(0) <= r[4] - left[4] <= timedelta(days=1)]
        waited, answer = min(fits, default=(None, None))
        found[left[0]] = (answer, waited // timedelta(microseconds=1) if fits else None)
    return found


def test_last_value_crosses_ranges(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 1700 == 5, F.col("id")).alias("v"))
    found = timeline.last_before(rows, F.col("v"), [F.col("id")]).collect()
    assert len(found) == 5000
    for r in found:
        assert r["last"] == max((v for v in (5, 1705, 3405) if v < r["id"]), default=None)


def test_side_values_of_no_records(spark):
    none = spark.createDataFrame([], SCHEMAS["element_feed"])
    assert timeline.with_side_values(none).collect() == []
    assert timeline.silences(none).collect() == []


def test_side_values(spark):
    rows = _feed(400, 1)
    once = list({r[0]: r for r in rows}.values())
    got = {r["record_id"]: (r["side_id"], r["side_int"], r["side_str"]) for r in timeline.with_side_values(
        spark.createDataFrame(rows, SCHEMAS["element_feed"])).collect()}
    want = {}
    for r in once:
        if r[1] != "side":
            side = max(((s[4], s[0], s[2], s[3]) for s in once if s[1] == "side" and s[4] <= r[4]),
                       key=lambda s: s[:2], default=(None,) * 4)
            want[r[0]] = side[1:]
    assert got == want


def test_answers_are_corrected_across_batches_and_restarts(spark):
    rows = _feed(300, 2)
    work = fresh_dir(spark, "test-answers")
    table = jobs.answers_table(f"{work}/table")
    for part in (rows[200:], rows[:100], rows[50:200]):
        spark.createDataFrame(part, SCHEMAS["element_feed"]).coalesce(1).write.mode("append").parquet(f"{work}/in")
        feed = stream_table(spark, f"{work}/in", "element_feed")
        jobs.run_until_done(jobs.start_first_answers(feed, table, f"{work}/landed"), f"{work}/checkpoint")
    got = table.read(spark).collect()
    assert {r["record_id"]: (r["answer_id"], r["waited_us"]) for r in got} == _answers(rows)
    assert len(got) == len(_answers(rows))
