"""Streaming jobs stopped and restarted give the batch answer, once."""

from collections import Counter

import regex
from pyspark.sql import functions as F

from linewise.session import fresh_dir
from linewise.sources.tables import stream_table
from linewise.streaming import jobs
from linewise.streaming.queries import stage_streams

WORD = regex.compile(r"[\p{L}\p{N}_']+")
SCHEMA = "file_id BIGINT, line_no BIGINT, line STRING"

# Made-up lines for the test, landing in two rounds.
ROUND_1 = [(1, i, f"Word{i % 3} shared {'HOT ' * (i % 4)}") for i in range(50)]
ROUND_2 = [(2, i, f"word{i % 5} Shared {None if i == 3 else 'x'}") for i in range(30)] + [(3, 0, None)]


def _land(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _brute(rows):
    return Counter(w.lower() for _, _, s in rows for w in WORD.findall(s or ""))


def test_word_counts_restart(spark):
    work = fresh_dir(spark, "test-stream")
    landing, checkpoint = f"{work}/landing", f"{work}/checkpoint"
    table = jobs.word_count_table(f"{work}/table")

    _land(spark, ROUND_1, landing)
    lines = stream_table(spark, landing, "text_lines")
    jobs.run_until_done(jobs.start_word_counts(lines, table), checkpoint)
    assert {r["word"]: r["n"] for r in table.read(spark).collect()} == dict(_brute(ROUND_1))

    # A second run from the same checkpoint sees only the new file.
    _land(spark, ROUND_2, landing)
    lines = stream_table(spark, landing, "text_lines")
    jobs.run_until_done(jobs.start_word_counts(lines, table), checkpoint)
    assert {r["word"]: r["n"] for r in table.read(spark).collect()} == dict(_brute(ROUND_1 + ROUND_2))

    # A third run with nothing new changes nothing.
    jobs.run_until_done(jobs.start_word_counts(stream_table(spark, landing, "text_lines"), table), checkpoint)
    assert {r["word"]: r["n"] for r in table.read(spark).collect()} == dict(_brute(ROUND_1 + ROUND_2))


def test_upserts_restart(spark):
    work = fresh_dir(spark, "test-upsert")
    landing, checkpoint = f"{work}/landing", f"{work}/checkpoint"
    table = jobs.upsert_count_table(f"{work}/table")
    for rows in (ROUND_1, ROUND_2):
        _land(spark, rows, landing)
        lines = stream_table(spark, landing, "text_lines")
        jobs.run_until_done(jobs.start_word_count_upserts(lines, table), checkpoint)
    jobs.run_until_done(jobs.start_word_count_upserts(stream_table(spark, landing, "text_lines"), table),
                        checkpoint)
    assert {r["word"]: r["n"] for r in table.read(spark).collect()} == dict(_brute(ROUND_1 + ROUND_2))


FEED_SCHEMA = ("record_id BIGINT, source STRING, value_int BIGINT, value_str STRING, "
               "event_time TIMESTAMP, arrival_time TIMESTAMP")


def _feed_rows(start, n):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(start, start + n):
        value = None if i % 7 == 0 else (i * 37) % 21 - 10
        text = "x" if value is None and i % 2 else None
        rows.append((i, ("left", "right", "side")[i % 3], value, text, t, t))
    return rows


def _land_feed(spark, rows, folder):
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_feed_sinks_restart_without_duplicates(spark):
    work = fresh_dir(spark, "test-feed")
    landing = f"{work}/landing"
    sums = jobs.source_sums_table(f"{work}/sums")
    rounds = [_feed_rows(0, 40), _feed_rows(40, 25)]
    seen = []

    def run():
        def feed():
            return stream_table(spark, landing, "element_feed", max_files_per_trigger=1)

        jobs.run_until_done(jobs.start_append(jobs.audited_union([feed()]), f"{work}/union"), f"{work}/ck-u")
        jobs.run_until_done(jobs.start_routed(feed(), f"{work}/routed", ["record_id", "value_int"]),
                            f"{work}/ck-r")
        jobs.run_until_done(jobs.start_routed_batches(feed(), f"{work}/batches", ["record_id", "value_int"]),
                            f"{work}/ck-b")
        jobs.run_until_done(jobs.start_source_sums(feed(), sums), f"{work}/ck-s")

    for rows in rounds:
        _land_feed(spark, rows, landing)
        seen += rows
        run()
    run()  # nothing new: a third run must change nothing

    union = sorted(r["record_id"] for r in spark.read.parquet(f"{work}/union").collect())
    assert union == sorted(r[0] for r in seen)

    want_routes = sorted([("even", r[0]) for r in seen if r[2] is not None and r[2] % 2 == 0]
                         + [(t, r[0]) for r in seen if r[2] is not None and r[2] % 2 == 1 for t in ("odd", "main")])
    routed = sorted((r["tag"], r["record_id"]) for r in spark.read.parquet(f"{work}/routed").collect())
    assert routed == want_routes
    batches = jobs.read_tag_folders(spark, f"{work}/batches", ["main", "even", "odd"],
                                    "record_id BIGINT, value_int BIGINT")
    assert sorted((r["tag"], r["record_id"]) for r in batches.collect()) == want_routes

    got = {r["source"]: (r["n"], r["n_int"], int(r["total"])) for r in sums.read(spark).collect()}
    want = {}
    for _, source, value, _, _, _ in seen:
        n, n_int, total = want.get(source, (0, 0, 0))
        want[source] = (n + 1, n_int + (value is not None), total + (value or 0))
    assert got == want


def test_stream_wordcount_command_line(spark):
    import os

    from linewise.streaming import wordcount as stream_job

    work = fresh_dir(spark, "test-stream-cli")
    watch = (work[len("file:"):] if work.startswith("file:") else work) + "/watch"
    os.makedirs(watch)
    args = ["--watch", watch, "--table", f"{work}/table", "--checkpoint", f"{work}/ck", "--once"]
    # Made-up file contents for the test, landing in two rounds.
    texts = [("one.txt", "Red red\r\nblue\n"), ("two.txt", "BLUE green\n"), ("skip.md", "red")]
    for name, text in texts[:1]:
        with open(os.path.join(watch, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    stream_job.main(args)
    for name, text in texts[1:]:
        with open(os.path.join(watch, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    stream_job.main(args)
    table = jobs.word_count_table(f"{work}/table")
    assert {r["word"]: r["n"] for r in table.read(spark).collect()} == {"red": 2, "blue": 2, "green": 1}


def test_start_every_runs_and_stops(spark):
    work = fresh_dir(spark, "test-every")
    landing = f"{work}/landing"
    _land(spark, ROUND_1, landing)
    table = jobs.word_count_table(f"{work}/table")
    query = jobs.start_every(jobs.start_word_counts(stream_table(spark, landing, "text_lines"), table),
                             f"{work}/ck", "1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert {r["word"]: r["n"] for r in table.read(spark).collect()} == dict(_brute(ROUND_1))


def test_replayed_batch_is_applied_once(spark):
    from linewise.streaming.sinks import AdditiveTable, SnapshotTable

    work = fresh_dir(spark, "test-replay")
    additive = AdditiveTable(f"{work}/additive", "word STRING, n BIGINT", ["word"])
    snapshot = SnapshotTable(f"{work}/snapshot", "word STRING, n BIGINT", ["word"])
    first = spark.createDataFrame([("a", 2), ("b", 1)], "word STRING, n BIGINT")
    second = spark.createDataFrame([("a", 3)], "word STRING, n BIGINT")
    for table in (additive, snapshot):
        table.apply(first, 0)
        table.apply(second, 1)
        table.apply(second, 1)  # the same batch again after a restart
    assert {r["word"]: r["n"] for r in additive.read(spark).collect()} == {"a": 5, "b": 1}
    assert {r["word"]: r["n"] for r in snapshot.read(spark).collect()} == {"a": 3, "b": 1}


def test_checked_load_stream_matches_batch_and_reruns_once(spark):
    from linewise.operators import profile
    from linewise.operators.profile import read_checked

    work = fresh_dir(spark, "test-checked")
    landing, checkpoint, out = f"{work}/landing", f"{work}/checkpoint", f"{work}/out"
    # Made-up files and lines for the test: file 9 is unknown, line (1, 2)
    # arrives again in the second round, one line is null, one ends in CR.
    files = spark.createDataFrame(
        [(1, "a.txt"), (2, "b.txt")], "file_id BIGINT, path STRING"
    )
    first = [(1, 1, "﻿Head line\r"), (1, 2, "two"), (1, 3, None), (9, 1, "lost")]
    second = [(1, 2, "two"), (2, 1, "b one\r"), (2, 2, ""), (7, 1, "kept by id")]

    def run():
        lines = stream_table(spark, landing, "text_lines")
        jobs.run_until_done(
            jobs.start_checked_load(lines, files, out, always_known=(7,)), checkpoint
        )

    def rows(part):
        return Counter(tuple(r) for r in read_checked(spark, out, part).collect())

    _land(spark, first, landing)
    run()
    _land(spark, second, landing)
    run()
    run()

    batch = profile.check_text_lines(
        spark.createDataFrame(first + second, SCHEMA), files, always_known=(7,)
    )
    assert rows("clean") == Counter(tuple(r) for r in batch.where("status = 'clean'").select("file_id", "line_no", "value", "path").collect())
    assert rows("quarantine") == Counter(tuple(r) for r in batch.where("status = 'quarantine'").select("file_id", "line_no", "line", "reason").collect())
    assert rows("clean") == Counter({
        (1, 1, "Head line", "a.txt"): 1, (1, 2, "two", "a.txt"): 1,
        (2, 1, "b one", "b.txt"): 1, (2, 2, "", "b.txt"): 1, (7, 1, "kept by id", None): 1,
    })
    assert rows("quarantine") == Counter({
        (1, 3, None, "null_line"): 1, (9, 1, "lost", "unknown_file"): 1,
    })


def test_several_streams_merge_and_restart_without_duplicates(spark):
    work = fresh_dir(spark, "test-merge")
    places = {source: f"{work}/{source}" for source in ("left", "right", "side")}
    seen = []
    for start, sources in ((0, places), (40, ["left"]), (80, ["right", "side"]), (120, [])):
        rows = [r for r in _feed_rows(start, 40) if r[1] in sources]
        for source in sources:
            _land_feed(spark, [r for r in rows if r[1] == source], places[source])
        seen += [r[0] for r in rows]
        streams = [stream_table(spark, folder, "element_feed", max_files_per_trigger=1) for folder in places.values()]
        jobs.run_until_done(jobs.start_append(jobs.audited_union(streams), f"{work}/out"), f"{work}/ck")
    merged = spark.read.parquet(f"{work}/out").collect()
    assert sorted(r.record_id for r in merged) == sorted(seen)
    assert {r.source for r in merged} == set(places) and all(r.log.startswith("Rx: ") for r in merged)


def _late_feed(rounds):
    """Records made up for the test: copies within and across rounds, some of them days late."""
    import datetime as dt

    t = dt.datetime(2026, 1, 5, 10, 30)
    rows = [(i, ("left", "side")[i % 2], i, None, t + dt.timedelta(hours=7 * i), t + dt.timedelta(hours=7 * i + i % 4))
            for i in range(24)]
    return [[rows[i] for i in ids] for ids in rounds]


def test_feed_lands_once_and_totals_are_corrected_across_restarts(spark):
    work = fresh_dir(spark, "test-landing")
    landing, table = f"{work}/landing", jobs.hourly_totals_table(f"{work}/totals")
    rounds = _late_feed([[*range(10), 3, 3], [2, 9, *range(12, 20)], [10, 11, 5, *range(20, 24)], [0, 23]])
    for rows in [*rounds, []]:
        if rows:
            _land_feed(spark, rows, landing)
        feed = lambda: stream_table(spark, landing, "element_feed")
        jobs.run_until_done(jobs.start_landing(feed(), f"{work}/table"), f"{work}/ck-l")
        jobs.run_until_done(jobs.start_hourly_totals(feed(), table, f"{work}/counted", 1), f"{work}/ck-h")
    landed = spark.read.schema(jobs.LANDED_FEED_SCHEMA).parquet(f"{work}/table").collect()
    want = {r[0]: r for rows in rounds for r in rows}
    assert sorted(r.record_id for r in landed) == sorted(want)
    assert all(r.day == want[r.record_id][4].date() and r.value == str(r.record_id) for r in landed)
    totals = {(r.hour, r.source): (r.n, r.n_late, int(r.total)) for r in table.read(spark).collect()}
    hour = lambda r: r[4].replace(minute=0)
    assert totals == {(hour(r), r[1]): (1, int((r[5] - hour(r)).total_seconds() >= 7200), r[2]) for r in want.values()}


def test_a_replayed_batch_finds_its_records_unseen(spark):
    import datetime as dt

    from linewise.streaming.sinks import unseen, write_batch_folders

    path, day = f"{fresh_dir(spark, 'test-unseen')}/t", dt.date(2026, 1, 5)
    batches = [[(1, day), (2, day), (2, day)], [(2, day), (3, day)]]
    for batch_id in (0, 1, 1):
        batch = spark.createDataFrame(batches[batch_id], "id BIGINT, day DATE")
        write_batch_folders(unseen(batch, path, batch_id, "id"), path, batch_id, "day")
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 2, 3]


def test_streams_side_by_side_share_the_rows(spark):
    path = fresh_dir(spark, "test-side-by-side")
    folders = stage_streams(spark.range(0, 95, 1, 2), path, 10, 3)
    assert len(folders) == 3
    files = [spark.read.parquet(f).groupBy(F.input_file_name()).count().collect() for f in folders]
    assert max(n for found in files for _, n in found) <= 10
    assert sum(len(found) for found in files) == 10
    assert sorted(r.id for f in folders for r in spark.read.parquet(f).collect()) == list(range(95))
