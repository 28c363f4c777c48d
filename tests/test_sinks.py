"""Text sinks: exact round trips, frames on every shard, the sidecar."""

import tracemalloc

import pyarrow as pa

from linewise.session import fresh_dir
from linewise.sinks import text as sink

# Odd lines: a BOM first, empty, only spaces, tabs, non-ASCII, a lone CR inside.
LINES = ["\ufeffstarts with a BOM", "", "   ", "a\tb", "été \U0001F600", "x\ry", "plain"]


def test_shards_round_trip(spark):
    df = spark.createDataFrame([(s,) for s in LINES * 3], "value STRING").repartition(4)
    out = fresh_dir(spark, "test-shards")
    sink.write_text_shards(df, out)
    assert sorted(r[0] for r in sink.read_shards(spark, out).collect()) == sorted(LINES * 3)


def test_framed_round_trip_and_empty_input(spark):
    header, footer = ["head"], sink.footer_lines("sig")
    df = spark.createDataFrame([(s,) for s in LINES], "value STRING").repartition(3)
    out = fresh_dir(spark, "test-framed")
    sink.write_text_framed(df, out, header=header, footer=footer)
    back = sink.read_framed(spark, out, header=header, footer=footer).collect()
    assert sorted(r["value"] for r in back) == sorted(LINES)
    assert all(r["framed"] for r in back)
    raw = spark.read.text(out, wholetext=True).collect()
    assert all(r[0].startswith("head\n") and r[0].endswith("\n\nthanks for reading,\nsig\n") for r in raw)

    empty = fresh_dir(spark, "test-framed-empty")
    sink.write_text_framed(df.limit(0), empty, header=header, footer=footer)
    raw = [r[0] for r in spark.read.text(empty, wholetext=True).collect()]
    assert raw == ["head\n\nthanks for reading,\nsig\n"]


def test_framed_shards_hold_lines_and_stay_small(spark):
    header, footer = ["head"], sink.footer_lines("sig")
    head, tail = b"head\n", b"\nthanks for reading,\nsig\n"
    rows = spark.range(0, 40, 1, 4).selectExpr("id", "CAST(id AS STRING) AS value")

    # Only the last of four partitions has lines left.
    out = fresh_dir(spark, "test-framed-small")
    sink.write_text_framed(rows.where("id >= 30"), out, header=header, footer=footer, max_lines=4)
    shards = _part_bytes(out)
    assert all(s.startswith(head) and s.endswith(tail) for s in shards)
    bodies = [s[len(head):-len(tail)].split(b"\n")[:-1] for s in shards]
    assert sorted(map(len, bodies)) == [2, 4, 4]
    assert sorted(sum(bodies, [])) == [str(i).encode() for i in range(30, 40)]

    # A filter that Spark can't see through leaves nothing: one file, only the frame.
    none = fresh_dir(spark, "test-framed-none")
    sink.write_text_framed(rows.where("id % 7 > 7"), none, header=header, footer=footer)
    assert _part_bytes(none) == [head + tail]


def test_sidecar(spark):
    out = fresh_dir(spark, "test-sidecar")
    path = sink.write_sidecar(spark, out, "word counts", "sig")
    assert path == out + ".meta"
    assert [r[0] for r in spark.read.text(path).collect()] == ["word counts", "thanks for reading,", "sig"]


def _part_bytes(folder):
    import os

    local = folder[len("file:"):] if folder.startswith("file:") else folder
    names = sorted(n for n in os.listdir(local) if not n.startswith(("_", ".")))
    out = []
    for name in names:
        with open(os.path.join(local, name), "rb") as f:
            out.append(f.read())
    return out


def test_shard_bytes(spark):
    header, footer = ["head"], sink.footer_lines("sig")
    df = spark.createDataFrame([(s,) for s in LINES], "value STRING").repartition(3)

    plain = fresh_dir(spark, "bytes-plain")
    sink.write_text_shards(df, plain)
    body = b"".join(_part_bytes(plain))
    assert sorted(body.split(b"\n")[:-1]) == sorted(s.encode("utf-8") for s in LINES)
    assert body.endswith(b"\n") and b"\r\n" not in body.replace(b"x\ry", b"")

    framed = fresh_dir(spark, "bytes-framed")
    sink.write_text_framed(df, framed, header=header, footer=footer)
    shards = _part_bytes(framed)
    head, tail = b"head\n", b"\nthanks for reading,\nsig\n"
    bodies = []
    for shard in shards:
        assert shard.startswith(head) and shard.endswith(tail)
        bodies += shard[len(head):-len(tail)].split(b"\n")[:-1]
    assert sorted(bodies) == sorted(s.encode("utf-8") for s in LINES)

    empty = fresh_dir(spark, "bytes-empty")
    sink.write_text_framed(df.limit(0), empty, header=header, footer=footer)
    assert _part_bytes(empty) == [b"head\n\nthanks for reading,\nsig\n"]

    empty_plain = fresh_dir(spark, "bytes-empty-plain")
    sink.write_text_shards(df.limit(0), empty_plain)
    assert b"".join(_part_bytes(empty_plain)) == b""
    assert sink.read_shards(spark, empty_plain).count() == 0


def test_framed_by_key_frames_every_shard_of_every_key(spark):
    import os
    from collections import Counter

    header, footer = ["head"], sink.footer_lines("sig")
    head, tail = b"head\n", b"\nthanks for reading,\nsig\n"
    # One hot key spread over every partition, two small keys and a null key.
    rows = [("hot", f"{LINES[i % len(LINES)]} {i}") for i in range(3000)]
    rows += [("a", s) for s in LINES] + [("b", "only b")] + [(None, "no key"), (None, "")]
    df = spark.createDataFrame(rows, "k STRING, value STRING").repartition(4)
    declared = spark.createDataFrame([("a",), ("empty",), ("hot",)], "k STRING")
    out = fresh_dir(spark, "test-framed-by")
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    # Small Arrow batches, so that runs of one key span several batches.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        sink.write_text_framed_by(df, out, "k", header=header, footer=footer, declared=declared)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)

    local = out[len("file:"):] if out.startswith("file:") else out
    folders = sorted(n for n in os.listdir(local) if n.startswith("k="))
    assert folders == ["k=__HIVE_DEFAULT_PARTITION__", "k=a", "k=b", "k=empty", "k=hot"]
    for folder in folders:
        key = folder[2:]
        shards = _part_bytes(os.path.join(out, folder))
        assert shards, folder
        bodies = []
        for shard in shards:
            assert shard.startswith(head) and shard.endswith(tail), folder
            bodies += shard[len(head):-len(tail)].split(b"\n")[:-1]
        expected = [v for k, v in rows if (k or "__HIVE_DEFAULT_PARTITION__") == key]
        assert Counter(bodies) == Counter(v.encode("utf-8") for v in expected), folder
        if expected:
            # A key with rows gets no extra frame-only shard.
            assert all(shard != head + tail for shard in shards), folder
    assert len(_part_bytes(os.path.join(out, "k=hot"))) > 1
    assert _part_bytes(os.path.join(out, "k=empty")) == [head + tail]

    back = sink.read_framed(spark, out, header=header, footer=footer, keep=("k",)).collect()
    assert all(r["framed"] for r in back)
    assert Counter((r["k"], r["value"]) for r in back) == Counter(rows)


def test_framed_by_date_key_adds_only_missing_declared_days(spark):
    import datetime as dt
    import os

    header, footer = ["head"], sink.footer_lines("sig")
    head, tail = b"head\n", b"\nthanks for reading,\nsig\n"
    d1, d2, d3 = dt.date(2026, 1, 5), dt.date(2026, 1, 6), dt.date(2026, 1, 7)
    df = spark.createDataFrame([(d1, "x: 1"), (d1, "y: 2"), (d3, "z: 3")], "day DATE, value STRING")
    declared = spark.createDataFrame([(d1,), (d2,), (d2,), (d3,)], "day DATE")
    out = fresh_dir(spark, "test-framed-by-date")
    sink.write_text_framed_by(df, out, "day", header=header, footer=footer, declared=declared)

    local = out[len("file:"):] if out.startswith("file:") else out
    assert sorted(n for n in os.listdir(local) if n.startswith("day=")) == [
        "day=2026-01-05", "day=2026-01-06", "day=2026-01-07"]
    assert _part_bytes(os.path.join(out, "day=2026-01-06")) == [head + tail]
    for folder in ("day=2026-01-05", "day=2026-01-07"):
        shards = _part_bytes(os.path.join(out, folder))
        assert shards and all(s.startswith(head) and s.endswith(tail) and s != head + tail
                              for s in shards)


def test_framed_by_key_on_empty_input_frames_each_declared_value(spark):
    import os

    header, footer = ["head"], sink.footer_lines("sig")
    df = spark.createDataFrame([("a", "x")], "k STRING, value STRING").limit(0)
    declared = spark.createDataFrame([("a",), ("b",)], "k STRING")
    out = fresh_dir(spark, "test-framed-by-empty")
    sink.write_text_framed_by(df, out, "k", header=header, footer=footer, declared=declared)

    local = out[len("file:"):] if out.startswith("file:") else out
    assert not [n for n in os.listdir(local) if n.startswith("part-")]
    for folder in ("k=a", "k=b"):
        assert _part_bytes(os.path.join(out, folder)) == [b"head\n\nthanks for reading,\nsig\n"]
    assert sink.read_framed(spark, out, header=header, footer=footer, keep=("k",)).count() == 0


def test_shards_of_very_long_lines_stay_small(spark):
    import os

    # Made-up lines: most of a few bytes, some longer than a whole shard may be.
    values = [("x" * (5_000 if i % 50 == 7 else i % 40)) for i in range(400)]
    df = spark.createDataFrame([(v, i // 150) for i, v in enumerate(values)], "value STRING, day INT").coalesce(1)
    header, footer = ["head"], sink.footer_lines("me")
    root = fresh_dir(spark, "test-bytes")
    sink.write_text_shards(df, f"{root}/plain", max_bytes=1_000)
    sink.write_text_framed(df, f"{root}/framed", header=header, footer=footer, max_bytes=1_000)
    sink.write_text_framed_by(df, f"{root}/by", "day", header=header, footer=footer, max_bytes=1_000)
    for name in ("plain", "framed", "by"):
        folder = f"{root}/{name}".removeprefix("file:")
        texts = [open(os.path.join(d, f), encoding="utf-8").read() for d, _, fs in os.walk(folder) for f in fs if f.startswith("part-")]
        assert len(texts) > 15
        assert all(len(t) <= 1_050 or len(t) < 5_100 and t.count("x" * 5_000) == 1 for t in texts)
    assert sorted(r.value for r in sink.read_shards(spark, f"{root}/plain").collect()) == sorted(values)
    framed = sink.read_framed(spark, f"{root}/framed", header=header, footer=footer).collect()
    assert all(r.framed for r in framed) and sorted(r.value for r in framed) == sorted(values)
    by = sink.read_framed(spark, f"{root}/by", header=header, footer=footer, keep=["day"]).collect()
    assert all(r.framed for r in by)
    assert sorted((r.value, r.day) for r in by) == sorted((v, i // 150) for i, v in enumerate(values))


def test_a_shard_is_held_about_once_while_it_is_filled():
    line = "x" * 99
    old, tracked = pa.default_memory_pool(), pa.proxy_memory_pool(pa.default_memory_pool())
    pa.set_memory_pool(tracked)
    tracemalloc.start()
    try:
        batches = (pa.record_batch({"value": [line] * 10_000}) for _ in range(30))
        sizes = [len(b.column(0)[0].as_buffer()) for b in sink._shards(["head"], ["tail"])(batches)]
        peak = tracked.max_memory() + tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(old)
    assert sizes == [30 * 10_000 * 100 + len("head\ntail")]
    assert peak < 2 * sizes[0]
