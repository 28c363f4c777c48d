"""Row numbering, fixed-size batches and per-batch hooks, with a hot key."""

from collections import defaultdict

from pyspark.sql import functions as F

from linewise.operators import batching


def _elements(spark):
    # Key 'hot' holds half of all rows; positions repeat across keys and
    # within 'dup' (ties broken by element_id); some values are null.
    rows = []
    eid = 0
    for key, n in (("hot", 3000), ("a", 1000), ("b", 7), ("dup", 1990)):
        for i in range(n):
            pos = i // 2 if key == "dup" else (n - i) * 3
            value = None if i % 11 == 0 else (i * 7919) % 1000 - 500
            rows.append((eid, key, pos, value))
            eid += 1
    return rows, spark.createDataFrame(rows, "element_id BIGINT, collection STRING, position BIGINT, value_int BIGINT")


def _brute_numbers(rows):
    by_key = defaultdict(list)
    for eid, key, pos, value in rows:
        by_key[key].append((pos, eid, value))
    out = {}
    for key, items in by_key.items():
        for rn, (pos, eid, value) in enumerate(sorted(items)):
            out[eid] = (key, rn, value)
    return out


def test_number_within_hot_key(spark):
    rows, df = _elements(spark)
    numbered = batching.number_within(df, ["collection"], ["position", "element_id"], partitions=16)
    got = {r["element_id"]: (r["collection"], r["rn"], r["value_int"]) for r in numbered.collect()}
    assert got == _brute_numbers(rows)


def test_number_within_small_partitions(spark):
    rows, df = _elements(spark)
    numbered = batching.number_within(df, ["collection"], ["position", "element_id"],
                                      partitions=7)
    got = {r["element_id"]: (r["collection"], r["rn"], r["value_int"]) for r in numbered.collect()}
    assert got == _brute_numbers(rows)


def test_collect_batches_and_sums(spark):
    rows, df = _elements(spark)
    brute = _brute_numbers(rows)
    batches = defaultdict(list)
    for eid, (key, rn, value) in sorted(brute.items(), key=lambda kv: (kv[1][0], kv[1][1])):
        batches[(key, rn // 25)].append((eid, value))

    got = {(r["collection"], r["batch"]): (r["size"], r["first_id"], r["last_id"], list(r["ids"]))
           for r in batching.collect_batches(df, key="collection", order=["position", "element_id"],
                                             id_col="element_id", size=25).collect()}
    want = {k: (len(v), v[0][0], v[-1][0], [e for e, _ in v]) for k, v in batches.items()}
    assert got == want

    got = {(r["collection"], r["batch"]): (r["size"], r["n_int"], int(r["total"]))
           for r in batching.batch_sums(df, key="collection", order=["position", "element_id"],
                                        value="value_int", size=25).collect()}
    want = {k: (len(v), sum(x is not None for _, x in v), sum(x for _, x in v if x is not None))
            for k, v in batches.items()}
    assert got == want


def test_bundle_log_sees_every_row_once(spark):
    rows, df = _elements(spark)
    log = batching.bundle_log(df.repartition(5), id_col="element_id", value="value_int").collect()
    ids = [i for r in log for i in r["ids"]]
    assert sorted(ids) == sorted(r[0] for r in rows)
    assert all(r["size"] == len(r["ids"]) == len(r["values"]) for r in log)


def test_hooks_pass_rows_through(spark):
    rows, df = _elements(spark)
    for op in (batching.process_bundles, batching.process_with_lifecycle):
        out = op(df.repartition(4), value="element_id")
        assert out.schema == df.schema
        assert sorted(tuple(r) for r in out.collect()) == sorted(rows)


def test_assign_batches_rejects_bad_size(spark):
    _, df = _elements(spark)
    try:
        batching.assign_batches(df, ["collection"], ["position"], 0)
    except ValueError:
        return
    raise AssertionError("size 0 accepted")


def test_numbering_survives_empty_input(spark):
    _, df = _elements(spark)
    empty = df.filter(F.lit(False))
    assert batching.number_within(empty, ["collection"], ["position", "element_id"]).count() == 0


def _hook_log(folder):
    """Hooks that append what they see to files in ``folder`` (local test runs share it)."""
    import os
    import uuid

    def record(kind):
        def hook(*args):
            context = args[-1]
            size = len(args[0]) if len(args) == 2 else -1
            path = os.path.join(folder, f"{kind}-{uuid.uuid4().hex}")
            with open(path, "w") as f:
                f.write(f"{context.get('partition')} {size}")
        return hook

    return record


def _read_hook_log(folder):
    import os

    out = []
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name)) as f:
            part, size = f.read().split()
        out.append((name.split("-")[0], int(part), int(size)))
    return out


def test_lifecycle_hooks_once_per_instance_and_after_failure(spark, tmp_path):
    import pytest

    _, df = _elements(spark)
    ok_dir = tmp_path / "ok"
    ok_dir.mkdir()
    record = _hook_log(str(ok_dir))
    out = batching.process_with_lifecycle(df.repartition(3), value="element_id",
                                          setup=record("setup"), teardown=record("teardown"))
    assert out.count() == df.count()
    log = _read_hook_log(str(ok_dir))
    assert sorted(p for k, p, _ in log if k == "setup") == [0, 1, 2]
    assert sorted(p for k, p, _ in log if k == "teardown") == [0, 1, 2]
    assert sum(s for k, _, s in log if k == "teardown") == df.count()

    failed_dir = tmp_path / "failed"
    failed_dir.mkdir()
    record = _hook_log(str(failed_dir))
    # A value column that does not exist makes processing fail inside the instance.
    broken = batching.process_with_lifecycle(df.repartition(2), value="no_such_column",
                                             setup=record("setup"), teardown=record("teardown"))
    with pytest.raises(Exception):
        broken.count()
    log = _read_hook_log(str(failed_dir))
    setups = sorted(p for k, p, _ in log if k == "setup")
    teardowns = sorted(p for k, p, _ in log if k == "teardown")
    assert setups and teardowns == setups


def test_bundles_are_capped_by_the_batch_size(spark, tmp_path):
    _, df = _elements(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    try:
        log = batching.bundle_log(df.repartition(4), id_col="element_id", value="value_int").collect()
        folder = tmp_path / "bundles"
        folder.mkdir()
        record = _hook_log(str(folder))
        batching.process_bundles(df.repartition(4), value="element_id",
                                 start_bundle=record("start"), finish_bundle=record("finish")).count()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert log and all(1 <= r["size"] <= 97 for r in log)
    hooks = _read_hook_log(str(folder))
    starts = [h for h in hooks if h[0] == "start"]
    finishes = [h for h in hooks if h[0] == "finish"]
    assert len(starts) == len(finishes) >= 4
    assert all(0 < s <= 97 for _, _, s in finishes)
    assert sum(s for _, _, s in finishes) == df.count()


def test_buffer_keeps_few_values_in_memory():
    buffer, seen = batching.Buffer(), []
    for start in range(0, 95_000, 950):
        values = [*range(start, start + 949), None]
        buffer.extend(values)
        seen += values
        assert len(buffer.recent) < batching.LOGGED_VALUES
    assert len(buffer) == len(seen) and list(buffer) == seen == list(buffer)
    buffer.close()


def test_a_large_partition_is_torn_down_once_with_all_its_values(spark, tmp_path):
    def teardown(buffer, context):
        with open(f"{tmp_path}/{context['partition']}", "x") as f:
            f.write(f"{len(buffer)} {sum(buffer)} {len(buffer.recent) < 20_000}")

    df = spark.range(300_000).coalesce(1)
    assert batching.process_with_lifecycle(df, value="id", teardown=teardown).count() == 300_000
    assert [p.read_text() for p in tmp_path.iterdir()] == [f"300000 {sum(range(300_000))} True"]
