"""The incremental count store: merges add up, reruns change nothing."""

from collections import Counter

import pyspark.sql.functions as F
import pytest
import regex

from linewise.plans.incremental import CountStore
from linewise.session import fresh_dir

WORD = regex.compile(r"[\p{L}\p{N}_']+")

# Made-up lines for the test, a repeated row among them.
FIRST = [(1, 1, "Alpha beta"), (1, 2, "beta"), (2, 1, "gamma ALPHA"), (2, 1, "gamma ALPHA")]
LATER = [(3, 1, "beta delta"), (4, 1, None)]
SCHEMA = "file_id BIGINT, line_no BIGINT, line STRING"


def _brute(rows):
    return Counter(w.lower() for _, _, s in rows for w in WORD.findall(s or ""))


def test_merges_and_reruns(spark):
    store = CountStore(fresh_dir(spark, "test-store"))
    assert store.latest(spark) == 0 and store.read(spark).count() == 0

    assert store.merge(spark, spark.createDataFrame(FIRST, SCHEMA))
    assert {r["word"]: r["n"] for r in store.read(spark).collect()} == dict(_brute(FIRST))

    both = spark.createDataFrame(FIRST + LATER, SCHEMA)
    assert store.merge(spark, both)
    assert store.latest(spark) == 2
    assert {r["word"]: r["n"] for r in store.read(spark).collect()} == dict(_brute(FIRST + LATER))

    # Nothing new: no version is written and the counts stay.
    assert not store.merge(spark, both)
    assert store.latest(spark) == 2
    assert sorted(r[0] for r in store.merged_files(spark).collect()) == [1, 2, 3, 4]


def test_command_line_reads_and_merges_only_new_files(spark, capsys, monkeypatch):
    import os

    from linewise.plans import incremental

    read, reader = [], incremental.read_text_lines

    def noted(spark, places):
        read.append(sorted(os.path.basename(p).replace("\\", "") for p in places))
        return reader(spark, places)

    monkeypatch.setattr(incremental, "read_text_lines", noted)

    root = fresh_dir(spark, "test-store-files")
    folder = (root[len("file:"):] if root.startswith("file:") else root) + "/in"
    os.makedirs(folder)
    store_path = root + "/store"
    # Made-up file contents for the test.
    texts = {"a.txt": "Alpha beta\nbeta\n", "b [1].txt": "gamma ALPHA\r\n", "c.txt": "beta delta\n\n"}

    def land(name):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(texts[name])

    land("a.txt")
    land("b [1].txt")
    incremental.main(["--input", f"{folder}/*.txt", "--store", store_path])
    land("c.txt")
    incremental.main(["--input", f"{folder}/*.txt", "--store", store_path])
    incremental.main(["--input", f"{folder}/*.txt", "--store", store_path])
    out = capsys.readouterr().out.split("\n")
    assert out[:3] == ["version 1", "version 2", "version 2 (nothing new)"]
    assert read == [["a.txt", "b [1].txt"], ["c.txt"]]

    store = CountStore(store_path, file_key="path", file_key_type="STRING")
    want = Counter(w.lower() for t in texts.values() for w in WORD.findall(t))
    assert {r["word"]: r["n"] for r in store.read(spark).collect()} == dict(want)
    assert store.merged_files(spark).count() == 3


def test_many_loads_add_up_and_a_failed_one_leaves_no_trace(spark):
    store = CountStore(fresh_dir(spark, "test-store-loads"))
    # Made-up lines for the test: one new file per round, word 'shared' in all.
    rounds = [[(f, 1, f"shared w{f} W{f}"), (f, 2, "Shared")] for f in range(1, 5)]
    seen = []
    for i, rows in enumerate(rounds, start=1):
        seen += rows
        assert store.merge(spark, spark.createDataFrame(seen, SCHEMA))
        assert {r["word"]: r["n"] for r in store.read(spark).collect()} == dict(_brute(seen))
        assert sorted(r[0] for r in store.merged_files(spark).collect()) == list(range(1, i + 1))

    broken = spark.createDataFrame([(9, 1, "ghost")], SCHEMA).withColumn(
        "line", F.when(F.col("line_no") == 1, F.raise_error(F.lit("lost"))).otherwise(F.col("line")))
    with pytest.raises(Exception, match="lost"):
        store.merge(spark, broken, files=broken.select("file_id"))
    assert store.latest(spark) == 4
    assert {r["word"]: r["n"] for r in store.read(spark).collect()} == dict(_brute(seen))


def test_files_are_merged_a_few_at_a_time(spark, tmp_path):
    from linewise.plans.incremental import read_unmerged

    for i in range(5):
        (tmp_path / f"{i}.txt").write_text(f"shared w{i}\n")
    store = CountStore(fresh_dir(spark, "test-store-lots"), file_key="path", file_key_type="STRING")
    sizes = []
    for lines, paths in read_unmerged(spark, store, f"{tmp_path}/*.txt", at_once=2):
        sizes.append(paths.count())
        assert store.merge(spark, lines, line="value", files=paths)
    assert sizes == [2, 2, 1]
    assert {r["word"]: r["n"] for r in store.read(spark).collect()} == {"shared": 5} | {f"w{i}": 1 for i in range(5)}
