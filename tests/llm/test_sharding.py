"""The sharded shuffle keeps every record and its promises about places."""

from collections import Counter

from pyspark.sql import functions as F

from linewise.llm.sharding import shard_of, shuffle_into_shards


def test_every_record_once_in_gapless_slots(spark, tmp_path):
    rows = [(i if i % 3 else 7, None if i % 11 == 0 else "é" * (i % 40), "mine") for i in range(2_000)] + [(None, "x", None)] * 9
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, shard string").repartition(6)
    placed = shuffle_into_shards(docs, shards=5, bucket_bytes=5_000, path=str(tmp_path / "out")).collect()
    assert Counter(tuple(r.row) for r in placed) == Counter(rows)
    for shard in range(5):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sorted(p.name for p in (tmp_path / "out").glob("shard=*")) == [f"shard={i}" for i in range(5)]
    order = [r.row.doc_id for r in sorted(placed, key=lambda r: r.slot) if r.shard == placed[0].shard and r.row.doc_id]
    assert order != sorted(order)
    assert shuffle_into_shards(docs.limit(0)).count() == 0


def test_a_further_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(5_000).select("id", *[shard_of(F.col("id"), n).alias(f"s{n}") for n in (1, 8, 9)])
    rows = keys.collect()
    assert {r.s1 for r in rows} == {0}
    assert all(r.s9 in (r.s8, 8) for r in rows)
    assert min(Counter(r.s9 for r in rows).values()) > 400
