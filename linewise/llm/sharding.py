"""A seeded shuffle of a corpus into shards, in two passes.

First every record is scattered to a bucket small enough for memory, then
each bucket is shuffled on its own (Fisher-Yates) and written.  Which shard a
record belongs to depends only on its key and the number of shards: it goes
where the hash of (key, shard) is largest, so a further shard takes records
only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.session import fresh_dir

#: A task shuffles about so many buckets, one after another.
BUCKETS_A_TASK = 512

#: Up to so many buckets their offsets are sent to every task, about 20 MB.
BROADCAST_BUCKETS = 1_000_000


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key among ``shards``; a null key has one too."""
    if shards < 1:
        raise ValueError("shards must be positive")
    bids = [F.struct(F.xxhash64(F.lit(i), key).alias("bid"), F.lit(i).alias("shard")) for i in range(shards)]
    return (F.greatest(*bids) if shards > 1 else bids[0])["shard"]


def shuffle_into_shards(docs: DataFrame, key_col: str = "doc_id", size: Column | None = None, shards: int = 8,
                        path: str | None = None, seed: int = 1, bucket_bytes: int = 1 << 20) -> DataFrame:
    """Write ``docs`` in random order, a folder ``shard=N`` per shard, and read the records back.

    Returns ``row`` (all columns of ``docs``), ``shard`` and ``slot``, the
    record's place in its shard from 0 without gaps.  ``size`` estimates a
    record's bytes (by default those of its strings) so that buckets hold
    about ``bucket_bytes``; a task works through many of them and holds at most
    some hundred at a time.  Records that share a key share a shard but not a
    bucket, so no key is too frequent.  ``path`` must not exist yet; by default
    it is a new folder below the shared one.  An empty table has no records.
    """
    if size is None:
        size = sum((F.coalesce(F.octet_length(docs[c]), F.lit(0)) for c, kind in docs.dtypes if kind == "string"),
                   F.lit(64))
    total = docs.agg(F.sum(size.cast("bigint"))).first()[0] or 0
    buckets = max(1, -(-total // (bucket_bytes * shards)))
    at_least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = min(buckets * shards, max(at_least, buckets * shards // BUCKETS_A_TASK))
    path = path or fresh_dir(docs.sparkSession, "shards")
    number = F.monotonically_increasing_id()
    scattered = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                            shard_of(docs[key_col], shards).alias("shard"), number.alias("number")).withColumn(
        "draw", F.xxhash64(F.lit(seed), "number")).withColumn("bucket", F.pmod("draw", F.lit(buckets)))
    records = F.sort_array(F.collect_list(F.struct("draw", "number", "row")))
    shuffled = (scattered.repartition(int(tasks), "shard", "bucket").groupBy("shard", "bucket")
                .agg(F.shuffle(records, seed).alias("records"))
                .select("shard", "bucket", F.posexplode("records").alias("place", "record"))
                .select("shard", "bucket", "place", "record.row"))
    shuffled.write.partitionBy("shard").parquet(path)
    written = docs.sparkSession.read.schema(
        shuffled.select("bucket", "place", "row", "shard").schema).parquet(path)
    sizes = written.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    if buckets * shards <= BROADCAST_BUCKETS:  # a row each; beyond it Spark shuffles both sides
        offsets = F.broadcast(offsets)
    return written.join(offsets, ["shard", "bucket"]).select(
        "row", "shard", (F.col("first") + F.col("place")).alias("slot"))
