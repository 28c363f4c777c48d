"""Replay-safe tables fed by micro-batches, merged when read.

Each micro-batch writes only its own rows, to ``<root>/batch=<id>``, with
an overwrite: a batch replayed after a restart replaces its own folder with
the same rows, so nothing is applied twice, and the cost of a batch grows
with the batch rather than with the table.

* ``SnapshotTable`` keeps the latest running value per key from an
  aggregation in update mode (the running values live in the query's state
  store); reading takes, per key, the row of the highest batch id.
* ``AdditiveTable`` stores each batch's own counts and sums; reading adds them up per key.
* ``write_batch_folders`` writes a micro-batch to ``<path>/<tag>=<t>/batch=<id>``,
  replacing exactly those folders when the batch is replayed.
* ``seen`` reads the records that earlier micro-batches have landed, ``unseen`` leaves them out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class _BatchTable:
    def __init__(self, root: str, schema: str, keys: Sequence[str]) -> None:
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Store one micro-batch; the same one again takes its own place."""
        rows.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def _merge(self, rows: DataFrame) -> DataFrame:
        raise NotImplementedError

    def read(self, spark: SparkSession) -> DataFrame:
        return self._merge(_table(spark, self.root, f"{self.schema}, batch BIGINT", ["batch"]))


def _table(spark: SparkSession, path: str, schema: str, partitions: Sequence[str]) -> DataFrame:
    """The partitioned table at ``path``, which is empty before the first write."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*partitions).parquet(path)
    return spark.read.schema(schema).parquet(path)


class SnapshotTable(_BatchTable):
    """Latest running values per key, fed by an aggregation in update mode."""

    def _merge(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.keys and c != "batch"]
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), "batch").alias("_v")
        )
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])


class AdditiveTable(_BatchTable):
    """Numbers summed over micro-batches, each in its column's type; a replayed batch replaces its own rows."""

    def _merge(self, rows: DataFrame) -> DataFrame:
        sums = [F.sum(c).cast(kind).alias(c) for c, kind in rows.dtypes if c not in self.keys and c != "batch"]
        return rows.groupBy(*self.keys).agg(*sums)


def write_batch_folders(df: DataFrame, path: str, batch_id: int, tag: str) -> None:
    """Write one micro-batch to ``<path>/<tag>=<t>/batch=<id>``, replacing a replay.

    One partitioned write with dynamic partition overwrite: a replayed batch
    replaces exactly its own folders and nothing else.
    """
    (
        df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(tag, "batch")
        .parquet(path)
    )


def unseen(batch: DataFrame, path: str, batch_id: int, key: str, day: str = "day") -> DataFrame:
    """The rows of a micro-batch, one per ``key``, that no earlier one has written to the table at ``path``.

    Copies of a record must share their ``day``, so only the days of the batch
    are looked up, and only their keys are read.  The table is written by
    ``write_batch_folders`` and is its own memory: no state grows with the
    stream, and a replayed batch doesn't see its own rows.
    """
    landed = seen(batch.select(key, day), path, batch_id, batch.select(day), day)
    return batch.dropDuplicates([key]).join(landed, [day, key], "left_anti")


def seen(like: DataFrame, path: str, batch_id: int, days: DataFrame, day: str = "day") -> DataFrame:
    """The rows, with the columns of ``like``, that earlier micro-batches wrote to ``path`` for the given ``days``."""
    schema = ", ".join(f"{name} {kind}" for name, kind in like.dtypes)
    wanted = [row[0] for row in days.select(day).distinct().collect()]  # calendar days
    landed = _table(like.sparkSession, path, f"{schema}, batch BIGINT", [day, "batch"])
    return landed.where(F.col(day).isin(wanted) & (F.col("batch") < batch_id)).select(*like.columns)
