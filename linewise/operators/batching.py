"""Batches of elements: user hooks around processing batches, and fixed-size
batches in a stable order.

Processing batches are the Arrow record batches a task hands to Python
(at most ``spark.sql.execution.arrow.maxRecordsPerBatch`` rows each); their
boundaries depend on the engine and are not repeatable, so code must only
rely on invariants, such as each element being seen exactly once per
successful run.  Hooks run again when a task is retried.

Fixed-size batches in a stable order (``number_within``, ``collect_batches``)
are repeatable.  They are numbered without a window over the whole key, so a
key holding a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

import logging
import pickle
import tempfile
from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linewise.session import shared_root

log = logging.getLogger("linewise.batching")

Hook = Callable[..., Any]


#: Values in one log entry; a longer buffer fills several.
LOGGED_VALUES = 10_000


def shown(logger: logging.Logger) -> logging.Logger:
    """``logger``, ready for entries from a task.

    A Python worker has no logging set up and would drop entries below warnings.
    """
    logger.setLevel(logging.INFO)
    if not logger.hasHandlers():
        logger.addHandler(logging.StreamHandler())
    return logger


class Buffer:
    """Values in the order they came; all but the last LOGGED_VALUES or so wait in a temporary file of the task."""

    def __init__(self) -> None:
        self.recent: list = []
        self.lots = 0
        self.size = 0
        self.file = None

    def extend(self, values: list) -> None:
        self.recent += values
        self.size += len(values)
        if len(self.recent) >= LOGGED_VALUES:
            self.file = self.file or tempfile.TemporaryFile()
            pickle.dump(self.recent, self.file, pickle.HIGHEST_PROTOCOL)
            self.recent, self.lots = [], self.lots + 1

    def __len__(self) -> int:
        return self.size

    def __iter__(self) -> Iterator[Any]:
        if self.file:
            self.file.seek(0)
            for _ in range(self.lots):
                yield from pickle.load(self.file)
        yield from self.recent

    def close(self) -> None:
        if self.file:
            self.file.close()


def _log_buffer(kind: str) -> Hook:
    def finish(buffer: list | Buffer, context: dict) -> None:
        values = iter(buffer)
        while some := list(islice(values, LOGGED_VALUES)):
            shown(log).info("%s partition=%s batch=%s values=%s", kind, context.get("partition"), context.get("batch"), some)
    return finish


def process_bundles(
    df: DataFrame,
    *,
    value: str,
    start_bundle: Callable[[dict], None] | None = None,
    finish_bundle: Callable[[list, dict], None] | None = None,
) -> DataFrame:
    """Pass rows through unchanged, buffering ``value`` per processing batch.

    For every Arrow batch a fresh buffer opens (``start_bundle(context)``),
    collects the batch's values and is handed to ``finish_bundle(buffer,
    context)`` when the batch ends; the default logs its values.  The buffer
    is never emitted.  ``context`` holds the partition id and batch number.
    """
    finish = finish_bundle or _log_buffer("bundle")
    schema = df.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        partition = ctx.partitionId() if ctx else -1
        for number, batch in enumerate(batches):
            context = {"partition": partition, "batch": number}
            if start_bundle:
                start_bundle(context)
            buffer = batch.column(value).to_pylist()
            yield batch
            finish(buffer, context)

    return df.mapInArrow(run, schema)


def process_with_lifecycle(
    df: DataFrame,
    *,
    value: str,
    setup: Callable[[dict], None] | None = None,
    teardown: Callable[[Buffer, dict], None] | None = None,
) -> DataFrame:
    """Pass rows through unchanged; one function instance per partition.

    ``setup(context)`` runs once before the instance's first row and
    ``teardown(buffer, context)`` once after its last, also when processing
    fails; the buffer gives every ``value`` the instance saw, in order, and is
    never emitted.  It keeps a bounded number of them in memory and the rest
    in a temporary file.  The default teardown logs the buffer.  A lost executor
    skips teardown, and a retried task runs both hooks again.
    """
    end = teardown or _log_buffer("instance")
    schema = df.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        context = {"partition": ctx.partitionId() if ctx else -1,
                   "attempt": ctx.attemptNumber() if ctx else 0}
        buffer = Buffer()
        if setup:
            setup(context)
        try:
            for batch in batches:
                buffer.extend(batch.column(value).to_pylist())
                yield batch
        finally:
            try:
                end(buffer, context)
            finally:
                buffer.close()

    return df.mapInArrow(run, schema)


def bundle_log(df: DataFrame, *, id_col: str, value: str) -> DataFrame:
    """The buffers of ``process_bundles`` as a table, one row per processing batch.

    Columns: ``partition INT, batch INT, size INT, ids ARRAY<BIGINT>,
    values ARRAY<STRING>``.  Batch boundaries are the engine's, so only
    invariants hold: every input row appears in exactly one batch.
    """
    out_schema = pa.schema([
        ("partition", pa.int32()), ("batch", pa.int32()), ("size", pa.int32()),
        ("ids", pa.list_(pa.int64())), ("values", pa.list_(pa.string())),
    ])
    narrow = df.select(F.col(id_col).cast("bigint").alias("id"),
                       F.col(value).cast("string").alias("value"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        partition = ctx.partitionId() if ctx else -1
        for number, batch in enumerate(batches):
            if batch.num_rows == 0:
                continue
            yield pa.RecordBatch.from_pydict({
                "partition": [partition], "batch": [number], "size": [batch.num_rows],
                "ids": [batch.column("id").to_pylist()],
                "values": [batch.column("value").to_pylist()],
            }, schema=out_schema)

    return narrow.mapInArrow(
        run, "partition INT, batch INT, size INT, ids ARRAY<BIGINT>, values ARRAY<STRING>"
    )


_ID_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    partitions: int | None = None,
    name: str = "rn",
) -> DataFrame:
    """Add ``name``: 0-based consecutive row numbers within ``keys`` in ``order``.

    ``order`` must be unique within a key.  Instead of one window per key,
    which would put a hot key into one task, the rows are range-partitioned
    on ``keys + order`` (a hot key spans many partitions), numbered inside
    each partition, and shifted by the row counts of the same key in earlier
    partitions.  Those counts have at most ``partitions + distinct keys``
    rows.  Rows with a null key are numbered like any other.  The numbered
    rows are checkpointed to the shared folder (pass only the columns needed).
    """
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The positions come from the partition layout, which two separate
    # computations need not reproduce identically; checkpointing the
    # numbered rows makes both uses below read the same copy.
    ranged = (
        df.repartitionByRange(n, *keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", _ID_BITS))
        .withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_pid"), _ID_BITS))
        .drop("_mid")
        .checkpoint(eager=True)
    )
    blocks = ranged.groupBy("_pid", *keys).agg(
        F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "_pid", *keys, "_first", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_offset")
    )
    at = blocks.select(F.col("_pid").alias("_at"), *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
                       "_first", "_offset")
    same = F.col("_pid") == F.col("_at")
    for i, k in enumerate(keys):
        same = same & ranged[k].eqNullSafe(F.col(f"_key{i}"))
    return (
        ranged.join(at, same)
        .withColumn(name, F.col("_offset") + F.col("_idx") - F.col("_first"))
        .select(*df.columns, name)
    )


def assign_batches(df: DataFrame, keys: Sequence[str], order: Sequence[str], size: int,
                   *, partitions: int | None = None) -> DataFrame:
    """Add ``batch`` = row number within ``keys`` (in ``order``) divided by ``size``."""
    if size < 1:
        raise ValueError("size must be positive")
    numbered = number_within(df, keys, order, partitions=partitions, name="_rn")
    return numbered.withColumn("batch", F.floor(F.col("_rn") / size).cast("bigint"))


def collect_batches(df: DataFrame, *, key: str, order: Sequence[str], id_col: str,
                    size: int, partitions: int | None = None) -> DataFrame:
    """One row per (key, batch): ``size, first_id, last_id, ids`` in ``order``.

    Every batch holds ``size`` rows except possibly a key's last one, so
    collecting a batch's ids is bounded.
    """
    batched = assign_batches(df.select(key, *order, id_col), [key], order, size,
                             partitions=partitions)
    return batched.groupBy(key, "batch").agg(
        F.count(F.lit(1)).cast("int").alias("size"),
        F.min_by(id_col, "_rn").alias("first_id"),
        F.max_by(id_col, "_rn").alias("last_id"),
        F.transform(F.array_sort(F.collect_list(F.struct("_rn", id_col))),
                    lambda s: s[id_col]).alias("ids"),
    )


def batch_sums(df: DataFrame, *, key: str, order: Sequence[str], value: str,
               size: int, partitions: int | None = None) -> DataFrame:
    """Per (key, batch): ``size``, ``n_int`` (non-null values) and the exact
    DECIMAL(38,0) ``total`` of ``value`` (0 when none)."""
    batched = assign_batches(df.select(key, *order, value), [key], order, size,
                             partitions=partitions)
    return batched.groupBy(key, "batch").agg(
        F.count(F.lit(1)).cast("int").alias("size"),
        F.count(value).cast("int").alias("n_int"),
        F.coalesce(F.sum(F.col(value).cast("decimal(38,0)")), F.lit(0))
        .cast("decimal(38,0)").alias("total"),
    )
