"""Text sinks.

Spark writes a folder of part files (shards) under an output prefix rather
than files named after the prefix.  A sink refuses an output prefix that
already exists unless the caller passes ``mode="overwrite"``, which
replaces the earlier output so that a rerun leaves no stale shard behind.

Framed shards start with a header line and end with footer lines.  Each task
joins its lines to whole shards of at most ``max_lines`` lines and about
``max_bytes`` bytes and hands them to the writer one by one, so every file
holds one whole frame and can be read back as one string, however long the
lines are.  Tasks without rows write nothing; an output without any row gets
one frame-only shard.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from io import BytesIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from linewise.sources.collections import THANKS_LINE, closing_message, seed_message

FOOTER_THANKS = THANKS_LINE

#: Lines in one shard, unless the caller says otherwise.
MAX_SHARD_LINES = 1_000_000
#: Bytes of the lines in one shard, unless a single line is longer.
MAX_SHARD_BYTES = 64 << 20


def footer_lines(signature: str) -> list[str]:
    """The footer: a blank line, the thanks line and the signature."""
    return ["", THANKS_LINE, signature]


def _shard_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """The data files directly in ``folder``, each with its length in bytes."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return {}
    return {s.getPath().getName(): s.getLen() for s in fs.listStatus(p)
            if s.isFile() and not s.getPath().getName().startswith(("_", "."))}


def _shards(header: Sequence[str] = (), footer: Sequence[str] = (), max_lines: int | None = None,
            max_bytes: int = MAX_SHARD_BYTES, key_type: pa.DataType | None = None):
    """Join lines to shards, a row each; with ``key_type`` the rows come sorted by a key before the line."""
    head, tail = ("".join(f"{line}\n" for line in lines).encode() for lines in (header, footer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = BytesIO()  # of the shard that is being filled, grown in place
        lines = size = 0
        key = None

        def shard() -> pa.RecordBatch:
            text.write(tail)
            length = text.tell() - 1  # the writer ends the last line
            value = pa.StringArray.from_buffers(1, pa.py_buffer(np.array([0, length], np.int32)), pa.py_buffer(text.getbuffer()))
            columns = [value] if key_type is None else [key, value]
            return pa.RecordBatch.from_arrays(columns, ["key", "value"][-len(columns) :])

        for batch in batches:
            values = pc.fill_null(batch.column(batch.num_columns - 1).cast(pa.string()), "")
            ends = np.cumsum(pc.binary_length(values).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
            keys = batch.column(0).cast(key_type) if key_type else None
            at = 0
            while at < len(values):
                if keys is not None:
                    own = keys.slice(at, 1)
                    if lines and not own.equals(key):
                        yield shard()
                        text, lines, size = BytesIO(), 0, 0
                    key = own
                before = int(ends[at - 1]) if at else 0
                stop = int(np.searchsorted(ends, before + max_bytes - size, "right"))
                if max_lines:
                    stop = min(stop, at + max_lines - lines)
                if keys is not None:
                    stop = min(stop, at + _run_length(keys.slice(at)))
                if stop <= at and lines:  # this shard is full
                    yield shard()
                    text, lines, size = BytesIO(), 0, 0
                    continue
                stop = max(stop, at + 1)
                if not lines:
                    text.write(head)
                text.write(_joined(values.slice(at, stop - at)))
                text.write(b"\n")
                lines, size, at = lines + stop - at, size + int(ends[stop - 1]) - before, stop
        if lines:
            yield shard()

    return run


def _joined(lines: pa.Array) -> pa.Buffer:
    """The bytes of ``lines`` with LF between them."""
    whole = pa.ListArray.from_arrays(pa.array([0, len(lines)], pa.int32()), lines)
    return pc.binary_join(whole, "\n")[0].as_buffer()


def _run_length(keys: pa.Array) -> int:
    """How many values at the start of ``keys`` are equal; nulls are equal to each other."""
    first = keys[0]
    same = pc.is_null(keys) if not first.is_valid else pc.fill_null(pc.equal(keys, first), False)
    differ = pc.index(same, False).as_py()
    return len(keys) if differ < 0 else differ


def write_text_shards(df: DataFrame, path: str, column: str = "value",
                      max_lines: int | None = MAX_SHARD_LINES, *, max_bytes: int = MAX_SHARD_BYTES,
                      mode: str = "errorifexists") -> None:
    """Write ``column`` as LF-ended lines in shards under ``path``, no order.

    An empty input still leaves a readable, empty output folder.  No shard
    holds more than ``max_lines`` lines (None: any number) or, but for a single
    longer line, ``max_bytes`` bytes, whatever the partition sizes.
    """
    lines = df.select(F.col(column).cast("string").alias("value"))
    shards = lines.mapInArrow(_shards(max_lines=max_lines, max_bytes=max_bytes), "value STRING")
    shards.write.mode(mode).option("maxRecordsPerFile", 1).text(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read text shards back exactly: one ``value`` row per written line.

    Each shard is read whole and split at LF, so a line is returned as
    written; a line reader would drop a U+FEFF that happens to start a
    shard.  The sinks bound the bytes of a shard.
    """
    files = spark.read.text(path, wholetext=True)
    lines = F.split(F.col("value"), "\n", -1)
    # Every line ends with LF, so the last piece is the empty rest.
    return files.select(F.explode(F.slice(lines, 1, F.size(lines) - 1)).alias("value"))


def write_text_framed(df: DataFrame, path: str, *, header: Sequence[str] = (),
                      footer: Sequence[str] = (), column: str = "value",
                      max_lines: int = MAX_SHARD_LINES, max_bytes: int = MAX_SHARD_BYTES,
                      mode: str = "errorifexists") -> None:
    """Write lines in shards that each start with ``header`` and end with ``footer``.

    Every shard holds 1 to ``max_lines`` lines between its header and footer,
    and more than ``max_bytes`` bytes only if a single line does; an empty
    input yields one shard that is only the frame.
    """
    spark = df.sparkSession
    body = df.select(F.col(column).cast("string").alias("value"))
    earlier = _shard_sizes(spark, path)
    framed = body.mapInArrow(_shards(header, footer, max_lines, max_bytes), "value STRING")
    framed.write.mode(mode).option("maxRecordsPerFile", 1).text(path)
    written = {name: size for name, size in _shard_sizes(spark, path).items() if name not in earlier}
    if not any(written.values()):
        frame = [(line,) for line in [*header, *footer]]
        only_frame = spark.createDataFrame(frame, "value STRING").coalesce(1)
        only_frame.write.mode("append").option("maxRecordsPerFile", 0).text(path)
    # If the first partition is empty, Spark has just written a zero-byte file for it.
    for name in (name for name, size in written.items() if not size):
        p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, name)
        p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, False)


def partition_values(spark: SparkSession, path: str, column: str) -> list[str | None]:
    """The values of ``column`` that have a ``<column>=<value>`` folder under ``path``."""
    from urllib.parse import unquote

    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    prefix = f"{column}="
    found: list[str | None] = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            raw = unquote(name[len(prefix):])
            found.append(None if raw == "__HIVE_DEFAULT_PARTITION__" else raw)
    return found


def write_text_framed_by(df: DataFrame, path: str, by: str, *, header: Sequence[str] = (),
                         footer: Sequence[str] = (), column: str = "value",
                         declared: DataFrame | None = None, max_lines: int = MAX_SHARD_LINES,
                         max_bytes: int = MAX_SHARD_BYTES, mode: str = "errorifexists") -> None:
    """Write lines into one folder per value of ``by``, every shard framed.

    Rows stay in their partitions: each task sorts its rows by ``by`` and
    frames each run of one value, so a value held by many tasks gets one
    framed shard per task and no task has to hold a whole value.
    ``declared`` (one column ``by``) lists values that must get a folder
    even without rows; each of those gets one frame-only shard.
    """
    spark = df.sparkSession
    key_type = df.schema[by].dataType
    body = df.select(F.col(by).alias("key"), F.col(column).cast("string").alias("value"))
    framed = body.sortWithinPartitions("key").mapInArrow(
        _shards(header, footer, max_lines, max_bytes, to_arrow_type(key_type)),
        f"key {key_type.simpleString()}, value STRING",
    )
    framed.withColumnRenamed("key", by).write.mode(mode).option("maxRecordsPerFile", 1).partitionBy(by).text(path)
    if declared is None:
        return
    present = partition_values(spark, path, by)
    listed = spark.createDataFrame([(v,) for v in present], "listed STRING")
    missing = declared.select(F.col(by)).distinct().join(
        listed, F.col(by).cast("string").eqNullSafe(F.col("listed")), "left_anti")
    frame = F.array(*[F.lit(x) for x in [*header, *footer]]).cast("array<string>")
    only_frame = (
        missing.select(by, F.posexplode(frame).alias("ord", "value"))
        .repartition(by)
        .sortWithinPartitions(by, "ord")
        .select(by, "value")
    )
    only_frame.write.mode("append").option("maxRecordsPerFile", 0).partitionBy(by).text(path)


def read_framed(spark: SparkSession, path: str, *, header: Sequence[str],
                footer: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Read framed shards back: one row per body line, ``*keep, value, framed``.

    Each shard is read whole; ``framed`` is true when the shard starts with
    the header lines and ends with the footer lines.  ``keep`` names partition
    columns of a partitioned output (``<col>=<value>`` folders) to return with
    each line.
    """
    h, f = len(header), len(footer)
    files = spark.read.text(path, wholetext=True)
    lines = F.split(F.col("value"), "\n", -1)
    # Every line ends with LF, so the last split piece is the empty rest.
    parts = files.select(*keep, F.slice(lines, 1, F.size(lines) - 1).alias("lines"))
    n = F.size("lines")
    head = F.slice("lines", 1, h) if h else F.array().cast("array<string>")
    tail = F.slice("lines", F.greatest(n - f + 1, F.lit(1)), f) if f else F.array().cast("array<string>")
    ok = (n >= h + f) & (head == F.array(*[F.lit(x) for x in header]).cast("array<string>")) \
        & (tail == F.array(*[F.lit(x) for x in footer]).cast("array<string>"))
    body = F.slice("lines", h + 1, F.greatest(n - h - f, F.lit(0)))
    return parts.select(*keep, F.explode(body).alias("value"), ok.alias("framed"))


def write_sidecar(spark: SparkSession, output: str, header: str, signature: str, *,
                  mode: str = "errorifexists") -> str:
    """Write the three-line closing message to ``<output>.meta``; returns that path.

    The message is made inside a task from one seed element and does not
    depend on any data.  Call it after the main output is written: the
    sidecar is a second write and not atomic with the first.  A glob over
    the main output's folder does not reach the sidecar folder.
    """
    target = output.rstrip("/") + ".meta"
    msg = seed_message(spark, header, signature)
    lines = msg.select(F.explode(F.split("message", "\n")).alias("value"))
    lines.coalesce(1).write.mode(mode).text(target)
    return target


__all__ = [
    "FOOTER_THANKS",
    "closing_message",
    "footer_lines",
    "partition_values",
    "read_framed",
    "read_shards",
    "write_sidecar",
    "write_text_framed",
    "write_text_framed_by",
    "write_text_shards",
]
