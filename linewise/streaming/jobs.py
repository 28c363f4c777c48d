"""Streaming jobs: word counts, line counts, sums, merges, routing, batching.

Each ``start_*`` function takes a streaming DataFrame and the folders of its
sink and checkpoint, and returns a ``DataStreamWriter`` ready to ``start``;
``run_until_done`` starts it with ``trigger(availableNow=True)``, which
processes everything available in bounded micro-batches and stops.  Result
readers (``read_*``) read what the sink holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linewise.functions.text import tokens
from linewise.functions.values import VOID, audit_line, value_text, value_type
from linewise.operators import batching, profile, routing
from linewise.operators.merge import union_all
from linewise.operators.timeline import first_answers
from linewise.operators.words import count_words, utc_day
from linewise.streaming.sinks import AdditiveTable, SnapshotTable, seen, unseen, write_batch_folders


def run_until_done(writer: DataStreamWriter, checkpoint: str, *, name: str | None = None) -> None:
    """Process all available input in micro-batches, then stop; raise on failure."""
    if name:
        writer = writer.queryName(name)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def run_together(writers: dict[str, DataStreamWriter]) -> None:
    """``run_until_done`` for several queries at once, keyed by their checkpoint folders.

    A micro-batch of a stream is mostly waiting, for its logs and for the start
    of its tasks; streams that run side by side wait at the same time.
    """
    queries: list[StreamingQuery] = []
    try:
        for checkpoint, writer in writers.items():
            queries.append(writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def start_every(writer: DataStreamWriter, checkpoint: str, interval: str = "1 minute", *,
                name: str | None = None) -> StreamingQuery:
    """Start a long-running query with a micro-batch every ``interval``.

    The caller owns the returned query (``awaitTermination``, ``stop``); a
    restart with the same checkpoint resumes where it stopped.
    """
    if name:
        writer = writer.queryName(name)
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()


# Running aggregates kept in the state store, materialized per micro-batch.

WORD_COUNTS_SCHEMA = "word STRING, n BIGINT"
LINE_COUNTS_SCHEMA = "file_id BIGINT, lines BIGINT, tokens BIGINT"
SOURCE_SUMS_SCHEMA = "source STRING, n BIGINT, n_int BIGINT, total DECIMAL(38,0)"


def _snapshot_writer(aggregated: DataFrame, table: SnapshotTable) -> DataStreamWriter:
    return aggregated.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: table.apply(batch, batch_id)
    )


def word_count_table(path: str) -> SnapshotTable:
    return SnapshotTable(path, WORD_COUNTS_SCHEMA, ["word"])


def start_word_counts(lines: DataFrame, table: SnapshotTable, line: str = "line") -> DataStreamWriter:
    """Running lower-cased word counts; each batch replaces the words it changed."""
    return _snapshot_writer(count_words(lines, line, fold=True), table)


def line_count_table(path: str) -> SnapshotTable:
    return SnapshotTable(path, LINE_COUNTS_SCHEMA, ["file_id"])


def start_line_counts(lines: DataFrame, table: SnapshotTable, line: str = "line") -> DataStreamWriter:
    """Running ``lines`` and ``tokens`` per file."""
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.size(F.coalesce(tokens(line), F.array().cast("array<string>")))).cast("bigint").alias("tokens"),
    )
    return _snapshot_writer(per_file, table)


def source_sums_table(path: str) -> SnapshotTable:
    return SnapshotTable(path, SOURCE_SUMS_SCHEMA, ["source"])


def start_source_sums(feed: DataFrame, table: SnapshotTable) -> DataStreamWriter:
    """Running count, integer count and exact integer sum per feed source."""
    sums = feed.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("value_int").alias("n_int"),
        F.coalesce(F.sum(F.col("value_int").cast("decimal(38,0)")), F.lit(0))
        .cast("decimal(38,0)").alias("total"),
    )
    return _snapshot_writer(sums, table)


HOURLY_TOTALS_SCHEMA = "hour TIMESTAMP, source STRING, n BIGINT, n_late BIGINT, total DECIMAL(38,0)"


def hourly_totals_table(path: str) -> AdditiveTable:
    return AdditiveTable(path, HOURLY_TOTALS_SCHEMA, ["hour", "source"])


def start_hourly_totals(feed: DataFrame, table: AdditiveTable, counted: str, late_after_hours: int) -> DataStreamWriter:
    """Records, late records and the exact integer sum per UTC hour of the event and source.

    Copies of a record count once: the ids of counted records are kept in the
    folder ``counted`` by event day.  A record always counts in its own hour,
    however late; it is late if it arrived ``late_after_hours`` or more after
    that hour's end.
    """
    hour = F.floor(F.unix_micros("event_time") / 3_600_000_000)
    late = F.unix_micros("arrival_time") >= (hour + 1 + late_after_hours) * 3_600_000_000
    rows = feed.select("record_id", utc_day("event_time").alias("day"), F.timestamp_micros(hour * 3_600_000_000).alias("hour"),
                       "source", late.alias("late"), F.col("value_int").cast("decimal(38,0)").alias("value"))

    def add(batch: DataFrame, batch_id: int) -> None:
        new = unseen(batch.persist(), counted, batch_id, "record_id").persist()
        table.apply(new.groupBy("hour", "source").agg(
            F.count("*").alias("n"), F.count_if("late").alias("n_late"),
            F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(38,0)").alias("total")), batch_id)
        write_batch_folders(new.select("record_id", "day"), counted, batch_id, "day")
        new.unpersist()
        batch.unpersist()

    return rows.writeStream.foreachBatch(add)


# Per-batch upserts: the batch's own counts added to the stored table.

def upsert_count_table(path: str) -> AdditiveTable:
    return AdditiveTable(path, WORD_COUNTS_SCHEMA, ["word"])


def start_word_count_upserts(lines: DataFrame, table: AdditiveTable,
                             line: str = "line") -> DataStreamWriter:
    """Count each micro-batch on its own and add it to the table, once per batch id."""
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.apply(count_words(batch, line, fold=True), batch_id)

    return lines.writeStream.foreachBatch(merge_batch)


# Appended rows through the exactly-once file sink.

def audited_union(streams: Sequence[DataFrame]) -> DataFrame:
    """Union of record streams with ``value``, ``value_type`` and the audit ``log``."""
    merged = union_all(list(streams))
    return merged.select(
        "record_id", "source",
        value_text().alias("value"), value_type().alias("value_type"),
        audit_line(value_text(), value_type()).alias("log"),
    )


def start_append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataStreamWriter:
    """Append rows to parquet files under ``path`` (the sink logs committed files)."""
    writer = df.writeStream.format("parquet").outputMode("append").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


LANDED_FEED_SCHEMA = ("record_id BIGINT, source STRING, event_time TIMESTAMP, value STRING, "
                      "value_type STRING, day DATE, batch BIGINT")


def start_landing(feed: DataFrame, path: str) -> DataStreamWriter:
    """Each record once, added to the folder of its event's UTC day, however late it arrives."""
    rows = feed.select(
        "record_id", "source", "event_time", value_text().alias("value"),
        value_type().alias("value_type"), utc_day("event_time").alias("day"))

    def land(batch: DataFrame, batch_id: int) -> None:
        write_batch_folders(unseen(batch.persist(), path, batch_id, "record_id"), path, batch_id, "day")
        batch.unpersist()

    return rows.writeStream.foreachBatch(land)


def answers_table(path: str) -> SnapshotTable:
    return SnapshotTable(path, "record_id BIGINT, answer_id BIGINT, waited_us BIGINT", ["record_id"])


def start_first_answers(feed: DataFrame, table: SnapshotTable, landed: str, *, asking: str = "left",
                        answering: str = "right", within_days: int = 1) -> DataStreamWriter:
    """Match each record of the source ``asking`` with the first of ``answering`` that repeats its value.

    The records are kept in the folder ``landed`` by event day.  A micro-batch
    looks up only the days around its own records, and there only their
    values.  It stores the new questions and those that one of its answers
    settles or settles earlier, so late answers correct the table.
    """
    rows = feed.where(F.col("source").isin(asking, answering)).select(
        "record_id", F.when(value_type() != VOID, F.concat(value_type(), F.lit(":"), value_text())).alias("value"),
        "event_time", (F.col("source") == asking).alias("asks"), utc_day("event_time").alias("day"))

    def match(batch: DataFrame, batch_id: int) -> None:
        new = unseen(batch.persist(), landed, batch_id, "record_id").persist()
        near = new.select(F.explode(F.sequence(F.date_sub("day", within_days), F.date_add("day", within_days))).alias("day"))
        known = seen(new, landed, batch_id, near).join(new.select("value").distinct(), "value", "left_semi")
        records = new.withColumn("new", F.lit(True)).unionByName(known.withColumn("new", F.lit(False)))
        found = first_answers(records, within_days).where(F.col("new") | F.col("answer.new"))
        table.apply(found.select("record_id", F.col("answer.record_id").alias("answer_id"), "waited_us"), batch_id)
        write_batch_folders(new, landed, batch_id, "day")
        new.unpersist()
        batch.unpersist()

    return rows.writeStream.foreachBatch(match)


def start_routed(feed: DataFrame, path: str, columns: Sequence[str]) -> DataStreamWriter:
    """Parity routing (odd values to 'odd' and 'main'), one folder per tag."""
    tagged = routing.route_tagged(feed.select(*columns), routing.parity_router())
    return start_append(tagged, path, ["tag"])


def start_routed_batches(feed: DataFrame, path: str, columns: Sequence[str]) -> DataStreamWriter:
    """Parity routing written per micro-batch to ``<tag>=<t>/batch=<id>`` folders."""
    tagged = routing.route_tagged(feed.select(*columns), routing.parity_router())
    return tagged.writeStream.foreachBatch(
        lambda batch, batch_id: write_batch_folders(batch, path, batch_id, "tag")
    )


def read_tag_folders(spark: SparkSession, path: str, declared: Sequence[str],
                     schema: str, tag: str = "tag") -> DataFrame:
    """Rows of every declared tag folder under ``path``, with the ``tag`` column.

    A declared tag whose folder is missing (nothing was routed there) reads
    as empty.
    """
    jvm = spark.sparkContext._jvm
    parts = []
    for name in declared:
        folder = routing.tag_folder(path, tag, name)
        p = jvm.org.apache.hadoop.fs.Path(folder)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        df = (spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
              if fs.exists(p) else spark.createDataFrame([], schema))
        parts.append(df.select(F.lit(name).alias(tag), *df.columns))
    return union_all(parts)


def start_bundled(feed: DataFrame, path: str, value: str = "record_id") -> DataStreamWriter:
    """Pass records through buffering hooks around every processing batch."""
    return start_append(batching.process_bundles(feed, value=value), path)


# The checked load of text lines, one micro-batch at a time.

def start_checked_load(lines: DataFrame, files: DataFrame, path: str, *,
                       always_known: tuple[int, ...] = ()) -> DataStreamWriter:
    """Check streamed lines; write clean rows and quarantine per micro-batch.

    Copies of a line are dropped across the whole stream: the streaming
    de-duplication keeps one state entry per distinct ``(file_id, line_no)``
    (use the RocksDB state store for long-lived streams).  ``files`` is a
    static table joined to every micro-batch.  Each batch is written once,
    partitioned into ``<path>/status=clean/batch=<b>`` and
    ``<path>/status=quarantine/batch=<b>``; a replayed batch sees the same
    state and replaces exactly its own folders, so nothing lands twice.
    Clean rows keep only the stored value, quarantined rows only the raw
    line and the reason.
    """
    rows = profile.check_text_lines(lines, files, always_known=always_known)
    return rows.writeStream.foreachBatch(
        lambda batch, batch_id: write_batch_folders(batch, path, batch_id, "status")
    )
