"""Named streaming queries over a folder of input tables.

Each function reads its table as a file stream, runs the job to completion
with ``availableNow`` (checkpoint and sink in a fresh folder below the
shared folder) and returns what the sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators.merge import union_all
from linewise.operators.profile import read_checked
from linewise.operators.routing import write_by_tag
from linewise.plans import defaults
from linewise.session import fresh_dir
from linewise.sinks.text import partition_values
from linewise.sources.tables import SCHEMAS, read_table, stream_table, table_path
from linewise.streaming import jobs

_ROUTE_TAGS = ("main", "even", "odd")


def _stream(spark: SparkSession, tables_dir: str, name: str, **kw) -> DataFrame:
    return stream_table(spark, table_path(tables_dir, name), name, **kw)


def stream_wordcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running lower-cased word counts over the text lines stream."""
    work = fresh_dir(spark, "stream-wordcount")
    table = jobs.word_count_table(f"{work}/table")
    lines = _stream(spark, tables_dir, "text_lines")
    jobs.run_until_done(jobs.start_word_counts(lines, table), f"{work}/checkpoint")
    return table.read(spark)


def stream_word_counts_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch word counts upserted into a stored count table."""
    work = fresh_dir(spark, "stream-upsert")
    table = jobs.upsert_count_table(f"{work}/table")
    lines = _stream(spark, tables_dir, "text_lines")
    jobs.run_until_done(jobs.start_word_count_upserts(lines, table), f"{work}/checkpoint")
    return table.read(spark)


def stream_line_counts_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running line and token counts per file."""
    work = fresh_dir(spark, "stream-line-counts")
    table = jobs.line_count_table(f"{work}/table")
    lines = _stream(spark, tables_dir, "text_lines")
    jobs.run_until_done(jobs.start_line_counts(lines, table), f"{work}/checkpoint")
    return table.read(spark)


def stream_element_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count and exact integer sum per feed source."""
    work = fresh_dir(spark, "stream-sums")
    table = jobs.source_sums_table(f"{work}/table")
    feed = _stream(spark, tables_dir, "element_feed")
    jobs.run_until_done(jobs.start_source_sums(feed, table), f"{work}/checkpoint")
    return table.read(spark)


def stream_hourly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and sums per event hour and source, corrected as late records arrive."""
    work = fresh_dir(spark, "stream-hours")
    table = jobs.hourly_totals_table(f"{work}/table")
    feed = _stream(spark, tables_dir, "element_feed")
    jobs.run_until_done(jobs.start_hourly_totals(feed, table, f"{work}/counted", defaults.LATE_AFTER_HOURS), f"{work}/checkpoint")
    return table.read(spark)


def stream_land_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed as a table partitioned by event day, each record once."""
    work = fresh_dir(spark, "stream-landing")
    feed = _stream(spark, tables_dir, "element_feed")
    jobs.run_until_done(jobs.start_landing(feed, f"{work}/table"), f"{work}/checkpoint")
    landed = spark.read.schema(jobs.LANDED_FEED_SCHEMA).parquet(f"{work}/table")
    return landed.select("day", "record_id", "source", "event_time", "value", "value_type")


def stream_first_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each 'left' record with the first 'right' one that repeats its value within a day."""
    work = fresh_dir(spark, "stream-answers")
    table = jobs.answers_table(f"{work}/table")
    feed = _stream(spark, tables_dir, "element_feed")
    jobs.run_until_done(jobs.start_first_answers(feed, table, f"{work}/landed", within_days=defaults.ANSWER_WITHIN_DAYS),
                        f"{work}/checkpoint")
    return table.read(spark)


def stream_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's sources, each a stream of its own, merged into one with an audit line for each record.

    The feed is first dealt out to a folder per source, so that no stream
    reads the records of another.
    """
    work = fresh_dir(spark, "stream-union")
    folders = write_by_tag(read_table(spark, tables_dir, "element_feed"), defaults.FEED_SOURCES, f"{work}/sources", "source")
    streams = [stream_table(spark, folder, "element_feed").withColumn("source", F.lit(source))
               for source, folder in folders.items()]
    jobs.run_until_done(jobs.start_append(jobs.audited_union(streams), f"{work}/out"), f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def stream_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed routed by parity into per-tag folders of the file sink."""
    work = fresh_dir(spark, "stream-route")
    feed = _stream(spark, tables_dir, "element_feed")
    jobs.run_until_done(jobs.start_routed(feed, f"{work}/out", ["record_id", "value_int"]),
                        f"{work}/checkpoint")
    return spark.read.schema("record_id BIGINT, value_int BIGINT, tag STRING").parquet(f"{work}/out").select("tag", "record_id", "value_int")


def stream_route_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed routed into per-tag, per-batch folders, read back per tag."""
    work = fresh_dir(spark, "stream-route-write")
    feed = _stream(spark, tables_dir, "element_feed")
    cols = ["record_id", "source", "value_int", "event_time"]
    jobs.run_until_done(jobs.start_routed_batches(feed, f"{work}/out", cols),
                        f"{work}/checkpoint")
    schema = "record_id BIGINT, source STRING, value_int BIGINT, event_time TIMESTAMP"
    return jobs.read_tag_folders(spark, f"{work}/out", _ROUTE_TAGS, schema)


def stream_checked_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text lines streamed through the checked load; returns the clean rows.

    The quarantine is written beside them (``<work>/out/status=quarantine``).
    """
    work = fresh_dir(spark, "stream-checked")
    lines = _stream(spark, tables_dir, "text_lines")
    files = read_table(spark, tables_dir, "text_files")
    jobs.run_until_done(
        jobs.start_checked_load(lines, files, f"{work}/out",
                                always_known=defaults.ALWAYS_KNOWN_FILES),
        f"{work}/checkpoint")
    return read_checked(spark, f"{work}/out", "clean")


def stage_bounded(df: DataFrame, path: str, max_rows: int) -> str:
    """Write ``df`` to a new folder as files of at most ``max_rows`` rows each.

    The files feed a file stream in bounded micro-batches; an existing
    ``path`` is refused.
    """
    df.write.mode("errorifexists").option("maxRecordsPerFile", max_rows).parquet(path)
    return path


def stage_streams(df: DataFrame, path: str, max_rows: int, streams: int) -> list[str]:
    """``stage_bounded`` for streams that run side by side: at most ``streams`` folders, which it returns.

    Each task deals its rows out in runs of ``max_rows``, so the folders get
    about as many files each and nearly all files are full.
    """
    task = F.spark_partition_id().cast("bigint")
    row = F.monotonically_increasing_id() - F.shiftleft(task, 33)  # from 0 in each task
    dealt = df.withColumn("stream", ((F.floor(row / max_rows) + task) % streams).cast("int"))
    dealt.write.mode("errorifexists").option("maxRecordsPerFile", max_rows).partitionBy("stream").parquet(path)
    return [f"{path}/stream={n}" for n in partition_values(df.sparkSession, path, "stream")]


def stream_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records through per-batch buffering hooks, micro-batches of at most 10,000 rows."""
    work = fresh_dir(spark, "stream-batches")
    staged = stage_streams(read_table(spark, tables_dir, "element_feed"), f"{work}/staged",
                           defaults.STREAM_MAX_ROWS, defaults.STREAMS)
    feeds = [stream_table(spark, folder, "element_feed", max_files_per_trigger=1) for folder in staged]
    jobs.run_together({f"{work}/checkpoint-{i}": jobs.start_bundled(feed, f"{work}/out-{i}")
                       for i, feed in enumerate(feeds)})
    schema = SCHEMAS["element_feed"]
    written = [spark.read.schema(schema).parquet(f"{work}/out-{i}") for i in range(len(feeds))]
    return union_all(written) if written else spark.createDataFrame([], schema)


# Expected results as DuckDB SQL: a stream's final result equals the batch result
# over the whole table.

FEED_AUDIT_SQL = """
SELECT record_id, source, coalesce(CAST(value_int AS VARCHAR), value_str) AS value,
       CASE WHEN value_int IS NOT NULL THEN 'bigint'
            WHEN value_str IS NOT NULL THEN 'string' ELSE 'void' END AS value_type,
       'Rx: ' || coalesce(CAST(value_int AS VARCHAR), value_str, 'null') || ' ('
         || CASE WHEN value_int IS NOT NULL THEN 'bigint'
                 WHEN value_str IS NOT NULL THEN 'string' ELSE 'void' END || ')' AS log
FROM element_feed
"""

_FEED_ROUTES = """
SELECT 'even' AS tag, * FROM element_feed WHERE ((value_int % 2) + 2) % 2 = 0
UNION ALL SELECT 'odd', * FROM element_feed WHERE ((value_int % 2) + 2) % 2 = 1
UNION ALL SELECT 'main', * FROM element_feed WHERE ((value_int % 2) + 2) % 2 = 1
"""

FEED_ROUTES_SQL = f"SELECT tag, record_id, value_int FROM ({_FEED_ROUTES})"

FEED_ROUTES_WRITTEN_SQL = (
    f"SELECT tag, record_id, source, value_int, event_time FROM ({_FEED_ROUTES})"
)

ALL_FEED_SQL = "SELECT * FROM element_feed"

SOURCE_SUMS_SQL = """
SELECT source, CAST(count(*) AS BIGINT) AS n, CAST(count(value_int) AS BIGINT) AS n_int,
       CAST(coalesce(sum(CAST(value_int AS HUGEINT)), 0) AS DECIMAL(38,0)) AS total
FROM element_feed GROUP BY source
"""

HOURLY_TOTALS_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour, source, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE arrival_time >= date_trunc('hour', event_time)
                             + INTERVAL {1 + defaults.LATE_AFTER_HOURS} HOUR) AS BIGINT) AS n_late,
       CAST(coalesce(sum(CAST(value_int AS HUGEINT)), 0) AS DECIMAL(38,0)) AS total
FROM (SELECT DISTINCT ON (record_id) * FROM element_feed) GROUP BY 1, 2
"""

FIRST_ANSWERS_SQL = f"""
WITH f AS (SELECT DISTINCT ON (record_id) record_id, source, event_time,
                  coalesce('i' || value_int, 's' || value_str) AS value FROM element_feed),
     r AS (SELECT value, event_time, min(record_id) AS record_id FROM f WHERE source = 'right' GROUP BY 1, 2),
     m AS (SELECT l.record_id, r.record_id AS answer_id, epoch_us(r.event_time) - epoch_us(l.event_time) AS waited_us
           FROM (SELECT * FROM f WHERE source = 'left') l
           ASOF LEFT JOIN r ON l.value = r.value AND l.event_time <= r.event_time)
SELECT record_id, CASE WHEN waited_us <= {defaults.ANSWER_WITHIN_DAYS} * 86400000000 THEN answer_id END AS answer_id,
       CASE WHEN waited_us <= {defaults.ANSWER_WITHIN_DAYS} * 86400000000 THEN waited_us END AS waited_us
FROM m
"""

LANDED_FEED_SQL = """
SELECT CAST(event_time AS DATE) AS day, record_id, source, event_time,
       coalesce(CAST(value_int AS VARCHAR), value_str) AS value,
       CASE WHEN value_int IS NOT NULL THEN 'bigint' WHEN value_str IS NOT NULL THEN 'string' ELSE 'void' END AS value_type
FROM (SELECT DISTINCT ON (record_id) * FROM element_feed)
"""

LINE_AND_TOKEN_COUNTS_SQL = r"""
SELECT file_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(len(regexp_extract_all(line, '[\p{L}\p{N}_'']+'))), 0) AS BIGINT) AS tokens
FROM text_lines GROUP BY file_id
"""
