"""Input tables stored as one parquet file or folder per table.

``read_table`` reads a table from a folder of tables; ``stream_table`` reads
the same table as a file stream, which needs its schema up front.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Schemas of the tables the jobs read, as DDL strings.
SCHEMAS: dict[str, str] = {
    "text_files": (
        "file_id BIGINT, path STRING, line_ending STRING, has_bom BOOLEAN, "
        "written_at TIMESTAMP, landed_at TIMESTAMP"
    ),
    "text_lines": "file_id BIGINT, line_no BIGINT, line STRING",
    "word_lists": "list_name STRING, word STRING, added_at TIMESTAMP",
    "elements": (
        "element_id BIGINT, collection STRING, position BIGINT, value_int BIGINT, "
        "value_str STRING, created_at TIMESTAMP"
    ),
    "service_replies": (
        "element_id BIGINT, attempt INT, status INT, latency_ms BIGINT, body STRING"
    ),
    "element_feed": (
        "record_id BIGINT, source STRING, value_int BIGINT, value_str STRING, "
        "event_time TIMESTAMP, arrival_time TIMESTAMP"
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession,
    path: str,
    name: str,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the files of table ``name`` at ``path`` as a stream.

    ``path`` may be a folder that files land in, or a single parquet file;
    a single file is read through a glob so the source accepts it.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet"):
        path = path[:-1] + "[t]"
    return reader.parquet(path)
