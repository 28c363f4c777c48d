"""Line profiles and the checked load of raw text lines.

Both rely on one property of line tables: two rows with the same
``(file_id, line_no)`` are copies of one delivered line.  Duplicates are
therefore found from the keys alone and the text itself is never used as a
grouping key.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linewise.functions.text import is_blank, strip_final_cr, strip_leading_bom

CLEAN, QUARANTINE = "clean", "quarantine"
CHECKED_SCHEMAS = {
    CLEAN: "file_id BIGINT, line_no BIGINT, value STRING, path STRING",
    QUARANTINE: "file_id BIGINT, line_no BIGINT, line STRING, reason STRING",
}


def line_counts_per_file(lines: DataFrame, line: str = "line") -> DataFrame:
    """Per file: ``lines, null_lines, blank_lines, repeated_rows, max_chars``.

    ``repeated_rows`` is rows minus distinct line numbers; ``max_chars``
    counts code points, a trailing CR included, and is 0 when every line
    is null.  Spark plans the distinct count as two aggregation steps, so a
    file holding a large share of all lines is still reduced in every task.
    """
    c = F.col(line)
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(c.isNull(), 1)).alias("null_lines"),
        F.count(F.when(is_blank(c), 1)).alias("blank_lines"),
        (F.count(F.lit(1)) - F.count_distinct("line_no")).alias("repeated_rows"),
        F.coalesce(F.max(F.length(c)), F.lit(0)).cast("bigint").alias("max_chars"),
    )


def clean_value(line: str = "line", line_no: str = "line_no") -> Column:
    """The stored value of an accepted line: one trailing CR and line 1's BOM removed."""
    value = strip_final_cr(line)
    return F.when(F.col(line_no) == 1, strip_leading_bom(value)).otherwise(value).cast("string")


def check_text_lines(lines: DataFrame, files: DataFrame, *,
                     always_known: tuple[int, ...] = ()) -> DataFrame:
    """Every distinct line with its ``status``, 'clean' or 'quarantine'.

    A line is clean when its file is known (listed in ``files`` or in
    ``always_known``) and it is not null; others get the reason
    'unknown_file' or 'null_line'.  Copies of a row are dropped first, so
    clean plus quarantined rows equal the distinct input rows.  Clean rows
    carry ``value`` and ``path``, quarantined ones ``line`` and ``reason``;
    the other columns are null.
    """
    distinct = lines.dropDuplicates(["file_id", "line_no"])
    known = files.select("file_id", "path", F.lit(True).alias("_known"))
    is_known = F.col("_known").isNotNull()
    if always_known:
        is_known = is_known | F.col("file_id").isin(list(always_known))
    reason = (
        F.when(~is_known, F.lit("unknown_file"))
        .when(F.col("line").isNull(), F.lit("null_line"))
    )
    accepted = F.col("reason").isNull()
    return distinct.join(known, "file_id", "left").withColumn("reason", reason).select(
        F.col("file_id").cast("bigint").alias("file_id"),
        F.col("line_no").cast("bigint").alias("line_no"),
        F.when(accepted, clean_value()).alias("value"),
        F.when(accepted, F.col("path")).alias("path"),
        F.when(~accepted, F.col("line")).alias("line"),
        "reason",
        F.when(accepted, F.lit(CLEAN)).otherwise(F.lit(QUARANTINE)).alias("status"),
    )


@dataclass(frozen=True)
class LoadReport:
    """Rows read, copies included, and distinct rows accepted and quarantined."""

    read: int
    accepted: int
    quarantined: int


def write_checked(lines: DataFrame, files: DataFrame, folder: str, *,
                  always_known: tuple[int, ...] = (),
                  mode: str = "errorifexists") -> LoadReport:
    """Check ``lines`` and write them to ``<folder>/lines``, the counts to ``<folder>/report``.

    One partitioned write holds the clean and the quarantined rows
    (``read_checked`` reads either); the counts are observed during it.
    """
    read, checked = Observation("lines read"), Observation("lines checked")
    rows = check_text_lines(lines.observe(read, F.count(F.lit(1)).alias("n")), files,
                            always_known=always_known)
    clean = F.col("status") == CLEAN
    rows.observe(checked, F.count(F.when(clean, 1)).alias("accepted"),
                 F.count(F.when(~clean, 1)).alias("quarantined")
                 ).write.mode(mode).partitionBy("status").parquet(f"{folder}/lines")
    report = LoadReport(read.get.get("n", 0), checked.get.get("accepted", 0),
                        checked.get.get("quarantined", 0))
    table = lines.sparkSession.createDataFrame(
        [astuple(report)], "read BIGINT, accepted BIGINT, quarantined BIGINT")
    table.coalesce(1).write.mode(mode).parquet(f"{folder}/report")
    return report


def read_checked(spark: SparkSession, path: str, part: str = CLEAN) -> DataFrame:
    """The ``clean`` or ``quarantine`` rows that a checked load has written to ``path``."""
    if part not in CHECKED_SCHEMAS:
        raise ValueError(f"part must be 'clean' or 'quarantine', not {part!r}")
    schema = CHECKED_SCHEMAS[part]
    folder = f"{path}/status={part}"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
