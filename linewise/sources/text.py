"""Text files as line tables.

A line ends at LF or at CRLF, whose CR is dropped; a lone CR inside a line
stays part of it.  Spark's default line reader also splits at a lone CR, so
files are read with ``lineSep='\\n'`` and one final CR is removed afterwards.
The reader drops a U+FEFF at the very start of a file, skips files whose
names start with ``_`` or ``.``, returns no row for an empty file and ends
the last line at end of file even without a final LF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.text import strip_final_cr


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme included), as Spark lists files."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def _lines(df: DataFrame, prefix: str | None) -> DataFrame:
    path = F.col("_metadata.file_path")
    if prefix is not None:
        path = F.expr(f"substr(_metadata.file_path, {len(prefix) + 2})")
    return df.select(path.alias("path"), strip_final_cr("value").alias("value"))


def read_text_lines(spark: SparkSession, pattern: str | list[str], root: str | None = None, *,
                    recursive: bool = False) -> DataFrame:
    """One row per line of every file matching ``pattern``: ``path, value``.

    ``pattern`` may be a list of patterns.  Blank lines are rows with value ''.
    When ``root`` is given, ``pattern``
    is relative to it and ``path`` is reported relative to it as well.  With
    ``recursive``, ``pattern`` names a folder and every file below it is read.
    """
    full = pattern if root is None else f"{root.rstrip('/')}/{pattern}"
    prefix = None if root is None else qualified(spark, root)
    reader = spark.read.option("recursiveFileLookup", "true") if recursive else spark.read
    return _lines(reader.text(full, lineSep="\n"), prefix)


def stream_text_lines(
    spark: SparkSession,
    folder: str,
    *,
    glob: str = "*.txt",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Lines of the files landing anywhere below ``folder`` as a stream.

    The file source records each file it has read in the query checkpoint,
    so a restart neither rereads nor skips files, whatever their
    modification times.  Only names matching ``glob`` are read.
    """
    reader = (
        spark.readStream.option("lineSep", "\n")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        # Files may land with old modification times; never skip them for age.
        .option("maxFileAge", "36500d")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _lines(reader.text(folder, lineSep="\n"), qualified(spark, folder))
