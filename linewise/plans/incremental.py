"""A word-count table that grows with the files that land.

It is one Parquet table partitioned by load.  A merge counts the words of the
files that no load has yet and writes them, together with the list of those
files, as a partition of its own, in one job: a merge that fails leaves
nothing behind, and a rerun finds nothing new.  Readers sum the loads.
"""

from __future__ import annotations

import argparse
import re
from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators.words import count_words
from linewise.sources.text import read_text_lines

FILES_AT_ONCE = 10_000


class CountStore:
    """Word counts at ``root`` and the files they come from.

    Files are identified by the column ``file_key`` of the lines merged in
    (``file_id BIGINT`` for line tables, ``path STRING`` for files read from
    storage).  A row of the table is a word with its count or, without a word,
    a merged file.
    """

    def __init__(self, root: str, file_key: str = "file_id", file_key_type: str = "BIGINT") -> None:
        self.root = root.rstrip("/")
        self.file_key = file_key
        self.key_type = file_key_type
        self.schema = f"{file_key} {file_key_type}, word STRING, n BIGINT, load BIGINT"

    def _rows(self, spark: SparkSession) -> DataFrame:
        spark.createDataFrame([], self.schema).write.mode("ignore").partitionBy("load").parquet(self.root)
        return spark.read.schema(self.schema).parquet(self.root)

    def latest(self, spark: SparkSession) -> int:
        """The number of the last load, 0 when there is none."""
        return self._rows(spark).agg(F.max("load")).first()[0] or 0

    def read(self, spark: SparkSession) -> DataFrame:
        """The stored counts: ``word, n``."""
        counts = self._rows(spark).where(F.col("word").isNotNull())
        return counts.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))

    def merged_files(self, spark: SparkSession) -> DataFrame:
        """The keys of every file merged so far, each once."""
        return self._rows(spark).where(F.col("word").isNull()).select(self.file_key)

    def unmerged(self, spark: SparkSession, files: DataFrame) -> DataFrame:
        """The rows of ``files`` whose file was not merged yet; no file key is a key, too."""
        done = self.merged_files(spark).withColumnRenamed(self.file_key, "_done")
        key = F.col(self.file_key).cast(self.key_type)
        return files.join(done, key.eqNullSafe(F.col("_done")), "left_anti")

    def merge(self, spark: SparkSession, lines: DataFrame, line: str = "line",
              files: DataFrame | None = None) -> bool:
        """Merge the counts of ``lines`` from files not yet merged.

        ``files`` lists the files to merge by their key; unless given, it is
        taken from ``lines``.  Returns False, writing nothing, when every
        file was merged before; with ``files`` no line is read for that.
        Merges into one table run one after another.
        """
        key = F.col(self.file_key).cast(self.key_type)
        listed = (lines if files is None else files).select(key.alias(self.file_key)).distinct()
        new_files = self.unmerged(spark, listed)
        if new_files.isEmpty():
            return False
        own = new_files.toDF("_own")
        counts = count_words(lines.join(own, key.eqNullSafe(F.col("_own")), "left_semi"), line, fold=True)
        load = new_files.unionByName(counts, allowMissingColumns=True)
        (load.withColumn("load", F.lit(self.latest(spark) + 1).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(self.root))
        return True


def landed_since(files: DataFrame, cutoff: datetime, never: tuple[int, ...] = ()) -> DataFrame:
    """The ids of files landed at or after ``cutoff``, but for those in ``never``."""
    late = (F.col("landed_at") >= F.lit(cutoff)) & ~F.col("file_id").isin(list(never))
    return files.filter(late).select("file_id")


def read_unmerged(spark: SparkSession, store: CountStore, pattern: str, *, recursive: bool = False,
                  at_once: int = FILES_AT_ONCE) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Lines and paths of the files at ``pattern`` that ``store`` lacks, up to ``at_once`` files at a time.

    The files are listed first, without their contents, and only new ones are
    read.  Each lot must be merged before the next one is asked for.
    """
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    listed = reader.load(pattern).select(F.col("path").alias("place"),
                                         F.col("_metadata.file_path").alias("path"))
    while new := store.unmerged(spark, listed).limit(at_once).collect():
        places = [re.sub(r"([\\{}\[\]*?])", r"\\\1", row["place"]) for row in new]
        paths = spark.createDataFrame([(row["path"],) for row in new], "path STRING")
        yield read_text_lines(spark, places), paths


def main(argv: Sequence[str] | None = None) -> None:
    """Command line: merge newly landed text files into a count store.

    ``--input PATTERN --store PATH [--recursive]``; files are identified by
    their path, so a rerun over the same files adds nothing.
    """
    parser = argparse.ArgumentParser(description="Merge word counts of new files into a store.")
    parser.add_argument("--input", required=True, help="file or glob pattern to read")
    parser.add_argument("--store", required=True, help="folder of the count store")
    parser.add_argument("--recursive", action="store_true",
                        help="read every file below the --input folder")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("linewise-incremental").getOrCreate()
    store = CountStore(args.store, file_key="path", file_key_type="STRING")
    merged = False
    for lines, paths in read_unmerged(spark, store, args.input, recursive=args.recursive):
        merged = store.merge(spark, lines, line="value", files=paths)
    print(f"version {store.latest(spark)}" + ("" if merged else " (nothing new)"))


if __name__ == "__main__":
    main()
