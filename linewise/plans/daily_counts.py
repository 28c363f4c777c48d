"""Word counts kept as one set per landing day, old days merged into one set.

The sets are partitions of one Parquet table, ``since=<first day>/day=<last
day>``.  A merged set covers the days of those it is made from, and readers
leave out every set that another one covers.  A merge thus takes effect at
once, when its partition appears: before that, or if it is interrupted,
readers find the old sets.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "word STRING, n BIGINT, since DATE, day DATE"


class DailyCounts:
    """The sets of word counts at ``path``; one job at a time may write."""

    def __init__(self, path: str) -> None:
        self.path = path.rstrip("/")

    def _rows(self, spark: SparkSession) -> DataFrame:
        spark.createDataFrame([], SCHEMA).write.mode("ignore").partitionBy("since", "day").parquet(self.path)
        return spark.read.schema(SCHEMA).parquet(self.path)

    def _sets(self, spark: SparkSession) -> tuple[list[tuple[date, date]], list[tuple[date, date]]]:
        """The days ``(since, day)`` of the sets in force and of the covered ones, a row per set."""
        found = [tuple(row) for row in self._rows(spark).select("since", "day").distinct().collect()]
        covered = [s for s in found if any(o != s and o[0] <= s[0] and s[1] <= o[1] for o in found)]
        return sorted(set(found) - set(covered)), sorted(covered)

    def _write(self, counts: DataFrame) -> None:
        (counts.select("word", "n", "since", "day").hint("rebalance", F.col("day")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("since", "day").parquet(self.path))

    def write(self, counts: DataFrame) -> None:
        """Store ``counts`` (``day, word, n``), a set per day; a day written again replaces its set.

        A day that a merged set covers can't be written any more.
        """
        spark = counts.sparkSession
        merged = [F.col("day").between(since, day) for since, day in self._sets(spark)[0] if since < day]
        for within in merged:
            if not counts.where(within).isEmpty():
                raise ValueError("counts of a day that is part of a merged set")
        self._write(counts.withColumn("since", F.col("day")))

    def merge_before(self, spark: SparkSession, keep_from: date) -> bool:
        """Merge the sets of all days before ``keep_from`` into one, dated the day before it.

        Returns False, writing nothing, if that is how they are stored.
        """
        last = keep_from - timedelta(days=1)
        old = [s for s in self._sets(spark)[0] if s[1] < keep_from]
        if not old or (len(old) == 1 and old[0][1] == last):
            return False
        total = self.read(spark).where(F.col("day") < keep_from).groupBy("word").agg(F.sum("n").alias("n"))
        self._write(total.withColumn("since", F.lit(old[0][0])).withColumn("day", F.lit(last)))
        return True

    def read(self, spark: SparkSession) -> DataFrame:
        """The sets in force: ``day, word, n``."""
        rows = self._rows(spark)
        for since, day in self._sets(spark)[0]:
            if since < day:
                covered = (F.col("since") >= F.lit(since)) & (F.col("day") <= F.lit(day))
                rows = rows.where(~covered | ((F.col("since") == F.lit(since)) & (F.col("day") == F.lit(day))))
        return rows.select("day", "word", "n")

    def covered(self, spark: SparkSession) -> list[str]:
        """The folders of covered sets, which may be deleted once no reader started before the merge is left."""
        return [f"{self.path}/since={since}/day={day}" for since, day in self._sets(spark)[1]]
