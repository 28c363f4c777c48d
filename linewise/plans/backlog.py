"""Working off calls to a service in daily runs.

A run makes one request for each new item and for each one that an earlier
run left pending.  Its outcomes become one partition of the backlog table,
``run=<date>``.  Since a run calls every pending item, its partition holds all
that is pending after it: the next run reads that one alone, however long the
history is.  A run whose partition exists is finished; repeating it does
nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators.calls import TIMEOUT, Client, Reply, RetryPolicy, call_per_row

PENDING = "pending"


class _Numbered:
    """Passes on which attempt of its item a request is, counted over all runs."""

    def __init__(self, client: Client) -> None:
        self.client = client

    def get(self, request: dict, timeout_s: float, attempt: int) -> Reply:
        return self.client.get(request["request"], timeout_s, request["attempt"])


class Backlog:
    """The table of calls at ``path`` for items named by ``id_type`` values."""

    def __init__(self, path: str, id_type: str = "BIGINT") -> None:
        self.path = path.rstrip("/")
        self.schema = f"id {id_type}, request STRING, attempts INT, status INT, outcome STRING, run DATE"

    def _rows(self, spark: SparkSession) -> DataFrame:
        spark.createDataFrame([], self.schema).write.mode("ignore").partitionBy("run").parquet(self.path)
        return spark.read.schema(self.schema).parquet(self.path)

    def run(self, new: DataFrame, day: date, client_factory: Callable[[], Client], *, timeout_ms: int = 10_000,
            concurrency: int = 8, prepare: Callable[[DataFrame], DataFrame] | None = None) -> bool:
        """Call once for each row of ``new`` (``id, request``) and each pending item.

        A timeout, 429 or a 5xx status leaves an item pending; any other
        status settles it.  ``prepare`` may change the column ``request`` of
        the due items (``id, request, attempt``) just before the call, for
        instance to add credentials; the table keeps the request as given.
        Returns False, calling nothing, if the run was finished before.
        Runs go in order of their days; days may be left out.
        """
        rows = self._rows(new.sparkSession)
        last = rows.agg(F.max("run")).first()[0]
        if last is not None and last >= day:
            if rows.where(F.col("run") == day).isEmpty():
                raise ValueError(f"the run of {last} is finished, so that of {day} comes too late")
            return False
        waiting = rows.where((F.col("run") == F.lit(last)) & (F.col("outcome") == PENDING))
        due = new.select("id", "request", F.lit(1).alias("attempt")).unionByName(
            waiting.select("id", "request", (F.col("attempts") + 1).alias("attempt")))
        due = due.withColumn("kept", F.col("request"))
        sent = prepare(due) if prepare else due
        policy = RetryPolicy(max_attempts=1, timeout_ms=timeout_ms)
        called = call_per_row(sent, request=F.struct("request", "attempt"), client_factory=lambda: _Numbered(client_factory()),
                              policy=policy, concurrency=concurrency, keep=("id", "kept", "attempt"))
        status = F.col("status")
        again = (F.col("outcome") == TIMEOUT) | (status == 429) | status.between(500, 599)
        outcome = F.when(again, PENDING).otherwise(F.col("outcome"))
        (called.select("id", F.when(again, F.col("kept")).alias("request"), F.col("attempt").alias("attempts"), "status",
                       outcome.alias("outcome"), F.lit(day).alias("run"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(self.path))
        return True

    def read(self, spark: SparkSession) -> DataFrame:
        """The state after the last run, a row per item: ``id, attempts, last_run, status, outcome``."""
        rows = self._rows(spark)
        last = rows.agg(F.max("run")).first()[0]
        now = rows.where((F.col("outcome") != PENDING) | (F.col("run") == F.lit(last)))
        return now.select("id", "attempts", F.col("run").alias("last_run"), "status", "outcome")
