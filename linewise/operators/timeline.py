"""Records matched by time: the value in force, silences, first answers.

All three ask for the last value before a record in some order.
``last_before`` answers that for any number of records under one key: the
records are range-partitioned by their order, each range is worked through on
its own, and only one value per range is carried on to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linewise.session import shared_root

DAY_US = 86_400_000_000


def last_before(rows: DataFrame, value: Column, order: Sequence[Column], keys: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``last``: the latest non-null ``value`` among the earlier rows with equal ``keys``.

    ``order`` ascends.  Rows with a null key see only some of each other, so
    callers give them no ``value``.  The ranges are checkpointed, so that both
    passes see the same ones.
    """
    shared_root(rows.sparkSession)
    ranges = (rows.select("*", value.alias("_value"), F.struct(*order).alias("_at")).repartitionByRange(*keys, "_at")
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    ends = ranges.groupBy("_range", *keys).agg(
        F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col("_at"))).alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # Only a key that goes on from an earlier range has a value here: at most one a range.
    carried = ends.select("_range", *keys, F.last("_end", ignorenulls=True).over(earlier).alias("_carried")).where(
        F.col("_carried").isNotNull())
    within = Window.partitionBy("_range", *keys).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    found = ranges.withColumn("_last", F.last("_value", ignorenulls=True).over(within))
    return found.join(F.broadcast(carried), ["_range", *keys], "left").select(
        *rows.columns, F.coalesce("_last", "_carried").alias("last"))


def with_side_values(feed: DataFrame, side: str = "side") -> DataFrame:
    """Each record with the side value in force at its time: ``record_id, source, side_id, side_int, side_str``.

    Records of the source ``side`` are values that hold from their
    ``event_time`` until the next one's; of several at one time the greatest
    ``record_id`` counts.  Copies of a record count once.
    """
    records = feed.dropDuplicates(["record_id"])
    is_side = F.col("source") == side
    value = F.when(is_side, F.struct("record_id", "value_int", "value_str"))
    found = last_before(records, value, [F.col("event_time"), ~is_side, F.col("record_id")])
    return found.where(~is_side).select(
        "record_id", "source", F.col("last.record_id").alias("side_id"),
        F.col("last.value_int").alias("side_int"), F.col("last.value_str").alias("side_str"))


def silences(feed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` longest times without a record of each source: ``source, rank, silent_from, silent_until, length_us``.

    Ties go to the earlier one.  Only event times count, so a record that
    arrived late still ends a silence.
    """
    times = feed.select("source", "event_time").distinct()
    found = last_before(times, F.col("event_time"), [F.col("event_time")], ["source"]).where(F.col("last").isNotNull())
    length = F.unix_micros("event_time") - F.unix_micros("last")
    longest = Window.partitionBy("source").orderBy(F.desc("length_us"), F.asc("silent_from"))
    return (found.select("source", F.col("last").alias("silent_from"), F.col("event_time").alias("silent_until"),
                         length.alias("length_us"))
            .withColumn("rank", F.row_number().over(longest)).where(F.col("rank") <= k)
            .select("source", "rank", "silent_from", "silent_until", "length_us"))


def first_answers(records: DataFrame, within_days: int = 1) -> DataFrame:
    """The records that ask, each with ``answer`` and ``waited_us``: the first record to repeat its value.

    ``records`` has ``record_id, value, event_time`` and ``asks``, false for
    those that answer.  An answer comes at the same time or up to
    ``within_days`` later; of several at one time the smallest ``record_id``
    counts.  ``answer`` holds the answering row's columns.  A null value has
    no answer.
    """
    at = F.unix_micros("event_time")
    answer = F.when(~F.col("asks") & F.col("value").isNotNull(), F.struct(*records.columns))
    # From late to early, so that the last answer seen is the first one given.
    backwards = [F.bitwise_not(at), F.col("asks"), F.bitwise_not("record_id")]
    found = last_before(records, answer, backwards, ["value"]).where("asks")
    waited = F.unix_micros("last.event_time") - at
    in_time = waited <= within_days * DAY_US
    return found.select(*records.columns, F.when(in_time, F.col("last")).alias("answer"),
                        F.when(in_time, waited).alias("waited_us"))
