"""Redistribution: spreading rows so that a slow next step runs in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame


def reshuffle(df: DataFrame, partitions: int) -> DataFrame:
    """Round-robin the rows over exactly ``partitions`` partitions.

    Contents are unchanged.  Round-robin ignores the values, so a key that
    holds a large share of the rows is spread like any other; each output
    partition receives the row count divided by ``partitions``, give or take
    one row per input partition.  AQE keeps an explicit partition count.
    """
    if partitions < 1:
        raise ValueError("partitions must be positive")
    return df.repartition(partitions)


#: Session setting: spread table scans over so many partitions before working on their rows.
SCAN_PARTITIONS = "linewise.scan.partitions"


def spread_scan(df: DataFrame) -> DataFrame:
    """Spread a scan over the partitions that the session setting SCAN_PARTITIONS names.

    Useful for a table stored as one row group, which otherwise reads into one
    task.  Unset, the default, leaves the scan as Spark split it, since on a
    well split table this would shuffle all raw rows for nothing.
    """
    wanted = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return reshuffle(df, int(wanted)) if wanted else df
