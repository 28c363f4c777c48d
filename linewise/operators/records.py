"""Per-key sums over records whose value may be an integer, text or None."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def integer_sums(records: DataFrame, keys: Sequence[str], value: str = "value_int") -> DataFrame:
    """Per key: ``n`` (all records), ``n_int`` (integer ones) and ``total``.

    ``total`` is the exact sum of the integers as DECIMAL(38,0), 0 when the
    key has none: 64-bit values can overflow a 64-bit sum, so each value is
    widened first.  The aggregate is partial-then-final, so a hot key costs
    one partial row per task.
    """
    return records.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(value).alias("n_int"),
        F.coalesce(F.sum(F.col(value).cast("decimal(38,0)")), F.lit(0))
        .cast("decimal(38,0)").alias("total"),
    )
