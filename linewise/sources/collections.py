"""Generated collections: integer ranges, mixed-type collections and seeds."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.values import value_text, value_type

# The fixed middle line of the closing message and footers.
THANKS_LINE = "thanks for reading,"


def create_range(
    spark: SparkSession,
    start: int,
    end: int,
    step: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Consecutive integers ``start, start+step, ...`` below ``end`` as ``value``.

    The values are generated inside the tasks; nothing but the bounds leaves
    the driver.
    """
    return spark.range(start, end, step, num_partitions).select(F.col("id").alias("value"))


def from_values(spark: SparkSession, values: Sequence[Any]) -> DataFrame:
    """A collection from a literal list whose items are integers, text or None.

    Each item keeps its own type: ``position, value_int, value_str`` with
    exactly one of the two set (neither for None), so 8 and '8' stay
    different.  For small lists written in code; data belongs in tables.
    """
    rows = []
    for pos, item in enumerate(values):
        if item is None:
            rows.append((pos, None, None))
        elif isinstance(item, bool) or not isinstance(item, (int, str)):
            raise TypeError(f"item {pos} is {type(item).__name__}, not int, str or None")
        elif isinstance(item, int):
            rows.append((pos, item, None))
        else:
            rows.append((pos, None, item))
    return spark.createDataFrame(rows, "position BIGINT, value_int BIGINT, value_str STRING")


def mixed_collection(elements: DataFrame) -> DataFrame:
    """Elements whose value is an integer, text or None, each keeping its type.

    ``value`` is the decimal text of an integer or the text as stored, and
    ``value_type`` its runtime type: 'bigint', 'string' or 'void'.
    """
    return elements.select(
        "element_id",
        "collection",
        "position",
        value_text().alias("value"),
        value_type().alias("value_type"),
    )


def closing_message(header: str, signature: str) -> str:
    """The three-line closing message: header, the thanks line, signature."""
    return f"{header}\n{THANKS_LINE}\n{signature}"


def seed_message(spark: SparkSession, header: str, signature: str) -> DataFrame:
    """One ``message`` row made inside a task from a single seed element.

    The seed is a one-row, one-partition range whose value is never read, so
    the message appears exactly once whatever the job's data holds.
    """
    return spark.range(0, 1, 1, 1).select(
        F.concat_ws("\n", F.lit(header), F.lit(THANKS_LINE), F.lit(signature)).alias("message")
    )
