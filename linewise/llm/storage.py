"""Intermediate tables in the shared folder, and keys for rows without a usable id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.session import fresh_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Work before it is not repeated by later steps, nor when an executor is lost.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def computed(df: DataFrame) -> DataFrame:
    """``df`` as it is, with its columns worked out once a row.

    Spark otherwise moves later filters on a column below the steps that make
    it and repeats them inside the filter, even once per array element.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def text_keys(text: str | Column) -> list[Column]:
    """Two hashes, ``key1`` and ``key2``, that stand for a whole text; null counts as ''."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return [F.xxhash64(text).alias("key1"), F.hash(text).alias("key2")]
