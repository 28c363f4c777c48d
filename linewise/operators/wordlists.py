"""Word lists shipped to every worker as a file.

A list is cleaned with Spark (entries trimmed of Unicode white space,
lower-cased with the full Unicode mapping, empty and null entries dropped,
repeats merged), written as one small parquet file to the shared folder and
registered with ``SparkContext.addFile``.  Each Python worker loads the file
once and keeps it in memory for all rows and tasks it runs.

Shipping suits lists that fit in a worker's memory.  For larger ones use
``join_listed``, which gives the same flags by a join with the list table.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linewise.functions.text import fold_case, trim_white_space
from linewise.session import fresh_dir

_LOADED: dict[str, pd.Index] = {}


def clean_word_list(word_lists: DataFrame, list_name: str) -> DataFrame:
    """The distinct cleaned entries of one list as a ``word`` column."""
    entry = fold_case(trim_white_space("word"))
    return (
        word_lists.filter(F.col("list_name") == F.lit(list_name))
        .select(entry.alias("word"))
        .filter(F.col("word").isNotNull() & (F.length("word") > 0))
        .distinct()
    )


@dataclass(frozen=True)
class ShippedList:
    """A word list registered with ``addFile``: its file name on the workers."""

    name: str


def _single_data_file(spark: SparkSession, folder: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = [s.getPath().toString() for s in fs.listStatus(p)
             if s.getPath().getName().endswith(".parquet")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one list file in {folder}, found {len(parts)}")
    return parts[0]


def ship_word_list(spark: SparkSession, words: DataFrame) -> ShippedList:
    """Write ``words`` as one parquet file and ship it to every worker."""
    folder = fresh_dir(spark, "wordlist")
    words.select("word").coalesce(1).write.parquet(folder)
    path = _single_data_file(spark, folder)
    spark.sparkContext.addFile(path)
    return ShippedList(name=path.rsplit("/", 1)[-1])


def load_shipped(name: str) -> pd.Index:
    """The entries of a shipped list as a unique index, read once per Python worker.

    The index keeps its hash table, so each lookup batch costs time in the
    batch size, not in the list size.
    """
    if name not in _LOADED:
        import pyarrow.parquet as pq
        from pyspark import SparkFiles

        path = SparkFiles.get(name)
        if not os.path.exists(path):
            raise FileNotFoundError(f"shipped file {name} is not on this worker")
        words = pq.read_table(path, columns=["word"]).column(0).to_pylist()
        _LOADED[name] = pd.Index(words, dtype=object)
    return _LOADED[name]


def listed_flag(shipped: ShippedList):
    """A vectorized UDF: True where a value equals a shipped entry exactly."""
    name = shipped.name

    @F.pandas_udf(T.BooleanType())
    def listed(values: pd.Series) -> pd.Series:
        entries = load_shipped(name)
        return pd.Series(entries.get_indexer(values.astype(object)) >= 0, index=values.index)

    return listed


def flag_listed(df: DataFrame, shipped: ShippedList, column: str = "token",
                flag: str = "listed") -> DataFrame:
    """Add ``flag``: whether ``column`` equals an entry of the shipped list by code points."""
    return df.withColumn(flag, listed_flag(shipped)(F.col(column)))


def join_listed(df: DataFrame, words: DataFrame, column: str = "token",
                flag: str = "listed") -> DataFrame:
    """The same flag for a list of any size: a left join with ``words``."""
    marks = words.select(F.col("word").alias("_w"), F.lit(True).alias("_hit"))
    return (
        df.join(marks, F.col(column) == F.col("_w"), "left")
        .withColumn(flag, F.coalesce(F.col("_hit"), F.lit(False)))
        .drop("_w", "_hit")
    )
