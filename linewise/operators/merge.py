"""Merging collections whose elements may be integers, text or None.

A union of a ``bigint`` column with a ``string`` column would coerce one
type into the other, so merged values travel as ``value`` text plus
``value_type``.  The audit tap renders each element as ``Rx: <value> (<type>)``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.functions.values import BIGINT, STRING, audit_line, value_text, value_type


def union_all(inputs: Sequence[DataFrame]) -> DataFrame:
    """N-way union by column name; duplicates and column types are kept."""
    if not inputs:
        raise ValueError("union_all needs at least one input")
    out = inputs[0]
    for df in inputs[1:]:
        out = out.unionByName(df)
    return out


def union_origins(inputs: Mapping[str, DataFrame], id_cols: Mapping[str, str]) -> DataFrame:
    """Union of record tables, each tagged with its ``origin`` name.

    Every input keeps ``value_int`` and ``value_str`` unchanged; its id
    column (``id_cols[name]``) becomes ``id``.
    """
    parts = [
        df.select(
            F.lit(name).alias("origin"),
            F.col(id_cols[name]).cast("bigint").alias("id"),
            F.col("value_int").cast("bigint").alias("value_int"),
            F.col("value_str").cast("string").alias("value_str"),
        )
        for name, df in inputs.items()
    ]
    return union_all(parts)


def typed_values(df: DataFrame, column: str, id_col: str) -> DataFrame:
    """``id, value, value_type`` for the non-null values of one typed column.

    The type name is taken from the column's Spark type before any union,
    so '8' in a string column stays 'string' next to 8 from a bigint column.
    """
    dtype = df.schema[column].dataType.simpleString()
    return df.filter(F.col(column).isNotNull()).select(
        F.col(id_col),
        F.col(column).cast("string").alias("value"),
        F.lit(dtype).alias("value_type"),
    )


def union_typed(inputs: Sequence[tuple[DataFrame, str]], id_col: str) -> DataFrame:
    """Merge single-typed value columns into ``id, value, value_type`` rows."""
    return union_all([typed_values(df, col, id_col) for df, col in inputs])


def tag_types(records: DataFrame) -> DataFrame:
    """Add ``value`` and ``value_type`` from ``value_int`` / ``value_str``."""
    return records.withColumn("value", value_text()).withColumn("value_type", value_type())


def audit(records: DataFrame, id_col: str = "element_id") -> DataFrame:
    """The audit side output: ``id_col, log`` with ``Rx: <value> (<type>)``."""
    return records.select(id_col, audit_line(value_text(), value_type()).alias("log"))


def audited(records: DataFrame, path: str, id_col: str = "element_id") -> tuple[DataFrame, DataFrame]:
    """Pass ``records`` on to a new table at ``path``, unchanged, and audit what was passed.

    Returns the passed records and their audit rows, one each.
    """
    records.write.parquet(path)
    passed = records.sparkSession.read.schema(records.schema).parquet(path)
    return passed, audit(passed, id_col)


def merge_logged(inputs: Sequence[DataFrame], id_col: str = "element_id",
                 keep: Sequence[str] = ("collection",)) -> DataFrame:
    """Merge record tables and tap every element with its audit line."""
    merged = union_all([df.select(id_col, *keep, "value_int", "value_str") for df in inputs])
    return merged.select(
        id_col, *keep,
        value_text().alias("value"),
        value_type().alias("value_type"),
        audit_line(value_text(), value_type()).alias("log"),
    )


def type_counts(records: DataFrame, keys: Sequence[str] = ("collection",)) -> DataFrame:
    """How many records of each runtime type per key: ``*keys, value_type, n``."""
    return records.groupBy(*keys, value_type().alias("value_type")).agg(
        F.count(F.lit(1)).alias("n")
    )


__all__ = [
    "BIGINT",
    "STRING",
    "audit",
    "audited",
    "merge_logged",
    "tag_types",
    "type_counts",
    "typed_values",
    "union_all",
    "union_origins",
    "union_typed",
]
