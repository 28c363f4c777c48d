"""Approximate answers in bounded memory: distinct counts and frequent words.

* Distinct counts use Spark's HLL sketches (``hll_sketch_agg``, Apache
  DataSketches) with ``2**14`` buckets: a relative standard error of about
  ``1.04 / sqrt(2**14)``, 0.8%, so a 5% error bound is six standard errors
  away.  The sketch is one binary aggregation buffer per group that starts
  as a short list and grows with the group's distinct values only, so many
  small groups (per file) stay cheap; sketches of disjoint inputs merge
  with ``hll_union_agg``.
* Frequent items use the Misra-Gries summary with ``k`` counters.  Each
  task folds its Arrow batches into a summary of at most ``k`` words and
  the summaries are added up per word.  A summary undercounts a word by at
  most its ``delta`` (the total subtracted while pruning), and the deltas
  of all tasks add up to at most ``N / (k + 1)`` for ``N`` tokens, so
  ``count + sum of deltas`` overestimates every word by at most ``N/(k+1)``
  (Misra and Gries 1982; Agarwal et al., "Mergeable summaries", 2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.session import shared_root

# Base-2 logarithm of the number of HLL buckets (relative standard error about 0.8%).
DISTINCT_LG_K = 14


def approx_distinct(words: DataFrame, column: str = "word", *, keys: tuple[str, ...] = (),
                    lg_k: int = DISTINCT_LG_K, name: str = "distinct_words") -> DataFrame:
    """HLL sketch estimate of the distinct values of ``column`` per key.

    Nulls are not counted, so a key whose values are all null gets 0.
    """
    sketch = F.hll_sketch_agg(F.col(column), lg_k)
    return words.groupBy(*keys).agg(F.hll_sketch_estimate(sketch).cast("double").alias(name))


def _misra_gries(k: int, column: str):
    out_schema = pa.schema([("word", pa.string()), ("count", pa.int64()),
                            ("delta", pa.int64()), ("total", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pandas as pd

        counters = pd.Series(dtype="int64")
        delta = 0
        total = 0
        for batch in batches:
            values = batch.column(column)
            total += len(values)
            # Count the batch in Arrow; only its distinct words reach pandas.
            counted = pc.value_counts(values)
            batch_counts = pd.Series(counted.field("counts").to_numpy(zero_copy_only=False),
                                     index=counted.field("values").to_pandas(), dtype="int64")
            merged = counters.add(batch_counts, fill_value=0).astype("int64")
            if len(merged) > k:
                cut = int(merged.nlargest(k + 1).iloc[-1])
                merged = merged - cut
                merged = merged[merged > 0]
                delta += cut
            counters = merged
        words = pa.array(list(counters.index), type=pa.string())
        counts = pa.array(counters.to_numpy(), type=pa.int64())
        n = len(counters)
        # One extra row with a null word carries the task's delta and total.
        yield pa.RecordBatch.from_arrays(
            [pa.concat_arrays([words, pa.array([None], pa.string())]),
             pa.concat_arrays([counts, pa.array([0], pa.int64())]),
             pa.array([0] * n + [delta], pa.int64()),
             pa.array([0] * n + [total], pa.int64())],
            schema=out_schema,
        )

    return run


def frequent_items(words: DataFrame, column: str = "word", *, phi: float,
                   error: float) -> DataFrame:
    """Items with frequency at least ``phi`` of the total: ``word, est_n``.

    ``est_n`` is between the exact count and the exact count plus
    ``error * N``; every item with count >= ``phi * N`` is reported and no
    item with count < ``(phi - error) * N``.  Each task keeps at most
    ``k = floor(1 / error)`` counters, so that ``N / (k + 1) < error * N``.
    The per-task summaries are checkpointed to the shared folder: they are
    read twice (totals and per-word sums) and are small.
    """
    if not 0 < error < phi:
        raise ValueError("need 0 < error < phi")
    shared_root(words.sparkSession)
    k = math.floor(1 / error)
    summaries = words.select(F.col(column).cast("string").alias(column)).filter(
        F.col(column).isNotNull()
    ).mapInArrow(_misra_gries(k, column), "word STRING, count BIGINT, delta BIGINT, total BIGINT")
    summaries = summaries.checkpoint(eager=True)
    totals = summaries.agg(F.sum("delta").alias("delta"), F.sum("total").alias("total")).first()
    delta, total = int(totals["delta"] or 0), int(totals["total"] or 0)
    est = (
        summaries.filter(F.col("word").isNotNull())
        .groupBy("word")
        .agg((F.sum("count") + F.lit(delta)).alias("est_n"))
    )
    return est.filter(F.col("est_n") >= F.lit(phi * total)).select(
        "word", F.col("est_n").cast("double").alias("est_n")
    )
