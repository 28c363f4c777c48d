"""SimHash near-duplicates: fingerprints of word shingles, and groups of near ones."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.llm.bpe import slices
from linewise.llm.components import connected_components
from linewise.llm.neighbours import blocks_for, near_links
from linewise.llm.storage import saved


def majority_bits(hashes: np.ndarray, part: int = 1 << 16) -> int:
    """The 64-bit number whose bits are set in over half of ``hashes``."""
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), part):
        some = hashes[i : i + part].astype(">u8").view(np.uint8)
        votes += np.unpackbits(some).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprint(text: str, shingle: int = 4) -> int:
    """The SimHash of ``text``: lower-cased (A to Z) shingles of words, repeats included."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(words) - shingle + 1)
    parts = [joined[a:b] for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())]
    return majority_bits(np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(42)), np.uint64, n))


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(0)):
                prints = np.array([fingerprint(t, shingle) for t in texts], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(first, len(texts)) for c in batch.columns[1:]), pa.array(prints.view(np.int64))],
                    names=[*batch.schema.names[1:], "print"])
    return run


def row_keys(docs: DataFrame, id_col: str, text_col: str) -> list[Column]:
    """Two hashes, ``key1`` and ``key2``, that stand for a row's id and text."""
    text = F.coalesce(docs[text_col], F.lit(""))
    return [F.xxhash64(docs[id_col], text).alias("key1"), F.hash(docs[id_col], text).alias("key2")]


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns a row per document: ``doc_id, key1, key2, print, component, component_id``.
    ``key1`` and ``key2`` are hashes of the id and the whole text, ``print`` is the
    fingerprint as a signed number, ``component`` the group's smallest
    fingerprint and ``component_id`` its smallest id (null if all are null).  A null or empty text has
    fingerprint zero, which links like any other.  Repeated rows are returned
    each; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    kind = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    prints = saved(docs.select(text.alias("text"), F.col(id_col).alias("doc_id"), *row_keys(docs, id_col, text_col))
                   .mapInArrow(_fingerprints(shingle), f"doc_id {kind}, key1 bigint, key2 int, print bigint"),
                   "prints")
    distinct = saved(prints.groupBy("print").agg(F.min("doc_id").alias("least")), "distinct-prints")
    nodes = connected_components(near_links(distinct.select("print"), radius, blocks_for(distinct.count(), radius)))
    groups = distinct.join(nodes.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "least", F.coalesce("component", "print").alias("component"))
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    named = groups.join(least, "component").select("print", "component", "component_id")
    return prints.join(named, "print").select("doc_id", "key1", "key2", "print", "component", "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` without near-duplicates: of each group the document of the smallest id stays.

    Of rows with the same id and text one stays.  A document without an id
    stays only if its whole group has none.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle, radius)
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "key1", "key2")
    kept = groups.groupBy("component").agg(F.min(rank).alias("k")).select(
        F.col("k.key1").alias("key1"), F.col("k.key2").alias("key2"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *row_keys(docs, id_col, text_col))
    return rows.join(kept, ["key1", "key2"], "left_semi").dropDuplicates(["key1", "key2"]).select("row.*")
