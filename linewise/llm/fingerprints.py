"""128-bit SimHash fingerprints of whole texts, how alike two are, and a search for near ones.

A text's terms are its pairs of neighbouring words.  Each term's hash votes on
every bit, with the length of the term as its weight, because long words are
the telling ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.llm.bpe import slices
from linewise.llm.wordhash import find_words, mix, span_hashes, word_hashes

BITS = 128


def fingerprints(texts: list[str], part: int = 1 << 14) -> np.ndarray:
    """A row of two signed 64-bit numbers for each text; zeros for a text without words."""
    words = find_words([t.lower() for t in texts])
    hashes = word_hashes(words)
    out = np.zeros((len(texts), 2), np.int64)
    if not len(hashes):
        return out
    at = np.arange(len(hashes) - 1)
    pairs = np.r_[span_hashes(hashes, at, at + 2), 0].astype(np.uint64)
    weights = np.r_[words.ends[1:] - words.starts[:-1], 0].astype(np.float32)
    for i, (low, high) in enumerate(zip(words.first, words.first[1:])):
        if high == low:
            continue
        terms, weight = pairs[low : high - 1], weights[low : high - 1]
        if high - low == 1:
            terms, weight = hashes[low:high], np.ones(1, np.float32)
        votes = np.zeros(BITS, np.float64)
        for k in range(0, len(terms), part):
            some = terms[k : k + part]
            both = np.stack([some, mix(some + np.uint64(1))], 1).astype(">u8").view(np.uint8)
            votes += weight[k : k + part] @ np.unpackbits(both, axis=1).astype(np.float32)
        bits = 2 * votes > weight.sum(dtype=np.float64)
        out[i] = np.packbits(bits).view(">u8").astype(np.uint64).view(np.int64)
    return out


def _add(texts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = []
            for column in batch.columns[1:]:
                found = [fingerprints(t) for _, t in slices(column, 1 << 20)]
                flat = np.concatenate(found).ravel() if found else np.empty(0, np.int64)
                done.append(pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, 2, dtype=np.int32), flat))
            yield pa.RecordBatch.from_arrays([batch.column(0), *done], names=["row", *(f"p{i}" for i in range(texts))])
    return run


def add_fingerprints(df: DataFrame, columns: dict[str, str], keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``df`` and a fingerprint, array<bigint>, of some text columns.

    ``columns`` maps each text column to the name of its fingerprint.  Texts
    with equal words, in any case, have equal fingerprints; a null text or one
    without words has zeros.  Every row gives one row.
    """
    row = F.struct(*[df[c] for c in keep]).alias("row")
    kind = df.select(row).schema[0].dataType.simpleString()
    prints = ", ".join(f"p{i} array<bigint>" for i in range(len(columns)))
    out = df.select(row, *[df[c].alias(f"t{i}") for i, c in enumerate(columns)]).mapInArrow(
        _add(len(columns)), f"row {kind}, {prints}")
    return out.select("row.*", *[F.col(f"p{i}").alias(name) for i, name in enumerate(columns.values())])


def as_hex(fingerprint: str) -> Column:
    """A fingerprint column as 32 lower-case hexadecimal digits."""
    return F.concat(*[F.lpad(F.lower(F.hex(F.col(fingerprint)[i])), 16, "0") for i in (0, 1)])


def distance(a: str, b: str) -> Column:
    """In how many bits two fingerprint columns differ."""
    x, y = F.col(a), F.col(b)
    return F.bit_count(x[0].bitwiseXOR(y[0])) + F.bit_count(x[1].bitwiseXOR(y[1]))


def likeness(a: str, b: str) -> Column:
    """The share of equal bits, 0 to 1; unrelated texts come near one half."""
    return 1 - distance(a, b) / BITS


def _blocks(fingerprint: str, radius: int) -> list[Column]:
    """A fingerprint cut into blocks, one per block table; the last of each half takes what is left of it."""
    in_half = (radius + 2) // 2
    width = 64 // in_half
    blocks = []
    for half in (0, 1):
        for i in range(in_half):
            block = F.shiftrightunsigned(F.col(fingerprint)[half], i * width)
            blocks.append(block.bitwiseAND(F.lit((1 << width) - 1).cast("bigint")) if i < in_half - 1 else block)
    return blocks


def _near(queries: DataFrame, prints: DataFrame, radius: int) -> DataFrame:
    """Rows of ``queries`` (column ``query``) with those of ``prints`` (``fingerprint``) within ``radius`` bits.

    A pair that agrees on several blocks meets in several tables and counts in
    the first of them, so no pairs have to be compared or shuffled again.
    """
    if not 0 <= radius < 32:
        raise ValueError("radius must be from 0 to 31")

    def entered(df: DataFrame, name: str) -> DataFrame:
        return df.select("*", F.posexplode(F.array(*_blocks(name, radius))).alias("table", "block"))

    both = list(enumerate(zip(_blocks("query", radius), _blocks("fingerprint", radius))))
    first = F.coalesce(*[F.when(a == b, i) for i, (a, b) in both])
    return entered(queries, "query").join(entered(prints, "fingerprint"), ["table", "block"]).where(
        (distance("query", "fingerprint") <= radius) & (first == F.col("table")))


def find_near(prints: DataFrame, queries: DataFrame, radius: int = 7) -> DataFrame:
    """All distinct fingerprints within ``radius`` bits of each distinct query.

    Both inputs have a column ``fingerprint``.  Two fingerprints that differ
    in at most ``radius`` bits agree on one of ``radius + 1`` blocks, so each
    is entered into a table per block and compared only within equal blocks.
    Returns ``query, fingerprint, distance``.
    """
    side = lambda df, name: df.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
    found = _near(side(queries, "query"), side(prints, "fingerprint"), radius)
    return found.select("query", "fingerprint", distance("query", "fingerprint").alias("distance"))


def count_near(docs: DataFrame, queries: DataFrame, radius: int = 7) -> DataFrame:
    """For each distinct ``fingerprint`` of ``queries``, the documents within ``radius`` bits of it.

    ``docs`` has ``doc_id`` and ``fingerprint``.  Returns ``fingerprint``,
    ``n_near``, how many documents there are, and ``near_id``, their smallest
    ``doc_id``.  Documents with one fingerprint are compared once.
    """
    alike = docs.where(F.col("fingerprint").isNotNull()).groupBy("fingerprint").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first_id"))
    asked = queries.select(F.col("fingerprint").alias("query")).where(F.col("query").isNotNull()).distinct()
    return _near(asked, alike, radius).groupBy(F.col("query").alias("fingerprint")).agg(
        F.sum("n").alias("n_near"), F.min("first_id").alias("near_id"))
