"""Removing passages that repeat anywhere in a corpus.

A window is ``window`` consecutive words of one document.  Every word under a
window that occurs at more than one place is removed, all copies alike.

Neighbouring windows mostly share their minimiser, the smallest hash among
the short phrases in them.  Each run of windows with one minimiser travels as
one packed string, a 64-bit code per window, to the minimiser's bucket.
Equal windows have equal minimisers, so a bucket sees all places of its
windows and counts them by sorting.  Two windows count as equal if both the
64-bit minimiser and the 64-bit code agree; among a billion different windows
with one minimiser, the chance of any false match is about 3 %.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.bpe import slices
from linewise.llm.storage import text_keys
from linewise.llm.wordhash import find_words, span_hashes, word_hashes

_PHRASE_BASE, _WINDOW_BASE = 0xD1342543DE82EF95, 0xAF251AF3B0F025B5
PLACE = np.dtype([("bucket", "i8"), ("code", "i8"), ("key1", "i8"), ("key2", "i4"),
                  ("start", "i4"), ("told", "?")])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def pack_runs(texts: list[str], window: int, phrase: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share a minimiser.

    Returns each run's text number, first word, minimiser, and all windows'
    codes as one byte array with the runs' offsets into it.
    """
    words = find_words(texts)
    n = len(words.starts)
    if n < window:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint8), np.zeros(1, np.int64))
    hashes = word_hashes(words)
    at = np.arange(n - phrase + 1)
    smallest = _sliding_min(span_hashes(hashes, at, at + phrase, _PHRASE_BASE), window - phrase + 1)
    at = np.arange(n - window + 1)
    codes = span_hashes(hashes, at, at + window, _WINDOW_BASE)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    own = np.flatnonzero(text[: n - window + 1] == text[window - 1 :])  # windows within one text
    if not len(own):
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint8), np.zeros(1, np.int64))
    text, smallest, codes = text[own], smallest[own], codes[own]
    new = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (smallest[1:] != smallest[:-1])])
    packed = codes.astype("<u8").view(np.uint8)
    starts = own[new] - words.first[text[new]]
    return text[new], starts, smallest[new].view(np.int64), packed, 8 * np.r_[new, len(own)]


def _travel(window: int, phrase: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key1, key2 = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for first, texts in slices(batch.column(2), 2 << 20):
                text, starts, bucket, packed, offsets = pack_runs(texts, window, phrase)
                windows = pa.Array.from_buffers(
                    pa.binary(), len(text),
                    [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(packed)])
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array(bucket), "key1": pa.array(key1[first + text]),
                    "key2": pa.array(key2[first + text]), "start": pa.array(starts.astype(np.int32)),
                    "windows": windows})
    return run


def _unpack(batch: pa.RecordBatch) -> np.ndarray:
    """A PLACE for each window of the runs in ``batch``."""
    packed = [b.as_py() for b in batch.column(4)]
    counts = np.array([len(b) // 8 for b in packed], dtype=np.int64)
    places = np.zeros(counts.sum(), PLACE)
    places["code"] = np.frombuffer(b"".join(packed), "<i8")
    for name, column in zip(("bucket", "key1", "key2", "start"), batch.columns):
        places[name] = np.repeat(column.to_numpy(zero_copy_only=False), counts)
    places["start"] += (np.arange(len(places)) - np.repeat(np.cumsum(counts) - counts, counts)).astype("i4")
    return places


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of repeated windows; rows come sorted by bucket.

    Of a bucket that goes on in the next batch, one place per distinct window
    is kept, so copies take no memory.
    """
    kept = np.zeros(0, PLACE)
    for batch in batches:
        if not len(batch):
            continue
        places = np.concatenate([kept, _unpack(batch)])
        order = np.lexsort((places["code"], places["bucket"]))
        bucket, code = places["bucket"][order], places["code"][order]
        new = np.r_[True, (bucket[1:] != bucket[:-1]) | (code[1:] != code[:-1])]
        group = np.cumsum(new) - 1
        twice = (np.bincount(group) > 1)[group]
        repeated = np.zeros(len(places), bool)
        repeated[order] = twice
        told = places["told"]
        last = bucket[new] == places["bucket"][-1]
        heads = order[new][last]
        found = places[repeated & ~told]
        kept = places[heads]
        kept["told"] |= repeated[heads]
        if len(found):
            follows = (found["key1"][1:] == found["key1"][:-1]) & (found["start"][1:] == found["start"][:-1] + 1)
            at = np.flatnonzero(np.r_[True, ~follows])
            yield pa.RecordBatch.from_pydict({
                "key1": pa.array(found["key1"][at]), "key2": pa.array(found["key2"][at]),
                "start": pa.array(found["start"][at]),
                "count": pa.array(np.diff(np.r_[at, len(found)]).astype(np.int32))})


def _without(data: bytes, begin: int, end: int, starts: np.ndarray, ends: np.ndarray, stay: np.ndarray) -> str:
    """The text ``data[begin:end]`` without its words that don't ``stay``, each with the white space after it."""
    nexts = np.r_[starts[1:], end]
    first = np.flatnonzero(~stay & np.r_[True, stay[:-1]])  # of each stretch of removed words
    last = np.flatnonzero(~stay & np.r_[stay[1:], True])
    kept = zip([begin, *nexts[last].tolist()], [*starts[first].tolist(), end])
    return b"".join([data[a:b] for a, b in kept]).decode()


def _cut(window: int, text_col: str, whole: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ranges = batch.column(0), batch.column(1)
            for first, texts in slices(rows.field(text_col)):
                words = find_words(texts)
                total, removed, kept, rest = np.diff(words.first), [], [], []
                begin = 1
                for i, (low, high) in enumerate(zip(words.first, words.first[1:])):
                    starts, ends = words.starts[low:high], words.ends[low:high]
                    places, end = ranges[first + i].values, begin + len(texts[i].encode()) if whole else 0
                    if places is not None:
                        start, count = (places.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
                        depth = np.zeros(high - low + 1, np.int64)
                        np.add.at(depth, start, 1)
                        np.add.at(depth, start + count + window - 1, -1)
                        stay = np.cumsum(depth[:-1]) == 0
                        if whole:
                            rest.append(_without(words.data, begin, end, starts, ends, stay))
                        starts, ends = starts[stay], ends[stay]
                    elif whole:
                        rest.append(texts[i])
                    begin = end + 1
                    removed.append(high - low - len(starts))
                    kept.append(b" ".join(
                        [words.data[a:b] for a, b in zip(starts.tolist(), ends.tolist())]).decode())
                columns = {"row": rows.slice(first, len(texts)), "n_words": pa.array(total, pa.int64()),
                           "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())}
                yield pa.RecordBatch.from_pydict(columns | ({"rest": pa.array(rest, pa.string())} if whole else {}))
    return run


def remove_repeats(docs: DataFrame, text_col: str = "text", window: int = 35, phrase: int = 6,
                   with_rest: bool = False) -> DataFrame:
    """Find the words of each whole text that lie under a repeated window.

    Returns the columns of ``docs`` with ``n_words``, ``n_removed`` and
    ``kept``, the remaining words joined by one space (these replace columns
    of the same name).  A null text has no words; a text shorter than
    ``window`` loses none; repeated rows lose all words under any window.
    ``phrase`` is the length of the phrases among which minimisers are chosen.
    ``with_rest`` adds ``rest``, the text as it was but for the removed words
    and the white space after each of them.
    """
    text = docs.select(*text_keys(text_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    runs = text.mapInArrow(_travel(window, phrase),
                           "bucket bigint, key1 bigint, key2 int, start int, windows binary")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repeated = runs.repartition(partitions, "bucket").sortWithinPartitions("bucket").mapInArrow(
        _repeated, "key1 bigint, key2 int, start int, count int")
    ranges = repeated.groupBy("key1", "key2").agg(F.collect_set(F.struct("start", "count")).alias("ranges"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *text_keys(text_col))
    joined = rows.join(ranges, ["key1", "key2"], "left").select("row", "ranges")
    kind = joined.schema["row"].dataType.simpleString()
    new = ("n_words", "n_removed", "kept", *["rest"] * with_rest)
    cut = joined.mapInArrow(_cut(window, text_col, with_rest),
                            f"row {kind}, n_words bigint, n_removed bigint, kept string" + ", rest string" * with_rest)
    return cut.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in new], *new)
