"""Ranked lexical search: the documents that match each of a set of queries best.

Documents are cut down to the words that some query has.  Those left with the
same counts and the same length factor form a class: they score alike for
every query, so a class is scored once and stands for all its documents.
Classes are scored in blocks, all queries at a time.  Scores are whole
numbers, the same wherever and in whatever order they are worked out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from linewise.llm.bpe import slices
from linewise.llm.storage import saved

#: Bytes of a text with A to Z in lower case and all other ASCII characters but digits and letters blank.
FOLDED = bytes(b if b > 0x7F else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256))
QUERY_TERMS = 1_000_000  # query terms that are held against the documents at once
LENGTH_PERCENT = 75  # how much of a document's relative length counts against it
EXACT = 1 << 53  # whole numbers below this are exact in double precision


def terms(text: str | None) -> list[bytes]:
    """The words of a text: runs of letters, digits and characters beyond ASCII, A to Z in lower case."""
    return (text or "").encode().translate(FOLDED).split()


class Queries(NamedTuple):
    """A block of queries; word ``t`` of the vocabulary has number ``t + 1``."""

    names: list  # of each query
    index: dict[bytes, int]
    uses: np.ndarray  # by word number and query

    @classmethod
    def of(cls, rows: list[tuple[object, list[bytes]]]) -> Queries:
        index = {w: i for i, w in enumerate(dict.fromkeys(w for _, words in rows for w in words), 1)}
        uses = np.zeros((len(index) + 1, len(rows)), np.int64)
        for query, (_, words) in enumerate(rows):
            for word, n in Counter(words).items():
                uses[index[word], query] = n
        return cls([name for name, _ in rows], index, uses)


def _bags(shared):
    """Each document's number of terms, and its query words with their counts as pairs of 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value.index
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                sizes, found, kept = [], [], []
                for text in texts:
                    words = terms(text)
                    own = list(filter(None, map(index.get, words)))
                    sizes.append(len(words))
                    kept.append(len(own))
                    found += own
                owner = np.repeat(np.arange(len(texts)), kept)
                code, count = np.unique(owner * (len(index) + 1) + np.array(found, np.int64), return_counts=True)
                owner, word = np.divmod(code, len(index) + 1)
                pairs = np.stack([word, count], 1).astype("<i4")
                ends = 8 * np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
                bags = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(pairs)])
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column(0).slice(first, len(texts)), "n": pa.array(sizes, pa.int64()), "bag": bags})
    return run


def _holders(size: int):
    """How many bags of a task hold each word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            pairs = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4").reshape(-1, 2)
            total += np.bincount(pairs[:, 0], minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"word": pa.array(held), "df": pa.array(total[held])})
    return run


class _Best:
    """The best documents of each query so far."""

    def __init__(self, queries: int, top: int, id_type: pa.DataType):
        self.top = top
        self.least = np.ones(queries, np.int64)  # a document must score as much to get in
        self.rows = pa.table({"query": pa.array([], pa.int64()), "score": pa.array([], pa.int64()), "id": pa.array([], id_type)})

    def add(self, scores: np.ndarray, ids: pa.Array, firsts: np.ndarray) -> None:
        """``scores`` by class and query; class ``c`` has the documents ``ids[firsts[c]:firsts[c + 1]]``."""
        least = self.least
        if len(scores) > self.top:
            least = np.maximum(least, np.partition(scores, -self.top, 0)[-self.top])
        kind, query = np.nonzero(scores >= least)
        if not len(kind):
            return
        sizes = np.minimum(firsts[kind + 1] - firsts[kind], self.top)
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(firsts[kind], sizes)
        new = pa.table({"query": np.repeat(query, sizes), "score": np.repeat(scores[kind, query], sizes), "id": ids.take(pa.array(place))})
        both = pa.concat_tables([self.rows, new]).combine_chunks()
        both = both.sort_by([("query", "ascending"), ("score", "descending"), ("id", "ascending")])
        query = both["query"].to_numpy()
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.rows = both.filter(pa.array(rank < self.top))
        last = rank == self.top - 1
        self.least[query[last]] = both["score"].to_numpy()[last]


def _search(shared, weights: np.ndarray, top: int, id_type: pa.DataType):
    """The best documents of a task; members of a class come one after another, by ascending id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = shared.value.uses
        if int((weights @ uses).max(initial=0)) * 1_000_000 < EXACT:
            uses = uses.astype(np.float64)  # much faster, and as exact
        best = _Best(uses.shape[1], top, id_type)
        step = max(1, (4 << 20) // len(uses))
        for batch in batches:
            if not len(batch):
                continue
            ids, factors, bags = batch.columns
            new = pc.or_(pc.not_equal(bags[1:], bags[:-1]), pc.not_equal(factors[1:], factors[:-1]))
            firsts = np.flatnonzero(np.r_[True, new.to_numpy(zero_copy_only=False), True])
            for low in range(0, len(firsts) - 1, step):
                own = firsts[low : low + step + 1]
                heads = pa.array(own[:-1])
                held = bags.take(heads)
                word, count = np.frombuffer(b"".join(held.to_pylist()), "<i4").reshape(-1, 2).T.astype(np.int64)
                kind = np.repeat(np.arange(len(heads)), pc.binary_length(held).to_numpy() // 8)
                factor = factors.take(heads).to_numpy()[kind]
                values = np.zeros((len(heads), len(uses)), uses.dtype)
                values[kind, word] = weights[word] * (1_000_000_000 * count // (1_000 * count + 8 * factor))
                best.add((values @ uses).astype(np.int64), ids, own)
        yield from best.rows.to_batches()
    return run


def _rank_block(docs: DataFrame, queries: Queries, top: int) -> DataFrame | None:
    """``query, rank, id, score`` of the best documents; None if no document has a term."""
    spark, size = docs.sparkSession, len(queries.index) + 1
    shared = spark.sparkContext.broadcast(queries)  # at most QUERY_TERMS terms, or one query
    kind = docs.schema["id"].dataType
    bags = saved(docs.mapInArrow(_bags(shared), f"id {kind.simpleString()}, n bigint, bag binary"), "bags")
    filled, length = bags.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not filled:
        return None
    holders = bags.select("bag").mapInArrow(_holders(size), "word bigint, df bigint").groupBy("word").agg(F.sum("df").alias("df"))
    weights = np.zeros(size, np.int64)
    for word, df in holders.collect():  # a row for each query word
        weights[word] = floor(1000 * log((2 * filled + 2) / (2 * df + 1)))
    factor = F.lit(100 - LENGTH_PERCENT) + F.expr(f"({LENGTH_PERCENT} * n * {filled}L) div {length}L")
    alike = Window.partitionBy("hash", "bag", "factor").orderBy(F.col("id").asc_nulls_last())
    classes = (bags.where("length(bag) > 0").select("id", factor.cast("bigint").alias("factor"), "bag")
               .withColumn("hash", F.xxhash64("bag", "factor"))
               # A class needs no more documents than a query can get.
               .withColumn("place", F.row_number().over(alike)).where(F.col("place") <= top).select("id", "factor", "bag"))
    found = classes.mapInArrow(_search(shared, weights, top, to_arrow_type(kind)),
                               f"query bigint, score bigint, id {kind.simpleString()}")
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _query_blocks(queries: DataFrame) -> Iterator[Queries]:
    rows, size = [], 0
    for name, text in queries.distinct().toLocalIterator():
        words = terms(text)
        if rows and size + len(words) > QUERY_TERMS:
            yield Queries.of(rows)
            rows, size = [], 0
        if words:
            rows.append((name, words))
            size += len(words)
    if rows:
        yield Queries.of(rows)


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``top`` documents of each query by lexical score: ``<query_col>, rank, <id_col>, score``.

    A query word scores more the rarer it is and the more often the document
    has it, less in longer documents, and once for each time the query has it.
    Only scores above 0 count; equal ones rank by ascending id, rows without
    an id last.  Repeated documents are ranked each; of equal queries one is
    answered, and texts that share a query's id each get ranks of their own.
    Queries and documents without a word match nothing.  Other columns are
    ignored.
    """
    documents = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_col).alias("name"), F.col(query_text_col).alias("text"))
    spark, name_type = docs.sparkSession, asked.schema["name"].dataType.simpleString()
    answers = None
    for block in _query_blocks(asked):
        found = _rank_block(documents, block, top)
        if found is None:
            break
        names = spark.createDataFrame(list(enumerate(block.names)), f"query bigint, name {name_type}")
        found = found.join(F.broadcast(names), "query")  # a block's queries
        answers = found if answers is None else answers.unionByName(found)
    if answers is None:
        id_type = documents.schema["id"].dataType.simpleString()
        answers = spark.createDataFrame([], f"name {name_type}, rank int, id {id_type}, score bigint")
    return answers.select(F.col("name").alias(query_col), "rank", F.col("id").alias(id_col), "score")
