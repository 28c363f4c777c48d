"""Token ids of a corpus in binary files, in order of the documents' ids.

Documents are dealt out by ranges of ids.  Each task encodes its range, end
id after end id, as one run of tokens, cuts the run into blocks and codes
them (see ``id_coding``).  A row of the files is a block with the documents
that begin in it, so any block can be checked and read without the others.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from linewise.llm.bpe import CHUNKS, byte_symbols
from linewise.llm.id_coding import BLOCK, LANES, DamagedBlock, decode_blocks, encode_blocks
from linewise.session import fresh_dir

#: Stretches that a worker remembers; the last lot stays at hand when it starts anew.
CACHE_BYTES = 64 << 20
#: Bytes of text that are encoded in one go.
SLICE_BYTES = 4 << 20


class _Memory:
    """Ids of strings seen lately, in two lots of about CACHE_BYTES."""

    def __init__(self) -> None:
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.size = 0

    def add(self, found: dict[str, bytes]) -> None:
        self.new.update(found)
        self.size += sum(map(len, found)) + sum(map(len, found.values())) + 120 * len(found)

    def make_room(self) -> None:
        """Start a new lot if this one is full."""
        if self.size > CACHE_BYTES:
            self.old, self.new, self.size = self.new, {}, 0

    def recall(self, keys: list[str]) -> list[str]:
        """Bring what the last lot knows of ``keys`` to this one; returns the unknown ones."""
        distinct = dict.fromkeys(keys)
        self.add({k: self.old[k] for k in distinct if k in self.old})
        return [k for k in distinct if k not in self.old]


class ByteTokenizer:
    """A byte-level BPE vocabulary of the ``tokenizers`` library that remembers the ids of stretches.

    Such a vocabulary splits a text into words before it merges bytes, so the
    stretches between spaces can be encoded one by one, and each distinct one
    once.  Texts that hold a special token's string are encoded whole.
    """

    def __init__(self, model_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer, self.merger = (Tokenizer.from_str(model_json) for _ in range(2))
        for tokenizer in (self.tokenizer, self.merger):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        # Takes words that are split already, as the symbols of their bytes with white space between.
        self.merger.pre_tokenizer = WhitespaceSplit()
        self.symbols = np.array([*map(ord, byte_symbols())], "<u4")
        self.symbols[ord("\n")] = ord(" ")
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.n_bytes[[*vocabulary.values()]] = [*map(len, vocabulary)]
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.stretches = _Memory()

    def _learn(self, stretches: list[str]) -> None:
        """Encode stretches not seen lately, all in one go."""
        new = self.stretches.recall(stretches)
        simple, words, others = [], [], []
        for stretch in new:
            word = stretch.rstrip(punctuation)
            if word.removeprefix(" ").isalpha():  # one word of letters, and perhaps one of punctuation
                simple.append(stretch)
                words += word, stretch[len(word) :]
            else:
                others.append(stretch)
        if simple:
            symbols = self.symbols[np.frombuffer("\n".join(words).encode(), np.uint8)].tobytes().decode("utf-32-le")
            self._remember(simple, self.merger.encode_batch_fast([symbols], add_special_tokens=False)[0].ids)
        if others:
            found = self.tokenizer.encode_batch_fast([others], is_pretokenized=True, add_special_tokens=False)
            self._remember(others, found[0].ids)

    def _remember(self, stretches: list[str], ids: list[int]) -> None:
        """Deal out the ids of all ``stretches``, which follow each other, by the bytes they stand for."""
        run = np.array(ids, "<i4")
        ends = np.searchsorted(np.cumsum(self.n_bytes[run]), np.cumsum([len(s.encode()) for s in stretches]), "right") * 4
        data, cuts = run.tobytes(), [0, *ends.tolist()]
        self.stretches.add({s: data[a:b] for s, a, b in zip(stretches, cuts, cuts[1:])})

    def _encode_stretches(self, stretches: list[str], order: np.ndarray, cuts: np.ndarray) -> list[np.ndarray]:
        """The ids of texts: those between two ``cuts`` of ``order``, which has places in ``stretches``."""
        self.stretches.make_room()
        found = [*map(self.stretches.new.get, stretches)]
        if None in found:
            self._learn([s for s, ids in zip(stretches, found) if ids is None])
            found = [*map(self.stretches.new.__getitem__, stretches)]
        run = pa.array(found, pa.large_binary()).take(pa.array(order))
        ends = np.frombuffer(run.buffers()[1], np.int64)[cuts] // 4
        ids = np.frombuffer(run.buffers()[2] or b"", "<i4", count=ends[-1])
        return [ids[a:b] for a, b in zip(ends, ends[1:])]

    def _encode_spaced(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of texts without two spaces in a row."""
        parts = pc.split_pattern(texts, " ")
        cuts = parts.offsets.to_numpy()
        stretches = parts.values.dictionary_encode()
        order = stretches.indices.to_numpy().astype(np.int64)
        first = parts.values.take(pa.array(cuts[:-1]))  # no space stands before these
        order[cuts[:-1]] = len(stretches.dictionary) + np.arange(len(first))
        return self._encode_stretches([" " + s for s in stretches.dictionary.to_pylist()] + first.to_pylist(), order, cuts)

    def encode_batch(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, as int32 arrays."""
        spaced = pc.invert(pc.match_substring(texts, "  "))
        for content in self.special:
            spaced = pc.and_(spaced, pc.invert(pc.match_substring(texts, content)))
        found = iter(self._encode_spaced(texts.filter(spaced)) if spaced.true_count else ())
        for i, is_spaced in enumerate(spaced.to_pylist()):
            if is_spaced:
                yield next(found)
                continue
            text = texts[i].as_py()
            if any(s in text for s in self.special):
                yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<i4")
            else:
                parts = CHUNKS.findall(text)
                yield self._encode_stretches(parts, np.arange(len(parts)), np.array([0, len(parts)]))[0]


def _slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive runs of texts of about SLICE_BYTES, with the first row's number."""
    total = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(total // SLICE_BYTES)) + 1).tolist(), len(texts)]
    return ((a, texts.slice(a, b - a)) for a, b in zip(cuts, cuts[1:]) if b > a)


_TOKENIZERS: dict[int, ByteTokenizer] = {}


def worker_tokenizer(model_json: str) -> ByteTokenizer:
    """The vocabulary of this worker process, parsed once."""
    key = zlib.crc32(model_json.encode())
    if key not in _TOKENIZERS:
        _TOKENIZERS[key] = ByteTokenizer(model_json)
    return _TOKENIZERS[key]


class _Cutter:
    """Cuts a task's run of tokens into coded blocks."""

    def __init__(self, part: int, id_type: pa.DataType):
        self.part, self.id_type = part, id_type
        self.block = self.size = 0
        self.held: list[np.ndarray] = []  # ids that are in no block yet
        self.begun: list[tuple[object, int, int]] = []  # documents that begin in them: id, tokens, place of the first

    def add(self, doc: object, ids: np.ndarray) -> None:
        self.begun.append((doc, len(ids), self.size))
        self.held.append(ids)
        self.size += len(ids)

    def blocks(self, last: bool = False) -> pa.RecordBatch:
        """All whole blocks, and the rest too if it is the ``last`` time."""
        ids = np.concatenate(self.held)
        end = self.size if last else self.size - self.size % BLOCK
        cuts = [*range(0, end, BLOCK), end]
        data = encode_blocks([ids[a:b] for a, b in zip(cuts, cuts[1:])])
        number = np.searchsorted([at for _, _, at in self.begun], cuts)
        own = self.begun[: number[-1]]
        documents = pa.StructArray.from_arrays(
            [pa.array([d for d, _, _ in own], self.id_type), pa.array([n for _, n, _ in own], pa.int64())], ["id", "n_tokens"])
        out = pa.RecordBatch.from_pydict({
            "part": pa.array(np.full(len(data), self.part, np.int32)),
            "block": pa.array(np.arange(self.block, self.block + len(data), dtype=np.int32)),
            "documents": pa.ListArray.from_arrays(pa.array(number, pa.int32()), documents), "data": pa.array(data, pa.binary())})
        self.held, self.begun = [ids[end:]], [(d, n, at - end) for d, n, at in self.begun[number[-1] :]]
        self.size, self.block = self.size - end, self.block + len(data)
        return out


def write_tokens(docs: DataFrame, model_json: str, path: str | None = None, end_id: int = 2,
                 id_col: str = "doc_id", text_col: str = "text") -> str:
    """Encode each whole text, append ``end_id``, and write the ids by ascending document id; returns the folder.

    ``path`` must not exist yet; by default it is a new folder below the
    shared one.  A null or empty text has only its end id.  Rows without an id
    come first; rows of one id follow each other by a hash of the text, and
    each is written.  Other columns are ignored.  An empty table gives files
    without blocks.  ``model_json`` is the content of a byte-level vocabulary
    file with ids up to 65,535.
    """
    path = path or fresh_dir(docs.sparkSession, "tokens")
    shared = docs.sparkSession.sparkContext.broadcast(model_json)  # one vocabulary file
    end = np.array([end_id], np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, cutter = worker_tokenizer(shared.value), None
        for batch in batches:
            cutter = cutter or _Cutter(TaskContext.get().partitionId(), batch.schema.field(0).type)
            for first, texts in _slices(batch.column(1)):
                names = batch.column(0).slice(first, len(texts)).to_pylist()
                for doc, ids in zip(names, tokenizer.encode_batch(texts)):
                    cutter.add(doc, np.concatenate([ids, end]))
                    if cutter.size >= BLOCK * LANES:
                        yield cutter.blocks()
        if cutter and cutter.size:
            yield cutter.blocks(last=True)

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = rows.schema["id"].dataType.simpleString()
    (rows.repartitionByRange(parts, "id").sortWithinPartitions("id", F.xxhash64("text"))
     .mapInArrow(run, f"part int, block int, documents array<struct<id:{kind},n_tokens:bigint>>, data binary")
     .write.parquet(path))
    return path


def _read(id_type: pa.DataType, with_ids: bool):
    """Documents of coded blocks, which come in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, place = None, 0, 0
        begun: deque[dict] = deque()  # documents whose last id hasn't come yet
        held, size = [], 0  # and their ids
        for batch in batches:
            for first in range(0, len(batch), LANES):
                some, rows = batch.slice(first, LANES), []
                coded = (some.column(name).to_pylist() for name in ("part", "block", "documents"))
                for own_part, number, documents, ids in zip(*coded, decode_blocks(some.column("data").to_pylist())):
                    if own_part != part and not begun:
                        part, block, place = own_part, 0, 0
                    if (own_part, number) != (part, block):
                        raise DamagedBlock(f"block {block} of part {part} is missing")
                    block += 1
                    begun += documents
                    held, size = [*held, ids], size + len(ids)
                    if not begun or size < begun[0]["n_tokens"]:
                        continue
                    ids, at = np.concatenate(held), 0
                    while begun and at + begun[0]["n_tokens"] <= len(ids):
                        doc = begun.popleft()
                        own = ids[at : at + doc["n_tokens"]]
                        rows.append((part, doc["id"], place + at, len(own), zlib.crc32(own), own))
                        at += len(own)
                    held, size, place = [ids[at:]], size - at, place + at
                if rows:
                    parts, names, starts, counts, checks, tokens = zip(*rows)
                    columns = [pa.array(parts, pa.int32()), pa.array(names, id_type), pa.array(starts, pa.int64()),
                               pa.array(counts, pa.int64()), pa.array(checks, pa.int64())]
                    if with_ids:
                        columns.append(pa.array([t.view(np.int32) for t in tokens], pa.list_(pa.int32())))
                    yield pa.RecordBatch.from_arrays(columns, ["part", "id", "place", "n_tokens", "ids_crc32", "ids"][: len(columns)])
        if begun:
            raise DamagedBlock(f"the last blocks of part {part} are missing")
    return run


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of the files below ``path``: ``id, start, n_tokens, ids_crc32, ids``.

    ``start`` counts the ids of all documents before, ``ids_crc32`` is the
    CRC-32 of the document's ids as unsigned 32-bit little-endian integers.
    ``ids`` is left out if ``with_ids`` is false.  A damaged or missing block
    ends the job with ``DamagedBlock``.
    """
    blocks = spark.read.parquet(path)
    sizes = blocks.select("part", F.explode("documents.n_tokens").alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each part
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    parts = (blocks.agg(F.max("part")).first()[0] or 0) + 1
    kind = blocks.schema["documents"].dataType.elementType["id"].dataType
    ids = ", ids array<int>" if with_ids else ""
    found = (blocks.repartitionById(parts, F.col("part")).sortWithinPartitions("part", "block")
             .mapInArrow(_read(to_arrow_type(kind), with_ids),
                         f"part int, id {kind.simpleString()}, place bigint, n_tokens bigint, ids_crc32 bigint{ids}"))
    return found.join(starts, "part").select(
        "id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
