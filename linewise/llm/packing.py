"""Packing documents into fixed-length training sequences of balanced cost.

Each task packs the documents it reads, a buffer at a time, so nothing is
shuffled.  Within a buffer the pieces go, longest first, to the sequence of
lowest attention cost (linear plus quadratic in the piece's tokens) that still
has room; a piece that fits nowhere is cut.  What doesn't fill a sequence
moves on to the next buffer, so only the last sequences of a task are short,
by less than one sequence in all.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.bpe import slices

#: Words a worker remembers before it starts anew; the last lot stays at hand.
CACHE_WORDS = 400_000
Piece = tuple[int, int, int]  # document's number in the buffer, first token, tokens


class WordTokenizer:
    """A ``tokenizers`` vocabulary that drops white space, remembering each word's ids.

    White space always ends a token there and case is ignored, so words are
    encoded one by one, in lower case.
    Texts with a special token's string, or with control characters that not
    every library takes for white space, are encoded whole.
    """

    def __init__(self, model_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.whole = [*(t.content for t in added), "\x1c", "\x1d", "\x1e", "\x1f"]
        tokens = sorted(self.tokenizer.get_vocab().items(), key=lambda x: x[1])
        self.ends_word = np.zeros(tokens[-1][1] + 1, bool)
        self.ends_word[[i for t, i in tokens if t.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn_letters(self, words: list[str], run: int = 500) -> None:
        """Words of letters only: encoded in runs, which are cut where words end."""
        runs = [words[i : i + run] for i in range(0, len(words), run)]
        for ws, data in zip(runs, self._encode([" ".join(ws) for ws in runs])):
            ends = np.flatnonzero(self.ends_word[np.frombuffer(data, "<u4")]) + 1
            if len(ends) == len(ws):
                cuts = [0, *(4 * ends).tolist()]
                self.known.update((w, data[a:b]) for w, a, b in zip(ws, cuts, cuts[1:]))
            else:  # a letter whose lower case holds a mark makes two words of one
                self.known.update(zip(ws, self._encode(ws)))

    def _learn(self, words: set[str]) -> None:
        """Remember words not seen lately; marks after a last letter are words of their own."""
        seen = {w: self.older[w] for w in words if w in self.older}
        self.known.update(seen)
        words = [w for w in words if w not in seen]
        marks = {w: m for w in words if (m := w.rstrip(punctuation)) != w and m[-1:].isalpha()}
        parts = dict.fromkeys([*marks.values(), *(w[len(m):] for w, m in marks.items()),
                               *(w for w in words if w not in marks)])
        new = [p for p in parts if p not in self.known]
        letters = {p: p.lower() if p.isascii() else p for p in new if p.isalpha()}  # ids ignore case
        self._learn_letters([p for p in dict.fromkeys(letters.values()) if p not in self.known])
        self.known.update((p, self.known[low]) for p, low in letters.items())
        others = [p for p in new if not p.isalpha()]
        self.known.update(zip(others, self._encode(others)))
        self.known.update((w, self.known[m] + self.known[w[len(m):]]) for w, m in marks.items())

    def encode_batch(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, as unsigned 32-bit arrays."""
        if len(self.known) > CACHE_WORDS:
            self.older, self.known = self.known, {}
        words = [None if any(s in t for s in self.whole) else t.split() for t in texts]
        found = [ws and list(map(self.known.get, ws)) for ws in words]
        missing = [(i, k) for i, ids in enumerate(found) if ids and None in ids
                   for k, x in enumerate(ids) if x is None]
        self._learn({words[i][k] for i, k in missing})
        for i, k in missing:
            found[i][k] = self.known[words[i][k]]
        for text, ids in zip(texts, found):
            yield np.frombuffer(self._encode([text])[0] if ids is None else b"".join(ids), "<u4")


def fill_sequences(pieces: list[Piece], length: int, last: bool,
                   quadratic: float) -> tuple[list[list[Piece]], list[Piece]]:
    """Deal pieces out to sequences of ``length`` tokens; also returns what is left over.

    Unless ``last``, every returned sequence is full and the leftover is
    shorter than one sequence.  If ``last``, nothing is left over.
    """
    full: list[list[Piece]] = []
    rest: list[Piece] = []
    for doc, start, size in pieces:
        while size >= length:
            full.append([(doc, start, length)])
            start, size = start + length, size - length
        if size:
            rest.append((doc, start, size))
    total = sum(p[2] for p in rest)
    count = -(-total // length) if last else total // length
    if not count:
        return full, rest
    room = np.full(count, length)
    cost = np.zeros(count)
    made: list[list[Piece]] = [[] for _ in range(count)]
    left: list[Piece] = []
    for doc, start, size in sorted(rest, key=lambda p: -p[2]):
        while size:
            fits = room >= size
            if not fits.any():
                fits = room == room.max()
            k = int(np.argmin(np.where(fits, cost, np.inf)))
            take = min(size, int(room[k]))
            if not take:
                left.append((doc, start, size))
                break
            made[k].append((doc, start, take))
            room[k] -= take
            cost[k] += take + quadratic * take * take
            start, size = start + take, size - take
    return full + made, left


_TOKENIZERS: dict[str, WordTokenizer] = {}


def worker_tokenizer(model_json: str) -> WordTokenizer:
    """The tokenizer of this worker process, loaded once."""
    key = hashlib.sha256(model_json.encode()).hexdigest()
    if key not in _TOKENIZERS:
        _TOKENIZERS[key] = WordTokenizer(model_json)
    return _TOKENIZERS[key]


def pack_documents(docs: DataFrame, model_json: str, id_col: str = "doc_id",
                   text_col: str = "text", length: int = 4096, end_id: int = 2,
                   quadratic: float = 1 / 4096, buffer_tokens: int = 1 << 20,
                   with_ids: bool = True) -> DataFrame:
    """Pack every document's tokens, each ended by ``end_id``, into sequences.

    Returns a row per piece: ``doc_id, start, length, ids, ids_crc32,
    doc_tokens, sequence_id, offset``.  ``start`` counts the document's tokens
    before the piece, ``offset`` the sequence's.  Each token lies in exactly
    one piece.  A null or empty text is one token, ``end_id``.  Repeated rows
    are packed each; null ids are kept; other columns are ignored; an empty
    table gives no rows.  ``quadratic`` weighs a piece's squared length against its length in
    its cost.  ``ids`` is left out if ``with_ids`` is false.
    """
    kind = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model_json)  # one vocabulary file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(shared.value)
        next_id = TaskContext.get().partitionId() << 40
        keys: list = []
        tokens: list[np.ndarray] = []
        waiting: list[Piece] = []
        held = 0

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal next_id, keys, tokens, waiting, held
            sequences, left = fill_sequences(waiting, length, last, quadratic)
            rows: list[tuple] = []
            for sequence in sequences:
                offset = 0
                for doc, start, size in sequence:
                    ids = tokens[doc][start : start + size]
                    rows.append((keys[doc], start, size, ids if with_ids else None,
                                 zlib.crc32(ids.tobytes()), len(tokens[doc]), next_id, offset))
                    offset += size
                next_id += 1
            kept = {doc: i for i, doc in enumerate(dict.fromkeys(p[0] for p in left))}
            keys, tokens = [keys[d] for d in kept], [tokens[d] for d in kept]
            waiting = [(kept[d], start, size) for d, start, size in left]
            held = sum(p[2] for p in left)
            columns = list(zip(*rows)) or [()] * 8
            out = {"doc_id": pa.array(columns[0], id_type), "start": pa.array(columns[1], pa.int64()),
                   "length": pa.array(columns[2], pa.int64())}
            if with_ids:
                out["ids"] = pa.array(columns[3], pa.list_(pa.int32()))
            for name, values in zip(("ids_crc32", "doc_tokens", "sequence_id", "offset"), columns[4:]):
                out[name] = pa.array(values, pa.int64())
            return pa.RecordBatch.from_pydict(out)

        id_type = pa.null()
        for batch in batches:
            id_type = batch.schema.field(0).type
            for first, texts in slices(batch.column(1)):
                ids_of = batch.column(0).slice(first, len(texts)).to_pylist()
                for key, ids in zip(ids_of, tokenizer.encode_batch(texts)):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    waiting.append((len(keys), 0, len(ids)))
                    keys.append(key)
                    tokens.append(ids)
                    held += len(ids)
                    if held >= buffer_tokens:
                        yield flush(last=False)
        if waiting:
            yield flush(last=True)

    ids = "ids array<int>, " if with_ids else ""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id {kind}, start bigint, length bigint, {ids}ids_crc32 bigint, "
             "doc_tokens bigint, sequence_id bigint, offset bigint")
