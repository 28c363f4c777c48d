"""Byte-level BPE encoding and decoding with batched merge rounds.

The vocabulary comes from a ``tokenizers`` JSON file of a byte-level BPE
model.  Words that a worker has not seen yet are merged together: the symbols
of all of them lie in one flat array, and each round finds every word's
lowest-ranked neighbour pair by binary search over the sorted pair keys and
merges it wherever it stands in that word.

``encode_documents`` runs over Arrow batches.  A document is never split
between tasks, so a row's result does not depend on partitioning.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How the vocabulary splits text into words before merging.
WORDS = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Stretches that WORDS never matches across; white space is Unicode's, without U+001C to U+001F.
CHUNKS = re.compile(r" ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+")
#: Remembered words per worker; the memory is emptied when it is full.
CACHE_WORDS = 400_000
NO_RANK = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class ByteBpe:
    """One vocabulary: ``encode`` gives a text's ids, ``decode`` the text of ids."""

    def __init__(self, model_json: str):
        spec = json.loads(model_json)
        vocab = spec["model"]["vocab"]
        symbols = byte_symbols()
        as_byte = {c: b for b, c in enumerate(symbols)}
        self.size = max([*vocab.values(), *(a["id"] for a in spec["added_tokens"])]) + 1
        self.pieces = [b""] * self.size
        for token, i in vocab.items():
            self.pieces[i] = bytes(as_byte[c] for c in token)
        self.byte_ids = np.array([vocab[c] for c in symbols], dtype=np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        self.special = {a["content"]: a["id"] for a in spec["added_tokens"]}
        for content, i in self.special.items():
            self.pieces[i] = content.encode()
        self.special_at = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.names = [str(i) for i in range(self.size)]
        self.known: dict[str, bytes] = {}

    def _pair_ranks(self, ids: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The merge rank of each symbol with its right neighbour; NO_RANK where none applies."""
        ranks = np.full(len(ids), NO_RANK)
        keys = ids[:-1] * self.size + ids[1:]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        hit = (self.keys[at] == keys) & (word[:-1] == word[1:])
        ranks[:-1][hit] = self.ranks[at[hit]]
        return ranks

    def merge_words(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of each word, all words merged side by side."""
        done: list[np.ndarray] = [np.empty(0, np.int32)] * len(words)
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        ids = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        while len(ids):
            ranks = self._pair_ranks(ids, word)
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            counts = np.diff(np.r_[starts, len(ids)])
            lowest = np.minimum.reduceat(ranks, starts)
            ended = lowest == NO_RANK
            for k in np.flatnonzero(ended):
                done[word[starts[k]]] = ids[starts[k] : starts[k] + counts[k]].astype(np.int32)
            merge = (ranks == np.repeat(lowest, counts)) & (ranks != NO_RANK)
            # In a run such as "aaaa" every other pair merges, from the left.
            at = np.flatnonzero(merge)
            first = np.r_[True, np.diff(at) > 1] if len(at) else np.empty(0, bool)
            run = np.flatnonzero(first)[np.cumsum(first) - 1] if len(at) else at
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            ids[at] = self.merged[ranks[at]]
            keep = ~np.repeat(ended, counts)
            keep[at + 1] = False
            ids, word = ids[keep], word[keep]
        return done

    def _learn(self, chunks: list[str]) -> None:
        """Encode chunks not seen before, all in one go."""
        words = [[w.encode() for w in WORDS.findall(c)] for c in chunks]
        distinct = list(dict.fromkeys(w for ws in words for w in ws))
        ids = dict(zip(distinct, (x.tobytes() for x in self.merge_words(distinct))))
        for chunk, ws in zip(chunks, words):
            self.known[chunk] = b"".join([ids[w] for w in ws])

    def encode_batch(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, as int32 arrays."""
        parts = []
        for text in texts:
            plain = self.special_at.split(text) if any(s in text for s in self.special) else [text]
            parts.append([p for i, t in enumerate(plain) for p in ([t] if i % 2 else self._chunks(t))])
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        if not self.known:
            self.known.update((s, np.int32(i).tobytes()) for s, i in self.special.items())
        if new := {p for ps in parts for p in ps if p not in self.known}:
            self._learn(list(new))
        for ps in parts:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, ps)), np.int32)

    @staticmethod
    def _chunks(text: str) -> list[str]:
        """Stretches that are encoded independently of each other."""
        if not text:
            return []
        if "  " in text:
            return CHUNKS.findall(text)
        first, *rest = text.split(" ")
        return [*([first] if first else []), *[" " + p for p in rest]]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")


_MODELS: dict[str, ByteBpe] = {}


def worker_model(model_json: str) -> ByteBpe:
    """The vocabulary of this worker process, parsed once."""
    key = hashlib.sha256(model_json.encode()).hexdigest()
    if key not in _MODELS:
        _MODELS[key] = ByteBpe(model_json)
    return _MODELS[key]


def slices(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, list[str]]]:
    """Consecutive runs of texts of about ``max_bytes``, with the first row's number; null is ''."""
    run, size, first = [], 0, 0
    for i in range(len(texts)):
        text = texts[i].as_py() or ""
        run.append(text)
        size += len(text)
        if size >= max_bytes:
            yield first, run
            run, size, first = [], 0, i + 1
    if run:
        yield first, run


def encode_documents(docs: DataFrame, model_json: str, id_col: str = "doc_id",
                     text_col: str | Column = "text", with_ids: bool = True) -> DataFrame:
    """Encode each whole text and decode it again.

    Returns ``doc_id, n_tokens, ids, ids_sha256, decoded_sha256``: the token
    ids (left out if ``with_ids`` is false), the SHA-256 of the decimal ids
    joined by commas, and that of the decoded text.  A null or empty text has
    no tokens.  Repeated rows and null ids give one row each; other columns of
    ``docs`` are ignored.  ``model_json`` is the content of the vocabulary file.
    """
    kind = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model_json)  # one vocabulary file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = worker_model(shared.value)
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                counts, lists, digests, decoded = [], [], [], []
                for ids in model.encode_batch(texts):
                    counts.append(len(ids))
                    if with_ids:
                        lists.append(ids)
                    names = ",".join(map(model.names.__getitem__, ids.tolist()))
                    digests.append(hashlib.sha256(names.encode()).hexdigest())
                    decoded.append(hashlib.sha256(model.decode(ids).encode()).hexdigest())
                columns = {"doc_id": batch.column(0).slice(first, len(texts)),
                           "n_tokens": pa.array(counts, pa.int64())}
                if with_ids:
                    columns["ids"] = pa.array(lists, pa.list_(pa.int32()))
                columns |= {"ids_sha256": pa.array(digests, pa.string()),
                            "decoded_sha256": pa.array(decoded, pa.string())}
                yield pa.RecordBatch.from_pydict(columns)

    ids = "ids array<int>, " if with_ids else ""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_tokens bigint, {ids}ids_sha256 string, decoded_sha256 string")
