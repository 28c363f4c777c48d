"""Language identification in two steps: the language family, then the language.

Features are hashed counts of three-byte sequences over the whole text.  At
each step one linear support vector machine per pair of classes votes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.llm.bpe import slices

DIMENSIONS = 2048
#: Families of closely related languages; any other language is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ca", "ro"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}


class Machine(NamedTuple):
    """Tells ``yes`` (positive) from ``no``."""

    yes: str
    no: str
    weights: np.ndarray
    bias: float


class Model(NamedTuple):
    family_of: dict[str, str]
    families: list[Machine]
    languages: dict[str, list[Machine]]


def features(text: str) -> np.ndarray:
    """Damped counts of the text's hashed three-byte sequences, of length one."""
    data = np.frombuffer(f" {text} ".encode().lower(), np.uint8).astype(np.uint32)
    codes = (data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D))
    counts = np.sqrt(np.bincount(codes * np.uint32(0x27D4EB2F) >> np.uint32(21), minlength=DIMENSIONS))
    return (counts / max(1e-9, np.linalg.norm(counts))).astype(np.float32)


def fit_machine(yes: str, no: str, x: np.ndarray, is_yes: np.ndarray, strength: float = 1e-4,
                steps: int = 300) -> Machine:
    """A linear SVM with squared hinge loss, by accelerated gradient steps; classes weigh alike."""
    y = np.where(is_yes, 1.0, -1.0).astype(np.float32)
    share = np.where(is_yes, 0.5 / max(1, is_yes.sum()), 0.5 / max(1, (~is_yes).sum())).astype(np.float32)
    x = np.c_[x, np.ones(len(x), np.float32)]
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead))
        gradient = strength * ahead - 2 * x.T @ (share * y * short)
        new = ahead - 0.25 * gradient  # rows have length sqrt(2), so the slope changes by 4 at most
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return Machine(yes, no, weights[:-1], float(weights[-1]))


def _fit_pairs(x: np.ndarray, labels: np.ndarray) -> list[Machine]:
    machines = []
    for yes, no in combinations(sorted(set(labels.tolist())), 2):
        own = (labels == yes) | (labels == no)
        machines.append(fit_machine(yes, no, x[own], labels[own] == yes))
    return machines


def hash_limit(wanted: int, distinct: int) -> int | None:
    """Below which of all 64-bit hashes about twice as many as ``wanted`` of ``distinct`` ones lie; None if all are needed."""
    return None if distinct <= 2 * wanted else (2 * wanted << 64) // distinct - (1 << 63)


def draw_texts(rows: DataFrame, per_language: int, seed: int = 1) -> DataFrame:
    """``lang, text``: of each language the ``per_language`` different texts with the smallest hashes."""
    hashed = rows.select("lang", "text", F.xxhash64(F.lit(seed), "text").alias("hash"))
    limits = {r.lang: hash_limit(per_language, r.n) for r in hashed.groupBy("lang").agg(
        F.approx_count_distinct("hash", 0.02).alias("n")).collect()}  # a row per language
    few = F.lit(True)
    for lang, limit in limits.items():
        if limit is not None:
            few = few & ((F.col("lang") != lang) | (F.col("hash") < limit))
    different = hashed.where(few).groupBy("lang", "hash").agg(F.min("text").alias("text"))
    order = Window.partitionBy("lang").orderBy("hash")
    return different.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language).select("lang", "text")


def fit(examples: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 800,
        seed: int = 1) -> Model:
    """Learn from labelled texts.

    At most ``per_language`` different texts of each language are drawn by a
    hash of the text, so the driver receives a bounded set of feature rows,
    and no language is too large or too full of copies to be learned.  Null
    and empty texts and null labels are left out.
    """
    rows = examples.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "lang is not null and text rlike '\\\\p{L}'")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "lang": batch.column(1), "x": pa.array([features(t.as_py()).tobytes() for t in batch.column(0)], pa.binary())})

    sample = sorted((r.lang, bytes(r.x)) for r in draw_texts(rows, per_language, seed).select("text", "lang").mapInArrow(
        run, "lang string, x binary").collect())
    if not sample:
        return Model({}, [], {})
    x = np.array([np.frombuffer(v, np.float32) for _, v in sample])
    langs = np.array([k for k, _ in sample], object)
    known = {code: family for family, codes in FAMILIES.items() for code in codes}
    family_of = {k: known.get(k, k) for k in set(langs.tolist())}
    families = np.array([family_of[k] for k in langs], object)
    return Model(family_of, _fit_pairs(x, families), {
        f: _fit_pairs(x[families == f], langs[families == f]) for f in set(families.tolist())})


def _vote(machines: list[Machine], classes: list[str], x: np.ndarray) -> tuple[str, float]:
    """The class with most votes, then the largest margins; and how sure its closest vote was."""
    if len(classes) == 1:
        return classes[0], 1.0
    votes, least = dict.fromkeys(classes, 0.0), dict.fromkeys(classes, np.inf)
    for m in machines:
        margin = float(x @ m.weights) + m.bias
        for name, own in ((m.yes, margin), (m.no, -margin)):
            votes[name] += (own > 0) + 0.1 * float(np.tanh(own))
            least[name] = min(least[name], own)
    best = max(sorted(classes), key=votes.__getitem__)
    return best, float(1 / (1 + np.exp(-3 * least[best])))


def identify(model: Model, text: str) -> tuple[str, float]:
    """The language of one text and a score from 0 to 1."""
    x = features(text)
    family, sure = _vote(model.families, sorted(set(model.family_of.values())), x)
    own = [k for k, f in model.family_of.items() if f == family]
    lang, surer = _vote(model.languages[family], own, x)
    return lang, sure * surer


def predict(model: Model, docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``lang_pred`` and ``score``, from the whole text.

    A text that is null or has no letters is ``und`` with score 0, and so is
    every text if the model has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few weight vectors

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                letters = batch.column(2).slice(first, len(texts)).to_pylist()
                found = [identify(learned, t) if has and learned.family_of else ("und", 0.0)
                         for t, has in zip(texts, letters)]
                yield pa.RecordBatch.from_pydict({
                    "row": batch.column(0).slice(first, len(texts)),
                    "lang_pred": pa.array([k for k, _ in found], pa.string()),
                    "score": pa.array([s for _, s in found], pa.float64())})

    rows = docs.select(F.struct(*[docs[c] for c in keep]).alias("row"), docs[text_col].alias("text"),
                       F.coalesce(docs[text_col].rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, lang_pred string, score double").select("row.*", "lang_pred", "score")
