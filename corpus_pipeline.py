"""From raw documents to packed training sequences, stage by stage.

Every stage takes the session, the documents that the one before kept, and the
folder with the other tables.  Between stages the documents are written as
Parquet, so a stage can be run again by itself.

All stages take any documents with the columns ``doc_id`` and ``text``, in an
empty table too, and return further columns as they came.  A null text counts
as an empty one: the first stage drops it, and the others leave it null (a
group of near-duplicates) or as it is.  Of repeated rows one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm import packing, personal, quality, simhash, substrings
from linewise.llm.queries import vocabulary
from linewise.llm.storage import saved


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that neither the fixed rules nor those learned from ``labels`` reject."""
    rules = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    measured = quality.with_statistics(docs.select(F.struct(*docs.columns).alias("doc"), "text"))
    kept = measured.where(~quality.too_short_or_repetitive() & (quality.verdict(rules) == 0))
    return kept.select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs, shingle=4, radius=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that repeat; line breaks stay, and ``n_chars`` follows the text."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    found = substrings.remove_repeats(rows, with_rest=True)
    text = F.when(F.col("n_removed") > 0, F.col("rest")).otherwise(F.col("text"))
    new = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return found.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars`` follows the text."""
    return personal.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 4096, a row per piece."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
