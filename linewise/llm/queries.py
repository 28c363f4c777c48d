"""The corpus operators applied to the table ``documents``, with digests of their outputs.

Each function takes the session and the folder that holds the tables.  Those
that need a vocabulary also take the folder of tokenizer files, by default the
one that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm import bpe, language, licences, packing, personal, quality, search, sharding, simhash, substrings, token_files


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The places of personal data in every document, and counts and a digest of the four main kinds."""
    found = personal.find_personal_data(documents(spark, sf_dir).select("doc_id", "text"))
    main = [k.name for k in personal.KINDS if k.always]
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    counts = [count(kind).alias(f"n_{kind}") for kind in main]
    return found.select("doc_id", *counts, F.sha2(named(F.filter("spans", lambda s: s["kind"].isin(main))), 256)
                        .alias("base_sha256"), named(F.col("spans")).alias("spans"))


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents shuffled into 8 shards; where each went, and where it would go with a ninth."""
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint")
    placed = sharding.shuffle_into_shards(documents(spark, sf_dir), size=size, shards=8)
    text = F.coalesce(F.col("row.text"), F.lit(""))
    return placed.select(
        "row.doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot",
        sharding.shard_of(F.col("row.doc_id"), 9).alias("grown_shard"))


def licence_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence notices of every document."""
    return licences.scan_licences(documents(spark, sf_dir).select("doc_id", "text")).drop("text")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document, and whether fixed and learned quality rules keep it."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    rules = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    failed = quality.too_short_or_repetitive()
    return quality.with_statistics(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (quality.verdict(rules) == 0)).alias("kept"))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    A document is held out from learning if the CRC-32 of its id, as text,
    leaves 1 when divided by 3.
    """
    docs = documents(spark, sf_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.fit(docs.where(~held_out))
    docs = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    return language.predict(model, docs, keep=["doc_id", "held_out"])


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in passages that repeat, and a digest of the rest."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    return substrings.remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def bpe_round_trip(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text decoded from them."""
    model = vocabulary("byte_bpe_50k.json", tokenizer_dir)
    return bpe.encode_documents(documents(spark, sf_dir), model, with_ids=False)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SimHash and the smallest id among its near-duplicates, itself included."""
    found = simhash.near_duplicate_groups(documents(spark, sf_dir), shingle=4, radius=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens packed into sequences of 4096, with a digest of each piece's ids."""
    model = vocabulary("word_bpe_49k.json", tokenizer_dir)
    return packing.pack_documents(documents(spark, sf_dir), model, length=4096, end_id=2, with_ids=False)


def token_files_read_back(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in the token files written for the corpus, and a checksum of its ids read back."""
    model = vocabulary("byte_bpe_50k.json", tokenizer_dir)
    path = token_files.write_tokens(documents(spark, sf_dir), model, end_id=2)
    return token_files.read_tokens(spark, path, with_ids=False).withColumnRenamed("id", "doc_id")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find where the benchmark leaked into the corpus."""
    return search.rank_documents(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), top=10)
