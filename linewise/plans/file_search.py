"""Full-text search over files: an index written once, queries answered from it.

The index has two tables.  ``words`` leads from each word to the files that
hold it and how often, sorted by word so that a search reads only the parts
with its own words; ``files`` has each file's number of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linewise.functions.text import fold_case, tokens
from linewise.operators.words import count_words
from linewise.session import shared_root


def query_text(text: str | Column) -> Column:
    """The distinct lower-cased words of ``text`` in code point order, with single spaces between them."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(tokens(text), fold_case))), " ")


class FileIndex:
    """The index at ``path``."""

    def __init__(self, path: str) -> None:
        self.path = path.rstrip("/")

    def write(self, lines: DataFrame) -> None:
        """Index ``lines`` (``file_id, line``) in a new folder; the text is read once."""
        shared_root(lines.sparkSession)
        counts = count_words(lines, keys=["file_id"]).checkpoint()
        counts.orderBy("word", "file_id").write.parquet(f"{self.path}/words")
        counts.groupBy("file_id").agg(F.sum("n").alias("length")).write.parquet(f"{self.path}/files")

    def search(self, entries: DataFrame, text: str = "word", k: int = 10) -> DataFrame:
        """The ``k`` best files for each text in ``entries``: ``query, rank, file_id, score``.

        Scores are BM25 (k1 = 1.2, b = 0.75) over the distinct words of a
        query, to 10 decimals; ties go to the smaller ``file_id``.  Equal
        queries are answered once, and those without words not at all.
        """
        spark: SparkSession = entries.sparkSession
        queries = entries.select(query_text(text).alias("query")).where(F.col("query") != "").distinct()
        asked = queries.select("query", F.explode(F.split("query", " ")).alias("word"))
        files = spark.read.parquet(f"{self.path}/files")
        held = spark.read.parquet(f"{self.path}/words").join(asked.select("word").distinct(), "word", "left_semi")
        all_files, mean = files.agg(F.count("*"), F.avg("length")).first()
        spread = held.groupBy("word").agg(F.count("*").alias("f"))
        weight = F.ln(1 + (all_files - F.col("f") + 0.5) / (F.col("f") + 0.5))
        part = F.col("weight") * 2.2 * F.col("n") / (F.col("n") + 0.3 + 0.9 * F.col("length") / F.lit(mean))
        parts = (held.join(spread.select("word", weight.alias("weight")), "word").join(files, "file_id")
                 .select("word", "file_id", part.alias("part")))
        scores = asked.join(parts, "word").groupBy("query", "file_id").agg(F.round(F.sum("part"), 10).alias("score"))
        best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("file_id"))
        return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
            "query", "rank", "file_id", "score")
