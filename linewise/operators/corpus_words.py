"""What the words of a whole body of text say: ranks, keywords, phrases, trends, misspellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linewise.functions.text import fold_case, tokens
from linewise.operators.words import count_words
from linewise.session import shared_root


def rank_words(counts: DataFrame) -> DataFrame:
    """Words by falling frequency: ``word, n, rank, running_n, covered``.

    Ties are in code point order.  ``running_n`` sums ``n`` down to the rank
    and ``covered`` is its share of all occurrences.  The words are
    range-partitioned by their order and ranked within each range; only the
    totals of the ranges, one row each, are summed in one task.  The ranges
    are checkpointed, so that ranks and totals see the same ones.
    """
    shared_root(counts.sparkSession)
    order = [F.desc("n"), F.asc("word")]
    ranges = (counts.select("word", "n").repartitionByRange(*order)
              .withColumn("range", F.spark_partition_id()).checkpoint())
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = ranges.groupBy("range").agg(F.count("*").alias("words"), F.sum("n").alias("sum_n")).select(
        "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("words_before"),
        F.coalesce(F.sum("sum_n").over(earlier), F.lit(0)).alias("n_before"), F.sum("sum_n").over(every).alias("all_n"))
    down = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranges.select("*", F.count("*").over(down).alias("place"), F.sum("n").over(down).alias("sum_down"))
    running = F.col("n_before") + F.col("sum_down")
    return ranked.join(totals, "range").select(
        "word", "n", (F.col("words_before") + F.col("place")).alias("rank"), running.alias("running_n"),
        (running / F.col("all_n")).alias("covered"))


def file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that best tell each file from the others: ``file_id, rank, word, n, files, score``.

    ``score`` is the word's count in the file times the logarithm of all files
    with words over those with this word, to 6 decimals; ties are in code
    point order.  Spark keeps each task's best ``k`` per file before it
    shuffles them, so a very large file costs no more than others.  The counts
    are checkpointed, so the text is read once.
    """
    shared_root(lines.sparkSession)
    counts = count_words(lines, keys=["file_id"]).checkpoint()
    spread = counts.groupBy("word").agg(F.count("*").alias("files"))
    all_files = counts.select("file_id").distinct().agg(F.count("*")).scalar()
    scored = counts.join(spread, "word").withColumn("score", F.round(F.col("n") * F.ln(all_files / F.col("files")), 6))
    best = Window.partitionBy("file_id").orderBy(F.desc("score"), F.asc("word"))
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "file_id", "rank", "word", "n", "files", "score")


def frequent_phrases(lines: DataFrame, min_n: int = 5) -> DataFrame:
    """Pairs of neighbouring words of a line: ``first, second, n, n_first, n_second, lift``.

    Only pairs that occur at least ``min_n`` times; ``lift`` says how many
    times more often the two meet than words in random order would.  The
    words' own counts are checkpointed, so the text is read once for them and
    once for the pairs.
    """
    shared_root(lines.sparkSession)
    words = count_words(lines).checkpoint()
    all_n = words.agg(F.sum("n")).scalar()
    ws = F.col("ws")
    pairs = lines.select(tokens("line").alias("ws")).where(F.size(ws) > 1).select(F.explode(F.arrays_zip(
        F.slice(ws, F.lit(1), F.size(ws) - 1).alias("first"), F.slice(ws, F.lit(2), F.size(ws) - 1).alias("second"))).alias("pair"))
    counted = pairs.groupBy(fold_case("pair.first").alias("first"), fold_case("pair.second").alias("second")).agg(
        F.count("*").alias("n")).where(F.col("n") >= min_n)
    return (counted.join(words.select(F.col("word").alias("first"), F.col("n").alias("n_first")), "first")
            .join(words.select(F.col("word").alias("second"), F.col("n").alias("n_second")), "second")
            .select("first", "second", "n", "n_first", "n_second",
                    (F.col("n").cast("double") * all_n / (F.col("n_first").cast("double") * F.col("n_second"))).alias("lift")))


def trending_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words of each day that rose most: ``day, rank, word, n, n_so_far, score``.

    ``counts`` has ``day, word, n``.  ``score`` is the day's count times the
    logarithm of the word's share that day over its share of all text until
    then, to 6 decimals; only positive scores rank, ties in code point order.
    Later days never change earlier ones.  The counts are checkpointed, so the
    text is read once; a word has one row a day, however frequent it is.
    """
    shared_root(counts.sparkSession)
    counts = counts.select("day", "word", "n").checkpoint()
    days = counts.groupBy("day").agg(F.sum("n").alias("all_n")).withColumn(
        "all_so_far", F.sum("all_n").over(Window.orderBy("day")))  # a row a day
    so_far = counts.withColumn("n_so_far", F.sum("n").over(Window.partitionBy("word").orderBy("day")))
    rise = (F.col("n") / F.col("all_n")) / (F.col("n_so_far") / F.col("all_so_far"))
    best = Window.partitionBy("day").orderBy(F.desc("score"), F.asc("word"))
    return (so_far.join(F.broadcast(days), "day").withColumn("score", F.round(F.col("n") * F.ln(rise), 6))
            .where(F.col("score") > 0).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("day", "rank", "word", "n", "n_so_far", "score"))


def suggest_spellings(counts: DataFrame, ratio: int = 10, min_length: int = 4) -> DataFrame:
    """Rare words one letter away from a frequent one: ``word, n, suggestion, suggestion_n``.

    One character is inserted, deleted or replaced.  The suggestion is the most
    frequent such neighbour, the first in code point order among equals, and at
    least ``ratio`` times as frequent.  Shorter words than ``min_length`` take
    no part.

    Neighbours meet under what is left of them without one character.  Only
    the most frequent word waits there, since no other could be suggested, so
    no pairs of rare words arise.  Words too long to have a frequent neighbour
    are left out before they are taken apart.
    """
    shared_root(counts.sparkSession)
    words = counts.where(F.length("word") >= min_length).select("word", "n").checkpoint()
    frequent = words.where(F.col("n") >= ratio)
    longest = frequent.agg(F.max(F.length("word"))).scalar()
    rare = words.where(F.length("word") <= longest + 1)
    cut = F.col("cut")
    rest = F.concat(F.expr("substring(word, 1, cut - 1)"), F.expr("substring(word, cut + 1)"))

    def parts(of: DataFrame, whole: int, shortened: int) -> DataFrame:
        """Where a word looks or waits: by place for a replaced letter, under two marks for one more or less."""
        without = of.withColumn("cut", F.explode(F.sequence(F.lit(1), F.length("word")))).withColumn("rest", rest)
        return without.select("word", "n", "rest", F.explode(F.array(cut, F.lit(shortened))).alias("place")).unionByName(
            of.select("word", "n", F.col("word").alias("rest"), F.lit(whole).alias("place")))

    waiting = parts(frequent, whole=-1, shortened=0).groupBy("rest", "place").agg(
        F.min(F.struct((-F.col("n")).alias("minus_n"), F.col("word").alias("suggestion"))).alias("best"))
    met = parts(rare, whole=0, shortened=-1).join(waiting, ["rest", "place"]).where(-F.col("best.minus_n") >= ratio * F.col("n"))
    return met.groupBy("word", "n").agg(F.min("best").alias("best")).select(
        "word", "n", "best.suggestion", (-F.col("best.minus_n")).alias("suggestion_n"))
