"""Word operators: tokens, key-and-one pairs, per-key sums and word counts.

All of them are Column expressions plus hash aggregates, so a word count
plans as scan -> generate -> partial aggregate -> one exchange -> final
aggregate.  The partial aggregate also absorbs the skew of frequent words:
each task sends at most one row per distinct word, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linewise.functions.text import fold_case, format_count, tokens


def tokenize_words(
    lines: DataFrame,
    line: str = "line",
    keys: Sequence[str] = ("file_id", "line_no"),
) -> DataFrame:
    """One row per word occurrence: ``*keys, pos, token``.

    ``pos`` is the 0-based index of the token in its line; a blank or null
    line yields nothing and a repeated row yields its tokens again.
    """
    return lines.select(*keys, F.posexplode(tokens(line)).alias("pos", "token"))


def words(lines: DataFrame, line: str = "line", *, fold: bool = True,
          keys: Sequence[str] = ()) -> DataFrame:
    """One ``word`` row per token occurrence, lower-cased after tokenizing when ``fold``."""
    exploded = lines.select(*keys, F.explode(tokens(line)).alias("word"))
    if fold:
        exploded = exploded.select(*keys, fold_case("word").alias("word"))
    return exploded


def pair_with_one(lines: DataFrame, line: str = "line") -> DataFrame:
    """Each token, case kept, as ``key`` with weight ``one`` = 1."""
    return words(lines, line, fold=False).select(
        F.col("word").alias("key"), F.lit(1).cast("bigint").alias("one")
    )


def pair_lower_with_one(lines: DataFrame, line: str = "line") -> DataFrame:
    """Each token lower-cased after tokenizing, as ``key`` with weight ``one`` = 1."""
    return words(lines, line, fold=True).select(
        F.col("word").alias("key"), F.lit(1).cast("bigint").alias("one")
    )


def sum_per_key(pairs: DataFrame, key: str | Sequence[str] = "key",
                value: str = "one", total: str = "total") -> DataFrame:
    """One row per distinct key with the exact 64-bit sum of its values.

    Spark's ANSI mode turns an overflow into an error instead of a wrap.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return pairs.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(total))


def count_words(lines: DataFrame, line: str = "line", *, fold: bool = True,
                keys: Sequence[str] = ()) -> DataFrame:
    """Word frequencies: ``*keys, word, n`` with ``n`` >= 1."""
    return (
        words(lines, line, fold=fold, keys=keys)
        .groupBy(*keys, "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def with_count_lines(counts: DataFrame, word: str = "word", n: str = "n") -> DataFrame:
    """Add ``line`` = ``<word>: <n>`` to a table of counts."""
    return counts.withColumn("line", format_count(word, n))


def word_count_lines(lines: DataFrame, line: str = "line", *, fold: bool = True) -> DataFrame:
    """``word, n, line``: the counts and their ``<word>: <n>`` text lines."""
    return with_count_lines(count_words(lines, line, fold=fold))


def utc_day(ts: str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.expr(f"date_from_unix_date(CAST(floor(unix_micros({ts}) / 86400000000) AS INT))")


def word_counts_per_landing_day(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lower-cased word counts per UTC day on which each line's file landed.

    Lines join their file by ``file_id`` before tokenizing; the file side
    is two narrow columns, so Spark broadcasts it when its measured size is
    under the broadcast threshold and falls back to a sort-merge join (with
    AQE splitting a hot file's partition) beyond it.
    """
    days = files.select("file_id", utc_day("landed_at").alias("day"))
    joined = lines.join(days, "file_id", "inner")
    return count_words(joined, fold=True, keys=["day"])


def token_totals_per_file(lines: DataFrame, line: str = "line") -> DataFrame:
    """Per file: ``tokens``, ``distinct_cased`` and ``distinct_folded``.

    Three aggregation steps, each shuffling only already-reduced rows:
    (file, token) counts, then (file, folded word) counts, then per file.
    A line without tokens contributes a null token, so a file whose lines
    hold no word still gets a row of zeros.
    """
    per_token = (
        lines.select("file_id", F.explode_outer(tokens(line)).alias("token"))
        .groupBy("file_id", "token")
        .agg(F.count("token").alias("n"))
    )
    per_folded = per_token.groupBy("file_id", fold_case("token").alias("folded")).agg(
        F.sum("n").alias("n"), F.count("token").alias("forms")
    )
    return per_folded.groupBy("file_id").agg(
        F.sum("n").cast("bigint").alias("tokens"),
        F.sum("forms").cast("bigint").alias("distinct_cased"),
        F.count("folded").alias("distinct_folded"),
    )


def case_variant_words(lines: DataFrame, line: str = "line") -> DataFrame:
    """Words written in two or more case forms: ``folded, form, n, folded_n``.

    The cased counts are reduced first; the window over the folded word then
    only sees one row per distinct form, a handful per folded word.
    """
    forms = (
        words(lines, line, fold=False)
        .groupBy(F.col("word").alias("form"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("folded", fold_case("form"))
    )
    by_folded = forms.select(
        "folded", "form", "n",
        F.count(F.lit(1)).over(Window.partitionBy("folded")).alias("forms"),
        F.sum("n").over(Window.partitionBy("folded")).alias("folded_n"),
    )
    return by_folded.filter(F.col("forms") >= 2).select(
        "folded", "form", "n", F.col("folded_n").cast("bigint").alias("folded_n")
    )

