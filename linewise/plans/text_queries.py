"""Named text queries over a folder of input tables.

Every function takes ``(spark, tables_dir)``, reads ``text_lines`` (and
``text_files`` or ``word_lists`` where needed) from that folder and returns
a DataFrame.  Queries that write files put them in a fresh folder below the
session's shared folder and return what they read back.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.text import fold_case, format_count, tokens
from linewise.operators import corpus_words, profile, sketches, words
from linewise.operators.wordlists import clean_word_list, flag_listed, ship_word_list
from linewise.plans import defaults
from linewise.plans.daily_counts import DailyCounts
from linewise.plans.file_search import FileIndex
from linewise.session import fresh_dir
from linewise.sinks import text as text_sink
from linewise.sinks.text import footer_lines, read_framed
from linewise.sources.collections import seed_message
from linewise.operators.redistribute import spread_scan
from linewise.sources.tables import read_table
from linewise.plans.wordcount import Layout, SIDECAR, read_counts, write_counts


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_scan(read_table(spark, tables_dir, "text_lines"))


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word token of every line: ``file_id, line_no, pos, token``."""
    return words.tokenize_words(_lines(spark, tables_dir))


def pair_with_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token, case kept, with weight 1: ``key, one``."""
    return words.pair_with_one(_lines(spark, tables_dir))


def pair_lower_with_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token lower-cased after tokenizing, with weight 1: ``key, one``."""
    return words.pair_lower_with_one(_lines(spark, tables_dir))


def format_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-kept word counts with their text lines: ``word, n, line``."""
    return words.word_count_lines(_lines(spark, tables_dir), fold=False)


def sum_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased word totals from token-and-one pairs: ``key, total``."""
    return words.sum_per_key(words.pair_lower_with_one(_lines(spark, tables_dir)))


def word_counts_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased word counts per file: ``file_id, word, n``."""
    return words.count_words(_lines(spark, tables_dir), fold=True, keys=["file_id"])


def line_counts_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line profile per file: all, null, blank and repeated rows, longest line."""
    return profile.line_counts_per_file(_lines(spark, tables_dir))


def token_totals_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens and distinct words (cased and folded) per file."""
    return words.token_totals_per_file(_lines(spark, tables_dir))


def case_variant_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words seen in several case forms, with per-form and per-word counts."""
    return words.case_variant_words(_lines(spark, tables_dir))


def word_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All words by frequency, with the share of the text that the words down to each cover."""
    return corpus_words.rank_words(words.count_words(_lines(spark, tables_dir)))


def file_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that best tell each file from the others."""
    return corpus_words.file_keywords(_lines(spark, tables_dir), defaults.KEYWORDS)


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recurring two-word phrases, and how much more often their words meet than by chance."""
    return corpus_words.frequent_phrases(_lines(spark, tables_dir), defaults.PHRASE_MIN_N)


def _landed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.word_counts_per_landing_day(_lines(spark, tables_dir), read_table(spark, tables_dir, "text_files"))


def trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty words of each landing day that rose most against all text until then."""
    return corpus_words.trending_words(_landed_counts(spark, tables_dir), defaults.TRENDING)


def spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A correction for each rare word that is one letter away from a much more frequent one."""
    return corpus_words.suggest_spellings(words.count_words(_lines(spark, tables_dir)),
                                          defaults.SPELLING_RATIO, defaults.SPELLING_MIN_LENGTH)


def search_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten files that best match each entry of the word lists, from an index of all files."""
    index = FileIndex(fresh_dir(spark, "file-index"))
    index.write(_lines(spark, tables_dir))
    return index.search(read_table(spark, tables_dir, "word_lists"), k=defaults.SEARCH_HITS)


def compact_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts stored per landing day, then the old days merged into one set: ``day, word, n``."""
    store = DailyCounts(fresh_dir(spark, "daily-counts"))
    store.write(_landed_counts(spark, tables_dir))
    store.merge_before(spark, defaults.KEEP_FROM)
    return store.read(spark)


def wordcount_per_landing_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased word counts per UTC day on which the file landed."""
    return words.word_counts_per_landing_day(
        _lines(spark, tables_dir), read_table(spark, tables_dir, "text_files")
    )


def wordcount_folded_framed_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folded word counts written as one framed folder per landing day, read back.

    Every shard of every day starts with the header and ends with the
    footer; a day on which files landed but no word did gets one
    frame-only shard.  Returns ``day, value, framed`` for each written
    ``<word>: <n>`` line.
    """
    files = read_table(spark, tables_dir, "text_files")
    counts = words.word_counts_per_landing_day(_lines(spark, tables_dir), files)
    out = fresh_dir(spark, "framed-per-day")
    header, footer = [defaults.HEADER], footer_lines(defaults.SIGNATURE)
    text_sink.write_text_framed_by(
        counts.select("day", format_count("word", "n").alias("value")), out, "day",
        header=header, footer=footer,
        declared=files.select(words.utc_day("landed_at").alias("day")),
    )
    written = read_framed(spark, out, header=header, footer=footer, keep=("day",))
    return written.select(F.col("day").cast("date").alias("day"), "value", "framed")


def _stop_list(spark: SparkSession, tables_dir: str):
    entries = clean_word_list(read_table(spark, tables_dir, "word_lists"), defaults.STOP_LIST)
    return entries, ship_word_list(spark, entries)


def flag_listed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lower-cased token with ``listed``: is it on the shipped stop list."""
    _, shipped = _stop_list(spark, tables_dir)
    toks = words.tokenize_words(_lines(spark, tables_dir))
    toks = toks.withColumn("token", fold_case("token"))
    return flag_listed(toks, shipped, "token")


def listed_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every stop-list entry as a lower-cased word (0 if none).

    Words are counted first; only the distinct words are checked against
    the shipped list.
    """
    entries, shipped = _stop_list(spark, tables_dir)
    counts = words.count_words(_lines(spark, tables_dir), fold=True)
    hits = flag_listed(counts, shipped, "word").filter("listed").select("word", "n")
    return entries.join(hits, "word", "left").select(
        "word", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def wordcount_without_listed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased word counts without stop-list words, written as text shards."""
    _, shipped = _stop_list(spark, tables_dir)
    counts = words.count_words(_lines(spark, tables_dir), fold=True)
    kept = flag_listed(counts, shipped, "word").filter(~F.col("listed")).drop("listed")
    kept = words.with_count_lines(kept)
    out = fresh_dir(spark, "without-listed")
    write_counts(kept, out, Layout())
    return read_counts(spark, out)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HLL sketch estimate of the distinct lower-cased words (about 0.8% standard error)."""
    return sketches.approx_distinct(words.words(_lines(spark, tables_dir), fold=True))


def approx_distinct_words_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, an estimate of its distinct lower-cased words; 0 without words."""
    lines = _lines(spark, tables_dir)
    toks = lines.select("file_id", F.explode_outer(tokens("line")).alias("word"))
    toks = toks.select("file_id", fold_case("word").alias("word"))
    return sketches.approx_distinct(toks, keys=("file_id",))


def approx_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words with frequency >= PHI of all tokens, with bounded overestimates."""
    return sketches.frequent_items(
        words.words(_lines(spark, tables_dir), fold=True),
        phi=defaults.FREQUENT_PHI, error=defaults.FREQUENT_ERROR,
    )


def load_text_lines_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checked load: writes clean rows, quarantine and a report of counts; returns the clean rows."""
    out = fresh_dir(spark, "checked-lines")
    profile.write_checked(
        _lines(spark, tables_dir), read_table(spark, tables_dir, "text_files"), out,
        always_known=defaults.ALWAYS_KNOWN_FILES,
    )
    return profile.read_checked(spark, f"{out}/lines")


def wordcount_incremental_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initial load of files landed before the cutoff, then a merge of the rest.

    Returns the stored count table after the merge (run twice: the second
    merge finds nothing new).
    """
    from linewise.plans import incremental

    lines = _lines(spark, tables_dir)
    files = read_table(spark, tables_dir, "text_files")
    later = incremental.landed_since(files, defaults.UPSERT_CUTOFF, defaults.ALWAYS_KNOWN_FILES)
    first = lines.select("file_id").join(later, "file_id", "left_anti")
    store = incremental.CountStore(fresh_dir(spark, "count-store"))
    for listed in (first, later, later):
        store.merge(spark, lines, files=listed)
    return store.read(spark)


def _text_without_cr(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir)
    return lines.filter(F.col("line").isNotNull() & ~F.col("line").contains("\r")).select(
        F.col("line").alias("value")
    )


def write_text_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines written as text shards and read back: ``value``."""
    out = fresh_dir(spark, "shards")
    text_sink.write_text_shards(_text_without_cr(spark, tables_dir), out)
    return text_sink.read_shards(spark, out)


def write_text_framed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines written in framed shards, read back with a per-shard frame check."""
    out = fresh_dir(spark, "framed")
    header, footer = [defaults.HEADER], footer_lines(defaults.SIGNATURE)
    text_sink.write_text_framed(_text_without_cr(spark, tables_dir), out,
                                header=header, footer=footer)
    return read_framed(spark, out, header=header, footer=footer)


def _main_output_with_sidecar(spark: SparkSession, tables_dir: str) -> str:
    counts = words.word_count_lines(_lines(spark, tables_dir), fold=True)
    out = fresh_dir(spark, "with-sidecar")
    write_counts(counts, out, Layout(SIDECAR, defaults.HEADER, defaults.SIGNATURE))
    return out


def write_sidecar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sidecar of a word-count job read back: ``n, line`` for its three lines."""
    out = _main_output_with_sidecar(spark, tables_dir)
    text = spark.read.text(out + ".meta", wholetext=True)
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)
    return text.select(F.posexplode(lines).alias("i", "line")).select(
        (F.col("i") + 1).cast("int").alias("n"), "line"
    )


def create_seed_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one message row a job makes from a seed element beside its main output."""
    _main_output_with_sidecar(spark, tables_dir)
    return seed_message(spark, defaults.HEADER, defaults.SIGNATURE)


def folded_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased word counts of all lines with their text lines: ``word, n, line``."""
    return words.word_count_lines(_lines(spark, tables_dir), fold=True)


# Expected results as DuckDB SQL for the queries above, over views named after the
# tables.  DuckDB's lower() keeps 'İ' as 'i' and never picks the final
# sigma, so the folding expression maps those two cases explicitly; on all
# other characters DuckDB and Spark agree.

WORD_PATTERN_SQL = r"'[\p{L}\p{N}_'']+'"
WHITE_SPACE_CLASS_SQL = r"[\x{9}-\x{D}\x{85}\p{Z}]"


def fold_sql(x: str) -> str:
    """A DuckDB expression for the full Unicode lower-case mapping of ``x``."""
    return (
        f"lower(regexp_replace(replace({x}, 'İ', 'i' || chr(775)), "
        r"'([\p{Lu}\p{Ll}\p{Lt}]''*)Σ(''*)($|[^\p{L}''])', '\1ς\2\3', 'g'))"
    )


TOKENS_SQL = f"""
SELECT file_id, line_no, CAST(pos AS INTEGER) AS pos, token FROM (
  SELECT file_id, line_no, unnest(toks) AS token, unnest(range(0, len(toks))) AS pos
  FROM (SELECT file_id, line_no, regexp_extract_all(line, {WORD_PATTERN_SQL}) AS toks
        FROM text_lines WHERE line IS NOT NULL))
"""

CASED_PAIRS_SQL = f"SELECT token AS key, CAST(1 AS BIGINT) AS one FROM ({TOKENS_SQL})"

FOLDED_PAIRS_SQL = f"SELECT {fold_sql('token')} AS key, CAST(1 AS BIGINT) AS one FROM ({TOKENS_SQL})"

CASED_COUNT_LINES_SQL = f"""
SELECT key AS word, CAST(count(*) AS BIGINT) AS n, key || ': ' || CAST(count(*) AS VARCHAR) AS line
FROM ({CASED_PAIRS_SQL}) GROUP BY key
"""

FOLDED_TOTALS_SQL = f"""
SELECT key, CAST(sum(one) AS BIGINT) AS total FROM ({FOLDED_PAIRS_SQL}) GROUP BY key
"""

FOLDED_COUNTS_SQL = f"""
SELECT key AS word, CAST(count(*) AS BIGINT) AS n FROM ({FOLDED_PAIRS_SQL}) GROUP BY key
"""

FOLDED_COUNT_LINES_SQL = f"""
SELECT word, n, word || ': ' || CAST(n AS VARCHAR) AS line FROM ({FOLDED_COUNTS_SQL})
"""

FOLDED_COUNTS_PER_FILE_SQL = f"""
SELECT file_id, {fold_sql('token')} AS word, CAST(count(*) AS BIGINT) AS n
FROM ({TOKENS_SQL}) GROUP BY 1, 2
"""

WORD_RANKS_SQL = f"""
SELECT word, n, row_number() OVER w AS rank, CAST(sum(n) OVER w AS BIGINT) AS running_n,
       sum(n) OVER w / (sum(n) OVER ())::DOUBLE AS covered
FROM ({FOLDED_COUNTS_SQL})
WINDOW w AS (ORDER BY n DESC, word ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

FILE_KEYWORDS_SQL = f"""
WITH c AS ({FOLDED_COUNTS_PER_FILE_SQL}),
     d AS (SELECT word, count(*) AS files FROM c GROUP BY word),
     s AS (SELECT c.file_id, word, n, files,
                  round(n * ln((SELECT count(*) FROM (SELECT DISTINCT file_id FROM c)) / files), 6) AS score
           FROM c JOIN d USING (word))
SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, n, files, score
FROM s QUALIFY rank <= {defaults.KEYWORDS}
"""

FREQUENT_PHRASES_SQL = f"""
WITH l AS (SELECT regexp_extract_all(line, {WORD_PATTERN_SQL}) AS ws FROM text_lines WHERE line IS NOT NULL),
     p AS (SELECT unnest(ws[1:len(ws) - 1]) AS a, unnest(ws[2:len(ws)]) AS b FROM l WHERE len(ws) > 1),
     q AS (SELECT {fold_sql('a')} AS first, {fold_sql('b')} AS second, count(*) AS n FROM p GROUP BY 1, 2),
     c AS ({FOLDED_COUNTS_SQL})
SELECT first, second, q.n, x.n AS n_first, y.n AS n_second,
       q.n::DOUBLE * (SELECT sum(n) FROM c) / (x.n::DOUBLE * y.n) AS lift
FROM q JOIN c x ON x.word = first JOIN c y ON y.word = second WHERE q.n >= {defaults.PHRASE_MIN_N}
"""

LINE_PROFILE_PER_FILE_SQL = f"""
SELECT file_id,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE line IS NULL) AS BIGINT) AS null_lines,
       CAST(count(*) FILTER (WHERE regexp_full_match(line, '{WHITE_SPACE_CLASS_SQL}*')) AS BIGINT)
         AS blank_lines,
       CAST(count(*) - count(DISTINCT line_no) AS BIGINT) AS repeated_rows,
       CAST(coalesce(max(length(line)), 0) AS BIGINT) AS max_chars
FROM text_lines GROUP BY file_id
"""

TOKEN_TOTALS_PER_FILE_SQL = f"""
WITH t AS (SELECT file_id, token FROM ({TOKENS_SQL})),
     f AS (SELECT DISTINCT file_id FROM text_lines)
SELECT f.file_id,
       CAST(count(t.token) AS BIGINT) AS tokens,
       CAST(count(DISTINCT t.token) AS BIGINT) AS distinct_cased,
       CAST(count(DISTINCT {fold_sql('t.token')}) AS BIGINT) AS distinct_folded
FROM f LEFT JOIN t USING (file_id) GROUP BY f.file_id
"""

CASE_VARIANTS_SQL = f"""
WITH c AS (SELECT token AS form, count(*) AS n FROM ({TOKENS_SQL}) GROUP BY 1),
     g AS (SELECT {fold_sql('form')} AS folded, form, n FROM c)
SELECT folded, form, CAST(n AS BIGINT) AS n,
       CAST(sum(n) OVER (PARTITION BY folded) AS BIGINT) AS folded_n
FROM g QUALIFY count(*) OVER (PARTITION BY folded) >= 2
"""

FOLDED_COUNTS_PER_LANDING_DAY_SQL = f"""
SELECT CAST(timezone('UTC', f.landed_at) AS DATE) AS day, {fold_sql('t.token')} AS word,
       CAST(count(*) AS BIGINT) AS n
FROM ({TOKENS_SQL}) t JOIN text_files f USING (file_id) GROUP BY 1, 2
"""

MERGED_DAILY_COUNTS_SQL = f"""
SELECT greatest(day, DATE '{defaults.KEEP_FROM - timedelta(days=1)}') AS day, word, CAST(sum(n) AS BIGINT) AS n
FROM ({FOLDED_COUNTS_PER_LANDING_DAY_SQL}) GROUP BY 1, 2
"""

FILE_SEARCH_SQL = f"""
WITH e AS (SELECT DISTINCT list_sort(list_distinct(list_transform(regexp_extract_all(word, {WORD_PATTERN_SQL}),
                                                                  lambda w: {fold_sql('w')}))) AS ws
           FROM word_lists WHERE word IS NOT NULL),
     q AS (SELECT array_to_string(ws, ' ') AS query, unnest(ws) AS word FROM e),
     c AS ({FOLDED_COUNTS_PER_FILE_SQL}),
     l AS (SELECT file_id, sum(n)::DOUBLE AS length FROM c GROUP BY 1),
     d AS (SELECT word, count(*) AS f FROM c GROUP BY 1),
     s AS (SELECT query, file_id,
                  round(sum(ln(1 + ((SELECT count(*) FROM l) - f + 0.5::DOUBLE) / (f + 0.5::DOUBLE)) * 2.2::DOUBLE * n
                            / (n + 0.3::DOUBLE + 0.9::DOUBLE * length / (SELECT avg(length) FROM l))), 10) AS score
           FROM q JOIN c USING (word) JOIN d USING (word) JOIN l USING (file_id) GROUP BY 1, 2)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, file_id) AS INTEGER) AS rank, file_id, score
FROM s QUALIFY rank <= {defaults.SEARCH_HITS}
"""

TRENDING_WORDS_SQL = f"""
WITH c AS ({FOLDED_COUNTS_PER_LANDING_DAY_SQL}),
     d AS (SELECT day, sum(n) AS t, sum(sum(n)) OVER (ORDER BY day) AS t_so_far FROM c GROUP BY day),
     w AS (SELECT *, CAST(sum(n) OVER (PARTITION BY word ORDER BY day) AS BIGINT) AS n_so_far FROM c),
     s AS (SELECT day, word, n, n_so_far,
                  round(n * ln((n / t::DOUBLE) / (n_so_far / t_so_far::DOUBLE)), 6) AS score FROM w JOIN d USING (day))
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, n, n_so_far, score
FROM s WHERE score > 0 QUALIFY rank <= {defaults.TRENDING}
"""

SPELLING_SUGGESTIONS_SQL = f"""
WITH w AS (SELECT * FROM ({FOLDED_COUNTS_SQL}) WHERE length(word) >= {defaults.SPELLING_MIN_LENGTH}),
     p AS (SELECT *, unnest(range(1, length(word) + 1)) AS i FROM w),
     d AS (SELECT word, n, i, substring(word, 1, i - 1) || substring(word, i + 1) AS rest FROM p),
     e AS (SELECT a.word, a.n, b.word AS other, b.n AS other_n FROM d a JOIN d b USING (rest, i)
           UNION ALL SELECT a.word, a.n, b.word, b.n FROM d a JOIN w b ON a.rest = b.word
           UNION ALL SELECT a.word, a.n, b.word, b.n FROM w a JOIN d b ON a.word = b.rest)
SELECT word, n, other AS suggestion, other_n AS suggestion_n FROM e WHERE other_n >= {defaults.SPELLING_RATIO} * n
QUALIFY row_number() OVER (PARTITION BY word ORDER BY other_n DESC, other) = 1
"""

FRAMED_COUNT_LINES_PER_DAY_SQL = f"""
SELECT day, word || ': ' || CAST(n AS VARCHAR) AS value, true AS framed
FROM ({FOLDED_COUNTS_PER_LANDING_DAY_SQL})
"""

STOP_LIST_SQL = f"""
SELECT DISTINCT word FROM (
  SELECT {fold_sql(f"regexp_replace(word, '^{WHITE_SPACE_CLASS_SQL}+|{WHITE_SPACE_CLASS_SQL}+$', '', 'g')")}
         AS word
  FROM word_lists WHERE list_name = 'stop')
WHERE word IS NOT NULL AND length(word) > 0
"""

FLAGGED_TOKENS_SQL = f"""
SELECT file_id, line_no, pos, {fold_sql('token')} AS token,
       {fold_sql('token')} IN (SELECT word FROM ({STOP_LIST_SQL})) AS listed
FROM ({TOKENS_SQL})
"""

LISTED_WORD_COUNTS_SQL = f"""
SELECT s.word, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM ({STOP_LIST_SQL}) s LEFT JOIN ({FOLDED_COUNTS_SQL}) c USING (word)
"""

UNLISTED_COUNT_LINES_SQL = f"""
SELECT word, n, line FROM ({FOLDED_COUNT_LINES_SQL})
WHERE word NOT IN (SELECT word FROM ({STOP_LIST_SQL}))
"""

CHECKED_CLEAN_LINES_SQL = r"""
WITH d AS (SELECT DISTINCT file_id, line_no, line FROM text_lines),
     known AS (SELECT file_id, path FROM text_files
               UNION ALL SELECT 4096, NULL WHERE 4096 NOT IN (SELECT file_id FROM text_files))
SELECT d.file_id, d.line_no,
       CASE WHEN d.line_no = 1
            THEN regexp_replace(regexp_replace(d.line, '\r$', ''), '^\x{FEFF}', '')
            ELSE regexp_replace(d.line, '\r$', '') END AS value,
       known.path
FROM d JOIN known USING (file_id) WHERE d.line IS NOT NULL
"""

LINES_WITHOUT_CR_SQL = """
SELECT line AS value FROM text_lines WHERE line IS NOT NULL AND NOT contains(line, chr(13))
"""

FRAMED_LINES_SQL = f"SELECT value, true AS framed FROM ({LINES_WITHOUT_CR_SQL})"

SIDECAR_LINES_SQL = f"""
SELECT * FROM (VALUES (1, '{defaults.HEADER}'), (2, 'thanks for reading,'),
                      (3, '{defaults.SIGNATURE}')) AS t(n, line)
"""

SEED_MESSAGE_SQL = (
    f"SELECT '{defaults.HEADER}' || chr(10) || 'thanks for reading,' || chr(10) "
    f"|| '{defaults.SIGNATURE}' AS message"
)
