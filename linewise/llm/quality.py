"""Quality rules learned from labelled documents: an ordered list of threshold conditions.

Each rule is a conjunction such as ``symbol_share > 0.1 AND upper_share > 0.4``
that marks low quality.  Rules are learned one after another (sequential
covering): one grows condition by condition on part of the examples, is pruned
on the rest, and what it covers is set aside before the next.  The list becomes
one conditional Spark expression.
"""

from __future__ import annotations

from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.llm.storage import computed

WORD = r"[^\x20\x09-\x0D]++"
#: Statistics that rules may test, as shares so that length alone decides nothing.
MEASURES = {
    "mean_word": "word_chars / n_words",
    "symbol_share": "n_symbols / n_words",
    "dup_line_share": "n_dup_lines / n_lines",
    "repeat_share": "n_repeat_words / n_words",
    "upper_share": "n_upper / word_chars",
    "mark_share": "n_marks / n_words",
}
_PLACE = (1 << 27) - 1  # the low bits of a window's code hold its place, the others its hash


class Test(NamedTuple):
    measure: str
    above: bool
    threshold: float

    def holds(self, row: dict[str, float]) -> bool:
        return (row[self.measure] > self.threshold) == self.above

    def column(self) -> Column:
        value = F.col(self.measure)
        return value > self.threshold if self.above else value <= self.threshold


Rule = list[Test]


def _repeat_words(windows: Column, words: Column) -> Column:
    """Words in 3-word windows found twice or more, from the windows' sorted codes."""
    def same(a: Column, b: Column) -> Column:
        x, y = (v.bitwiseAND(F.lit(_PLACE)).cast("int") for v in (a, b))
        return F.when(F.shiftright(a, 27) == F.shiftright(b, 27), (F.get(words, x) == F.get(words, y)) & (
            F.get(words, x + 1) == F.get(words, y + 1)) & (F.get(words, x + 2) == F.get(words, y + 2))).otherwise(False)

    return F.filter(windows, lambda v, i: F.coalesce(same(v, F.get(windows, i + 1)), F.lit(False))
                    | F.coalesce(same(v, F.get(windows, i - 1)), F.lit(False)))


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with counts over each whole text, and the MEASURES made of them.

    Counts: ``n_words`` and ``word_chars`` (code points in words), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_upper`` (A to Z), ``n_marks`` (``!?``), ``n_lines`` with a word,
    ``n_dup_lines`` (such lines equal to an earlier one), ``n_repeat_words``
    (words in 3-word windows found twice or more).  All are 0 for a null or
    empty text, and so are the measures.  Earlier columns of these names are
    replaced.
    """
    counts = ("n_words", "word_chars", "n_symbols", "n_upper", "n_marks", "n_lines", "n_dup_lines", "n_repeat_words")
    text, t = F.coalesce(docs[text_col], F.lit("")), F.col("text")
    without = lambda chars: F.length(t) - F.length(F.regexp_replace(t, chars, ""))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns if c not in (*counts, *MEASURES)]).alias("row"),
                       text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    word = lambda i: F.get("words", i)
    codes = F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.shiftleft(
        F.xxhash64(word(i), word(i + 1), word(i + 2)), 27).bitwiseOR(i.cast("bigint")))
    lines = F.filter(F.split(t, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select("row", "words", F.size("words").alias("n_words"), F.when(
        F.size("words") >= 3, F.sort_array(codes)).otherwise(F.array().cast("array<bigint>")).alias("codes"),
        (F.length(t) - without(r"[\x20\x09-\x0D]++")).alias("word_chars"), without("[#*$%&|<>]++").alias("n_symbols"),
        without("[A-Z]++").alias("n_upper"), without("[!?]++").alias("n_marks"), lines.alias("lines"))
    rows = rows.select("*", _repeat_words(F.col("codes"), F.col("words")).alias("repeated"), F.size("lines").alias("n_lines"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"))
    rows = rows.withColumn("starts", F.array_sort(F.transform("repeated", lambda v: v.bitwiseAND(F.lit(_PLACE)))))
    covered = F.aggregate("starts", F.struct(F.lit(-3).cast("bigint").alias("last"), F.lit(0).cast("bigint").alias("sum")),
                          lambda s, x: F.struct(x.alias("last"), (s["sum"] + F.least(F.lit(3), x - s["last"])).alias("sum")),
                          lambda s: s["sum"])
    rows = rows.withColumn("n_repeat_words", covered).select("row.*", *[F.col(c).cast("bigint").alias(c) for c in counts])
    return computed(rows).select("*", *[F.coalesce(F.try_divide(*[F.col(x) for x in m.split(" / ")]), F.lit(0.0)).alias(name)
                              for name, m in MEASURES.items()])


def _gain(rows: list[tuple[dict, bool]], test: Test, positives: int, negatives: int) -> float:
    hits = [bad for row, bad in rows if test.holds(row)]
    p, n = sum(hits), len(hits) - sum(hits)
    return p * (log2(p / (p + n)) - log2(positives / (positives + negatives))) if p else 0.0


def _precision(rule: Rule, rows: list[tuple[dict, bool]]) -> tuple[float, int]:
    """Laplace-corrected share of low quality among covered rows, and how many rows those are."""
    hits = [bad for row, bad in rows if all(t.holds(row) for t in rule)]
    return (sum(hits) + 1) / (len(hits) + 2), len(hits)


def learn_rules(rows: list[tuple[dict[str, float], bool]], min_precision: float = 0.98, min_rows: int = 5,
                max_tests: int = 3, cuts: int = 24) -> list[Rule]:
    """Rules for the rows marked true (low quality), surest coverage first.

    Every third row is kept for pruning.  A rule is taken if, over all rows
    left, at least ``min_precision`` of those it covers are of low quality and
    it covers ``min_rows``; if one falls short, the measure it began with is given up.
    """
    rules: list[Rule] = []
    measures = list(MEASURES)  # those whose rules have not fallen short yet
    while measures and any(bad for _, bad in rows):
        grow, prune = [r for i, r in enumerate(rows) if i % 3], rows[::3]
        rule: Rule = []
        while len(rule) < max_tests:
            bad = sum(b for _, b in grow)
            if not bad or bad == len(grow):
                break
            tests = []
            for m in measures:
                values = sorted({row[m] for row, _ in grow})
                step = max(1, len(values) // cuts)
                # Midway between two values, so that a rule doesn't hang on one example.
                tests += [Test(m, above, (a + b) / 2) for a, b in zip(values[::step], values[step::step]) for above in (True, False)]
            best = max(tests, key=lambda t: _gain(grow, t, bad, len(grow) - bad), default=None)
            if best is None or _gain(grow, best, bad, len(grow) - bad) <= 0:
                break
            rule.append(best)
            grow = [r for r in grow if best.holds(r[0])]
        pruned = list(rule)
        while len(pruned) > 1 and _precision(pruned[:-1], prune)[0] >= _precision(pruned, prune)[0]:
            pruned.pop()

        def good(r: Rule) -> bool:
            share, covered = _precision(r, rows)
            return covered >= min_rows and share >= min_precision * (covered + 1) / (covered + 2)

        rule = next((r for r in (pruned, rule) if r and good(r)), [])
        if not rule:
            measures = [m for m in measures if m != pruned[0].measure] if pruned else []
            continue
        rules.append(rule)
        rows = [r for r in rows if not all(t.holds(r[0]) for t in rule)]
    return rules


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", quality_col: str = "quality",
        max_examples: int = 4_000, **options) -> list[Rule]:
    """Learn rules from documents whose ``quality`` is 0 (low) or 1 in ``labels``.

    At most ``max_examples`` labels are drawn, those whose ids have the
    smallest hashes; only those documents' measures reach the driver.  Rows
    with nulls are left out.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(quality_col).alias("quality")).dropna().dropDuplicates(["id"])
    drawn = labels.orderBy(F.xxhash64("id"), "id").limit(max_examples)
    # The draw is small by construction, so the documents' texts stay where they are.
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "id")
    rows = with_statistics(known).select("id", "quality", *MEASURES).collect()
    return learn_rules([(r.asDict(), r.quality == 0) for r in sorted(rows, key=lambda r: (r.id, r.mean_word))], **options)


def verdict(rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that holds for a row's measures; 0 if none does."""
    chosen = F.lit(0)
    for number, rule in reversed(list(enumerate(rules, 1))):
        holds = rule[0].column()
        for test in rule[1:]:
            holds = holds & test.column()
        chosen = F.when(holds, number).otherwise(chosen)
    return chosen


def too_short_or_repetitive(min_words: int = 50, repeat_percent: int = 50) -> Column:
    """Whether a text has few words, or mostly words in repeated windows."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))
