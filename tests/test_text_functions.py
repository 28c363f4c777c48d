"""Tokenizer, case folding and line helpers on hand-made odd lines."""

import regex
from pyspark.sql import functions as F

from linewise.functions.text import (
    fold_case, format_count, is_blank, strip_final_cr, strip_leading_bom, tokens,
    trim_white_space,
)

LINES = [
    None,
    "",
    "   ",
    "don't stop",
    "it’s curly",            # curly apostrophe separates
    "naïve café",
    "x_y-z 3.14",
    "\u0663\u0664 \u00bd \u00b2",  # Arabic-Indic digits, a fraction, a superscript
    "\ufeffhello\r",
    "emoji \U0001F600 gap",
    "e\u0301t\u00e9",  # a combining acute splits the word; a precomposed letter does not
    "İz ΟΔΟΣ ẞ",
    "tab\tseparated\tfields",
    "''",
]

WORD = regex.compile(r"[\p{L}\p{N}_']+")


def _collect(spark, expr):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(LINES)], "i INT, s STRING")
    return {r["i"]: r["v"] for r in df.select("i", expr.alias("v")).collect()}


def test_tokens_match_brute_force(spark):
    got = _collect(spark, tokens("s"))
    for i, s in enumerate(LINES):
        if s is None:
            assert got[i] is None
        else:
            assert got[i] == WORD.findall(s), (i, s)


def test_tokens_specific_cases(spark):
    got = _collect(spark, tokens("s"))
    assert got[3] == ["don't", "stop"]
    assert got[4] == ["it", "s", "curly"]
    assert got[6] == ["x_y", "z", "3", "14"]
    assert got[7] == ["\u0663\u0664", "\u00bd", "\u00b2"]
    assert got[8] == ["hello"]
    assert got[10] == ["e", "t\u00e9"]
    assert got[13] == ["''"]


def test_fold_case_after_tokenizing(spark):
    df = spark.createDataFrame([("İz",), ("ΟΔΟΣ",), ("ẞ",), ("ABC",)], "w STRING")
    got = [r[0] for r in df.select(fold_case("w")).collect()]
    assert got == ["i\u0307z", "\u03bf\u03b4\u03bf\u03c2", "\u00df", "abc"]


def test_format_count_keeps_word_literal(spark):
    df = spark.createDataFrame([("%s{}", 3), ("a", 10_000_000_000)], "w STRING, n BIGINT")
    got = [r[0] for r in df.select(format_count("w", "n")).collect()]
    assert got == ["%s{}: 3", "a: 10000000000"]


def test_line_helpers(spark):
    df = spark.createDataFrame(
        [("a\r",), ("a\rb",), ("a\r\r",), ("\ufeffx",), ("x\ufeff",), ("  t\t",), ("\t \u3000",), ("",)],
        "s STRING",
    )
    rows = df.select(strip_final_cr("s"), strip_leading_bom("s"), trim_white_space("s"), is_blank("s")).collect()
    assert [r[0] for r in rows] == ["a", "a\rb", "a\r", "\ufeffx", "x\ufeff", "  t\t", "\t \u3000", ""]
    assert [r[1] for r in rows] == ["a\r", "a\rb", "a\r\r", "x", "x\ufeff", "  t\t", "\t \u3000", ""]
    assert [r[2] for r in rows] == ["a", "a\rb", "a", "\ufeffx", "x\ufeff", "t", "", ""]
    assert [r[3] for r in rows] == [False, False, False, False, False, False, True, True]


def test_null_line_yields_no_tokens_when_exploded(spark):
    df = spark.createDataFrame([(None,), ("",), ("a b",)], "s STRING")
    assert df.select(F.explode(tokens("s"))).count() == 2


def test_fold_case_ignores_the_jvm_locale(tmp_path):
    import os
    import subprocess
    import sys

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = tmp_path / "fold.py"
    script.write_text(
        "import sys\n"
        f"sys.path.insert(0, {root!r})\n"
        "from pyspark.sql import SparkSession\n"
        "from linewise.functions.text import fold_case\n"
        "spark = (SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')\n"
        "         .config('spark.driver.extraJavaOptions', '-Duser.language=tr -Duser.country=TR')\n"
        "         .getOrCreate())\n"
        "df = spark.createDataFrame([('\\u0130z',), ('I\\u015eIK',), ('TITLE',)], 'w STRING')\n"
        "print('|'.join(r[0] for r in df.select(fold_case('w')).collect()))\n"
        "spark.stop()\n"
    )
    done = subprocess.run([sys.executable, str(script)], capture_output=True, text=True, timeout=600, check=True)
    assert done.stdout.strip().splitlines()[-1] == "i\u0307z|i\u015fik|title"
