"""Word-count jobs: text files in, ``<word>: <n>`` text shards out.

One plan per job: read lines -> tokenize -> (lower-case) -> partial count
-> one exchange -> final count -> format -> write.  Paths and decoration
are arguments bound when the job is launched:

* ``plain``          -- the count lines only;
* ``footer``         -- every shard ends with a blank line, the thanks line
  and a signature;
* ``header_footer``  -- every shard also starts with a header line;
* ``sidecar``        -- plain shards plus ``<output>.meta`` holding the
  header, the thanks line and the signature, written after the data.

A run refuses a prefix that holds an earlier output unless it is told to
overwrite it.  Words never contain ':' or a space, so a count line splits back
at its last ': '.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators.words import word_count_lines
from linewise.sinks.text import (
    footer_lines,
    read_framed,
    write_text_framed,
    write_text_shards,
)
from linewise.sources.collections import THANKS_LINE
from linewise.sources.text import read_text_lines

PLAIN, FOOTER, HEADER_FOOTER, SIDECAR = "plain", "footer", "header_footer", "sidecar"


@dataclass(frozen=True)
class Layout:
    """How the counts are written."""

    kind: str = PLAIN
    header: str = ""
    signature: str = ""
    shipped_file: str | None = None

    def frame(self) -> tuple[list[str], list[str]]:
        if self.kind == FOOTER:
            return [], footer_lines(self.signature)
        if self.kind == HEADER_FOOTER:
            return [self.header], footer_lines(self.signature)
        return [], []


def write_counts(counts: DataFrame, output: str, layout: Layout, *,
                 mode: str = "errorifexists") -> None:
    """Write the ``line`` column of ``counts`` under ``output`` in ``layout``.

    An existing output (and sidecar) is refused unless ``mode`` is
    ``"overwrite"``.
    """
    spark = counts.sparkSession
    if layout.kind in (PLAIN, SIDECAR):
        write_text_shards(counts, output, column="line", mode=mode)
    elif layout.kind in (FOOTER, HEADER_FOOTER):
        header, footer = layout.frame()
        write_text_framed(counts, output, header=header, footer=footer, column="line", mode=mode)
    else:
        raise ValueError(f"unknown layout {layout.kind!r}")
    if layout.kind == SIDECAR:
        write_worker_sidecar(spark, output, layout.header, layout.signature,
                             shipped_file=layout.shipped_file, mode=mode)


def write_worker_sidecar(spark: SparkSession, output: str, header: str, signature: str,
                         *, shipped_file: str | None = None,
                         mode: str = "errorifexists") -> str:
    """Write ``<output>.meta`` from one seed element inside a task.

    With ``shipped_file`` the file is shipped to the workers and the task
    that makes the message opens and reads it first; a missing file fails
    the task (and the job) before any sidecar is written.  The file's
    content goes nowhere: not into the message, not into any log.
    """
    target = output.rstrip("/") + ".meta"
    name = None
    if shipped_file is not None:
        spark.sparkContext.addFile(shipped_file)
        name = shipped_file.rstrip("/").rsplit("/", 1)[-1]

    message = [header, THANKS_LINE, signature]

    def make_message(batches):
        import os

        import pandas as pd
        from pyspark import SparkFiles

        for _ in batches:
            if name is not None:
                local = SparkFiles.get(name)
                if not os.path.isfile(local):
                    raise FileNotFoundError(f"shipped file {name} is missing on the worker")
                with open(local, "rb") as handle:
                    handle.read()
            yield pd.DataFrame({"value": message})

    seed = spark.range(0, 1, 1, 1)
    lines = seed.mapInPandas(make_message, "value STRING")
    lines.coalesce(1).write.mode(mode).text(target)
    return target


def wordcount(spark: SparkSession, input_pattern: str, output: str, *, fold: bool = True,
              layout: Layout = Layout(), root: str | None = None,
              recursive: bool = False, overwrite: bool = False) -> DataFrame:
    """Run a word count from text files to text shards; returns the counts plan.

    ``fold`` lower-cases tokens after tokenizing; without it, case is kept
    and 'Tigol', 'tigol' and 'TIGOL' are three words.  ``output`` is
    required.  With ``recursive``, ``input_pattern`` is a folder whose
    whole tree is read.  An existing output is refused unless
    ``overwrite`` is set, which replaces it.  The returned DataFrame is the
    (lazy) ``word, n, line`` plan that was written.
    """
    if not output:
        raise ValueError("an output prefix is required")
    lines = read_text_lines(spark, input_pattern, root=root, recursive=recursive)
    counts = word_count_lines(lines, "value", fold=fold)
    write_counts(counts, output, layout, mode="overwrite" if overwrite else "errorifexists")
    return counts


def read_counts(spark: SparkSession, output: str, layout: Layout = Layout()) -> DataFrame:
    """Read written counts back as ``word, n, line``."""
    if layout.kind in (FOOTER, HEADER_FOOTER):
        header, footer = layout.frame()
        lines = read_framed(spark, output, header=header, footer=footer).select(
            F.col("value").alias("line")
        )
    else:
        lines = spark.read.text(output, lineSep="\n").select(F.col("value").alias("line"))
    parsed = F.regexp_extract("line", r"^(.*): (\d+)$", 1)
    return lines.select(
        parsed.alias("word"),
        F.regexp_extract("line", r"^(.*): (\d+)$", 2).cast("bigint").alias("n"),
        "line",
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Command line: ``--input PATTERN --output PREFIX [--cased] [--layout ...]``."""
    parser = argparse.ArgumentParser(description="Count words of text files.")
    parser.add_argument("--input", required=True, help="file or glob pattern to read")
    parser.add_argument("--output", required=True, help="output prefix (a folder)")
    parser.add_argument("--recursive", action="store_true",
                        help="read every file below the --input folder")
    parser.add_argument("--cased", action="store_true", help="keep case instead of folding")
    parser.add_argument("--layout", default=PLAIN,
                        choices=[PLAIN, FOOTER, HEADER_FOOTER, SIDECAR])
    parser.add_argument("--header", default="")
    parser.add_argument("--signature", default="")
    parser.add_argument("--shipped-file", default=None)
    parser.add_argument("--overwrite", action="store_true",
                        help="replace an existing output instead of failing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("linewise-wordcount").getOrCreate()
    layout = Layout(args.layout, args.header, args.signature, args.shipped_file)
    wordcount(spark, args.input, args.output, fold=not args.cased, layout=layout,
              recursive=args.recursive, overwrite=args.overwrite)


if __name__ == "__main__":
    main()
