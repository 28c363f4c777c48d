"""Command line: running lower-cased word counts over text files landing in a folder.

``--watch FOLDER --table PATH --checkpoint PATH [--glob '*.txt']
[--max-files N] [--every '1 minute' | --once]``

Each file is read once (the checkpoint records it), counts are kept in the
state store and every micro-batch writes the words it changed to the
table; a restart with the same checkpoint resumes without loss or double
counting.  ``--once`` processes what has landed and stops.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from linewise.sources.text import stream_text_lines
from linewise.streaming import jobs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Running word counts over landing text files.")
    parser.add_argument("--watch", required=True, help="folder that text files land in")
    parser.add_argument("--table", required=True, help="folder of the count table")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder of the query")
    parser.add_argument("--glob", default="*.txt", help="names of the files to read")
    parser.add_argument("--max-files", type=int, default=1000, help="files per micro-batch")
    parser.add_argument("--every", default="1 minute", help="micro-batch interval")
    parser.add_argument("--once", action="store_true", help="process what has landed, then stop")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("linewise-stream-wordcount").getOrCreate()
    table = jobs.word_count_table(args.table)
    lines = stream_text_lines(spark, args.watch, glob=args.glob, max_files_per_trigger=args.max_files)
    writer = jobs.start_word_counts(lines, table, line="value")
    if args.once:
        jobs.run_until_done(writer, args.checkpoint)
        return
    jobs.start_every(writer, args.checkpoint, args.every).awaitTermination()


if __name__ == "__main__":
    main()
