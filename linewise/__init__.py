"""linewise: text and record pipelines as plain functions over Spark DataFrames.

The package turns the classic word-count and record-handling pipelines into
DataFrame plans that Catalyst can optimise:

* ``functions``  -- Column expressions: tokenizer, Unicode case folding,
  ``<word>: <n>`` formatting, runtime value types and audit lines.
* ``sources``    -- readers for tables, landed text files and generated
  collections (ranges, mixed-type collections, seed elements).
* ``sinks``      -- text shard writers, framed writers (header and footer per
  shard) and sidecar files.
* ``operators``  -- word counts, routing to tagged outputs, merges, batching
  with hooks, external calls with retries, shipped word lists and sketches.
* ``plans``      -- end-to-end jobs and named queries over the input tables.
* ``streaming``  -- the same operators as Structured Streaming jobs with
  checkpoints, idempotent sinks and restarts.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
