"""Parameters of the named queries, in one place."""

from __future__ import annotations

from datetime import date, datetime, timezone

# Header and signature of framed outputs and sidecars.
HEADER = "word counts"
SIGNATURE = "linewise"

# Word list used by the stop-word queries.
STOP_LIST = "stop"

# Frequent words: report words with at least PHI of all tokens, with
# estimates at most ERROR * N above the exact counts.
FREQUENT_PHI = 0.001
FREQUENT_ERROR = 0.0001

# The incremental word count merges files landed at or after this instant.
UPSERT_CUTOFF = datetime(2026, 1, 9, tzinfo=timezone.utc)

# Files whose lines always belong to the first load and always count as known.
ALWAYS_KNOWN_FILES = (4096,)

# Fixed-size batches of elements.
BATCH_SIZE = 25

# Partitions for spreading rows before a slow step.
RESHUFFLE_PARTITIONS = 64

# External calls.
TIMEOUT_MS = 10_000
MAX_ATTEMPTS = 3
CALL_CONCURRENCY = 16

# Rows per micro-batch when a stream must bound its batches.
STREAM_MAX_ROWS = 10_000

# Streams that share the work when a table makes very many small micro-batches.
STREAMS = 8

# Keywords reported per file, and how often a phrase must occur to be reported.
KEYWORDS = 10
PHRASE_MIN_N = 5

# How long after its end an hour's records still count as on time.
LATE_AFTER_HOURS = 1

# Where the records of the feed come from.
FEED_SOURCES = ("left", "right", "side")

# Silences reported per source of the feed, and how long a record waits for its answer.
SILENCES = 10
ANSWER_WITHIN_DAYS = 1

# Words reported per landing day as rising.
TRENDING = 20

# Landing days before this one share a merged set of word counts.
KEEP_FROM = date(2026, 1, 9)

# A word may be a misspelling of one this many times as frequent; shorter words are left alone.
SPELLING_RATIO = 10
SPELLING_MIN_LENGTH = 4

# Files reported per search.
SEARCH_HITS = 10
