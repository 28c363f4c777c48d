"""Named record queries over a folder of input tables.

Every function takes ``(spark, tables_dir)`` and reads ``elements`` (or
``element_feed``) from that folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.values import BIGINT, STRING, VOID
from linewise.operators import batching, merge, records, routing, timeline
from linewise.operators.flatmap import flat_map_rows as run_flat_map
from linewise.operators.flatmap import tab_fields
from linewise.operators.redistribute import reshuffle as spread
from linewise.operators.redistribute import spread_scan
from linewise.plans import defaults
from linewise.session import fresh_dir
from linewise.sources.collections import create_range as make_range
from linewise.sources.collections import mixed_collection
from linewise.sources.tables import read_table

log = logging.getLogger("linewise.records")


def _elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "elements")


def create_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integers 0 .. (rows of elements - 1), generated inside the tasks."""
    end = _elements(spark, tables_dir).count()
    return make_range(spark, 0, end, 1)


def create_mixed_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every element with its value as text and its runtime type."""
    return mixed_collection(_elements(spark, tables_dir))


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All elements and all feed records in one table, duplicates kept."""
    return merge.union_origins(
        {"elements": _elements(spark, tables_dir),
         "element_feed": read_table(spark, tables_dir, "element_feed")},
        {"elements": "element_id", "element_feed": "record_id"},
    )


def union_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer values and text values merged without coercion, typed."""
    el = _elements(spark, tables_dir)
    return merge.union_typed([(el, "value_int"), (el, "value_str")], "element_id")


def union_audit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements per collection and runtime type."""
    return merge.type_counts(_elements(spark, tables_dir))


def reshuffle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All elements spread evenly over a fixed number of partitions."""
    return spread(_elements(spark, tables_dir), defaults.RESHUFFLE_PARTITIONS)


def flat_map_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per non-blank TAB-separated field of every text line."""
    lines = spread_scan(read_table(spark, tables_dir, "text_lines"))
    return run_flat_map(
        lines, tab_fields, "file_id BIGINT, line_no BIGINT, idx INT, field STRING",
        inputs=["line"], keep=["file_id", "line_no"],
    )


_ORDER = ("position", "element_id")


def collect_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive batches of 25 elements per collection, in position order."""
    return batching.collect_batches(
        _elements(spark, tables_dir), key="collection", order=_ORDER,
        id_col="element_id", size=defaults.BATCH_SIZE,
    )


def batch_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, integer count and exact integer sum of every batch of 25."""
    return batching.batch_sums(
        _elements(spark, tables_dir), key="collection", order=_ORDER,
        value="value_int", size=defaults.BATCH_SIZE,
    )


def audit_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit rows ``Rx: <value> (<type>)`` of every element; the elements are passed on."""
    _, audit_rows = merge.audited(_elements(spark, tables_dir), fresh_dir(spark, "audited"))
    return audit_rows


def merge_mixed_logged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collections 'numbers' and 'mixed' merged, each element typed and logged."""
    el = _elements(spark, tables_dir)
    parts = [el.filter(F.col("collection") == c) for c in ("numbers", "mixed")]
    return merge.merge_logged(parts)


def _all_outputs(tagged: DataFrame, declared: list[str]) -> DataFrame:
    """Deliver every declared output in one pass; returns the rows of all of them."""
    outs = routing.deliver(tagged, declared, fresh_dir(tagged.sparkSession, "outputs"))
    return merge.union_all(list(outs.values()))


def route_tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements to 'even', 'odd' and 'main' (odd values go to both), 'nothing' empty."""
    rules = {"even": routing.is_even(), "odd": routing.is_odd(),
             "main": routing.is_odd(), "nothing": None}
    el = _elements(spark, tables_dir).select("element_id", "value_int")
    return _all_outputs(routing.route_tagged(el, rules), list(rules))


def route_exclusive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each element to exactly one of 'even', 'odd', 'text', 'none'; 'main' stays empty."""
    v = F.col("value_int")
    rules = {
        "main": None,
        "even": v.isNotNull() & routing.is_even(),
        "odd": v.isNotNull() & routing.is_odd(),
        "text": F.col("value_str").isNotNull(),
        "none": v.isNull() & F.col("value_str").isNull(),
    }
    el = _elements(spark, tables_dir).select("element_id", "value_int", "value_str")
    tagged = routing.route_exclusive(el, rules).select("element_id", "tag")
    return _all_outputs(tagged, list(rules)).select("element_id", "tag")


def _logged_outputs(tagged: DataFrame, declared: list[str]) -> DataFrame:
    """Every output delivered, its 'Rx: <value_int> (bigint)' lines given to its consumer."""
    log = F.concat(F.lit("Rx: "), F.col("value_int").cast("string"), F.lit(f" ({BIGINT})"))
    consumed = routing.consume_each(tagged, log)
    return _all_outputs(consumed.drop("log"), declared)


def route_overlapping_logged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parity routing with overlapping 'main' and 'odd', each output logged."""
    el = _elements(spark, tables_dir).select("element_id", "value_int")
    rules = routing.parity_router()
    return _logged_outputs(routing.route_tagged(el, rules), list(rules))


def route_exclusive_logged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parity routing to 'even' or 'odd' only; the declared 'main' stays empty."""
    el = _elements(spark, tables_dir).select("element_id", "value_int")
    rules = {"main": None, "even": routing.is_even(), "odd": routing.is_odd()}
    return _logged_outputs(routing.route_exclusive(el, rules), list(rules))


def route_write_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parity routing written to one folder per declared tag, read back."""
    el = _elements(spark, tables_dir).select("element_id", "value_int")
    rules = {**routing.parity_router(), "none": None}
    return _all_outputs(routing.route_tagged(el, rules), list(rules))


def route_by_value_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements routed by runtime type, with counts per declared output."""
    return routing.routed_counts(_elements(spark, tables_dir), [BIGINT, STRING, VOID, "double"])


def route_write_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements routed by runtime type, one folder per declared type, read back.

    The declared 'double' output is never reached and is still a readable,
    empty folder.
    """
    el = _elements(spark, tables_dir).select("element_id", "value_int", "value_str")
    rules = routing.value_type_router()
    return _all_outputs(routing.route_exclusive(el, rules), list(rules))


def routed_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact sums of the integers routed to 'main', 'even' and 'odd'."""
    el = _elements(spark, tables_dir).filter(F.col("value_int").isNotNull())
    return routing.routed_sums(el, routing.parity_router())


def element_sums_per_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection: elements, integer elements and their exact sum."""
    return records.integer_sums(_elements(spark, tables_dir), ["collection"])


def bundle_buffers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements passed through while each processing batch buffers and logs its values."""
    el = _elements(spark, tables_dir)
    return batching.process_bundles(el.withColumn("_v", F.coalesce(
        F.col("value_int").cast("string"), F.col("value_str"))), value="_v").drop("_v")


def bundle_buffer_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The buffers of the processing batches as a table, one row per batch."""
    el = _elements(spark, tables_dir)
    return batching.bundle_log(
        el.withColumn("_v", F.coalesce(F.col("value_int").cast("string"), F.col("value_str"))),
        id_col="element_id", value="_v",
    )


def lifecycle_buffers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements passed through while each function instance buffers until teardown."""
    el = _elements(spark, tables_dir)
    return batching.process_with_lifecycle(el.withColumn("_v", F.coalesce(
        F.col("value_int").cast("string"), F.col("value_str"))), value="_v").drop("_v")


def feed_side_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record of the main feeds with the side value in force when it was produced."""
    return timeline.with_side_values(read_table(spark, tables_dir, "element_feed"))


def feed_silences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten longest silences of each feed source."""
    return timeline.silences(read_table(spark, tables_dir, "element_feed"), defaults.SILENCES)


# Expected results as DuckDB SQL for the queries above, over views named after the
# tables.  Parity is taken as ((v % 2) + 2) % 2, since % keeps the sign.

VALUE_TEXT_SQL = "coalesce(CAST(value_int AS VARCHAR), value_str)"
VALUE_TYPE_SQL = (
    "CASE WHEN value_int IS NOT NULL THEN 'bigint' "
    "WHEN value_str IS NOT NULL THEN 'string' ELSE 'void' END"
)
AUDIT_LINE_SQL = (
    f"'Rx: ' || coalesce({VALUE_TEXT_SQL}, 'null') || ' (' || {VALUE_TYPE_SQL} || ')'"
)
EVEN_SQL = "(((value_int % 2) + 2) % 2 = 0)"
ODD_SQL = "(((value_int % 2) + 2) % 2 = 1)"

RANGE_SQL = """
SELECT CAST(value AS BIGINT) AS value
FROM (SELECT unnest(range(0, (SELECT count(*) FROM elements))) AS value)
"""

MIXED_COLLECTION_SQL = f"""
SELECT element_id, collection, position, {VALUE_TEXT_SQL} AS value, {VALUE_TYPE_SQL} AS value_type
FROM elements
"""

UNION_ORIGINS_SQL = """
SELECT 'elements' AS origin, element_id AS id, value_int, value_str FROM elements
UNION ALL
SELECT 'element_feed' AS origin, record_id AS id, value_int, value_str FROM element_feed
"""

TYPED_UNION_SQL = """
SELECT element_id, CAST(value_int AS VARCHAR) AS value, 'bigint' AS value_type
FROM elements WHERE value_int IS NOT NULL
UNION ALL
SELECT element_id, value_str AS value, 'string' AS value_type
FROM elements WHERE value_str IS NOT NULL
"""

TYPE_COUNTS_SQL = f"""
SELECT collection, {VALUE_TYPE_SQL} AS value_type, CAST(count(*) AS BIGINT) AS n
FROM elements GROUP BY 1, 2
"""

ALL_ELEMENTS_SQL = "SELECT * FROM elements"

TAB_FIELDS_SQL = r"""
SELECT file_id, line_no, idx, field FROM (
  SELECT file_id, line_no, CAST(idx AS INTEGER) AS idx, regexp_replace(piece, '\r$', '') AS field
  FROM (SELECT file_id, line_no, unnest(parts) AS piece, unnest(range(0, len(parts))) AS idx
        FROM (SELECT file_id, line_no, string_split(line, chr(9)) AS parts
              FROM text_lines WHERE line IS NOT NULL)))
WHERE replace(field, ' ', '') <> ''
"""

_NUMBERED_SQL = """
SELECT *, row_number() OVER (PARTITION BY collection ORDER BY position, element_id) - 1 AS rn
FROM elements
"""

BATCHES_SQL = f"""
SELECT collection, CAST(rn // 25 AS BIGINT) AS batch, CAST(count(*) AS INTEGER) AS size,
       arg_min(element_id, rn) AS first_id, arg_max(element_id, rn) AS last_id,
       list(element_id ORDER BY rn) AS ids
FROM ({_NUMBERED_SQL}) GROUP BY 1, 2
"""

BATCH_SUMS_SQL = f"""
SELECT collection, CAST(rn // 25 AS BIGINT) AS batch, CAST(count(*) AS INTEGER) AS size,
       CAST(count(value_int) AS INTEGER) AS n_int,
       CAST(coalesce(sum(CAST(value_int AS HUGEINT)), 0) AS DECIMAL(38,0)) AS total
FROM ({_NUMBERED_SQL}) GROUP BY 1, 2
"""

AUDIT_LINES_SQL = f"SELECT element_id, {AUDIT_LINE_SQL} AS log FROM elements"

MERGED_LOGGED_SQL = f"""
SELECT element_id, collection, {VALUE_TEXT_SQL} AS value, {VALUE_TYPE_SQL} AS value_type,
       {AUDIT_LINE_SQL} AS log
FROM elements WHERE collection IN ('numbers', 'mixed')
"""

PARITY_ROUTES_SQL = f"""
SELECT 'even' AS tag, element_id, value_int FROM elements WHERE {EVEN_SQL}
UNION ALL SELECT 'odd', element_id, value_int FROM elements WHERE {ODD_SQL}
UNION ALL SELECT 'main', element_id, value_int FROM elements WHERE {ODD_SQL}
"""

EXCLUSIVE_PARITY_ROUTES_SQL = f"""
SELECT CASE WHEN {EVEN_SQL} THEN 'even' ELSE 'odd' END AS tag, element_id, value_int
FROM elements WHERE value_int IS NOT NULL
"""

EXCLUSIVE_ROUTES_SQL = f"""
SELECT element_id,
       CASE WHEN value_int IS NOT NULL AND {EVEN_SQL} THEN 'even'
            WHEN value_int IS NOT NULL THEN 'odd'
            WHEN value_str IS NOT NULL THEN 'text' ELSE 'none' END AS tag
FROM elements
"""

TYPE_ROUTE_COUNTS_SQL = f"""
WITH t AS (SELECT {VALUE_TYPE_SQL} AS tag, {VALUE_TEXT_SQL} AS v FROM elements),
     d AS (SELECT * FROM (VALUES ('bigint'), ('string'), ('void'), ('double')) AS x(tag))
SELECT d.tag, CAST(count(t.tag) AS BIGINT) AS n, CAST(count(DISTINCT t.v) AS BIGINT) AS distinct_values
FROM d LEFT JOIN t USING (tag) GROUP BY d.tag
"""

TYPE_ROUTES_WRITTEN_SQL = f"""
SELECT {VALUE_TYPE_SQL} AS tag, element_id, value_int, value_str FROM elements
"""

ROUTED_SUMS_SQL = f"""
WITH r AS ({PARITY_ROUTES_SQL}),
     d AS (SELECT * FROM (VALUES ('main'), ('even'), ('odd')) AS x(tag))
SELECT d.tag, CAST(count(r.tag) AS BIGINT) AS n,
       CAST(coalesce(sum(CAST(r.value_int AS HUGEINT)), 0) AS DECIMAL(38,0)) AS total
FROM d LEFT JOIN r USING (tag) GROUP BY d.tag
"""

COLLECTION_SUMS_SQL = """
SELECT collection, CAST(count(*) AS BIGINT) AS n, CAST(count(value_int) AS BIGINT) AS n_int,
       CAST(coalesce(sum(CAST(value_int AS HUGEINT)), 0) AS DECIMAL(38,0)) AS total
FROM elements GROUP BY collection
"""

SIDE_VALUES_SQL = """
WITH f AS (SELECT DISTINCT ON (record_id) * FROM element_feed),
     s AS (SELECT DISTINCT ON (event_time) * FROM f WHERE source = 'side' ORDER BY event_time, record_id DESC)
SELECT m.record_id, m.source, s.record_id AS side_id, s.value_int AS side_int, s.value_str AS side_str
FROM (SELECT * FROM f WHERE source <> 'side') m ASOF LEFT JOIN s ON m.event_time >= s.event_time
"""

SILENCES_SQL = f"""
WITH t AS (SELECT DISTINCT source, event_time FROM element_feed),
     g AS (SELECT source, lag(event_time) OVER (PARTITION BY source ORDER BY event_time) AS silent_from,
                  event_time AS silent_until FROM t)
SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY silent_until - silent_from DESC, silent_from) AS INTEGER) AS rank,
       silent_from, silent_until, epoch_us(silent_until) - epoch_us(silent_from) AS length_us
FROM g WHERE silent_from IS NOT NULL QUALIFY rank <= {defaults.SILENCES}
"""
