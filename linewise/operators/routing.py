"""Routing elements to named outputs.

A router is an ordered mapping from tag to predicate.  ``route_tagged``
sends an element to every tag whose predicate holds (an element may land in
several outputs); ``route_exclusive`` sends it to the first tag that holds.
Both evaluate all predicates in one projection, so the input is scanned
once for all outputs.  A null predicate counts as no match.

Each declared tag is an output even when nothing reaches it: ``outputs``
returns one filtered view per declared tag, in declaration order, and
``write_by_tag`` writes an empty, readable folder for a tag with no rows;
``deliver`` reads all of them back.  ``consume_each`` hands every output's log
lines to its consumer.
Parity uses ``pmod``, so -3 is odd and -4 even, as in mathematics.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.values import BIGINT, STRING, VOID, value_text, value_type
from linewise.operators.batching import LOGGED_VALUES, shown

Consumer = Callable[[str, list, dict], None]


def is_even(value: str = "value_int") -> Column:
    return F.pmod(F.col(value), F.lit(2)) == 0


def is_odd(value: str = "value_int") -> Column:
    return F.pmod(F.col(value), F.lit(2)) == 1


def parity_router(value: str = "value_int") -> dict[str, Column]:
    """Even values to 'even'; odd values to both 'odd' and 'main'."""
    return {"main": is_odd(value), "even": is_even(value), "odd": is_odd(value)}


def route_tagged(df: DataFrame, rules: Mapping[str, Column | None], tag: str = "tag") -> DataFrame:
    """One row per (matching tag, element): ``tag`` first, then the input columns.

    A rule of ``None`` declares a tag that nothing reaches.
    """
    hits = [F.when(pred, F.lit(name)) for name, pred in rules.items() if pred is not None]
    if not hits:
        return df.select(F.lit(None).cast("string").alias(tag), *df.columns).limit(0)
    tags = F.filter(F.array(*hits), lambda t: t.isNotNull())
    return df.select(F.explode(tags).alias(tag), *df.columns)


def route_exclusive(df: DataFrame, rules: Mapping[str, Column | None], tag: str = "tag",
                    keep_unmatched: bool = False) -> DataFrame:
    """Each element to the first tag whose predicate holds, as column ``tag``.

    Elements matching no rule are dropped unless ``keep_unmatched``, in which
    case their tag is null.
    """
    choice = None
    for name, pred in rules.items():
        if pred is None:
            continue
        choice = F.when(pred, F.lit(name)) if choice is None else choice.when(pred, F.lit(name))
    if choice is None:
        choice = F.lit(None).cast("string")
    out = df.select(choice.alias(tag), *df.columns)
    return out if keep_unmatched else out.filter(F.col(tag).isNotNull())


def outputs(tagged: DataFrame, declared: Sequence[str], tag: str = "tag") -> dict[str, DataFrame]:
    """One view per declared tag, in order; a tag nothing reached is an empty view.

    Every view recomputes the routed input unless ``tagged`` is persisted
    or checkpointed; for several sinks prefer ``write_by_tag``, which
    reads the input once.
    """
    return {name: tagged.filter(F.col(tag) == F.lit(name)) for name in declared}


def log_consumer(tag: str, lines: list, context: dict) -> None:
    """The default consumer: writes an output's lines to the worker's log, many to an entry."""
    log = shown(logging.getLogger("linewise.routing"))
    for start in range(0, len(lines), LOGGED_VALUES):
        some = lines[start : start + LOGGED_VALUES]
        log.info("output %s partition %s: %d rows\n%s", tag, context.get("partition"), len(some), "\n".join(map(str, some)))


def consume_each(tagged: DataFrame, log: Column, consumer: Consumer | None = None,
                 name: str = "log", tag: str = "tag") -> DataFrame:
    """Hand each output's log lines to its consumer; rows pass through with ``name`` added.

    One step inside the tasks serves all outputs: for every tag in a batch
    of routed rows it calls ``consumer(tag, lines, context)`` (default
    ``log_consumer``, on the executor's logger) with the rendered ``log``
    lines of that tag.  The step is opaque to the optimizer, so the lines
    are consumed even when a later projection drops ``name``.  A retried
    task consumes its rows again.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    use = consumer or log_consumer
    rendered = tagged.withColumn(name, log)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        context = {"partition": ctx.partitionId() if ctx else -1}
        for batch in batches:
            tags, lines = batch.column(tag), batch.column(name)
            for own in pc.unique(tags.drop_null()).to_pylist():
                use(own, lines.filter(pc.equal(tags, own)).to_pylist(), context)
            yield batch

    return rendered.mapInArrow(run, rendered.schema)


#: Characters that Spark writes as %XX in the folder names of a partitioned table.
ESCAPED = frozenset("\"#%'*/:=?\\{[]^\x7f" + "".join(map(chr, range(1, 32))))


def tag_folder(path: str, tag: str, name: str) -> str:
    """The folder below ``path`` that holds the rows whose ``tag`` is ``name``."""
    return f"{path}/{tag}=" + "".join(f"%{ord(c):02X}" if c in ESCAPED else c for c in name)


def write_by_tag(tagged: DataFrame, declared: Sequence[str], path: str,
                 tag: str = "tag", fmt: str = "parquet", *,
                 mode: str = "errorifexists") -> dict[str, str]:
    """Write each declared tag's rows to ``<path>/<tag>=<name>`` in one pass.

    One partitioned write reads the input once for all outputs.  Declared
    tags that received no row get an empty folder that still carries the
    schema, so every output stays readable.  An existing ``path`` is
    refused unless ``mode`` is ``"overwrite"``.  Returns tag -> folder.
    """
    tagged.write.mode(mode).partitionBy(tag).format(fmt).save(path)
    spark = tagged.sparkSession
    folders = {name: tag_folder(path, tag, name) for name in declared}
    body = tagged.drop(tag)
    for name, folder in folders.items():
        if not _has_data_files(spark, folder):
            body.limit(0).write.mode("overwrite").format(fmt).save(folder)
    return folders


def deliver(tagged: DataFrame, declared: Sequence[str], path: str,
            tag: str = "tag") -> dict[str, DataFrame]:
    """Every declared output as a table below ``path``, written in one pass over the input.

    An output that no row reached is an empty table with the same columns.
    """
    spark, body = tagged.sparkSession, tagged.drop(tag)
    return {
        name: spark.read.schema(body.schema).parquet(folder).select(F.lit(name).alias(tag), *body.columns)
        for name, folder in write_by_tag(tagged, declared, path, tag).items()
    }


def _has_data_files(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return False
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(p))


def value_type_router() -> dict[str, Column | None]:
    """Route mixed records by runtime type; 'double' is declared but never reached."""
    t = value_type()
    return {
        BIGINT: t == F.lit(BIGINT),
        STRING: t == F.lit(STRING),
        VOID: t == F.lit(VOID),
        "double": None,
    }


def routed_counts(records: DataFrame, declared: Sequence[str]) -> DataFrame:
    """Per declared type output: ``tag, n, distinct_values`` (zeros when empty).

    Routing by type is exclusive, so the routed table has one row per
    record; the declared tags are joined in as a tiny literal list so that
    empty outputs appear.
    """
    routed = route_exclusive(records, value_type_router()).select(
        "tag", value_text().alias("value")
    )
    counts = routed.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("value").alias("distinct_values")
    )
    tags = records.sparkSession.createDataFrame([(t,) for t in declared], "tag STRING")
    return tags.join(counts, "tag", "left").select(
        "tag",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
    )


def routed_sums(records: DataFrame, rules: Mapping[str, Column | None],
                value: str = "value_int") -> DataFrame:
    """Per declared tag: ``tag, n, total`` with an exact DECIMAL(38,0) sum.

    Values are widened before summing, since the sum of 64-bit values can
    overflow 64 bits.  A tag that nothing reaches has n = 0 and total = 0.
    """
    tagged = route_tagged(records.select(value), rules)
    sums = tagged.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col(value).cast("decimal(38,0)")).alias("total"),
    )
    tags = records.sparkSession.createDataFrame([(t,) for t in rules], "tag STRING")
    return tags.join(sums, "tag", "left").select(
        "tag",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("total", F.lit(0)).cast("decimal(38,0)").alias("total"),
    )
