"""Approximate distinct counts and frequent words against exact answers."""

from pyspark.sql import functions as F

from linewise.operators.sketches import approx_distinct, frequent_items


def _skewed_words(spark, n=200_000):
    # One word holds a third of all rows, a few are frequent, the rest spread.
    i = F.col("id")
    word = (
        F.when(i % 3 == 0, F.lit("hot"))
        .when(i % 7 == 0, F.lit("warm"))
        .when(i % 50 == 1, F.concat(F.lit("mid"), (i % 5).cast("string")))
        .otherwise(F.concat(F.lit("w"), (F.hash(i) % 40_000).cast("string")))
    )
    return spark.range(0, n, 1, 8).select(word.alias("word"), (i % 4).alias("k"))


def test_approx_distinct_within_error(spark):
    words = _skewed_words(spark)
    exact = words.select("word").distinct().count()
    est = approx_distinct(words).first()[0]
    assert abs(est - exact) <= 0.05 * exact
    per_key = {r["k"]: r["distinct_words"] for r in approx_distinct(words, keys=("k",)).collect()}
    exact_key = {r["k"]: r["c"] for r in words.groupBy("k").agg(F.countDistinct("word").alias("c")).collect()}
    for k, c in exact_key.items():
        assert abs(per_key[k] - c) <= 0.05 * c


def test_approx_distinct_all_null_is_zero(spark):
    df = spark.createDataFrame([(None,), (None,)], "word STRING")
    assert approx_distinct(df).first()[0] == 0


def test_frequent_items_guarantee(spark):
    words = _skewed_words(spark)
    phi, error = 0.01, 0.001
    n = words.count()
    exact = {r["word"]: r["count"] for r in words.groupBy("word").count().collect()}
    got = {r["word"]: r["est_n"] for r in frequent_items(words, phi=phi, error=error).collect()}
    for w, c in exact.items():
        if c >= phi * n:
            assert w in got, w
    for w, est in got.items():
        assert exact[w] <= est <= exact[w] + error * n
        assert exact[w] >= (phi - error) * n
    assert "hot" in got and "warm" in got
