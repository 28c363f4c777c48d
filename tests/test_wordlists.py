"""Word lists: cleaning, shipping to workers, and the join for lists of any size."""

from linewise.operators import wordlists

# Made-up list entries: padding (tab, no-break space), case, repeats, empty and null.
ENTRIES = [("stop", " The\t"), ("stop", "the"), ("stop", "AND"), ("stop", " of "),
           ("stop", ""), ("stop", None), ("other", "cat")]
TOKENS = ["the", "The", "and", "of", "cat", "dog", "", None, "of "]


def _lists(spark):
    return spark.createDataFrame(ENTRIES, "list_name STRING, word STRING")


def test_clean_word_list(spark):
    got = sorted(r["word"] for r in wordlists.clean_word_list(_lists(spark), "stop").collect())
    assert got == ["and", "of", "the"]


def test_shipped_and_joined_flags_agree(spark):
    words = wordlists.clean_word_list(_lists(spark), "stop")
    tokens = spark.createDataFrame([(i, t) for i, t in enumerate(TOKENS)], "i INT, token STRING").repartition(3)

    shipped = wordlists.ship_word_list(spark, words)
    via_file = {r["i"]: r["listed"] for r in wordlists.flag_listed(tokens, shipped).collect()}
    via_join = {r["i"]: r["listed"] for r in wordlists.join_listed(tokens, words).collect()}

    want = {i: t in ("the", "and", "of") for i, t in enumerate(TOKENS)}
    assert via_file == want
    assert via_join == want
