"""Removal of repeated passages against a plain count of all windows."""

import random
from collections import Counter

from linewise.llm.substrings import remove_repeats


def by_hand(texts, window):
    words = [(t or "").encode().split() for t in texts]
    places = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - window + 1) if places[tuple(w[i:i + window])] > 1 for k in range(window)}
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


def made_up_texts(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "b", "of", "Straße", "x,"]) if rng.random() < 0.3 else f"w{rng.randrange(400)}"
    passage = [word() for _ in range(60)]
    texts = [None, "", " \t", "a " * 100, "b\x0b" * 12]
    for _ in range(60):
        own = [word() for _ in range(rng.randrange(3, 120))]
        if rng.random() < 0.5:
            cut = rng.randrange(30)
            own[5:5] = passage[cut:cut + rng.randrange(5, 60)]
        texts.append(rng.choice([" ", "\n", "  "]).join(own))
    return texts + texts[8:12] + [texts[9]] * 5


def test_equals_count_of_all_windows(spark):
    texts = made_up_texts(3)
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id int, text string, key1 string")
    for window, phrase in ((8, 3), (35, 6)):
        found = remove_repeats(docs.repartition(5), window=window, phrase=phrase).orderBy("doc_id").collect()
        assert [(r.n_words, r.n_removed, r.kept) for r in found] == by_hand(texts, window)
        assert {r.key1 for r in found} == {"mine"} and [r.text for r in found] == texts
    assert remove_repeats(docs.limit(0)).count() == 0


def test_small_batches_keep_a_bucket_together(spark):
    texts = made_up_texts(4)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        found = remove_repeats(docs, window=8, phrase=3).orderBy("doc_id").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert [(r.n_words, r.n_removed, r.kept) for r in found] == by_hand(texts, 8)


def test_the_rest_of_a_text_stays_as_it_was(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    texts = {1: f"Title\n\n  first line\n{passage}\n\n\tlast  line\n", 2: f"{passage}\nÉnd  ", 3: f"Start\r\n {passage}",
             4: " untouched \n text ", 5: None, 6: passage}
    docs = spark.createDataFrame(list(texts.items()), "id int, text string")
    rest = {r.id: r.rest for r in remove_repeats(docs, with_rest=True).collect()}
    assert rest == {1: "Title\n\n  first line\nlast  line\n", 2: "Énd  ", 3: "Start\r\n ", 4: texts[4], 5: "", 6: ""}
