"""Licence notices, quality statistics and rules, languages and fingerprints on small made-up rows."""

import os
import re
from collections import Counter

from pyspark.sql import functions as F

from linewise.llm import fingerprints, language, quality, queries
from linewise.llm.licences import PHRASES, scan_licences

TEXTS = [
    None, "", " \n", "CC by, General--Public\nLicense and cc BY. xcc by cc byx ALL rights (reserved)", "é cc é by",
    "Licensed under the Apache License, Version 2.0 here", "SPDX-License-Identifier: MIT", "under the MIT bridge",
    "released under CC BY-SA 4.0", "a a a a b a a a\nx\n\nx\n x\nx", "Some # of * $5 <b> | & %", "one two", "a b c a b c",
    "x " * 5_000, "line\n" * 500,
]


def rows(spark):
    return spark.createDataFrame([(i, t, "mine") for i, t in enumerate(TEXTS)], "doc_id INT, text STRING, found STRING").repartition(4)


def test_phrases_stand_where_a_word_count_finds_them(spark):
    found = {r.doc_id: r for r in scan_licences(rows(spark)).collect()}
    for i, text in enumerate(TEXTS):
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        hits = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words))
                if words[k:k + len(phrase.split())] == phrase.split()]
        r, places = found[i], [k for k, _ in hits]
        assert (r.n_words, r.n_base) == (len(words), len(hits)), text
        assert (r.first_word, r.last_word) == ((min(places), max(places)) if hits else (None, None)), text
        assert r.base_labels == ",".join(sorted({label for _, label in hits}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert {r.found for r in found.values()} == {"mine"}
    assert [found[i].labels for i in (5, 6, 7, 8)] == ["apache-2.0", "mit", "", "cc-by,cc-by-sa"]


BSD = ("Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the "
       "following conditions\n * are met:\n * 1. Redistributions of source code must retain the above copyright notice.\n * ")
BSD_END = "\n *\n * THIS SOFTWARE IS PROVIDED BY THE AUTHOR ``AS IS''"
FSF = " as published by\n# the Free Software Foundation; either version "
FREE = "Permission is hereby granted, free of charge"
ISC = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted"
NOTICES = [
    ("Licensed under the Apache License,\nVersion 2.0", "apache-2.0"),
    (" * Licensed under the Apache    *\n * License, Version 2.0 (the", "apache-2.0"),
    ("The ASF licenses this file\n// to you under the Apache License, Version 2.0", "apache-2.0"),
    ("Apache License\n   Version 2.0, January 2004", "apache-2.0"),
    ("This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy", "mpl-2.0"),
    ("Mozilla Public License Version 2.0\n=====\n\n1. Definitions", "mpl-2.0"),
    ("are subject to the Mozilla Public License Version\n1.1 (the", "mpl-1.1"),
    ("modify it under the terms of the GNU Lesser General Public License", "gpl,lgpl"),
    ("modify it under the\ndnl terms of the GNU Lesser\ndnl General Public License" + FSF + "2.1 of", "gpl,lgpl-2.1"),
    ("under the terms of the GNU Lesser General Public License" + FSF + "3 of", "gpl,lgpl-3.0"),
    ("under the terms of the GNU Library General Public License" + FSF + "2 of", "gpl,lgpl-2.0"),
    ("under the terms of the GNU General Public License" + FSF + "2 of", "gpl,gpl-2.0"),
    ("under the terms of the GNU General Public License" + FSF + "3 of", "gpl,gpl-3.0"),
    ("under the terms of version 2 of the GNU General Public License", "gpl,gpl-2.0"),
    ("under the terms of version 3 of the GNU General Public License", "gpl,gpl-3.0"),
    ("under the terms of the GNU Affero General Public License" + FSF + "3 of", "agpl-3.0,gpl"),
    ("GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991", "gpl,gpl-2.0"),
    ("GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007", "gpl,gpl-3.0"),
    ("GNU LESSER GENERAL PUBLIC LICENSE\n  Version 2.1, February 1999", "gpl,lgpl-2.1"),
    ("GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007", "gpl,lgpl-3.0"),
    ("GNU AFFERO GENERAL PUBLIC LICENSE\n  Version 3, 19 November 2007", "agpl-3.0,gpl"),
    ("modify this document under the terms of the GNU Free\nDocumentation License", "gfdl"),
    (FREE, "mit"), (FREE + ", to any person obtaining a copy\nof this software and", "mit"),
    (FREE + ", to any person obtaining a copy of the Font Software", "ofl-1.1"),
    (FREE + ", to any person or organization\nobtaining a copy of the software", "boost"),
    (FREE + ", to any person obtaining a copy of the Unicode data files", "unicode"),
    ("Redistribution and use in source and binary forms", "bsd"), (BSD + BSD_END, "bsd-2-clause"),
    (BSD + "3. Neither the name of the owner" + BSD_END, "bsd-3-clause"),
    (BSD + "3. The name of the author may not be used to endorse products" + BSD_END, "bsd-3-clause"),
    (BSD + "3. All advertising materials mentioning this\n * 4. Neither the name of the owner" + BSD_END, "bsd-4-clause"),
    (BSD + "3. The end-user documentation included with the redistribution," + BSD_END, "apache-1.1"),
    (ISC + ", provided that", "isc"), (ISC + ".", "0bsd"),
    ("This software is provided 'as-is', without any express or implied\nwarranty.", "zlib"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"),
    ("DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE", "wtfpl"),
    ("has waived all copyright and related or neighboring rights", "cc0"),
    ("modify it under the same terms as Perl itself", "artistic"),
    ("PSF is making Python available to Licensee", "python"), ("placed in the\npublic domain", "public-domain"),
    ("permission is granted to redistribute the general terms", ""),
]


def test_standard_headers_and_licence_texts_have_their_labels(spark):
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(NOTICES)], "doc_id int, text string").repartition(4)
    found = {r.doc_id: r.labels for r in scan_licences(docs).collect()}
    assert [(text, found[i], labels) for i, (text, labels) in enumerate(NOTICES) if found[i] != labels] == []


def test_statistics_equal_plain_counts(spark):
    found = {r.doc_id: r for r in quality.with_statistics(rows(spark)).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        twice = {w for w, n in Counter(windows).items() if n > 1}
        covered = {k + j for k, w in enumerate(windows) if w in twice for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered)), text


def test_learned_rules_find_the_marked_rows_and_spare_the_others(spark):
    plain = dict.fromkeys(quality.MEASURES, 0.1)
    examples = [(plain | {"mean_word": 4 + i % 7 / 10, "symbol_share": i % 5 / 100}, False) for i in range(300)]
    examples += [(plain | {"mean_word": 4 + i % 7 / 10, "symbol_share": 0.5 + i % 5 / 10}, True) for i in range(40)]
    examples += [(plain | {"upper_share": 0.8, "mean_word": 5.0}, True) for _ in range(30)]
    rules = quality.learn_rules(examples)
    assert rules and all(any(all(t.holds(row) for t in rule) for rule in rules) == bad for row, bad in examples)
    frame = spark.createDataFrame([{**row, "bad": bad} for row, bad in examples])
    assert frame.where((quality.verdict(rules) > 0) != F.col("bad")).count() == 0
    assert quality.learn_rules([]) == [] and quality.learn_rules(examples[:50]) == []


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = queries.documents(spark, folder).select("doc_id", "lang")
    found = queries.languages(spark, folder).where("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.98 * len(found) > 200
    model = language.fit(truth.where("false").withColumn("text", F.lit("x")))
    odd = spark.createDataFrame([(1, None), (2, "123 .."), (3, "words")], "doc_id INT, text STRING")
    assert {r.lang_pred for r in language.predict(model, odd, ["doc_id"]).collect()} == {"und"}


def test_fingerprints_follow_the_text_and_near_ones_are_found(spark):
    base = " ".join(f"w{i * 7919 % 1000}" for i in range(400))
    texts = [None, "", "one", base, base.upper(), base + " more", " ".join(reversed(base.split())), "a b " * 200]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id INT, text STRING")
    prints = fingerprints.add_fingerprints(docs, {"text": "fingerprint"}, ["doc_id"]).cache()
    p = {r.doc_id: r.fingerprint for r in prints.collect()}
    apart = lambda a, b: sum(((x ^ y) % 2**64).bit_count() for x, y in zip(a, b))
    assert p[0] == p[1] == [0, 0] and p[3] == p[4] and apart(p[3], p[5]) < 10 < apart(p[3], p[6])
    near = fingerprints.find_near(prints, prints.where("doc_id = 3"), radius=9).collect()
    assert {(tuple(r.fingerprint), r.distance) for r in near} == {
        (tuple(x), apart(p[3], x)) for x in p.values() if apart(p[3], x) <= 9}
    for radius in (0, 7, 20, 31):
        counted = fingerprints.count_near(prints, prints.where("doc_id > 1"), radius).collect()
        near = {tuple(x): [i for i, y in p.items() if apart(x, y) <= radius] for i, x in p.items() if i > 1}
        assert {tuple(r.fingerprint): (r.n_near, r.near_id) for r in counted} == {
            x: (len(ids), min(ids)) for x, ids in near.items()}
        assert len(counted) == len(near)
    assert fingerprints.count_near(prints.limit(0), prints).count() == 0


def test_everyday_phrases_are_no_licence_notices(spark):
    plain = ["She took artistic license with the plot.", "The film was released under the artistic direction of a friend.",
             "The book was published under the MIT Press imprint.", "It is available under commercial pressure."]
    notices = {"Released under the Artistic License 2.0.": "artistic-2.0", "Distributed under the MIT License.": "mit",
               "This code is released under MIT.": "mit", "Licensed under the BSD license": "bsd",
               "MİT: AVAILABLE UNDER THE MIT LICENSE": "mit"}
    docs = spark.createDataFrame([(t,) for t in [*plain, *notices]], "text string")
    assert {r.text: r.labels for r in scan_licences(docs).collect()} == dict.fromkeys(plain, "") | notices


def test_large_languages_still_give_examples(spark):
    for texts in (900_000_000, 50_000_000_000, 1601):
        share = (language.hash_limit(800, texts) + 2**63) / 2**64
        assert 1_500 < share * texts <= 1_600
    assert language.hash_limit(800, 1_600) is None


def test_examples_are_the_smallest_hashes_of_different_texts(spark):
    import pyspark.sql.functions as F

    rows = [("en", f"text {i % 3_000}") for i in range(9_000)] + [("en", "text 1")] * 5_000 + [("is", "einn"), ("is", "einn")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    drawn = {(r.lang, r.text) for r in language.draw_texts(docs, 500, seed=1).collect()}
    hashes = docs.distinct().select("lang", "text", F.xxhash64(F.lit(1), "text").alias("hash")).orderBy("hash").collect()
    assert drawn == {("is", "einn")} | {(r.lang, r.text) for r in [r for r in hashes if r.lang == "en"][:500]}
