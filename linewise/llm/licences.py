"""Licence notices in text: ordered signature rules behind a keyword filter.

A rule is a pattern for a standard header or licence text, or for one form of
notice of one licence.  Rules see a text in lower case with a single space for
each run of white space and comment marks, so notices may be wrapped or stand
in source code.  A text is looked at only if it has a keyword, and a rule is
tried only if the text has the rule's own keyword.  Where matches overlap, one
that lies inside another is dropped; of two matches of the same place the rule
that comes first wins.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.llm.spans import matches, places
from linewise.llm.storage import computed

#: Phrases that are labelled wherever their words stand one after another.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: What may stand between a licence's name and its number: ' ', '-', ', version ', ', v. ', 'v'.
_VERSION = r"[ ,-]*(?:(?:version|ver|v)\.?[ -]*)?"
#: Licences: label, keywords of which any notice of it holds one, and its names as a pattern.
LICENCES = (
    ("apache-2.0", "apache", rf"apache(?: software)?(?: license)?{_VERSION}2(?:\.0)?"),
    ("mit", "mit", r"(?:the )?mit(?: license)?"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|freebsd|bsd[ -]2[ -]clause|2[ -]clause bsd)"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|bsd[ -]3[ -]clause|3[ -]clause bsd)"),
    ("bsd", "bsd", r"(?:the )?bsd"),
    ("gpl-2.0", "gpl|general public", rf"(?:gnu )?(?:gpl|general public license){_VERSION}2(?:\.0)?"),
    ("gpl-3.0", "gpl|general public", rf"(?:gnu )?(?:gpl|general public license){_VERSION}3(?:\.0)?"),
    ("lgpl-2.1", "lgpl|lesser general", rf"(?:gnu )?(?:lgpl|lesser general public license){_VERSION}2\.1"),
    ("lgpl-3.0", "lgpl|lesser general", rf"(?:gnu )?(?:lgpl|lesser general public license){_VERSION}3(?:\.0)?"),
    ("lgpl", "lgpl|lesser general", r"(?:gnu )?(?:lgpl|lesser general public license)"),
    ("agpl-3.0", "agpl|affero", rf"(?:gnu )?(?:agpl|affero general public license){_VERSION}3?(?:\.0)?"),
    ("gfdl", "gfdl|free documentation", r"(?:gfdl|gnu free documentation license)"),
    ("mpl-2.0", "mpl|mozilla", rf"(?:mozilla public license|mpl){_VERSION}2(?:\.0)?"),
    ("mpl-1.1", "mpl|mozilla", rf"(?:mozilla public license|mpl){_VERSION}1\.1"),
    ("epl-2.0", "epl|eclipse", rf"(?:eclipse public license|epl){_VERSION}2(?:\.0)?"),
    ("epl-1.0", "epl|eclipse", rf"(?:eclipse public license|epl){_VERSION}1(?:\.0)?"),
    ("cddl", "cddl|common development", rf"(?:common development and distribution license|cddl)(?:{_VERSION}1\.[01])?"),
    ("isc", "isc", r"(?:the )?isc(?: license)?"),
    ("zlib", "zlib", r"(?:the )?zlib(?:/libpng)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("artistic-2.0", "artistic", rf"artistic(?: license)?{_VERSION}2(?:\.0)?"),
    ("artistic", "artistic", r"(?:the )?artistic"),
    ("boost", "boost|bsl-", r"(?:boost software license|bsl-1\.0)"),
    ("python", "python|psf", r"(?:python software foundation license|psf license)"),
    ("ofl-1.1", "ofl|open font", rf"(?:sil open font license|ofl){_VERSION}(?:1\.1)?"),
    ("cc0", "cc0|cc 0|cc-0|commons zero", r"(?:cc[ -]?0|creative commons zero)(?:[ -]1\.0)?"),
    ("cc-by-sa", "creative commons|cc by|cc-by", r"(?:cc[ -]by[ -]sa|creative commons attribution[ -]share[ -]?alike)(?:[ -][1-4]\.[0-9])?"),
    ("cc-by-nc-sa", "creative commons|cc by|cc-by", r"(?:cc[ -]by[ -]nc[ -]sa|creative commons attribution-noncommercial-share[ -]?alike)(?:[ -][1-4]\.[0-9])?"),
    ("cc-by-nc-nd", "creative commons|cc by|cc-by", r"(?:cc[ -]by[ -]nc[ -]nd|creative commons attribution-noncommercial-noderiv(?:ative)?s)(?:[ -][1-4]\.[0-9])?"),
    ("cc-by-nc", "creative commons|cc by|cc-by", r"(?:cc[ -]by[ -]nc|creative commons attribution-noncommercial)(?:[ -][1-4]\.[0-9])?"),
    ("cc-by-nd", "creative commons|cc by|cc-by", r"(?:cc[ -]by[ -]nd|creative commons attribution-noderiv(?:ative)?s)(?:[ -][1-4]\.[0-9])?"),
    ("cc-by", "creative commons|cc by|cc-by", r"(?:cc[ -]by|creative commons attribution)(?:[ -][1-4]\.[0-9])?"),
    ("odbl", "odbl|open database", r"(?:open database license|odbl)"),
    ("public-domain", "public domain", r"public domain"),
    ("proprietary", "proprietary", r"(?:proprietary|commercial)"),
)
#: Forms of notice, the surest first: keyword, pattern around a licence's names, score.
FORMS = (
    ("spdx", r"spdx-license-identifier:? *{}", 1.0),
    ("licen", r"licen[cs]ed (?:under|according to|pursuant to) (?:the )?(?:terms of )?(?:the |an? )?{}", 0.95),
    ("under", r"(?:released|distributed|available|published|provided|covered|dual[ -]licen[cs]ed) under (?:the )?(?:terms of )?(?:the |an? )?{}", 0.9),
    ("terms of", r"(?:subject to|see|accept) the terms of (?:the )?{}", 0.85),
    ("licen", r"licen[cs]e ?[:=] ?(?:the )?{}", 0.8),
    ("licen", r"{} licen[cs]e[ds]?", 0.7),
)
#: Licences named by an everyday word or a short name that much else has.  After "under" or "the terms of" such a
#: name counts only before "license" or at the end of its clause.
EVERYDAY = {"mit", "bsd", "isc", "artistic", "proprietary"}
_CLAUSE_END = r"(?: licen[cs]e|(?= ?(?:[.,;:)]|$)))"
_FSF = " as published by the free software foundation[,;:]? (?:either )?version "
_BSD = "redistribution and use in source and binary forms"
_BSD_END = "(?:.{0,999}?this software is provided)?+"
_FREE = "permission is hereby granted, free of charge"
#: Standard headers and licence texts, the more exact first: label, words that all stand in it, pattern.
SIGNATURES = (
    ("apache-2.0", "apache licenses", rf"licen[cs]es this file to you under the apache license{_VERSION}2\.0"),
    ("apache-2.0", "apache january", r"apache license,? version 2\.0,? january 2004"),
    ("mpl-2.0", "mozilla definitions", r"mozilla public license,? version 2\.0 [= ]*1\. definitions"),
    ("mpl-1.1", "mozilla subject", rf"subject to the mozilla public license{_VERSION}1\.1"),
    ("gpl-2.0", "general public foundation", rf"(?:under the terms of )?the gnu general public license{_FSF}2"),
    ("gpl-3.0", "general public foundation", rf"(?:under the terms of )?the gnu general public license{_FSF}3"),
    ("gpl-2.0", "general public version", r"version 2 (?:or (?:any )?later )?of the gnu general public license"),
    ("gpl-3.0", "general public version", r"version 3 (?:or (?:any )?later )?of the gnu general public license"),
    ("gpl-2.0", "general public june", r"gnu general public license,? version 2,? june 1991"),
    ("gpl-3.0", "general public june", r"gnu general public license,? version 3,? 29 june 2007"),
    ("lgpl-2.1", "lesser general foundation", rf"(?:under the terms of )?the gnu lesser general public license{_FSF}2\.1"),
    ("lgpl-3.0", "lesser general foundation", rf"(?:under the terms of )?the gnu lesser general public license{_FSF}3"),
    ("lgpl-2.0", "general public foundation", rf"(?:under the terms of )?the gnu (?:lesser|library) general public license{_FSF}2(?!\.1)"),
    ("lgpl-2.1", "lesser general february", r"gnu lesser general public license,? version 2\.1,? february 1999"),
    ("lgpl-3.0", "lesser general june", r"gnu lesser general public license,? version 3,? 29 june 2007"),
    ("lgpl", "general public terms", r"under the terms of the gnu (?:lesser|library) general public license"),
    ("agpl-3.0", "affero general foundation", rf"(?:under the terms of )?the gnu affero general public license{_FSF}3"),
    ("agpl-3.0", "affero general november", r"gnu affero general public license,? version 3,? 19 november 2007"),
    ("gfdl", "free documentation terms", r"under the terms of the gnu free documentation license"),
    ("ofl-1.1", "hereby granted font", rf"{_FREE},? to any person obtaining a copy of the font software"),
    ("boost", "hereby granted organization", rf"{_FREE},? to any person or organization obtaining a copy of the software"),
    ("unicode", "hereby granted unicode", rf"{_FREE},? to any person obtaining a copy of (?:the unicode )?data files"),
    ("mit", "hereby granted charge", rf"{_FREE}(?:,? to any person obtaining a copy)?+(?! of (?:the (?:font|unicode)|data files)|,? to any person or)"),
    ("apache-1.1", "redistribution binary end-user", rf"{_BSD}.{{0,900}}?the end-user documentation included with the redistribution{_BSD_END}"),
    ("bsd-4-clause", "redistribution binary advertising", rf"{_BSD}.{{0,800}}?all advertising materials mentioning{_BSD_END}"),
    ("bsd-3-clause", "redistribution binary name", rf"{_BSD}.{{0,800}}?(?:neither the names? of|the names? of .{{0,200}}? may not be used to endorse){_BSD_END}"),
    ("bsd-2-clause", "redistribution binary provided", rf"{_BSD}.{{0,800}}?this software is provided"),
    ("bsd", "redistribution binary forms", _BSD),
    ("isc", "hereby granted fee", r"permission to use, copy, modify,? and(?:/or)? distribute this software for any purpose with or without fee is hereby granted, provided"),
    ("0bsd", "hereby granted fee", r"permission to use, copy, modify,? and(?:/or)? distribute this software for any purpose with or without fee is hereby granted(?!, provided)"),
    ("zlib", "as-is implied", r"provided ['\"`]*as-is['\"`]*,? without any express or implied warranty"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software(?: released into the public domain)?"),
    ("wtfpl", "fuck", r"do what the fuck you want to(?: public license)?"),
    ("cc0", "waived copyright", r"waived all copyright and related or neighbou?ring rights"),
    ("artistic", "perl itself", r"under the same terms as perl(?: 5)? itself"),
    ("python", "psf licensee", r"psf is making python .{0,40}?available to licensee"),
    ("public-domain", "public domain", r"(?:placed|released|dedicated) (?:in|into|to) the public domain"),
)
#: A run of white space and of the marks that start, end or continue a comment.
_SPACE = r"[\s\h](?:[\s\h*#/;%!|>\"'-]|(?<=\n)(?:dnl|rem)\b)*+"
_WORD = r"[0-9A-Za-z\x80-\x{10FFFF}]"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"
#: Any phrase, as whole words in any case (A to Z only).
PHRASE = rf"(?i)(?<!{_WORD})(?:" + "|".join(p.replace(" ", _GAP) for p in PHRASES) + rf")(?!{_WORD})"


def rules() -> list[tuple[str, str, str, str, float]]:
    """All signature rules in order: label, two kinds of keywords, pattern, score.

    A text must have each of the first, between spaces, and one of the second, between bars.
    """
    whole = lambda pattern: f"(?<![a-z0-9])(?:{pattern})(?![a-z0-9])"

    def notice(label: str, pattern: str, names: str) -> str:
        full = label in EVERYDAY and (" under " in pattern or "terms of " in pattern)
        return whole(pattern.format(f"(?:{names})") + _CLAUSE_END * full)

    return [(label, words, "", whole(pattern), 0.95) for label, words, pattern in SIGNATURES] + [
        (label, form, key, notice(label, pattern, names), score)
        for form, pattern, score in FORMS for label, key, names in LICENCES
        if not (label == "artistic" and pattern.startswith("{}"))]  # artistic license is also a figure of speech


def _lower(text: Column) -> Column:
    """``text`` with A to Z in lower case, whatever the locale."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(_WORD + "++"))


def _signatures(low: Column) -> Column:
    """Labels and score of the rules that hold in a text as rules see it, overlaps resolved."""
    names = ("label", "form", "key", "pattern", "score")
    table = F.array(*[F.struct(F.lit(i).alias("rank"), *[F.lit(v).alias(n) for n, v in zip(names, rule)])
                      for i, rule in enumerate(rules())])
    tried = F.filter(table, lambda r: F.forall(F.split(r["form"], " "), lambda w: F.contains(low, w))
                     & F.exists(F.split(r["key"], "[|]"), lambda k: F.contains(low, k)))

    def found(rule: Column) -> Column:
        placed = places(low, rule["pattern"], matches(low, rule["pattern"]))
        return F.transform(placed, lambda p: F.struct(
            p["start"].alias("start"), (-p["end"]).alias("to"), rule["rank"].alias("rank"),
            rule["label"].alias("label"), rule["score"].alias("score")))

    def keep(state: Column, hit: Column) -> Column:
        inside = -hit["to"] <= state["reach"]
        return F.when(inside, state).otherwise(F.struct(
            (-hit["to"]).alias("reach"), F.array_union(state["labels"], F.array(hit["label"])).alias("labels"),
            F.greatest(state["score"], hit["score"]).alias("score")))

    start = F.struct(F.lit(-1).alias("reach"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))
    return F.aggregate(F.array_sort(F.flatten(F.transform(tried, found))), start, keep)


def scan_licences(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the licence notices of each whole text.

    Adds ``n_words``; ``n_base``, the number of places of PHRASES, with
    ``first_word`` and ``last_word``, their smallest and largest start as word
    numbers from 0 (null without one), and ``base_labels``; ``labels``, those
    and the signature rules'; and ``score``, 0 to 1, the surest finding's.
    Labels are distinct, sorted and joined by commas.  A null or empty text
    has no words and no labels.  Earlier columns of these names are replaced.
    """
    new = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    text = F.coalesce(docs[text_col], F.lit(""))
    t, low = F.col("text"), F.col("low")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns if c not in new]).alias("row"), text.alias("text"),
                       _lower(text).alias("low"))
    none = F.array().cast("array<string>")
    has = lambda words: reduce(or_, [reduce(and_, [F.contains(low, F.lit(w)) for w in ws.split(" ")]) for ws in words])
    rows = rows.select("row", "text", "low", count_words(t).cast("bigint").alias("n_words"),
                       F.when(has(PHRASES), matches(t, F.lit(PHRASE))).otherwise(none).alias("found"))
    between = F.when(F.size("found") > 0, F.split(t, PHRASE, -1))
    keys = sorted({k for _, key, _ in LICENCES for k in key.split("|")})
    notice = has(sorted({form for form, _, _ in FORMS})) & has(keys) | has(sorted({words for _, words, _ in SIGNATURES}))
    rows = rows.select("row", "n_words", "found", between.alias("between"),
                       F.when(notice, F.regexp_replace(low, _SPACE, " ")).alias("flat"))
    rows = rows.select("row", "n_words", "found", "between",
                       F.when(F.col("flat").isNotNull(), _signatures(F.col("flat"))).alias("signed"))
    label = F.create_map(*[F.lit(x) for p in PHRASES.items() for x in p])
    plain = lambda m: _lower(F.regexp_replace(m, _GAP, " "))
    base = F.array_sort(F.array_distinct(F.transform("found", lambda m: label[plain(m)])))
    last = F.element_at("found", -1), F.element_at("between", -1)
    some = F.size("found") > 0
    return computed(rows.select(
        "row", "n_words", F.size("found").cast("bigint").alias("n_base"),
        F.when(some, count_words(F.col("between")[0])).cast("bigint").alias("first_word"),
        F.when(some, F.col("n_words") - count_words(last[0]) - count_words(last[1])).cast("bigint").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce(F.col("signed.labels"), none))), ",").alias("labels"),
        F.greatest(F.when(some, 0.6).otherwise(0.0), F.coalesce("signed.score", F.lit(0.0))).alias("score"))).select(
        "row.*", *new)
