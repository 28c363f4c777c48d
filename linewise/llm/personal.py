"""Personal data in text: patterns propose spans, checks confirm them, context adjusts the score.

Everything is an expression over one row, so a scan needs no shuffle and no
Python.  Patterns never look back over text they have read, so long runs of
letters or digits cost no more than others.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.llm.spans import around, bound, matches, pieces, places, running, shared
from linewise.llm.storage import computed


class Kind(NamedTuple):
    name: str
    pattern: str
    context: str  # words nearby that make the span more likely, as a pattern
    score: float  # without such a word; with one it is 0.35 higher
    always: bool  # reported whatever its score


#: Characters of an account number without spaces, and the countries whose numbers have that length.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _iban() -> str:
    """A pattern for account numbers, in groups of four or without spaces; no longer than their country's."""
    forms = []
    for length, countries in IBAN_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        forms.append(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}"
                     + (f" ?[A-Z0-9]{{{rest}}}" if rest else ""))
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})(?![A-Za-z0-9])"


_MAIL = "[A-Za-z0-9._%+-]"
KINDS = (
    Kind("email", rf"(?:\G|(?<!{_MAIL})){_MAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         r"mail|contact|write to|reach", 0.65, True),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"\bip\b|address|host|server|login", 0.5, True),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", r"card|visa|master|amex|credit|debit|pay", 0.6, True),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"phone|call|tel|mobile|fax|dial", 0.6, True),
    Kind("iban", _iban(), r"iban|bank|account|konto|compte|cuenta", 0.6, False),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"ssn|social|security", 0.3, False),
)
NEARBY = 40  # characters on either side that may hold context words, and between entries of a list that share them


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the sum of the digits, every second one from the right doubled, ends in 0."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Whether the account number, its first four characters moved to the end, leaves 1 modulo 97."""
    plain = F.replace(iban, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def add(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add) == 1


def confirmed(kind: str, match: Column) -> Column:
    """The check that a match of this kind must pass."""
    digits = _digits(match)
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return {
        "email": F.lit(True),
        "ip": match.rlike(rf"^{part}(?:\.{part}){{3}}$"),
        "card": F.when(F.length(digits).between(14, 19), passes_luhn(digits)).otherwise(False),
        "phone": F.length(digits).between(10, 15),
        "iban": passes_mod_97(match),
        "ssn": ~match.rlike("^(?:000|666|9)|-00-|-0000$"),
    }[kind]


def _scored(rank: int, kind: Kind, min_score: float) -> Column:
    """The confirmed spans of one kind; its matches are in a column of its name."""
    def as_span(p: Column, in_context: Column) -> Column:
        score = F.lit(kind.score) + F.when(in_context, 0.35).otherwise(0.0)
        return F.struct(p["start"].alias("start"), F.lit(rank).alias("rank"), p["end"].alias("end"),
                        F.lit(kind.name).alias("kind"), score.alias("score"), p["match"].alias("match"))

    def with_scores(placed: Column) -> Column:
        near = F.transform(placed, lambda p: around(F.col("pieces"), p, NEARBY).rlike("(?i)" + kind.context))
        return bound(bound(near, lambda marks: shared(marks, placed, NEARBY)),
                     lambda known: F.transform(placed, lambda p, i: as_span(p, known[i])))

    placed = places(F.col("text"), F.lit(kind.pattern), F.col(kind.name))
    spans = bound(F.filter(placed, lambda p: confirmed(kind.name, p["match"])), with_scores)
    if not kind.always:
        spans = F.filter(spans, lambda s: s["score"] >= min_score)
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double,match:string>>")
    return F.when(F.size(kind.name) > 0, spans).otherwise(none)


def find_personal_data(docs: DataFrame, text_col: str = "text", min_score: float = 0.6) -> DataFrame:
    """``docs`` with an array column ``spans`` of the personal data in each whole text.

    A span has ``start``, ``end`` (code points, end exclusive), ``kind``,
    ``score`` and ``match``; spans are in order of start, then of ``KINDS``.
    Kinds may overlap each other.  Confirmed e-mail addresses, IP addresses,
    card and phone numbers are always reported, other kinds from ``min_score``
    on.  A null or empty text has none.  An earlier column ``spans`` is replaced.
    """
    kept = [c for c in docs.columns if c != "spans"]
    row = F.struct(*[docs[c] for c in kept]).alias("row")
    text = F.coalesce(docs[text_col], F.lit(""))
    found = docs.select(row, text.alias("text"), *[matches(text, F.lit(k.pattern)).alias(k.name) for k in KINDS])
    some = reduce(or_, [F.size(k.name) > 0 for k in KINDS])
    found = found.select("*", F.when(some, pieces(F.col("text"))).alias("pieces"))
    spans = [_scored(rank, kind, min_score) for rank, kind in enumerate(KINDS)]
    return computed(found.select("row", F.array_sort(F.concat(*spans)).alias("spans"))).select("row.*", "spans")


def mask_personal_data(docs: DataFrame, text_col: str = "text", min_score: float = 0.6) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, such as ``<EMAIL>``.

    Overlapping spans are replaced as one, named for the first.  All rows and
    columns stay; a text without personal data is unchanged, null included.
    """
    plain = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[text_col].alias("text"))
    found = find_personal_data(plain, "text", min_score)
    # How far the spans up to each one reach; one that starts before that lies in a place already masked.
    reach = F.when(F.size("spans") > 0, running(F.transform("spans", lambda s: s["end"]), lambda a, b: F.greatest(a, b)))
    found = computed(found.select("row", "text", "spans", reach.alias("reach")))

    def piece(span: Column, i: Column) -> Column:
        at = F.when(i > 0, F.col("reach")[F.greatest(i - 1, F.lit(0))]).otherwise(0)
        return F.when(span["start"] >= at, F.concat(
            F.substring("text", at + 1, span["start"] - at), F.lit("<"), F.upper(span["kind"]), F.lit(">"))).otherwise("")

    masked = F.concat(F.array_join(F.transform("spans", piece), ""),
                      F.substring("text", F.element_at("reach", -1) + 1, F.length("text")))
    text = F.when(F.size("spans") > 0, masked).otherwise(F.col("text"))
    return found.select("row", text.alias("masked")).select(
        *[F.col("masked").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
