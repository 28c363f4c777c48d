"""Personal data against a plain scan with Python's regular expressions; all data is made up for the test."""

import re

from linewise.llm.personal import find_personal_data, mask_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def by_hand(text):
    out = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".") if kind == "ip"),
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if good:
                out.append((m.start(), rank, m.end(), kind))
    return sorted(out)


TEXTS = [
    None, "", " ", "nothing here", "a@b.c_d@e.f,x@y@z.org a@b. q..r@s-t.u.v.w", "@@ @a.b a@.b %+-@-.-",
    "1.2.3.4.5.6.7.8 256.1.1.1 0001.002.03.255 1.2.3 99999999999.1.1.1",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 3782 822463 10005 0000000000000000",
    "+1 (555) 010-9999 x +49 30 1234567890123 +44.20.7946.0958) ++33 1 23 45 67 89 +1-2", "é😀 +1 555 010 9999 😀 x@é.com x@y.zé",
    "a" * 2_000 + "@" + "1" * 2_000 + " " + "a.b@c" + ".d" * 900, "8" * 3_000 + "." * 5 + "+1" * 900,
    "bank account DE89 3704 0044 0532 0130 00 and GB82WEST12345698765432 not DE88370400440532013000",
    "my social security number is 123-45-6789", "part 123-45-6789 of a list", " ".join(["a@b.cc 10.0.0.1"] * 300),
]


def test_main_kinds_equal_a_plain_scan(spark):
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(TEXTS)], "doc_id int, text string, email string").repartition(4)
    found = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert len(found) == len(TEXTS) and {r.email for r in found.values()} == {"mine"}
    for i, text in enumerate(TEXTS):
        main = [(s.start, s.rank, s.end, s.kind) for s in found[i].spans if s.kind in PATTERNS]
        assert main == by_hand(text), (text or "")[:60]
    others = lambda i: [text_of(TEXTS[i], s) for s in found[i].spans if s.kind not in PATTERNS]
    text_of = lambda t, s: t[s.start:s.end]
    assert others(12) == ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"]
    assert others(13) == ["123-45-6789"] and others(14) == []


def test_account_numbers_end_where_their_country_says(spark):
    numbers = ["ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "NO93 8601 1117 947",
               "DE89 3704 0044 0532 0130 00", "PL61109010140000071219812874", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
    for after in ("BIC CAIXESBB", "EUR 20", "30", "2024 1000", numbers[0]):
        text = f" {after}\n".join(numbers) + f" {after}"
        spans = find_personal_data(spark.createDataFrame([(text,)], "text string")).first().spans
        found = [s.match for s in spans if s.kind == "iban"]
        assert found == [x for n in numbers for x in ([n, after] if after in numbers else [n])], after


def test_entries_of_a_list_share_its_context(spark):
    numbers = [f"{n}-45-6789" for n in range(123, 143)]
    texts = ["SSN: 123-45-6789, 234-56-7891", "SSN: " + ", ".join(numbers), "\n".join(numbers) + " are social security numbers",
             "name | ssn\n" + "\n".join(f"Ann é | {n}" for n in numbers), "parts " + ", ".join(numbers),
             "é" * 1_020 + "SSN 123-45-6789" + " " * 41 + "234-56-7891", "é " * 1_018 + "123-45-6789 ssn"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(2)
    found = {r.doc_id: [s.match for s in r.spans if s.kind == "ssn"] for r in find_personal_data(docs).collect()}
    assert found == {0: ["123-45-6789", "234-56-7891"], 1: numbers, 2: numbers, 3: numbers, 4: [],
                     5: ["123-45-6789"], 6: ["123-45-6789"]}


def test_masking_replaces_each_place_once(spark):
    rows = [(1, "mail é a@b.cc or +1 555 010 9999.", "x"), (2, None, "y"), (3, "plain", None), (3, "plain", None),
            (4, "4111 1111 1111 1111", "z")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, masked string").repartition(2)
    out = mask_personal_data(docs)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect()), key=str) == sorted([
        (1, "mail é <EMAIL> or <PHONE>.", "x"), (2, None, "y"), (3, "plain", None), (3, "plain", None),
        (4, "<CARD>", "z")], key=str)
    assert mask_personal_data(docs.limit(0)).count() == 0


def test_very_many_places_in_one_text(spark):
    n = 40_000
    text = "x é a@b.cc, 10.0.0.1; " * n
    docs = spark.createDataFrame([(text,)], "text string").repartition(1)
    spans = find_personal_data(docs).first().spans
    assert [(s.start, s.end) for s in spans] == [x for i in range(n) for x in ((22 * i + 4, 22 * i + 10), (22 * i + 12, 22 * i + 20))]
    few = spark.createDataFrame([("x é a@b.cc, 10.0.0.1; " * 1_000,)], "text string").repartition(1)
    assert mask_personal_data(few).first().text == "x é <EMAIL>, <IP>; " * 1_000


def test_very_long_runs(spark):
    text = "a" * 300_000 + "@" + "1" * 300_000 + " a@b" + ".d" * 100_000
    found = find_personal_data(spark.createDataFrame([(text,)], "text string").repartition(1)).first().spans
    assert [(s.kind, s.start, s.end) for s in found] == [("email", 600_002, 800_005)]
