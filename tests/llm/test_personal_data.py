"""Personal data against plain regular expressions.

All names, numbers, addresses and tokens here are made up for the tests.
"""

import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricebook.llm.personal_data import CodeClassifier, find_personal_data, learn_codes, redact

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SCHEMA = "doc_id int, text string, spans string, _text string"


def luhn(digits):
    twice = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(n - 9 * (n > 9) for n in twice) % 10 == 0


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": lambda: True, "ip": lambda: all(int(part) <= 255 for part in match.split(".")),
        "card": lambda: 16 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 8 <= len(digits) <= 15,
    }[kind]()


def base(text):
    return [(k, m.start(), m.end()) for k, rule in RULES.items() for m in re.finditer(rule, text or "") if valid(k, m[0])]


TEXTS = [
    None, "", "a.b@c.d_x@e.f.g", "\U0001f600 4111 1111 1111 1111, é 4111-1111-1111-1112", "1.2.3.4.5.6.7.8 256.1.1.1 000255.0.0.1",
    "+1 (974) 555-3436 +12.......... +1-2", "x" * 50_000 + "@", "1" * 50_000, "a@" * 20_000, "1.2." * 20_000, "+1 " * 9000,
    "@@a@b.c@d.e..f@g.h-", "mail: me@example.com, 10.0.0.1",
]


def found(spark, texts):
    rows = spark.createDataFrame([(i, text, "x", "y") for i, text in enumerate(texts)], "doc_id int, text string, lang string, source string")
    return {r.doc_id: [tuple(s) for s in r.base_spans] for r in find_personal_data(rows, CodeClassifier(-1.0, {})).collect()}


def test_fixed_kinds(spark):
    got = found(spark, TEXTS)
    for i, text in enumerate(TEXTS):
        assert got[i] == base(text), (text or "")[:60]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text("a1234.@+- _(é", max_size=60), min_size=60, max_size=60))
def test_fixed_kinds_in_any_text(spark, texts):
    got = found(spark, texts)
    assert [got[i] for i in range(len(texts))] == [base(text) for text in texts]


def test_tokens_are_learned_and_plain_codes_left_alone(spark):
    rng = random.Random(2)
    secret = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    texts = [f'some words then token = "{secret()}" and more' for _ in range(60)]
    texts += [f"words about version 2024-0{rng.randint(1, 9)} in plain prose" for _ in range(60)] + [None, "nothing here"]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id int, text string")
    spans = find_personal_data(rows, learn_codes(rows)).withColumn("clean", redact(F.col("text"), F.col("spans"))).collect()
    for row in spans:
        if row.doc_id < 60:
            assert row.clean == 'some words then token = "<code>" and more'
        else:
            assert row.clean == row.text and not row.spans


def test_grouped_codes_and_announced_words(spark):
    # Account numbers and passwords are made up for the test.
    rng = random.Random(4)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice("bcdfgaeiou") for _ in range(rng.randint(8, 11)))
    texts = [f"pay to IBAN: DE{digits(2)} {digits(4)} {digits(4)} {digits(4)} {digits(4)} {digits(2)} by Monday" for _ in range(60)]
    texts += [f"log in with password: {word()} and go on" for _ in range(60)]
    texts += [f"the key {word()} of page {rng.randint(1, 99)} and version 2024-0{rng.randint(1, 9)} in plain prose" for _ in range(120)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = find_personal_data(rows, learn_codes(rows)).withColumn("clean", redact(F.col("text"), F.col("spans"))).collect()
    for row in found:
        expected = "pay to IBAN: <code> by Monday" if row.doc_id < 60 else "log in with password: <code> and go on"
        assert row.clean == (expected if row.doc_id < 120 else row.text)


def test_redaction_of_overlapping_spans(spark):
    rows = spark.createDataFrame([("0123456789", [("b", 3, 6), ("a", 1, 4), ("c", 9, 10)])], "text string, spans array<struct<kind:string,start:int,end:int>>")
    assert rows.select(redact(F.col("text"), F.col("spans")).alias("t")).first().t == "0<a>678<c>"


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id int, text string")
    assert find_personal_data(rows, learn_codes(rows)).count() == 0
