"""Line quality against a plain account of the same rules.  All texts are made up."""

import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricebook.llm.line_quality import line_quality, text_measures

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, n_words string"


def measures(text):
    words = WORD.findall(text or "")
    seen, where = {}, set()
    for i in range(len(words) - 4):
        seen.setdefault(tuple(words[i : i + 5]), []).append(i)
    for at in seen.values():
        if len(at) > 1:
            where |= {i + k for i in at for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(where)
    )


COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
TEXTS = [
    None, "", " \n\t ", "a b c d e", "a b c d e f a b c d e", "x " * 9, "é ü # $5 & <b>\n\n\n# é ü\n# é ü", "a\x0bb\x0cc\rd",
    "   a b", "one two three four five six one two three four five six one two three four five", "w " * 30_000,
    " lead\nlead\n lead", "\ntrail\n",
]


def test_measures_of_odd_texts(spark):
    rng = random.Random(3)
    texts = TEXTS + [" ".join(rng.choice("abc") for _ in range(rng.randint(1, 60))) for _ in range(200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in text_measures(rows).collect():
        assert tuple(row[c] for c in COLUMNS) == measures(row.text), row.text and row.text[:80]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text("ab \n\t#é", max_size=60), min_size=40, max_size=40))
def test_measures_of_any_text(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in text_measures(rows).collect():
        assert tuple(row[c] for c in COLUMNS) == measures(row.text), row.text


def test_frequent_lines_of_a_host_are_removed(spark):
    notice = "All rights reserved by nobody in particular here"
    own = "plain words number {0} that only document {0} of this host holds in {0} places and more"
    rows = [(i, own.format(i) + "\n" + notice.upper() + "  ", "a", "x") for i in range(12)]
    rows += [(20 + i, own.format(20 + i) + "\n" + notice, None, "x") for i in range(3)]
    rows += [(30, notice + "\nfew words", "a", "x"), (31, None, "a", "x"), (32, "", None, "x")]
    got = {r.doc_id: r for r in line_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    for i in range(12):
        assert (got[i].kept, got[i].n_frequent_words, got[i].clean_text) == (True, 8, own.format(i))
    for i in range(20, 23):
        assert got[i].kept and got[i].n_frequent_words == 0 and notice in got[i].clean_text
    assert not got[30].kept and not got[30].base_failed and got[30].clean_text == "few words"
    assert got[31].base_failed and got[32].base_failed and not got[31].kept


def test_limit_does_not_grow_with_the_host(spark):
    notice = "All rights reserved by nobody in particular here"
    own = "plain words number {0} that only document {0} of this host holds in {0} places and more"
    rows = [(i, own.format(i) + ("\n" + notice) * (i < 11), "a", "x") for i in range(2000)]
    got = {r.doc_id: r for r in line_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[i].clean_text == own.format(i) and got[i].kept for i in range(2000))


def test_copies_of_a_document_do_not_make_its_lines_frequent(spark):
    text = "plain words that only this document of its host holds\nand a second line of it with more words"
    for copies in (10, 11, 300):
        rows = [(i, text, "a", "x") for i in range(copies)]
        assert all(r.kept and r.clean_text == text for r in line_quality(spark.createDataFrame(rows, SCHEMA)).collect())


def test_empty_table(spark):
    assert line_quality(spark.createDataFrame([], SCHEMA)).count() == 0
