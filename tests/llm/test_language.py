"""Language identification on held-out texts.  All texts are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

from pricebook.llm.language import LanguageModel, _slots, identify, learn_languages

WORDS = {
    "xa": "kalo mir tasu benti dorra velik sunto parrin",
    "xb": "oshe wurit thang blesh kworth yend fruth mogst",
    "xc": "été çurel ñoma güist àlora épine brusque noël",
}
SCHEMA = "doc_id long, text string, lang string, source string, n long"


def corpus(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        lang = rng.choice(["xa", "xa", "xa", "xb", "xc"])
        words = [rng.choice(WORDS[lang].split()) + rng.choice(["", "", ".", ",", "\n7"]) for _ in range(rng.randint(4, 60))]
        yield i, " ".join(words).title() if rng.random() < 0.2 else " ".join(words), lang, lang[::-1], i


def test_held_out_texts_and_odd_texts(spark):
    learned = [*corpus(600, 1), (None, None, "xa", None, 0), (1, "no label here", None, None, 0), (1, "", "xb", None, 0)]
    model = learn_languages(spark.createDataFrame(learned, SCHEMA))
    assert sorted(model.languages) == ["xa", "xb", "xc"]
    odd = [None, "", " 12 %% \n", "漢字", "a", "kalo mir " * 30_000]
    held = [*corpus(300, 2), *((1000 + i, text, None, None, 0) for i, text in enumerate(odd))]
    rows = spark.createDataFrame(held, SCHEMA).withColumn("found", identify(F.col("text"), model)).collect()
    assert np.mean([row.found.lang == row.lang for row in rows if row.lang]) > 0.97
    assert all(0 <= row.found.score <= 1 for row in rows)
    found = {row.doc_id: tuple(row.found) for row in rows}
    assert found[1000] == found[1001] == found[1002] == ("und", 0.0)
    assert found[1003] == found[1004] == (model.languages[0], 0.0)
    assert found[1005][0] == "xa"


def test_language_with_a_single_text(spark):
    rare = "ქართული ენა არის ძალიან ლამაზი და ძველი"
    latin = "vuxo pelq zimro hajfe wocku"
    learned = [*corpus(600, 1), (1000, rare, "xd", None, 0), (1001, latin, "xe", None, 0)]
    rows = spark.createDataFrame(learned, SCHEMA)
    found = rows.withColumn("found", identify(F.col("text"), learn_languages(rows))).collect()
    assert all(row.found.lang == row.lang and row.found.score > 0.9 for row in found if row.doc_id >= 1000)
    assert np.mean([row.found.lang == row.lang for row in found]) > 0.97


def test_nothing_learned(spark):
    model = learn_languages(spark.createDataFrame([], SCHEMA))
    rows = spark.createDataFrame([(1, "some text", None, None, 0)], SCHEMA)
    assert rows.select(identify(F.col("text"), model).alias("f")).first().f.lang == "und"


def test_filter_names_all_languages_of_an_ngram():
    rng = np.random.default_rng(3)
    grams, members = np.arange(5000, dtype=np.uint32) * 7919, rng.random((5000, 11)) < 0.3
    model = LanguageModel.build([f"l{i}" for i in range(11)], grams, members)
    held = np.unpackbits(np.bitwise_and.reduce([model.slots[at] for at in _slots(grams)]), axis=1, count=11).astype(bool)
    assert (held >= members).all() and (held & ~members).mean() < 0.001
