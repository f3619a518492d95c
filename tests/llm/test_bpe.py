"""BPE encoding against the tokenizers library.  All texts are made up."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricebook.llm import bpe
from pricebook.llm.text_arrays import in_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
VOCABULARY, LIBRARY = bpe.BytePairVocabulary.from_file(PATH), Tokenizer.from_file(PATH)
TEXTS = [
    "", " ", "\n\n  x", "Hello world, it's 2024!", "don't  stop\t\tnow \n", "a" * 5000, "ab" * 3000 + " end",
    "<|endoftext|>", "x<|endoftext|><|endoftext|> y", "<|endoftext", "éßñ 漢字 \U0001f600‍\U0001f4a9",
    " 　  x", "\x00\x01", "word " * 20_000, "antidisestablishmentarianism" * 3, "١٢٣ Ⅷ ½",
]


def ids(text):
    return np.frombuffer(next(bpe.encode_texts([text], VOCABULARY, {})), "<u4").tolist()


@pytest.mark.parametrize("text", TEXTS)
def test_same_ids_as_the_library(text):
    assert ids(text) == LIBRARY.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=80) | st.text("abcdeht ins'.\n", max_size=200))
def test_same_ids_as_the_library_for_any_text(text):
    assert ids(text) == LIBRARY.encode(text, add_special_tokens=False).ids


def test_long_and_short_words_merge_alike():
    rng = random.Random(5)
    for _ in range(300):
        word = "".join(rng.choice("aethinos ") for _ in range(rng.randint(2, bpe.SHORT_WORD))).encode()
        assert VOCABULARY.merge_words([word]) == [VOCABULARY._merge_long(word)]


def test_columns_round_trip(spark):
    rows = [(i, text) for i, text in enumerate([None, *TEXTS])]
    encoded = spark.createDataFrame(rows, "id int, text string").select("id", "text", bpe.encode("text", VOCABULARY).alias("ids"))
    for row in encoded.select("*", bpe.decode("ids", VOCABULARY).alias("back")).collect():
        assert row.back == (row.text or "")
        assert np.frombuffer(row.ids, "<u4").tolist() == LIBRARY.encode(row.text or "", add_special_tokens=False).ids


def test_texts_are_encoded_once(spark):
    rows = spark.createDataFrame([("made up",)], "text string").select(bpe.encode("text", VOCABULARY).alias("ids"))
    plan = rows.select("ids", bpe.decode("ids", VOCABULARY).alias("back"))._jdf.queryExecution().executedPlan().toString()
    evaluated = [line for line in plan.splitlines() if "ArrowEvalPython" in line]
    assert sum(line.count("encode_batch(") for line in evaluated) == 1


def test_round_trip_needs_one_worker(spark):
    rows = spark.createDataFrame([(text,) for text in [None, *TEXTS]], "text string")
    both = rows.select("text", bpe.round_trip("text", VOCABULARY).alias("coded")).select("text", "coded.*")
    both = both.toDF("given", "ids", "back")
    assert both._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    for row in both.collect():
        assert row.back == (row.given or "") and np.frombuffer(row.ids, "<u4").tolist() == ids(row.given or "")


def test_rows_become_python_objects_some_at_a_time():
    rows, sizes = ["a" * 40, None, "é" * 30, "", "b" * 500, "c"] * 3, []

    def convert(piece):
        sizes.append(sum(len((row or "").encode()) for row in piece))
        return [None if row is None else row.encode() for row in piece]

    got = in_pieces(convert, pa.array(["left out", *rows])[1:], pa.binary(), 100)
    assert got.to_pylist() == [None if row is None else row.encode() for row in rows]
    assert max(sizes) == 500 and all(size <= 100 or size == 500 for size in sizes)
    assert in_pieces(convert, pa.array([], pa.string()), pa.binary(), 100).to_pylist() == []
