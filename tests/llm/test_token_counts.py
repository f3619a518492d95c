"""Token counts against the tokenizers library.  All texts are made up."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from pricebook.llm.token_counts import PieceCounter, UnigramVocabulary, token_count

VOCABULARY = UnigramVocabulary.from_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
# Scores that tie often, and a character (ü) without a piece.
TIES = UnigramVocabulary({"▁": -1.0, "a": -1.0, "b": -1.5, "aa": -2.0, "ab": -2.5, "aaa": -3.0, "ba": -2.5, "▁a": -2.0, "aü": -4.0})
TEXTS = [
    "", " ", "   ", "\n", "\n a", "Hello world, it's 2024!", "漢字 and ü", "a" * 3000, "▁▁ a▁b", "word " * 30_000, " a\n\nb ", " x",
]


def library(vocabulary):
    worst = min(vocabulary.pieces.values())
    spare = [("<unk>", worst), *((f"<0x{i:02X}>", worst) for i in range(256))]
    tokenizer = Tokenizer(models.Unigram(spare + list(vocabulary.pieces.items()), 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("vocabulary", [VOCABULARY, TIES])
def test_same_counts_as_the_library(vocabulary):
    want = library(vocabulary)
    assert PieceCounter(vocabulary).count_texts(TEXTS) == list(map(want, TEXTS))


@settings(max_examples=400, deadline=None)
@given(st.text("ab ü\n", max_size=40) | st.text(max_size=40).filter(lambda text: "<0x" not in text))
def test_same_counts_for_any_text(text):
    for vocabulary in (VOCABULARY, TIES):
        assert PieceCounter(vocabulary).count_texts([text]) == [library(TIES)(text) if vocabulary is TIES else LIBRARY(text)]


LIBRARY = library(VOCABULARY)


def test_column(spark):
    rows = spark.createDataFrame(list(enumerate([None, *TEXTS])), "id int, text string")
    for row in rows.withColumn("n", token_count(F.col("text"), VOCABULARY)).collect():
        assert row.n == LIBRARY(row.text or "")
