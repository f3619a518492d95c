"""Backoff scores against a plain account with counters.  All texts are made up."""

import math
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from pricebook.llm import language_model
from pricebook.llm.language_model import DISCOUNT, score_documents

SCHEMA = "doc_id bigint, text string, block string, score string"


def grams(text, order):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [[tuple(words[i - n + 1 : i + 1]) for n in range(1, order + 1) if i - n + 1 >= 0] for i in range(len(words))]


def plain(texts, order):
    each = [grams(text, order) for text in texts]
    own = [Counter(gram for ends in doc for gram in ends) for doc in each]
    total = sum(own, Counter())
    size = sum(map(len, each))
    for doc, mine in zip(each, own):
        others, score = total - mine, 0.0
        for ends in doc:
            penalty = 0.0
            for gram in reversed(ends):
                if others[gram]:
                    before = others[gram[:-1]] if len(gram) > 1 else max(1, size - len(doc))
                    score += penalty + math.log(others[gram] / before)
                    break
                penalty += math.log(DISCOUNT)
            else:
                score += penalty - math.log(max(1, size - len(doc)))
        yield len(doc), score


@pytest.mark.parametrize("block_chars", [300, 1 << 20])
def test_same_scores_as_counters(spark, monkeypatch, block_chars):
    monkeypatch.setattr(language_model, "BLOCK_CHARS", block_chars)
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["a", "B", "b", "cc", "dé", "e\n"]) for _ in range(rng.randint(0, 30))) for _ in range(80)]
    texts += [None, "", "  ", "nobody else says this", "a b cc " * 5000, texts[0], texts[0], "one"]
    rows = [(i, text, "x", "y") for i, text in enumerate(texts)]
    got = {r.doc_id: r for r in score_documents(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    for i, (n, score) in enumerate(plain(texts, language_model.ORDER)):
        assert got[i].n_words == n and got[i].log_score == pytest.approx(score, rel=1e-6)
        assert (got[i].mean_log_score is None) == (n == 0)


def test_usual_pairs_in_an_unusual_order_score_lower(spark):
    texts = ["a b c"] * 20 + ["d b e"] * 20 + ["a b e"]
    rows = [(i, text, "x", "y") for i, text in enumerate(texts)]
    got = {r.doc_id: r.log_score for r in score_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[40] < got[20] - 0.5


def test_empty_table_and_null_ids(spark):
    assert score_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(None, "a b", "", ""), (None, "a b", "", ""), (None, None, "", "")], SCHEMA)
    assert sorted(r.n_words for r in score_documents(rows).collect()) == [0, 2, 2]


def test_scoring_a_block_holds_few_numbers_for_each_word():
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(50_000)}" for _ in range(300)) for _ in range(5000)]
    block = pa.table({"doc_id": range(len(texts)), "text": texts, "block": [0] * len(texts)})
    answers = language_model._add_up(language_model._count_block(1)(block))
    tracemalloc.start()
    scored = language_model._score_block(block, answers)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scored.num_rows == len(texts)
    assert peak / (300 * len(texts)) < 160
