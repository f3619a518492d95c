"""Tell the language of texts by the languages that hold their n-grams.

:func:`learn_languages` takes a sample of labelled texts, notes which languages
each run of ``SIZE`` bytes is typical of, and stores that in a Bloom filter whose
slots hold one bit per language, side by side: the slots of an n-gram, combined
by "and", are the set of all languages that hold it.  :func:`identify` counts
those bits over a text, takes off the share that such a filter answers wrongly,
and decides for the language with most.

The sample has about ``SAMPLE_DOCUMENTS`` texts of each language, drawn by a hash
of the row, and the filter has at most ``MOST_NGRAMS`` n-grams of each, the most
common ones.  Both bound what the model costs; every text is read as a whole.

Defined results: a null text, or one without letters, is ``und`` with score 0; so
is every text if nothing was learned.  A text that holds no known n-gram gets the
language with most documents, with score 0.  Equal counts go to the language with
more documents, then to the first by code point.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from pricebook.llm.text_arrays import TextBytes, byte_groups, mix

SIZE = 4
SAMPLE_DOCUMENTS = 2000
MOST_NGRAMS = 50_000
SLOTS = 1 << 20
PROBES = 3
# A language with fewer texts keeps the n-grams that only one of them holds.
FEW_DOCUMENTS = 100
# So many texts without an n-gram are added when its rate counts against other languages,
# so that a language with few texts takes no common n-grams from them.
DOUBT_DOCUMENTS = 10
UNKNOWN = "und"

# ASCII letters in lower case and all bytes of longer characters; the rest is a space.
_LETTER = np.full(256, 0x20, np.uint8)
_LETTER[0x80:] = np.arange(0x80, 0x100)
for _c in range(ord("a"), ord("z") + 1):
    _LETTER[[_c, _c - 32]] = _c


def ngrams(group: TextBytes) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of a group of texts as integers, and where each text's begin.

    Those with two spaces side by side, or across two texts, are left out.
    """
    letters = _LETTER[group.data]
    n = max(0, len(letters) - SIZE + 1)
    grams, usable = np.zeros(n, np.uint32), np.ones(n, bool)
    for k in range(SIZE):
        grams |= letters[k : k + n].astype(np.uint32) << np.uint32(8 * k)
    spaces = letters == 0x20
    double = spaces[1:] & spaces[:-1]
    for k in range(SIZE - 1):
        usable &= ~double[k : k + n]
        before = group.starts[1:] - k - 1
        usable[before[(before >= 0) & (before < n)]] = False
    at = np.flatnonzero(usable)
    return grams[at], np.searchsorted(at, group.starts)


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    drawn = mix(grams.astype(np.uint64) + np.uint64(1))
    for k in range(PROBES):
        yield (drawn >> np.uint64(20 * k)).astype(np.int64) & (SLOTS - 1)


@dataclass(frozen=True)
class LanguageModel:
    """Names of the languages and the filter: a row of bits for each slot."""

    languages: list[str]
    slots: np.ndarray

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, members: np.ndarray) -> LanguageModel:
        """``members[i, l]``: whether language ``l`` holds n-gram ``i``."""
        bits = np.packbits(members, axis=1)
        slots = np.zeros((SLOTS, bits.shape[1]), np.uint8)
        for at in _slots(grams):
            np.bitwise_or.at(slots, at, bits)
        return cls(languages, slots)

    def shares(self, group: TextBytes) -> np.ndarray:
        """For each text and language, the share of n-grams that the language holds."""
        grams, starts = ngrams(group)
        counts = np.diff(starts)
        shares = np.zeros((len(group), len(self.languages)))
        filled = np.flatnonzero(counts)
        if not len(filled):
            return shares
        held = np.bitwise_and.reduce([self.slots[at] for at in _slots(grams)])
        for i, wrong in enumerate(self.wrong_answers()):
            has = (held[:, i // 8] >> np.uint8(7 - i % 8)) & np.uint8(1)
            found = np.add.reduceat(has, starts[filled], dtype=np.int64) / counts[filled]
            shares[filled, i] = np.maximum(0, (found - wrong) / (1 - wrong))
        return shares

    def wrong_answers(self) -> np.ndarray:
        """How often each language is named for an n-gram that it doesn't hold."""
        full = np.unpackbits(self.slots, axis=1, count=len(self.languages)).mean(axis=0)
        return np.minimum(full ** PROBES, 0.99)


@F.arrow_udf(ArrayType(IntegerType()))
def _distinct_ngrams(texts: pa.Array) -> pa.Array:
    return pa.array((
        np.unique(grams[start:end]).view(np.int32)
        for grams, starts in map(ngrams, byte_groups(texts)) for start, end in zip(starts[:-1], starts[1:])
    ), pa.list_(pa.int32()))


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """A model from rows of ``doc_id, text, lang``; those without a label are left out."""
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes, key=lambda name: (-sizes[name], name))
    if not languages:
        return LanguageModel([], np.zeros((SLOTS, 1), np.uint8))

    def per_language(value: Callable[[int], float]) -> Column:
        return F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, value(n))))[F.col("lang")]

    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = labelled.where(drawn < per_language(lambda n: SAMPLE_DOCUMENTS / n))
    rates = sample.select("lang", F.explode(_distinct_ngrams("text")).alias("gram")).groupBy("gram", "lang").agg(
        F.count(F.lit(1)).alias("n")
    ).withColumn("rate", F.col("n") / per_language(lambda n: float(min(n, SAMPLE_DOCUMENTS)))).withColumn(
        "sure_rate", F.col("n") / per_language(lambda n: float(min(n, SAMPLE_DOCUMENTS) + DOUBT_DOCUMENTS))
    )
    # An n-gram belongs to each language in which it is nearly as common as anywhere.
    typical = F.col("rate") >= F.max("sure_rate").over(Window.partitionBy("gram")) / 2
    repeated = (F.col("n") > 1) | per_language(lambda n: n < FEW_DOCUMENTS)
    common = rates.withColumn("typical", typical).where(F.col("typical") & repeated)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("rate"), "gram"))
    rows = common.withColumn("place", place).where(F.col("place") <= MOST_NGRAMS).select("gram", "lang").toPandas()
    found, at = np.unique(rows["gram"].to_numpy(np.int32).view(np.uint32), return_inverse=True)
    members = np.zeros((len(found), len(languages)), bool)
    members[at, rows["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(int)] = True
    return LanguageModel.build(languages, found, members)


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1): the share of the text's n-grams
    that the language holds."""
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang string, score double")
    def decide(texts: pa.Array) -> pa.Array:
        best, scores = [], []
        for group in byte_groups(texts):
            shares = model.shares(group)
            at = shares.argmax(axis=1)
            best += [model.languages[i] for i in at]
            scores += shares[np.arange(len(at)), at].tolist()
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(scores, pa.float64())], fields=list(kind))

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return nothing
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), decide(text)).otherwise(nothing)
