"""Turn a table of raw documents into tokenised training data.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)``, works on
all documents that the step before it kept, and returns the columns of ``documents``;
the last adds the tokens.  :func:`run` applies them and writes every result to the
session's checkpoint folder, so a lost executor costs one step at most.

Null texts leave with the first step, as no language can be told; columns other than
``doc_id``, ``text``, ``source`` and ``n_chars`` pass through unchanged, whatever their
names, but for ``ids`` and ``n_tokens``, which the last step sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm import bpe
from pricebook.llm.language import UNKNOWN, identify, learn_languages
from pricebook.llm.near_duplicates import near_duplicates
from pricebook.llm.personal_data import find_personal_data, learn_codes, redact
from pricebook.llm.queries import documents, vocabulary_file
from pricebook.llm.source_mix import mix_documents, repeat_documents
from pricebook.llm.storage import stored

# A text is rejected if less than this share of its n-grams is known in any language,
# unless it is too short to tell.
LEAST_KNOWN = 0.2
SHORT_TEXT = 20


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents in none of the languages that the labelled ones teach."""
    rows = docs.select(F.struct("*").alias("row"))
    found = rows.withColumn("found", identify(F.col("row.text"), learn_languages(docs)))
    known = (F.col("found.score") >= LEAST_KNOWN) | (F.length("row.text") < SHORT_TEXT)
    return found.where((F.col("found.lang") != UNKNOWN) & known).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("id"))
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(kept, F.col("row.doc_id").eqNullSafe(F.col("id")), "left_semi").select("row.*")


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind in angle brackets."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    clean = find_personal_data(rows, learn_codes(docs)).select("row", redact(F.col("text"), F.col("spans")).alias("clean"))
    changed = {"text": F.col("clean"), "n_chars": F.length("clean").cast("bigint")}
    return clean.select(*(changed.get(name, F.col("row")[name]).alias(name) for name in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources have their target sizes."""
    return repeat_documents(docs, mix_documents(docs))


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``ids``, packed token ids, and their number; ``text`` is what they decode to."""
    vocabulary = bpe.BytePairVocabulary.from_file(vocabulary_file("byte_bpe_50k.json"))
    rows = docs.select(F.struct("*").alias("row"), bpe.round_trip(F.col("text"), vocabulary).alias("coded"))
    changed = {"text": F.col("coded.text"), "ids": F.col("coded.ids"), "n_tokens": (F.octet_length("coded.ids") / 4).cast("bigint")}
    names = [*docs.columns, *(name for name in ("ids", "n_tokens") if name not in docs.columns)]
    return rows.select(*(changed.get(name, F.col("row")[name]).alias(name) for name in names))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", remove_personal_data),
    ("source_mix", mix_sources),
    ("bpe", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` after all stages."""
    docs = documents(spark, data_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
