"""The corpus operations over the tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns one row per document of
``documents`` unless it says otherwise.  Vocabulary files are looked for in the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm import bpe
from pricebook.llm.language import identify, learn_languages
from pricebook.llm.language_model import score_documents
from pricebook.llm.line_quality import line_quality
from pricebook.llm.near_duplicates import near_duplicates
from pricebook.llm.neighbour_search import nearest
from pricebook.llm.personal_data import CODE, PATTERNS, count_of, find_personal_data, learn_codes, span_list
from pricebook.llm.source_mix import mix_documents
from pricebook.llm.token_counts import UnigramVocabulary, token_count
from pricebook.llm.whitening import whitened_embeddings


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's token count, the digest of its ids, and the digest of the
    text that the ids decode to."""
    vocabulary = bpe.BytePairVocabulary.from_file(vocabulary_file("byte_bpe_50k.json"))
    encoded = documents(spark, data_dir).select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix of sources takes of each document, repeats counted."""
    return mix_documents(documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measures and whether the quality rules keep it."""
    return line_quality(documents(spark, data_dir)).drop("clean_text")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has under a unigram vocabulary."""
    vocabulary = UnigramVocabulary.from_model(vocabulary_file("piece_bpe_32k.model"))
    return documents(spark, data_dir).select("doc_id", token_count(F.col("text"), vocabulary).alias("n_tokens"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near-duplicates, and whether it is the one to keep."""
    return near_duplicates(documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, as told by a model that has seen three quarters of
    the documents; ``held_out`` marks the rest, on which it can be judged."""
    docs = documents(spark, data_dir).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    )
    model = learn_languages(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data: counts by kind, learned codes among them,
    a digest of the spans of the four fixed kinds, and all spans."""
    docs = documents(spark, data_dir)
    found = find_personal_data(docs.select("doc_id", "text"), learn_codes(docs))
    counts = [count_of(kind, F.col("base_spans")).alias(f"n_{kind}") for kind in PATTERNS]
    return found.select(
        "doc_id", *counts, F.sha2(span_list(F.col("base_spans")), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"), count_of(CODE, F.col("spans")).alias("n_code"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document's words are, given all other documents."""
    return score_documents(documents(spark, data_dir))


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings table: ``vec_id, embedding, label``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whitened_embeddings(embeddings(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings nearest to every twentieth one."""
    return nearest(embeddings(spark, data_dir), F.col("vec_id") % 20 == 0)
