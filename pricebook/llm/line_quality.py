"""Quality rules for documents: their own shape, and lines they share with others.

:func:`text_measures` counts words, symbols, repeated lines and repeated
passages of each text.  :func:`line_quality` adds what no single text shows:
boilerplate.  It counts in how many different texts of a host (``source``) each
normalised line occurs, takes lines above the limit out of the texts, and
rejects documents of which too little is left.

Defined results: a null text has no words or lines; null is a host of its own;
``doc_id`` identifies a document; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.llm.columns import word_array, word_count
from pricebook.operators.joins import materialise_small

SYMBOLS = "[#*$%&|<>]"
WINDOW = 5


def text_measures(documents: DataFrame) -> DataFrame:
    """``documents`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line) and ``n_repeat_words`` (words in
    runs of five that occur twice or more in the text).

    Every step is one expression over arrays of the same row, so nothing is
    shuffled; arrays are sorted to find repeats, never searched.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "")
    words = documents.withColumn("_words", word_array(F.col("text"))).withColumn("_lines", lines)
    measured = words.select(
        *documents.columns, "_words",
        F.size("_words").cast("bigint").alias("n_words"),
        F.aggregate("_words", F.lit(0).cast("bigint"), lambda total, word: total + F.length(word)).alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
    )
    run = lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(WINDOW)))
    runs = F.when(F.col("n_words") > WINDOW, F.transform(F.sequence(F.lit(0), F.size("_words") - WINDOW), run))
    # Only texts in which a run occurs twice go on to sort their runs.
    hashed = measured.withColumn("_runs", runs)
    placed = F.when(
        F.size(F.array_distinct("_runs")) < F.size("_runs"),
        F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
    )
    repeated = hashed.withColumn("_placed", placed).withColumn("_at", F.sort_array(F.transform(
        F.filter("_placed", lambda x, i: F.coalesce(
            (x["hash"] == F.get("_placed", i - 1)["hash"]), F.lit(False)
        ) | F.coalesce(x["hash"] == F.get("_placed", i + 1)["hash"], F.lit(False))),
        lambda x: x["at"],
    )))
    # A run covers the words up to the next one, five at most.
    covered = F.aggregate(
        F.transform("_at", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_at", i + 1) - at, F.lit(WINDOW)))),
        F.lit(0).cast("bigint"), lambda total, n: total + n,
    )
    return repeated.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("bigint"))).drop(
        "_words", "_runs", "_placed", "_at"
    )


def normalised(text: Column) -> Column:
    """``text`` in lower case and with single spaces; line ends stay."""
    return F.regexp_replace(F.lower(text), "[ \\t\\x0B\\f\\r]+", " ")


def normalised_lines(text: Column) -> Column:
    """Normalised lines of ``text`` that hold a word."""
    lines = F.split(normalised(F.coalesce(text, F.lit(""))), "\n")
    return F.filter(F.transform(lines, lambda line: F.btrim(line)), lambda line: line != "")


def frequent_lines(documents: DataFrame, most_documents: int) -> DataFrame:
    """Keys of lines that more than ``most_documents`` different documents of their host
    hold, however many the host has.  Copies of a text count as one."""
    held = documents.select(F.xxhash64("text").alias("copy_of"), F.explode(
        F.array_distinct(F.transform(normalised_lines(F.col("text")), lambda line: line_key(F.col("source"), line)))
    ).alias("line"))
    # Lines are dealt by text as well before they are counted, so a line found everywhere is spread.
    return held.groupBy("line").agg(F.countDistinct("copy_of").alias("n")).where(F.col("n") > most_documents).select("line")


def line_key(host: Column, line: Column) -> Column:
    return F.xxhash64(host, line)


def line_quality(
    documents: DataFrame,
    most_documents: int = 10,
    least_words: int = 10,
    least_share: float = 1 / 3,
) -> DataFrame:
    """``doc_id``, the measures of :func:`text_measures`, ``base_failed``,
    ``n_frequent_words`` (words in lines above the limit), ``clean_text`` (the text
    without those lines) and ``kept``.

    A document is kept if its own shape passes and if, without those lines, at
    least ``least_words`` words and ``least_share`` of all its words remain.
    """
    # Written once: its size is known to the join below, and the texts are not counted twice.
    frequent = materialise_small(frequent_lines(documents, most_documents))
    each = documents.select("doc_id", F.explode(F.transform(
        normalised_lines(F.col("text")),
        lambda line: F.struct(line_key(F.col("source"), line).alias("line"), word_count(line).alias("words")),
    )).alias("_line")).select("doc_id", "_line.*")
    removed = each.join(frequent, "line").groupBy(F.col("doc_id").alias("_doc_id")).agg(
        F.sum("words").alias("n_frequent_words"), F.collect_set("line").alias("_frequent")
    )
    measured = text_measures(documents.select("doc_id", "text", "source"))
    stays = lambda line: ~F.array_contains("_frequent", line_key(F.col("source"), F.btrim(normalised(line))))
    clean_text = F.when(F.col("_frequent").isNull(), F.col("text")).otherwise(
        F.array_join(F.filter(F.split("text", "\n"), stays), "\n")
    )
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    left = F.col("n_words") - F.col("n_frequent_words")
    return (
        measured.join(removed, F.col("doc_id") == F.col("_doc_id"), "left")
        .withColumn("n_frequent_words", F.coalesce("n_frequent_words", F.lit(0).cast("bigint")))
        .withColumn("clean_text", clean_text)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (left >= least_words) & (left >= least_share * F.col("n_words")))
        .drop("_doc_id", "_frequent", "text", "source")
    )

