"""Score documents by a stupid-backoff n-gram model of all other documents.

A word's score is the share of its predecessors' occurrences that it follows.  If
no other document holds that n-gram, the next shorter one counts, at a discount.
Low scores mean unusual text, very high ones repeated text.

1. Documents are dealt into blocks of about ``BLOCK_CHARS``.  Each block counts its
   n-grams, so one that is found everywhere is a row per block, not per document.
2. The blocks' counts are partitioned by the n-gram's hash and added up.
3. Every block gets back the totals of its own n-grams, takes off what each document
   holds itself, and sums the scores per document.

An n-gram is known by its partition and 48 bits of its hash.  The number of
partitions grows with the corpus, so the chance to confuse two does not.

Defined results: words are cut at ASCII white space, in lower case; a null text has
none.  A document without words has no mean score.  Rows with the same id stay apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.storage import stored
from pricebook.llm.text_arrays import Words, byte_groups, mix, words

ORDER = 3
DISCOUNT = 0.4
BLOCK_CHARS = 16 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _texts(texts: pa.ChunkedArray) -> Iterator[Words]:
    """The words of some texts at a time."""
    for chunk in texts.chunks:
        yield from map(words, byte_groups(chunk))


def _grams(found: Words) -> np.ndarray:
    """Hashes of the n-grams that end at each word, a row per length.  0 stands where a
    text has too few words before."""
    single, starts = found.hashes, found.starts
    place = np.arange(len(single)) - np.repeat(starts[:-1], np.diff(starts))
    grams = np.zeros((ORDER, len(single)), np.uint64)
    grams[0] = mix(single)
    for n in range(1, ORDER):
        longer = mix(grams[n - 1, :-1] * _STEP + single[1:] + np.uint64(n))
        grams[n, 1:] = np.where(place[1:] >= n, longer, np.uint64(0))
    return grams


def _block_grams(texts: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint64), *(_grams(found).ravel() for found in _texts(texts))])


def _planes(values: np.ndarray, size: int) -> bytes:
    """The low ``size`` bytes of integers, all first bytes before all second ones: small
    numbers leave long runs of zeros, which Spark's compression takes out."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def _from_planes(packed: bytes, size: int) -> np.ndarray:
    wide = np.zeros((len(packed) // size, 8), np.uint8)
    wide[:, :size] = np.frombuffer(packed, np.uint8).reshape(size, -1).T
    return wide.view("<u8").ravel()


def _count_block(bits: int) -> Callable[[pa.Table], pa.Table]:
    """Counts the n-grams of a block, as a row for each of the 2 ** bits partitions."""
    def count(block: pa.Table) -> pa.Table:
        keys, counts = np.unique(_block_grams(block["text"]), return_counts=True)
        parts = np.arange((1 << bits) + 1).astype(object) << (64 - bits)
        ends = np.searchsorted(keys, np.array(parts[:-1], np.uint64)).tolist() + [len(keys)]
        short = (keys << np.uint64(bits)) >> np.uint64(16)
        # Keys are in order, so the steps between them are small.
        rows = [
            (part, _planes(np.diff(short[start:end], prepend=np.uint64(0)), 6), _planes(counts[start:end], 4))
            for part, (start, end) in enumerate(zip(ends[:-1], ends[1:])) if end > start
        ]
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.table({
            "part": pa.array(columns[0], pa.int64()), "block": pa.array([block["block"][0].as_py()] * len(rows), pa.int64()),
            "keys": pa.array(columns[1], pa.binary()), "counts": pa.array(columns[2], pa.binary()),
        })
    return count


def _add_up(rows: pa.Table) -> pa.Table:
    """For each block's n-grams in one partition, their totals over all blocks."""
    packed, counts = rows["keys"].to_pylist(), rows["counts"].to_pylist()
    _, which = np.unique(np.concatenate([np.cumsum(_from_planes(keys, 6), dtype=np.uint64) for keys in packed]), return_inverse=True)
    totals = np.bincount(which, np.concatenate([_from_planes(n, 4) for n in counts]))[which].astype(np.uint64)
    ends = np.cumsum([0, *(len(keys) // 6 for keys in packed)]).tolist()
    return pa.table({
        "block": rows["block"], "part": rows["part"],
        "totals": pa.array([_planes(totals[a:b], 5) for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
    })


def _score_texts(found: Words, keys: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, ...]:
    """Number of words, of unseen ones, and score of each text.  ``totals`` has the
    occurrences of ``keys`` in all documents."""
    grams, starts = _grams(found), found.starts
    here, which = np.unique(grams, return_inverse=True)
    which = which.reshape(grams.shape)
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    _, same, own = np.unique(which + owner * len(here), return_inverse=True, return_counts=True)
    everywhere = totals[np.searchsorted(keys, here)].astype(float)
    others = np.where(grams == 0, 0, everywhere[which] - own[same.reshape(grams.shape)]) if len(owner) else np.zeros(grams.shape)
    # A word that only this document holds counts as one more discount.
    score, by_word = np.log(np.where(others[0] > 0, others[0], DISCOUNT)), np.ones(len(owner))
    for n in range(1, ORDER):
        seen = others[n] > 0
        before = np.roll(others[n - 1], 1)
        longer = np.log(np.where(seen, others[n], 1) / np.where(seen, before, 1))
        tried = grams[n] != 0
        score = np.where(seen, longer, score + np.where(tried, np.log(DISCOUNT), 0))
        by_word[seen] = 0
    per_text = lambda values: np.bincount(owner, values, len(starts) - 1)
    return np.diff(starts), per_text(by_word), per_text(score)


def _score_block(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Scores of a block's documents, still without the size of the corpus.

    Only the block's distinct n-grams and their totals are held for all of its texts.
    """
    # With the counts, numpy sorts, which is much faster here than its hash table.
    keys, _ = np.unique(_block_grams(block["text"]), return_counts=True)
    parts = answers.sort_by("part")["totals"]
    totals = np.concatenate([np.empty(0, np.uint64), *(_from_planes(part.as_py(), 5) for part in parts)])
    scored = [_score_texts(found, keys, totals) for found in _texts(block["text"])]
    n_words, by_word, score = map(np.concatenate, zip(*scored)) if scored else [np.empty(0)] * 3
    return pa.table({
        "doc_id": block["doc_id"], "n_words": pa.array(n_words, pa.int64()),
        "by_word": pa.array(by_word, pa.float64()), "score": pa.array(score, pa.float64()),
    })


def score_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_unseen, log_score, mean_log_score`` of every document.

    ``n_unseen`` counts the words of which no n-gram longer than one word is known
    elsewhere; ``log_score`` is the sum over all words.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    chars = texts.agg(F.sum(F.length("text").cast("bigint"))).first()[0] or 0
    bits = max(1, (chars // BLOCK_CHARS).bit_length())
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << bits)))
    counted = blocks.groupBy("block").applyInArrow(_count_block(bits), "part bigint, block bigint, keys binary, counts binary")
    answers = counted.groupBy("part").applyInArrow(_add_up, "block bigint, part bigint, totals binary")
    scored = stored(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score_block, "doc_id bigint, n_words bigint, by_word double, score double"
    ))
    corpus = scored.agg(F.sum("n_words")).first()[0] or 0
    size = F.log(F.greatest(F.lit(1), corpus - F.col("n_words")).cast("double"))
    return scored.withColumn("log_score", F.col("score") - F.col("by_word") * size).select(
        "doc_id", "n_words", F.col("by_word").cast("bigint").alias("n_unseen"), "log_score",
        (F.col("log_score") / F.nullif("n_words", F.lit(0))).alias("mean_log_score"),
    )
