"""Byte-level BPE encoding and decoding of text columns.

A :class:`BytePairVocabulary` is read from a ``tokenizers`` JSON file and sent
to the tasks (its size is that of the vocabulary, not of the data).  A text's
ids are one binary value of little-endian unsigned 32-bit integers, which is a
quarter of the size of an array column's overhead and can be written as it is.

Texts are cut into words by the vocabulary's split rule.  Words that a task has
not met before are merged together, words of one length as one matrix: each row
holds the ids of a word's parts and the ranks of adjacent pairs; every step
finds each row's smallest rank, deletes that boundary and looks up the ranks of
the two neighbouring pairs.  Words of more than ``SHORT_WORD`` bytes keep their
pairs in a heap instead, so that time grows with n log n.

A null text encodes as an empty one; null ids decode to an empty text.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from pricebook.llm.text_arrays import in_pieces, text_groups

# The split rule of byte-level tokenizers that is stated as "use_regex" in their files.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SHORT_WORD = 48
# The first words that a Python worker meets stay with their ids, so the frequent
# ones do; others are merged again for each group of texts.
REMEMBERED_WORDS = 200_000
GROUP_CHARS = 2 << 20
_NO_RANK = np.int32(2**31 - 1)


def _byte_characters() -> list[str]:
    """The character that stands for each byte in a vocabulary file: itself if
    printable in Latin-1, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (chr(0x100 + i) for i in range(256))
    return [chr(b) if b in printable else next(others) for b in range(256)]


class BytePairVocabulary:
    """Merge ranks and token bytes of a byte-level BPE vocabulary."""

    def __init__(self, merges: list[tuple[bytes, bytes]], ids: dict[bytes, int], special: dict[str, int]):
        self.special = special
        self.tokens = {i: token for token, i in ids.items()} | {i: text.encode() for text, i in special.items()}
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], np.int32)
        self.span = max(self.tokens) + 1
        keys = np.array([ids[a] * self.span + ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        # One entry more, which no pair equals, so that a search never runs off the end.
        self.keys = np.append(keys[order], np.int64(2**62))
        self.ranks = np.append(order.astype(np.int32), _NO_RANK)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int32)

    @classmethod
    def from_file(cls, path: str) -> BytePairVocabulary:
        """Read a ``tokenizers`` JSON file that holds a plain byte-level BPE model."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, split = content["model"], content["pre_tokenizer"]
        plain = (
            model["type"] == "BPE" and split["type"] == "ByteLevel" and split["use_regex"]
            and not split["add_prefix_space"] and content["normalizer"] is None and not model.get("ignore_merges")
            and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in content["added_tokens"])
        )
        if not plain:
            raise ValueError(f"not a plain byte-level BPE vocabulary: {path}")
        to_byte = {c: b for b, c in enumerate(_byte_characters())}
        as_bytes = lambda token: bytes(to_byte[c] for c in token)
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ids = {as_bytes(token): i for token, i in model["vocab"].items() if token not in special}
        return cls([(as_bytes(a), as_bytes(b)) for a, b in pairs], ids, special)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of adjacent ids; the largest integer for none."""
        wanted = left.astype(np.int64) * self.span + right
        found = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[found] == wanted, self.ranks[found], _NO_RANK)

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of each word."""
        packed = [b""] * len(words)
        by_length: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            by_length.setdefault(len(word), []).append(i)
        for length, rows in by_length.items():
            if length > SHORT_WORD:
                for i in rows:
                    packed[i] = self._merge_long(words[i])
                continue
            letters = np.frombuffer(b"".join([words[i] for i in rows]), np.uint8).reshape(len(rows), length)
            parts, counts = self._merge_short(self.byte_ids[letters])
            content, width = parts.astype("<u4").tobytes(), 4 * length
            for k, (i, n) in enumerate(zip(rows, counts.tolist())):
                packed[i] = content[k * width : k * width + 4 * n]
        return packed

    def _merge_short(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge words of one length, a row each.  Returns their ids, and how many
        places of each row still count."""
        n_words, length = parts.shape
        done, counts = parts.copy(), np.full(n_words, length)
        if length < 2:
            return done, counts
        places, rows = np.arange(length), np.arange(n_words)
        # A last column without a rank stands right of the last pair.
        ranks = np.full((n_words, length), _NO_RANK)
        ranks[:, :-1] = self.pair_ranks(parts[:, :-1], parts[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            going = best != _NO_RANK
            if not going.all():
                done[rows[~going]] = parts[~going]
                rows, parts, ranks, at, best = rows[going], parts[going], ranks[going], at[going], best[going]
                if not len(rows):
                    break
            each = np.arange(len(rows))
            counts[rows] -= 1
            # The boundary right of the pair's first part goes: all behind it moves up.
            source = np.minimum(places + (places > at[:, None]), length - 1)
            parts = np.take_along_axis(parts, source, axis=1)
            parts[each, at] = self.merged[best]
            source = np.minimum(places + (places >= at[:, None]), length - 1)
            ranks = np.take_along_axis(ranks, source, axis=1)
            left, right = at > 0, at + 1 < counts[rows]
            ranks[each[left], at[left] - 1] = self.pair_ranks(parts[each[left], at[left] - 1], parts[each[left], at[left]])
            ranks[each, at] = _NO_RANK
            ranks[each[right], at[right]] = self.pair_ranks(parts[each[right], at[right]], parts[each[right], at[right] + 1])
        return done, counts

    def _merge_long(self, word: bytes) -> bytes:
        """Merge one word of any length, smallest rank first, then leftmost."""
        parts = self.byte_ids[np.frombuffer(word, np.uint8)]
        ranks = self.pair_ranks(parts[:-1], parts[1:])
        known = np.flatnonzero(ranks != _NO_RANK)
        parts, n = parts.tolist(), len(parts)
        heap = list(zip(ranks[known].tolist(), known.tolist(), [parts[i] for i in known], [parts[i + 1] for i in known]))
        heapq.heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pair_rank = self._pair_table()
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue  # one of the two has been merged since
            parts[i], parts[j] = int(self.merged[rank]), -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < n and (new := pair_rank.get(parts[x] * self.span + parts[y])) is not None:
                    heapq.heappush(heap, (new, x, parts[x], parts[y]))
        return np.array([p for p in parts if p >= 0], "<u4").tobytes()

    def _pair_table(self) -> dict[int, int]:
        if not hasattr(self, "_pairs"):
            self._pairs = dict(zip(self.keys[:-1].tolist(), self.ranks[:-1].tolist()))
        return self._pairs


_find_words = regex.compile(WORD_PATTERN).findall
_may_be_unassigned = re.compile("[\u0530-\U0010ffff]").search
_library_split = ByteLevel(add_prefix_space=False).pre_tokenize_str


def split_words(text: str) -> list[str]:
    """The words that a byte-level vocabulary's split rule cuts ``text`` into.

    What is a letter differs between libraries for the newest characters; texts
    with any are cut by the ``tokenizers`` library, so ids agree with its own.
    """
    if _may_be_unassigned(text) and any(unicodedata.category(c) == "Cn" for c in set(text)):
        return [text[start:end] for _, (start, end) in _library_split(text)]
    return _find_words(text)


def encode_texts(texts: list[str | None], vocabulary: BytePairVocabulary, known: dict[str, bytes]) -> Iterator[bytes]:
    """Packed ids of each text.  ``known`` maps words to their ids and grows."""
    special = {text: np.array([i], "<u4").tobytes() for text, i in vocabulary.special.items()}
    cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def pieces(text: str) -> list[list[str]]:
        """Word lists; every second one holds just a special token."""
        if cut is None or not cut.search(text):
            return [split_words(text)]
        return [[piece] if k % 2 else split_words(piece) for k, piece in enumerate(cut.split(text))]

    for group in text_groups(texts, GROUP_CHARS):
        split = [pieces(text or "") for text in group]
        new = list({word for text in split for words in text[::2] for word in words}.difference(known))
        full = len(known) >= REMEMBERED_WORDS
        known.update(zip(new, vocabulary.merge_words([word.encode() for word in new])))
        for text in split:
            yield b"".join(
                special[words[0]] if k % 2 else b"".join(map(known.__getitem__, words)) for k, words in enumerate(text)
            )
        if full:
            for word in new:
                del known[word]


@cache
def _worker_words(merges: int) -> dict[str, bytes]:
    """Words known to this Python worker for the vocabulary with that hash."""
    return {}


def encode(text: Column, vocabulary: BytePairVocabulary) -> Column:
    """Token ids of ``text``, packed as little-endian unsigned 32-bit integers.

    Marked as non-deterministic, which keeps Spark from encoding anew for every use.
    """
    merges = hash((vocabulary.keys.tobytes(), vocabulary.ranks.tobytes()))

    @F.arrow_udf("binary")
    def encode_batch(texts: pa.Array) -> pa.Array:
        known = _worker_words(merges)
        return in_pieces(lambda piece: encode_texts(piece, vocabulary, known), texts, pa.binary(), GROUP_CHARS)

    return encode_batch.asNondeterministic()(text)


def _decoder(vocabulary: BytePairVocabulary) -> Callable[[bytes | None], str]:
    token_bytes = [vocabulary.tokens.get(i, b"") for i in range(vocabulary.span)]

    def text_of(row: bytes | None) -> str:
        return b"".join(map(token_bytes.__getitem__, np.frombuffer(row or b"", "<u4").tolist())).decode(errors="replace")

    return text_of


def decode(ids: Column, vocabulary: BytePairVocabulary) -> Column:
    """The text of packed token ids; special tokens are written out."""
    text_of = _decoder(vocabulary)

    @F.arrow_udf("string")
    def decode_batch(packed: pa.Array) -> pa.Array:
        return in_pieces(lambda piece: map(text_of, piece), packed, pa.string(), GROUP_CHARS)

    return decode_batch(ids)


def round_trip(text: Column, vocabulary: BytePairVocabulary) -> Column:
    """``ids`` as :func:`encode` gives them, and ``text`` as :func:`decode` makes it of these.

    A task needs one Python worker for both, and so about half the memory of two calls.
    """
    merges, text_of = hash((vocabulary.keys.tobytes(), vocabulary.ranks.tobytes())), _decoder(vocabulary)

    @F.arrow_udf("struct<ids: binary, text: string>")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        known = _worker_words(merges)
        ids = in_pieces(lambda piece: encode_texts(piece, vocabulary, known), texts, pa.binary(), GROUP_CHARS)
        back = in_pieces(lambda piece: map(text_of, piece), ids, pa.string(), GROUP_CHARS)
        return pa.StructArray.from_arrays([ids, back], ["ids", "text"])

    return encode_and_decode.asNondeterministic()(text)
