"""Count the tokens of texts under a unigram vocabulary, without listing them.

Of all ways to cut a word into pieces of the vocabulary, a unigram tokenizer
takes the one whose log probabilities add up to most.  Here an Aho-Corasick
automaton names all pieces that end at each character, longest first, and a
running table keeps the best sum and its number of pieces, nothing else.

The rules for ties and for unknown characters are those of the ``tokenizers``
library: of equal sums, the one with the longest last piece stays; a character
that is no piece of its own costs 10 more than the worst piece and counts as its
UTF-8 bytes.  Words begin at spaces, as its ``Metaspace`` rule has it.

A null text, like an empty one, has no tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pricebook.llm.text_arrays import text_groups

SPACE = "▁"
UNKNOWN_COST = 10.0
REMEMBERED_WORDS = 400_000


class UnigramVocabulary:
    """Pieces and their log probabilities."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.unknown = min(pieces.values()) - UNKNOWN_COST
        self.characters = frozenset(piece for piece in pieces if len(piece) == 1)
        # Line ends separate words as well if no piece holds one.
        self.cut_lines = not any("\n" in piece for piece in pieces)

    @classmethod
    def from_model(cls, path: str) -> UnigramVocabulary:
        """The pieces of a SentencePiece model file.

        A byte-pair model lists its pieces by merge order and has whole numbers for
        probabilities; by Zipf's law the piece at place ``n`` gets ``-ln(n + 1)``.
        """
        model = SentencePieceProcessor(model_file=path)
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        usual = [i for i in range(model.get_piece_size()) if not special(i)]
        by_merges = all(model.get_score(i).is_integer() for i in usual)
        return cls({
            model.id_to_piece(i): -math.log(place + 1) if by_merges else model.get_score(i) for place, i in enumerate(usual, 1)
        })

    def automaton(self) -> ahocorasick.Automaton:
        """Finds every piece, with its length and log probability."""
        found = ahocorasick.Automaton()
        for piece, score in self.pieces.items():
            found.add_word(piece, (len(piece), score, 1))
        found.make_automaton()
        return found

    def words(self, text: str) -> list[str]:
        """``text`` cut where no piece can reach across; some may be empty."""
        if not text:
            return []
        marked = text.replace(SPACE, " ").replace(" ", " " + SPACE)
        if self.cut_lines:
            marked = marked.replace("\n", " \n ")
        return (marked if marked[0] == " " and text[0] != "\n" else SPACE + marked).split(" ")


class PieceCounter:
    """Counts pieces of words and remembers the first ones it meets."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self.vocabulary, self.find, self.known = vocabulary, vocabulary.automaton().iter, {"": 0}

    def count(self, word: str) -> int:
        """The number of pieces of the best way to cut ``word``."""
        matches = self.find(word)
        strange = [i for i, c in enumerate(word) if c not in self.vocabulary.characters]
        if strange:
            # Sorting keeps longer pieces, which were found first, before single characters.
            alone = [(i, (1, self.vocabulary.unknown, len(word[i].encode()))) for i in strange]
            matches = sorted([*matches, *alone], key=lambda match: match[0])
        best, pieces, reached = [0.0] * (len(word) + 1), [0] * (len(word) + 1), 0
        for end, (length, score, n) in matches:
            start = end + 1 - length
            total = best[start] + score
            if end >= reached or total > best[end + 1]:
                best[end + 1], pieces[end + 1], reached = total, pieces[start] + n, end + 1
        return pieces[-1]

    def count_texts(self, texts: Iterable[str | None]) -> list[int]:
        """The number of tokens of each text."""
        counts = []
        for group in text_groups(texts):
            split = [self.vocabulary.words(text or "") for text in group]
            new = {word for words in split for word in words}.difference(self.known)
            full = len(self.known) >= REMEMBERED_WORDS
            self.known.update((word, self.count(word)) for word in new)
            counts += [sum(map(self.known.__getitem__, words)) for words in split]
            if full:
                for word in new:
                    del self.known[word]
        return counts


_counters: dict[int, PieceCounter] = {}


def token_count(text: Column, vocabulary: UnigramVocabulary) -> Column:
    """The number of tokens of ``text``."""
    key = hash(frozenset(vocabulary.pieces.items()))

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        # A Python worker serves many tasks, so the words it knows stay for the next.
        if key not in _counters:
            _counters[key] = PieceCounter(vocabulary)
        return pa.array(_counters[key].count_texts(texts.to_pylist()), pa.int64())

    return count(text)
