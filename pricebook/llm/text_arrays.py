"""Texts of an Arrow batch as NumPy arrays, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GROUP_CHARS = 1 << 20


def text_groups(texts: Sequence[str | None], most_chars: int = GROUP_CHARS) -> Iterator[Sequence[str | None]]:
    """Consecutive texts of about ``most_chars`` together; a longer text stands alone."""
    start = chars = 0
    for i, text in enumerate(texts):
        size = len(text or "")
        if chars and chars + size > most_chars:
            yield texts[start:i]
            start, chars = i, 0
        chars += size
    if start < len(texts):
        yield texts[start:]


def in_pieces(convert: Callable[[list], Iterable], values: pa.Array, kind: pa.DataType, most_bytes: int) -> pa.Array:
    """What ``convert`` makes of the rows of an Arrow string or binary array.

    It gets consecutive rows of about ``most_bytes`` together, or one longer row, so
    Python objects never exist for all rows at once.
    """
    ends = np.cumsum(pc.binary_length(values).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    done, first = [pa.array([], kind)], 0
    while first < len(values):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        done.append(pa.array(convert(values.slice(first, last - first).to_pylist()), kind))
        first = last
    return pa.concat_arrays(done)


@dataclass(frozen=True)
class TextBytes:
    """UTF-8 bytes of consecutive texts; text ``i`` is ``data[starts[i]:starts[i + 1]]``."""

    data: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text that each (ascending) position of ``data`` lies in."""
        return np.searchsorted(self.starts, positions, side="right") - 1


def byte_groups(texts: pa.Array, most_bytes: int = GROUP_CHARS) -> Iterator[TextBytes]:
    """The texts of an Arrow string array, without copying, as groups of about
    ``most_bytes``; a longer text stands alone.  Nulls are empty."""
    if not len(texts):
        return
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    starts = starts.astype(np.int64)
    content = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + most_bytes, side="right")) - 1)
        last = min(last, len(texts))
        yield TextBytes(content[starts[first] : starts[last]], starts[first : last + 1] - starts[first])
        first = last


@dataclass(frozen=True)
class Words:
    """Words of a group of texts: ``hashes`` in order, and where each text's begin."""

    hashes: np.ndarray
    starts: np.ndarray


_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def words(group: TextBytes, lower: bool = True) -> Words:
    """64-bit hashes of the words (runs of anything but ASCII white space).

    A word's hash is a polynomial over its bytes, taken from running sums over
    the whole group, so the cost does not depend on how long words are.
    """
    n = len(group.data)
    if not n:
        return Words(np.empty(0, np.uint64), np.zeros(len(group) + 1, np.int64))
    data = _LOWER[group.data] if lower else group.data
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    texts_at = group.starts[:-1][group.starts[:-1] < n]
    begins[texts_at] = inside[texts_at]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    before = texts_at[texts_at > 0] - 1
    ends[before] = inside[before]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    sums = np.cumsum(_BYTE_VALUES[data] * _powers(_MULTIPLIER, n), dtype=np.uint64)
    total = sums[last] - np.where(first > 0, sums[first - 1], np.uint64(0))
    hashes = mix(total * _powers(_INVERSE, n)[first])
    return Words(hashes, np.searchsorted(first, group.starts))


def shingles(text_words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and where each text's
    begin.  A text with fewer words, but at least one, has one run of them all."""
    counts = np.diff(text_words.starts)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    starts = np.concatenate(([0], np.cumsum(per_text)))
    owner = np.repeat(np.arange(len(counts)), per_text)
    at = np.arange(starts[-1]) - starts[owner] + text_words.starts[owner]
    length = np.minimum(size, counts)[owner]
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate((text_words.hashes, np.zeros(size, np.uint64)))
    for k in range(size):
        total = total * _MULTIPLIER + np.where(k < length, padded[at + k], np.uint64(0))
    return mix(total + length.astype(np.uint64)), starts
