"""Fingerprints of texts from closed syncmers, and how alike two of them are.

A window of ``SPAN`` runs of 8 bytes is an anchor if the run with the smallest
hash is its first or its last.  That depends on the window alone, so a passage
has the same anchors wherever it stands, about one every 16 bytes.  A
fingerprint lists the anchors of a text in order: 24 bits for the bytes of each,
8 bits for its distance from the one before.  Two texts share an anchor if
it also stands at the same distance from the one before, which tells a moved or
kept passage from runs that occur anywhere.

Windows at the ends of a text may reach beyond it, so short texts have anchors
too.  Equal texts have equal fingerprints.  A null text counts as empty; an empty
text has an empty fingerprint, which is like another empty one only.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from pricebook.llm.text_arrays import TextBytes, byte_groups, mix

RUN, SPAN = 8, 33
_GAP = RUN * 5
_OUTSIDE = np.uint64(2**64 - 1)


def anchors(group: TextBytes) -> tuple[np.ndarray, np.ndarray]:
    """32-bit anchors of a group of texts, and where each text's begin."""
    # Every text is followed by enough empty bytes that no window touches two texts.
    sizes = np.diff(group.starts)
    begins = group.starts[:-1] + _GAP * np.arange(1, len(group) + 1)
    padded = np.zeros(len(group.data) + _GAP * (len(group) + 2), np.uint8)
    padded[np.arange(len(group.data)) + np.repeat(begins - group.starts[:-1], sizes)] = group.data
    runs = mix(np.ndarray((len(padded) - RUN + 1,), "<u8", padded, 0, (1,)) + np.uint64(1))
    inside = np.zeros(len(runs) + 1, np.int8)
    filled = sizes > 0
    inside[begins[filled]] = 1
    inside[begins[filled] + np.maximum(1, sizes[filled] - RUN + 1)] = -1
    runs[np.cumsum(inside[:-1]) == 0] = _OUTSIDE
    smallest, width = runs, 1
    while 2 * width < SPAN:
        smallest, width = np.minimum(smallest[:-width], smallest[width:]), 2 * width
    n = len(runs) - SPAN + 1
    smallest = np.minimum(smallest[:n], smallest[SPAN - width : SPAN - width + n])
    at = np.flatnonzero(((runs[:n] == smallest) | (runs[SPAN - 1 :] == smallest)) & (smallest != _OUTSIDE))
    content = np.zeros(len(at), np.uint64)
    for k in range(0, SPAN, RUN):
        content = mix(content + runs[at + k])
    starts = np.searchsorted(at, begins - SPAN + 1)
    distance = np.diff(at, prepend=0)
    distance[starts[starts < len(at)]] = 0
    found = (content >> np.uint64(40) << np.uint64(8)).astype(np.uint32) | np.minimum(distance, 255).astype(np.uint32)
    return found, np.append(starts, len(at))


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text."""
    return pa.array((
        base64.b64encode(found[start:end].astype("<u4").tobytes()).decode()
        for found, starts in map(anchors, byte_groups(texts)) for start, end in zip(starts[:-1], starts[1:])
    ), pa.string())


def shared_part(left: str | None, right: str | None) -> float:
    """The part of two fingerprints' anchors that they share, from 0 to 1."""
    if (left or "") == (right or ""):
        return 1.0
    a, b = (np.unique(np.frombuffer(base64.b64decode(side or ""), "<u4")) for side in (left, right))
    return 2 * len(np.intersect1d(a, b, assume_unique=True)) / (len(a) + len(b))


@F.arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """:func:`shared_part` for columns."""
    return pa.array(map(shared_part, left.to_pylist(), right.to_pylist()), pa.float64())
