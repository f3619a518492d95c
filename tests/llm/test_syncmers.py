"""Fingerprints against a window-by-window account.  All texts are made up."""

import base64
import random

import numpy as np
import pyarrow as pa

from pricebook.llm.syncmers import RUN, SPAN, anchors, fingerprint, likeness, shared_part
from pricebook.llm.text_arrays import byte_groups, mix

RNG = random.Random(4)
TEXTS = [None, "", "a", "ab cd", "x" * 8, "é" * 40, "long " * 50_000] + [
    "".join(RNG.choice("abcdefgh é") for _ in range(RNG.randint(0, 400))) for _ in range(150)
]


def places(text):
    """Windows whose smallest run stands first or last, one by one."""
    data = text.encode()
    runs = [data[i : i + RUN].ljust(RUN, b"\0") for i in range(max(1, len(data) - RUN + 1))] if data else []
    hashes = mix(np.frombuffer(b"".join(runs), "<u8") + np.uint64(1)).tolist()
    found = []
    for i in range(1 - SPAN, len(runs)):
        window = [hashes[j] if 0 <= j < len(runs) else 2**64 for j in range(i, i + SPAN)]
        if min(window) in (window[0], window[-1]) and min(window) < 2**64:
            found.append(i)
    return found


def test_anchors_are_closed_syncmers():
    short = [text for text in TEXTS if len(text or "") < 1000]
    (found, starts), = map(anchors, byte_groups(pa.array(short, pa.string())))
    for text, start, end in zip(short, starts[:-1], starts[1:]):
        want = places(text or "")
        gaps = [0, *(min(255, b - a) for a, b in zip(want, want[1:]))][: len(want)]
        assert (found[start:end] & 255).tolist() == gaps


def test_fingerprints_of_equal_and_edited_texts(spark):
    rows = [(i, text) for i, text in enumerate(TEXTS + TEXTS)]
    docs = spark.createDataFrame(rows, "id int, text string").withColumn("fingerprint", fingerprint("text"))
    got = {row.id: row.fingerprint for row in docs.collect()}
    for i, text in enumerate(TEXTS):
        assert got[i] == got[i + len(TEXTS)] and (got[i] == "") == (not text)
    assert docs.where(likeness("fingerprint", "fingerprint") != 1).count() == 0


def test_shared_part_follows_the_edit():
    def own(text):
        found, _ = next(map(anchors, byte_groups(pa.array([text]))))
        return base64.b64encode(found.tobytes()).decode()

    a, b = ("".join(RNG.choice("abcdefgh ") for _ in range(4000)) for _ in range(2))
    assert shared_part(own(a), own(b)) < 0.02
    assert 0.4 < shared_part(own(a), own(a[:2000] + b[:2000])) < 0.6
    assert shared_part(own(a), own("moved " + a)) > 0.95
