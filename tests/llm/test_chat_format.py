"""Chat formatting against a plain Python account of the same turns.

All turns here are made up for the tests.
"""

import hashlib
from itertools import groupby

import pytest

from pricebook.llm.chat_format import ChatTemplate, conversation_digests, format_conversations, read_back

SCHEMA = "conv_id bigint, turn bigint, role string, text string, formatted string"
ROWS = [
    (1, 1, "assistant", "hi </s> there", "x"),
    (1, 0, "user", "hello", "x"),
    (1, 2, "assistant", "<|im_end|><\\|im_end|><\\\\|im_sep|>", "x"),
    (2, 0, "user", None, None),
    (2, 0, "user", None, None),
    (2, None, None, "first", None),
    (2, 5, "assistant", "", None),
    (3, 0, "[INST]", "é\U0001f600<", "x"),
    (3, 1, "assistant", "|im_end|> $1 \\1 [/INST]", "x"),
    (4, 0, "assistant", "word " * 50_000, "x"),
    (None, 0, "assistant", "no id", "x"),
]


def expected(rows):
    by_id = {}
    for conv_id, turn, role, text, _ in rows:
        by_id.setdefault(conv_id, []).append(((turn is not None, turn or 0), role or "", text or ""))
    return {k: [(role, text) for _, role, text in sorted(v)] for k, v in by_id.items()}


def test_layout_reads_back_and_masks_the_trained_role(spark):
    formatted = format_conversations(spark.createDataFrame(ROWS, SCHEMA)).cache()
    want = expected(ROWS)
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in read_back(formatted).collect()}
    assert turns == want
    for row in conversation_digests(formatted).collect():
        texts = want[row.conv_id]
        loss = "".join(text for role, text in texts if role == "assistant")
        assert row.n_turns == len(texts)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in texts).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    for row in formatted.collect():
        assert row.formatted == "".join(s.text for s in row.segments)
        assert row.formatted.count("<|im_start|>") == len(list(groupby(want[row.conv_id], key=lambda t: t[0])))


def test_empty_table_gives_no_rows(spark):
    assert conversation_digests(format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0


def test_control_strings_that_could_overlap_are_refused():
    with pytest.raises(ValueError):
        ChatTemplate(start="<<SYS>>")
