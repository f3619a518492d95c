"""Format conversations as training text with a loss mask.

Turns are rows of ``(conv_id, turn, role, text)``.  A conversation's turns are
collected, sorted, adjacent turns of one role are merged, and everything is
laid out by a :class:`ChatTemplate`:

    <|im_start|>user<|im_sep|>first text<|im_sep|>second text<|im_end|>...

Control strings that occur inside a role or a text are escaped by a backslash
after their first character (one more if backslashes are there already), so
the layout can always be read back exactly.

Defined results for odd rows: a null role or text reads as empty; turns with a
null number come first; turns that share a number are ordered by role, then
text; repeated rows stay repeated turns; other columns are ignored.

A conversation becomes one string, so its turns meet in one task by nature;
the aggregation combines them on the map side first.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings of a chat layout, and others to keep out of texts.

    Every control string starts with ``<`` or ``[`` and holds neither of them,
    nor a backslash, further on.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    also_escaped: tuple[str, ...] = ("<s>", "</s>", "<|endoftext|>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        for control in self._controls():
            if control[:1] not in ("<", "[") or re.search(r"[<\[\\]", control[1:]):
                raise ValueError(f"unusable control string: {control!r}")

    def _controls(self) -> tuple[str, ...]:
        return (self.start, self.separator, self.end, *self.also_escaped)

    def _rests(self) -> str:
        return "|".join(sorted({re.escape(control[1:]) for control in self._controls()}))

    def escape(self, text: Column) -> Column:
        """``text`` without any control string in it."""
        return F.regexp_replace(text, rf"([<\[])(\\*)(?={self._rests()})", r"$1\\$2")

    def unescape(self, text: Column) -> Column:
        """The text that :meth:`escape` was given."""
        return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={self._rests()})", "$1$2")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``segments``.

    ``segments`` cuts ``formatted`` into pieces ``(text, loss)``; pieces with
    ``loss`` are the texts of the template's trained role.
    """
    sorted_turns = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("turn"),
            F.coalesce(F.col("role"), F.lit("")).alias("role"),
            F.coalesce(F.col("text"), F.lit("")).alias("text"),
        ))).alias("turns")
    )
    # Positions at which the role changes; a merged turn runs from one to the next.
    runs = sorted_turns.withColumn("starts", F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]),
    ))
    merged = runs.select("conv_id", F.transform("starts", lambda start, k: F.slice(
        "turns", start + 1, F.coalesce(F.get("starts", k + 1), F.size("turns")) - start
    )).alias("merged"))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def lay_out(run: Column) -> Column:
        role = F.get(run, F.lit(0))["role"]
        opening = F.concat(F.lit(template.start), template.escape(role), F.lit(template.separator))
        texts = F.transform(run, lambda turn, i: F.array(
            piece(F.when(i == 0, opening).otherwise(F.lit(template.separator)), F.lit(False)),
            piece(template.escape(turn["text"]), turn["role"] == template.trained_role),
        ))
        return F.concat(F.flatten(texts), F.array(piece(F.lit(template.end), F.lit(False))))

    return merged.select("conv_id", F.flatten(F.transform("merged", lay_out)).alias("segments")).select(
        "conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments"
    )


def read_back(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``formatted`` with a column ``turns``: the array of ``(role, text)`` that
    its layout holds, one for each original turn."""
    def parse(merged: Column) -> Column:
        fields = F.split(merged, re.escape(template.separator))
        role = F.substring(F.get(fields, F.lit(0)), len(template.start) + 1, 2**31 - 1)
        return F.transform(F.slice(fields, 2, F.size(fields)), lambda text: F.struct(
            template.unescape(role).alias("role"), template.unescape(text).alias("text")
        ))

    merged = F.split("formatted", re.escape(template.end))
    return formatted.withColumn("turns", F.flatten(F.transform(F.slice(merged, 1, F.size(merged) - 1), parse)))


def conversation_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Counts and SHA-256 digests of a formatted table, all read back from it.

    ``turns_sha256`` covers role, newline, text, newline of every turn;
    ``loss_chars`` and ``loss_sha256`` the unescaped text under the loss mask.
    """
    turn_lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss_texts = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"]))
    return read_back(formatted, template).withColumn("loss_text", F.array_join(loss_texts, "")).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(turn_lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
