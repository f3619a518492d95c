"""Column expressions over whole texts that several corpus operations share.

A word is a run of anything but ASCII white space; a null text has none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
_RUN_OF_SPACES = "[ \\t\\n\\x0B\\f\\r]+"


def word_array(text: Column) -> Column:
    """The words of ``text`` in order."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.filter(F.split(trimmed, _RUN_OF_SPACES), lambda word: word != "")


def word_count(text: Column) -> Column:
    """The number of words of ``text``."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, _RUN_OF_SPACES))).cast("bigint")
