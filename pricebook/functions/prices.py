"""Price cells: parse raw text into numbers, average prices exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  Tested after trimming spaces.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Decimal places that sums keep, far more than any price has.
PRICE_SCALE = 10


def coerce_price(raw: Column | str) -> Column:
    """Number of a raw price cell, or null when the cell is not a plain number.

    Works cell by cell: ``' 12.5 '`` gives 12.5 and ``1e2`` 100.0, while null,
    empty text, ``NaN``, ``inf``, ``n/d``, ``12,5`` and ``$ 0`` give null.  Zero
    and negative prices stay.  A number too large for a double gives null.
    """
    col = F.col(raw) if isinstance(raw, str) else raw
    text = F.trim(col)
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def exact_mean(price: Column | str, scale: int = PRICE_SCALE) -> Column:
    """Aggregate: mean of prices as their exact decimal sum over their count.

    Summing doubles depends on the order rows arrive in; summing decimals of
    ``scale`` places does not, so the mean is the same on any cluster layout.
    When a price does not fit the decimal type the double mean is used.
    """
    col = F.col(price) if isinstance(price, str) else price
    as_decimal = col.try_cast(f"decimal(38,{scale})")
    exact = F.sum(as_decimal).cast("double") / F.count(col)
    return F.when(F.count(as_decimal) == F.count(col), exact).otherwise(F.avg(col))
