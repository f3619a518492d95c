"""Store and product identifiers: repair what files and spreadsheets damaged.

Product ids are 13-digit, zero-padded codes.  They arrive with their leading
zeros stripped, as float text (``7790000000001.0``, ``7.790000000001E+12``),
behind a store-like prefix (``10-1-7790000000001``) or with an extra leading
digit.  Store ids are three hyphenated integers (``9-1-688``) that a
spreadsheet sometimes turned into a date cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricebook.functions.prices import NUMBER_PATTERN

PRODUCT_ID_LENGTH = 13
# The id given to a row whose product id is missing.
MISSING_PRODUCT_ID = "0" * PRODUCT_ID_LENGTH
# A decimal number without an exponent; group 1 holds its integer digits.
_PLAIN_NUMBER = r"^[+-]?([0-9]*)([.][0-9]*)?\z"
# A decimal number with an exponent: integer digits, fraction digits, exponent.
_EXPONENT_NUMBER = r"^[+-]?([0-9]*)[.]?([0-9]*)[eE]([+-]?[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _shifted_digits(text: Column) -> Column:
    """Integer digits of a number with an exponent, by moving its decimal point."""
    whole, fraction, exponent = (F.regexp_extract(text, _EXPONENT_NUMBER, i) for i in (1, 2, 3))
    digits = F.concat(whole, fraction)
    # An exponent too long for the type moves the point beyond all digits either way.
    far = F.when(exponent.startswith("-"), -10**9).otherwise(10**9)
    point = F.length(whole) + F.coalesce(exponent.try_cast("int").cast("bigint"), far)
    point = F.least(point, F.length(digits) + PRODUCT_ID_LENGTH).cast("int")
    return F.when(point > 0, F.rpad(digits, point, F.lit("0"))).otherwise("0")


def product_id_plain(raw: Column | str) -> Column:
    """Raw product id with any decimal number rewritten as plain integer digits.

    After trimming spaces, text that is a decimal number becomes its value
    truncated toward zero (``12.7`` gives ``12``, ``7.790000000001E+12`` gives
    ``7790000000001``); other text is returned trimmed.  Both are cut exactly,
    at any length.  Of the zeros that an exponent adds behind the last digit,
    the 13 that an id can show are written.
    """
    text = F.trim(_col(raw))
    integer_digits = F.when(
        text.rlike(_PLAIN_NUMBER), F.regexp_extract(text, _PLAIN_NUMBER, 1)
    ).otherwise(_shifted_digits(text))
    # Prepend a zero, then drop leading zeros but keep the last digit.
    magnitude = F.regexp_replace(F.concat(F.lit("0"), integer_digits), r"^0+(?=[0-9])", "")
    signed = F.regexp_replace(
        F.concat(F.regexp_extract(text, r"^(-?)", 1), magnitude), r"^-0$", "0")
    return F.when(text.rlike(NUMBER_PATTERN), signed).otherwise(text)


def product_id_suffix(raw: Column | str) -> Column:
    """Product number carried in the last 13 characters of a raw id, as BIGINT.

    Null unless those characters (all of them, when the id is shorter) are
    ASCII digits: ``10-1-2302235200000`` gives 2302235200000 and
    ``97790000000001`` gives 7790000000001, while ``abc`` and
    ``10-1-123456789012`` give null.
    """
    tail = F.right(product_id_plain(raw), F.lit(PRODUCT_ID_LENGTH))
    return F.regexp_extract(tail, r"^([0-9]+)\z", 1).try_cast("bigint")


def product_id_pad(raw: Column | str) -> Column:
    """Normalised 13-digit product id.

    A missing id (null, empty or only spaces) becomes thirteen zeros; an id
    with no usable number becomes null; otherwise the suffix number is
    left-padded with zeros.  Applying the rule to its own output changes
    nothing.
    """
    col = _col(raw)
    padded = F.lpad(product_id_suffix(col).cast("string"), PRODUCT_ID_LENGTH, "0")
    # Fast paths first: most ids are already 13 digits or short digit codes.
    return (
        F.when(col.rlike(r"^[0-9]{13}\z"), col)
        .when(col.rlike(r"^[0-9]{1,12}\z"), F.lpad(col, PRODUCT_ID_LENGTH, "0"))
        .when(F.trim(F.coalesce(col, F.lit(""))) == "", F.lit(MISSING_PRODUCT_ID))
        .otherwise(padded)
    )


def product_id_trim(stored: Column | str) -> Column:
    """Stored product id padded with zeros to at least 13 characters, then cut
    to its last 13, so over-long ids collapse onto one key."""
    col = _col(stored)
    padded = F.lpad(col, F.greatest(F.length(col), F.lit(PRODUCT_ID_LENGTH)), F.lit("0"))
    return F.right(padded, F.lit(PRODUCT_ID_LENGTH))


def store_id_to_string(stored: Column | str) -> Column:
    """Stored store id as text; the legacy text ``nan`` means a missing store."""
    col = _col(stored)
    return F.when(col != "nan", col)


def repair_store_id(raw: Column | str, is_date: Column | str) -> Column:
    """Store id, undoing a spreadsheet's conversion of the id into a date.

    A date cell reads ``YYYY-MM-DD 00:00:00`` and returns as unpadded
    day-month-year with a four-digit year: ``2005-01-09 00:00:00`` gives
    ``9-1-2005``.  A two-digit year is not restored.  Other ids pass through
    unchanged, spaces included.
    """
    col = _col(raw)
    day = F.try_to_date(F.regexp_extract(col, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")
    repaired = F.coalesce(F.date_format(day, "d-M-yyyy"), col)
    return F.when(F.coalesce(_col(is_date), F.lit(False)), repaired).otherwise(col)
