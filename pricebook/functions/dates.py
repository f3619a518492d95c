"""Snapshot dates: found in file and sheet names, rendered for exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Eight digits that end a file name right before its final ".suffix", with no
# digit in front of them (group 2).
FILE_NAME_DATE = r"(^|[^0-9])([0-9]{8})\.[^.]*$"
# Eight digits that end a sheet name, with no digit in front of them (group 2).
SHEET_NAME_DATE = r"(^|[^0-9])([0-9]{8})$"
# Prefix of the weekly export file of a snapshot.
EXPORT_PREFIX = "Precios_Semana_"


def _yyyymmdd(digits: Column) -> Column:
    """Date of eight YYYYMMDD digits; null unless it is a real calendar date."""
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")


def file_name(path: Column | str) -> Column:
    """The text after the last '/' of a path."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def date_from_file_name(path: Column | str) -> Column:
    """Snapshot date written as YYYYMMDD at the end of a file name.

    ``p_20200413.csv`` gives 2020-04-13; ``x.csv``, ``p_120200413.csv`` and
    ``p_20221340.csv`` give null.  Folders in the path are ignored and the
    suffix may have any case.
    """
    return _yyyymmdd(F.regexp_extract(file_name(path), FILE_NAME_DATE, 2))


def date_from_sheet_name(sheet_name: Column | str) -> Column:
    """Snapshot date written as YYYYMMDD at the end of a workbook sheet name.

    Trailing spaces are ignored: ``semana_20200519_20200525`` gives 2020-05-25
    and ``Resumen`` gives null.
    """
    col = F.col(sheet_name) if isinstance(sheet_name, str) else sheet_name
    return _yyyymmdd(F.regexp_extract(F.rtrim(col), SHEET_NAME_DATE, 2))


def format_iso_date(date: Column | str) -> Column:
    """``YYYY-MM-DD`` text of a date."""
    return F.date_format(date, "yyyy-MM-dd")


def export_file_name(date: Column | str) -> Column:
    """Name of the weekly CSV export of a snapshot date."""
    return F.concat(F.lit(EXPORT_PREFIX), format_iso_date(date), F.lit(".csv"))


def date_sort_key(date: Column | str) -> Column:
    """The integer YYYYMMDD of a date, so that dates compare as numbers."""
    col = F.col(date) if isinstance(date, str) else date
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def parse_iso_date(text: Column | str) -> Column:
    """Date of ``YYYY-MM-DD`` text; anything else gives null."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(col, "yyyy-MM-dd"))
