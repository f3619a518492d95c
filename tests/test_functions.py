"""Cleaning rules on small hand-built cells, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest

from pricebook import functions as fn

PRODUCT_CASES = [
    ("2288", 2288, "0000000002288"),
    ("0000000002288", 2288, "0000000002288"),
    ("10-1-2302235200000", 2302235200000, "2302235200000"),
    ("7790000000001.0", 7790000000001, "7790000000001"),
    ("7.790000000001E+12", 7790000000001, "7790000000001"),
    ("12.7", 12, "0000000000012"),
    ("97790000000001", 7790000000001, "7790000000001"),
    ("abc", None, None),
    ("10-1-123456789012", None, None),
    ("-3", None, None),
    (".5", 0, "0000000000000"),
    ("#N/A", None, None),
    (" 2288 ", 2288, "0000000002288"),
]


def test_product_ids(spark):
    df = spark.createDataFrame([(raw,) for raw, _, _ in PRODUCT_CASES], "raw string")
    got = {r["raw"]: (r["suffix"], r["pad"]) for r in df.select(
        "raw", fn.product_id_suffix("raw").alias("suffix"), fn.product_id_pad("raw").alias("pad")).collect()}
    for raw, suffix, pad in PRODUCT_CASES:
        assert got[raw] == (suffix, pad), raw


@pytest.mark.parametrize("raw", [None, "", "   "])
def test_missing_product_id_becomes_zeros(spark, raw):
    df = spark.createDataFrame([(raw,)], "raw string")
    assert df.select(fn.product_id_pad("raw")).first()[0] == "0000000000000"


def test_product_id_pad_is_idempotent(spark):
    df = spark.createDataFrame([(raw,) for raw, _, _ in PRODUCT_CASES], "raw string")
    once = df.select(fn.product_id_pad("raw").alias("p")).where("p is not null")
    twice = once.select(fn.product_id_pad("p").alias("p"))
    assert sorted(r[0] for r in once.collect()) == sorted(r[0] for r in twice.collect())


def test_product_id_trim(spark):
    df = spark.createDataFrame([("2288",), ("7790000000001",), ("97790000000001",)], "raw string")
    got = [r[0] for r in df.select(fn.product_id_trim("raw")).collect()]
    assert got == ["0000000002288", "7790000000001", "7790000000001"]


PRICE_CASES = [
    ("19.9", 19.9), (" 12.5 ", 12.5), ("1e2", 100.0), ("0", 0.0), ("-3", -3.0), ("+.5", 0.5),
    (None, None), ("", None), ("NaN", None), ("inf", None), ("n/d", None), ("12,5", None),
    ("$ 0", None), ("12d", None), ("1e400", None), ("x" * 300, None),
]


def test_coerce_price_cell_by_cell(spark):
    df = spark.createDataFrame([(raw,) for raw, _ in PRICE_CASES], "raw string")
    got = [r[0] for r in df.select(fn.coerce_price("raw")).collect()]
    assert got == [want for _, want in PRICE_CASES]


def test_store_ids(spark):
    rows = [("2005-01-09 00:00:00", True, "9-1-2005"), ("2011-03-01 00:00:00", True, "1-3-2011"),
            ("9-1-688 ", False, "9-1-688 "), (None, False, None), ("9-1-688", None, "9-1-688")]
    df = spark.createDataFrame([(a, b) for a, b, _ in rows], "s string, d boolean")
    got = [r[0] for r in df.select(fn.repair_store_id("s", "d")).collect()]
    assert got == [want for _, _, want in rows]
    stored = spark.createDataFrame([("nan",), ("NaN",), ("9-1-688",)], "s string")
    assert [r[0] for r in stored.select(fn.store_id_to_string("s")).collect()] == [None, "NaN", "9-1-688"]


def test_dates_from_names(spark):
    files = [("setup/precios/p_20200413.csv", dt.date(2020, 4, 13)), ("x.csv", None),
             ("p_120200413.csv", None), ("p_20221340.csv", None), ("A/P_20200511.CSV", dt.date(2020, 5, 11)),
             ("book.xlsx", None), ("p_20200230.csv", None)]
    df = spark.createDataFrame([(p,) for p, _ in files], "p string")
    assert [r[0] for r in df.select(fn.date_from_file_name("p")).collect()] == [d for _, d in files]
    sheets = [("semana_20200518", dt.date(2020, 5, 18)), ("semana_20200519_20200525  ", dt.date(2020, 5, 25)),
              ("Resumen", None), (None, None)]
    df = spark.createDataFrame([(p,) for p, _ in sheets], "p string")
    assert [r[0] for r in df.select(fn.date_from_sheet_name("p")).collect()] == [d for _, d in sheets]


def test_date_rendering(spark):
    df = spark.createDataFrame([(dt.date(2020, 4, 6),)], "d date")
    row = df.select(fn.format_iso_date("d"), fn.export_file_name("d"), fn.date_sort_key("d")).first()
    assert tuple(row) == ("2020-04-06", "Precios_Semana_2020-04-06.csv", 20200406)
