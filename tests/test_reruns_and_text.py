"""Loads repeated in one folder, and text that readers and writers must keep.

All ids, prices and names here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from pricebook.functions.ids import product_id_pad, product_id_suffix
from pricebook.functions.prices import exact_mean
from pricebook.plans.loads import full_load, incremental_load
from pricebook.sinks.exports import export_snapshots_csv, read_snapshot_csv
from pricebook.sources.drop_folder import text_dialects

ROWS = "source_path string, sheet_name string, sheet_index int, landed_at timestamp_ntz, sucursal_id string, producto_id string, precio string, extra string, store_is_date boolean"
FILES = "path string, length bigint, modified timestamp_ntz, head binary, sheet_names array<string>"
NOW = dt.datetime(2021, 1, 1)


def tables_of(spark, *files):
    rows = [(path, None, None, NOW, store, "7790000000001", price, None, False) for path, store, price in files]
    return spark.createDataFrame(rows, ROWS), spark.createDataFrame([(row[0], 1, NOW, b"", None) for row in rows], FILES)


def test_a_later_load_holds_nothing_of_an_earlier_one(spark):
    out = tempfile.mkdtemp(prefix="reruns-")
    stores = spark.createDataFrame([("1-1-1", "x")], "id string, nombre string")
    first = ("setup/precios/a_20200106.csv", "1-1-1", "5"), ("setup/precios/b_20200113.csv", "1-1-2", "6")
    assert full_load(spark, *tables_of(spark, *first), stores, stores, out).count() == 2
    prices = full_load(spark, *tables_of(spark, first[0]), stores, stores, out)
    assert [row.store_id for row in prices.collect()] == ["1-1-1"]
    new = tables_of(spark, ("carga/entrada/c_20200120.csv", "1-1-3", "7"))
    merged = incremental_load(spark, prices, *new, out)
    assert sorted(row.store_id for row in merged.collect()) == ["1-1-1", "1-1-3"]
    dates = [sorted(os.listdir(os.path.join(out, "exports/csv", run))) for run in os.listdir(os.path.join(out, "exports/csv"))]
    written = sorted([name[-14:-4] for name in names if name.startswith("file_name=")] for names in dates)
    assert written == [["2020-01-06"], ["2020-01-06", "2020-01-13"], ["2020-01-20"]]


def test_csv_export_keeps_spaces_and_quotes(spark):
    rows = [(" 1-1-1 ", 'a "b", c', 1.5, dt.date(2020, 1, 6)), ("1-1-2", "\\", None, dt.date(2020, 1, 6))]
    prices = spark.createDataFrame(rows, "store_id string, product_id string, price double, snapshot_date date")
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    export_snapshots_csv(prices, out)
    assert sorted(tuple(row) for row in read_snapshot_csv(spark, out).collect()) == rows


def test_ids_with_any_exponent_and_line_ends(spark):
    cases = {
        "1e30": 0, "7.790000000001E+12": 7790000000001, "12345e-2": 123, "5e-9": 0, "1.5e1": 15, "1e99999999999": 0,
        "7790000000001\n": None, ".25e3": 250,
    }
    rows = spark.createDataFrame([(text,) for text in cases], "id string")
    got = {r.id: (r.suffix, r.pad) for r in rows.select("id", product_id_suffix("id").alias("suffix"), product_id_pad("id").alias("pad")).collect()}
    assert got == {text: (n, None if n is None else f"{n:013d}") for text, n in cases.items()}


def test_means_are_not_rounded(spark):
    prices = spark.createDataFrame([(0.125,), (0.125,)], "price double")
    assert prices.agg(exact_mean(F.col("price"))).first()[0] == 0.125


def test_leading_index_is_found_behind_long_lines(spark):
    root = tempfile.mkdtemp(prefix="drop-")
    with open(os.path.join(root, "a_20200106.csv"), "w") as file:
        file.write("sucursal_id,producto_id,precio\n0,1-1-1," + "x" * 2000 + ",5\n1,1-1-2,7790000000001,6\n")
    [(_, found)] = text_dialects(spark, root, [root])
    assert found.has_index and found.header == ("sucursal_id", "producto_id", "precio")
