"""Writers keep readers safe and exports round-trip."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pricebook.operators import analytics
from pricebook.plans import loads
from pricebook.sinks import exports
from pricebook.sources.workbooks import read_sheets
from tests.conftest import data_dir

OBS = "store_id string, product_id string, price double, snapshot_date date"
D1, D2 = dt.date(2020, 4, 6), dt.date(2020, 4, 13)


def test_csv_export_round_trip(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "exports")
    obs = spark.createDataFrame([("a", "1", 1.0, D1), ("a", "1", 1.0, D1), ("b", "2", None, D2)], OBS)
    manifest = {r["file_name"]: r["n_rows"] for r in exports.export_snapshots_csv(obs, out).collect()}
    assert manifest == {"Precios_Semana_2020-04-06.csv": 2, "Precios_Semana_2020-04-13.csv": 1}
    back = sorted(tuple(r) for r in exports.read_snapshot_csv(spark, out).collect())
    assert back == sorted(tuple(r) for r in obs.collect())


def test_workbook_shards_tile_positions(spark):
    out = tempfile.mkdtemp(prefix="wb-")
    prices = spark.createDataFrame(
        [(f"s{i % 7}", f"{i:013d}", float(i), D1) for i in range(250)], OBS)
    extract = analytics.capped_extract(prices, 230)
    manifest = sorted((r["first_position"], r["n_rows"]) for r in exports.export_workbooks(extract, out, 100).collect())
    assert manifest == [(1, 100), (101, 100), (201, 30)]
    assert not glob.glob(os.path.join(out, ".tmp-*"))
    read = []
    for path in sorted(glob.glob(os.path.join(out, "*.xlsx"))):
        with open(path, "rb") as fh:
            for _, header, cells in read_sheets(fh.read()):
                assert header == ["store_id", "product_id", "price", "snapshot_date"]
                read.extend(cells)
    assert len(read) == 230
    assert read[0][:3] == ["s0", "0000000000000", "0"]


def test_full_load_fails_on_undated_folder(spark):
    d = data_dir("sf0.001")
    from pricebook import tables

    files = tables.drop_files(spark, d).withColumn("path", F.regexp_replace("path", r"[0-9]{8}", "x"))
    files = files.withColumn("sheet_names", F.lit(None).cast("array<string>"))
    out = tempfile.mkdtemp(prefix="full-")
    with pytest.raises(loads.EmptyFolderError):
        loads.full_load(spark, tables.snapshot_rows(spark, d), files, tables.store_master(spark, d),
                        tables.product_master(spark, d), out)
    assert os.listdir(out) == []


def test_full_load_writes_tables_and_exports(spark):
    d = data_dir("sf0.001")
    from pricebook import tables
    from pricebook.plans.price_queries import latest_price

    out = tempfile.mkdtemp(prefix="full-")
    prices = loads.full_load(spark, tables.snapshot_rows(spark, d), tables.drop_files(spark, d),
                             tables.store_master(spark, d), tables.product_master(spark, d), out)
    assert prices.exceptAll(latest_price(spark, d)).count() == 0
    assert latest_price(spark, d).exceptAll(prices).count() == 0
    assert set(os.listdir(os.path.join(out, "tables"))) == {"stores", "products", "prices"}
    assert glob.glob(os.path.join(out, "exports", "csv", "*", "file_name=Precios_Semana_*"))
    assert glob.glob(os.path.join(out, "exports", "workbooks", "*", "*.xlsx"))


def test_incremental_load_without_dated_sources_keeps_stored_prices(spark):
    from pricebook import tables
    from pricebook.operators.consolidate import latest_price
    from pricebook.plans.inputs import stored_side

    d = data_dir("sf0.001")
    files = tables.drop_files(spark, d).withColumn("path", F.regexp_replace("path", r"[0-9]{8}", "x"))
    files = files.withColumn("sheet_names", F.lit(None).cast("array<string>"))
    out = tempfile.mkdtemp(prefix="incr-")
    stored = stored_side(spark, d)
    prices = loads.incremental_load(spark, stored, tables.snapshot_rows(spark, d), files, out)
    want = latest_price(stored)
    assert prices.exceptAll(want).count() == 0 and want.exceptAll(prices).count() == 0
