"""Taking files out of a load, and the account of its raw rows."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from pricebook import tables
from pricebook.operators.consolidate import latest_price
from pricebook.operators.ingest import FULL_LOAD_FOLDER, in_folder
from pricebook.plans.corrections import load_reconciliation
from pricebook.sinks.exports import read_snapshot_csv
from tests.conftest import data_dir


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_every_raw_row_is_accounted_for(spark):
    for scale in ("sf0.001", "odd"):
        raw = tables.snapshot_rows(spark, data_dir(scale)).where(in_folder(F.col("source_path"), FULL_LOAD_FOLDER))
        assert load_reconciliation(spark, data_dir(scale)).agg(F.sum("n_rows")).first()[0] == raw.count()
