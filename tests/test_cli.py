"""The command line runs queries and loads."""

from __future__ import annotations

import os
import tempfile

from pricebook.cli import available_queries, main
from tests.conftest import data_dir


def test_query_command_writes_parquet(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "avg")
    main(["query", "avg_price_for_store", "--data", data_dir("sf0.001"), "--out", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0]["store_id"] == "9-1-688"


def test_full_load_command(spark):
    out = tempfile.mkdtemp(prefix="cli-full-")
    main(["full-load", "--data", data_dir("sf0.001"), "--out", out])
    assert sorted(os.listdir(os.path.join(out, "tables"))) == ["prices", "products", "stores"]


def test_query_names_are_read_only_jobs():
    names = available_queries()
    assert {"latest_price", "incremental_upsert", "null_counts", "file_manifest"} <= set(names)
    assert "full_load_job" not in names
