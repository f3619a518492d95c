"""Shared inputs of the jobs: observations and stored prices of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricebook import tables
from pricebook.operators.consolidate import latest_price
from pricebook.operators.ingest import FULL_LOAD_FOLDER, INCREMENTAL_FOLDER, Ingested, ingest, rows_that_may_be_store
from pricebook.sources.price_table import scan_price_table


def ingested(spark: SparkSession, data_dir: str, folder: str = FULL_LOAD_FOLDER,
             same_date: str = "replace") -> Ingested:
    return ingest(tables.snapshot_rows(spark, data_dir), tables.drop_files(spark, data_dir), folder, same_date)


def observations(spark: SparkSession, data_dir: str, folder: str = FULL_LOAD_FOLDER,
                 same_date: str = "replace") -> DataFrame:
    return ingested(spark, data_dir, folder, same_date).observations


def current_prices(spark: SparkSession, data_dir: str, same_date: str = "replace",
                   store_id: str | None = None) -> DataFrame:
    """Current prices of the full-load folder; with ``store_id``, only that
    store's, reading only the raw rows that can belong to it."""
    rows = tables.snapshot_rows(spark, data_dir)
    if store_id is not None:
        rows = rows_that_may_be_store(rows, store_id)
    ing = ingest(rows, tables.drop_files(spark, data_dir), FULL_LOAD_FOLDER, same_date)
    prices = latest_price(ing.observations)
    return prices if store_id is None else prices.where(prices["store_id"] == store_id)


def stored_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored price table, re-cleaned."""
    return scan_price_table(tables.stored_prices(spark, data_dir))


def incoming_side(spark: SparkSession, data_dir: str, same_date: str = "replace") -> DataFrame:
    """Observations of the incremental folder."""
    return observations(spark, data_dir, INCREMENTAL_FOLDER, same_date)
