"""Loads from files as they were delivered: a folder of price files, the store list and
the product catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.functions import date_from_file_name, date_from_sheet_name
from pricebook.operators.ingest import FULL_LOAD_FOLDER
from pricebook.plans.loads import full_load
from pricebook.sinks.tables import VersionedTable
from pricebook.sources.dimensions import read_product_parquet, read_store_csv
from pricebook.sources.drop_folder import DropFolder, read_drop_folder


def file_status() -> Column:
    """What became of a file of :class:`DropFolder`: ``unknown_suffix``, ``unreadable``,
    ``undated`` or ``read``."""
    dated = F.when(
        F.col("format") == "workbook", F.exists("sheet_names", lambda name: date_from_sheet_name(name).isNotNull())
    ).otherwise(date_from_file_name(F.col("path")).isNotNull())
    return (
        F.when(F.col("format").isNull(), "unknown_suffix").when(~F.col("readable"), "unreadable")
        .when(~dated, "undated").otherwise("read")
    )


def price_file_report(spark: SparkSession, root: str, folder: str = FULL_LOAD_FOLDER) -> DataFrame:
    """``path, status, n_rows`` of every file directly in ``folder``: whether it could be
    read, and how many data rows it holds (null if it could not)."""
    read = read_drop_folder(spark, root, folder)
    counted = read.rows.groupBy(F.col("source_path").alias("path")).agg(F.count(F.lit(1)).alias("n_rows"))
    held = F.when(F.col("readable"), F.coalesce("n_rows", F.lit(0).cast("bigint")))
    return read.files.join(counted, "path", "left").select("path", file_status().alias("status"), held.alias("n_rows"))


def skipped_files(read: DropFolder) -> DataFrame:
    """``path, reason`` of the files that give no prices."""
    return read.files.select("path", file_status().alias("reason")).where("reason <> 'read'")


def load_drop_folder(spark: SparkSession, root: str, stores: str, products: str, out_root: str,
                     folder: str = FULL_LOAD_FOLDER) -> DataFrame:
    """Build the tables and exports of a full load from files, and return the price table.

    ``stores`` is the store list (CSV), ``products`` the catalogue (Parquet).  A damaged
    file adds nothing and never replaces a readable one of its date; the table
    ``skipped_files`` under ``out_root`` lists it with the reason.
    """
    read = read_drop_folder(spark, root, folder)
    prices = full_load(
        spark, read.rows, read.files.where("readable"), read_store_csv(spark, stores),
        read_product_parquet(spark, products), out_root, folder=folder,
    )
    VersionedTable(spark, f"{out_root.rstrip('/')}/tables/skipped_files").replace(skipped_files(read), "skipped_files")
    return prices
