"""Read the input tables of the retail price data from one data folder.

A data folder holds one Parquet file or folder per table:

* ``snapshot_rows``  raw rows of every dropped price file or workbook sheet,
  cells still text, with the file path, sheet and landing time;
* ``drop_files``     one row per dropped file: path, size, modification time,
  first bytes and, for workbooks, the sheet names;
* ``store_master``   the store list as delivered (key ``id``);
* ``product_master`` the product catalogue as delivered (key ``id``);
* ``stored_prices``  the current price table found before an incremental load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("snapshot_rows", "drop_files", "store_master", "product_master", "stored_prices")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table by name from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_rows")


def drop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drop_files")


def store_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_master")


def product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_master")


def stored_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_prices")
