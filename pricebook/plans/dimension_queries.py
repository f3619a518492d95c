"""Jobs over the store and product dimensions and the file listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricebook import tables
from pricebook.operators import analytics, quality
from pricebook.operators.dimensions import PRODUCT_KEY, STORE_KEY, load_dimension
from pricebook.operators.dimensions import rename_key as rename
from pricebook.operators.ingest import FULL_LOAD_FOLDER
from pricebook.plans.inputs import current_prices
from pricebook.session import run_folder
from pricebook.sinks.tables import VersionedTable
from pricebook.sources import manifest
from pricebook.plans.sql_common import (
    sql_exact_mean,
    sql_latest,
    sql_observations,
    sql_product_pad,
    sql_sources,
    sql_suffix,
)

# Statements of the same results in DuckDB SQL, over views named like the tables.
_STORE_COLUMNS = "comercio, bandera, cadena, razon_social, provincia, localidad, direccion, latitud, longitud, nombre, formato"
LOAD_STORE_DIMENSION_SQL = f"SELECT DISTINCT id AS store_id, {_STORE_COLUMNS} FROM store_master"
LOAD_PRODUCT_DIMENSION_SQL = (
    "SELECT DISTINCT id AS product_id, marca, nombre, presentacion, categoria1, categoria2 FROM product_master")
RENAME_KEY_SQL = f"SELECT id AS store_id, {_STORE_COLUMNS} FROM store_master"
SCAN_PRODUCT_PARQUET_SQL = "SELECT * FROM product_master"
DIMENSION_KEY_CONFLICTS_SQL = f"""
SELECT 'store' AS dimension, store_id AS id, count(*) AS n_variants FROM ({LOAD_STORE_DIMENSION_SQL})
GROUP BY store_id HAVING count(*) >= 2
UNION ALL
SELECT 'product', product_id, count(*) FROM ({LOAD_PRODUCT_DIMENSION_SQL}) GROUP BY product_id HAVING count(*) >= 2
"""
ORPHAN_PRICE_KEYS_SQL = f"""
SELECT * FROM (
  SELECT p.store_id, p.product_id,
         p.store_id NOT IN (SELECT id FROM store_master) AS missing_store,
         p.product_id NOT IN (SELECT {sql_product_pad('id')} FROM product_master
                              WHERE {sql_product_pad('id')} IS NOT NULL) AS missing_product
  FROM ({sql_latest(sql_observations())}) p)
WHERE missing_store OR missing_product
"""
STORE_PRICE_REPORT_SQL = f"""
SELECT s.store_id, n_products, avg_price, min_price, max_price, d.store_id IS NOT NULL AS in_dimension,
       d.cadena, d.localidad, d.provincia
FROM (SELECT store_id, count(*) AS n_products, {sql_exact_mean('price')} AS avg_price,
             min(price) AS min_price, max(price) AS max_price
      FROM ({sql_latest(sql_observations())}) GROUP BY store_id) s
LEFT JOIN (SELECT store_id, arg_min(cadena, (cadena, localidad, provincia)) AS cadena,
                  arg_min(localidad, (cadena, localidad, provincia)) AS localidad,
                  arg_min(provincia, (cadena, localidad, provincia)) AS provincia
           FROM ({LOAD_STORE_DIMENSION_SQL}) GROUP BY store_id) d USING (store_id)
"""
ROUTE_BY_FORMAT_SQL = f"""
WITH listed AS (
  SELECT path, CASE WHEN {sql_suffix('path')} IN ('csv', 'txt') THEN 'text' WHEN {sql_suffix('path')} = 'json' THEN 'json'
                    WHEN {sql_suffix('path')} IN ('xlsx', 'xlsm') THEN 'workbook' END AS format
  FROM drop_files WHERE starts_with(path, 'setup/precios/') AND strpos(substr(path, 15), '/') = 0),
dated AS (SELECT DISTINCT source FROM ({sql_sources("setup/precios/")}) WHERE snapshot_date IS NOT NULL)
SELECT path, format, CASE WHEN format IS NULL THEN 'unknown_suffix'
                          WHEN path NOT IN (SELECT source FROM dated) THEN 'undated' END AS skip_reason
FROM listed
"""
AVG_PRICE_PER_CHAIN_SQL = f"""
WITH per_store AS (
  SELECT store_id, count(*) AS n, sum(CAST(price AS DECIMAL(38,2))) AS total
  FROM ({sql_latest(sql_observations())}) GROUP BY store_id),
chain AS (SELECT id AS store_id, min(cadena) AS cadena FROM store_master GROUP BY id)
SELECT c.cadena, count(*) AS n_stores, sum(n) AS n_prices, CAST(sum(total) AS DOUBLE) / sum(n) AS avg_price
FROM per_store p LEFT JOIN chain c USING (store_id) GROUP BY c.cadena
"""
FILE_MANIFEST_SQL = """
SELECT path, length, modified, CAST(row_number() OVER (ORDER BY path) AS INTEGER) AS position
FROM drop_files WHERE starts_with(path, 'setup/precios/') AND strpos(substr(path, 15), '/') = 0
"""


def _stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_dimension(tables.store_master(spark, data_dir), STORE_KEY)


def load_store_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the store list without exact repeats, keyed by store_id, as table
    ``stores`` and return it read back."""
    return VersionedTable(spark, run_folder(spark, "stores")).replace(_stores(spark, data_dir), "stores")


def load_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product catalogue without exact repeats, keyed by product_id, as
    table ``products`` and return it read back."""
    table = VersionedTable(spark, run_folder(spark, "products"))
    return table.replace(load_dimension(tables.product_master(spark, data_dir), PRODUCT_KEY), "products")


def rename_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store list with its id column renamed store_id."""
    return rename(tables.store_master(spark, data_dir), STORE_KEY)


def scan_product_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalogue as delivered."""
    return tables.product_master(spark, data_dir)


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension ids with several distinct rows."""
    return quality.dimension_key_conflicts(_stores(spark, data_dir), load_dimension(tables.product_master(spark, data_dir), PRODUCT_KEY))


def orphan_price_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current prices whose store or product is not in the dimensions."""
    return quality.orphan_price_keys(
        current_prices(spark, data_dir), tables.store_master(spark, data_dir), tables.product_master(spark, data_dir)
    )


def store_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-store price summary with chain, town and province."""
    return analytics.store_price_report(current_prices(spark, data_dir), _stores(spark, data_dir))


def file_manifest(spark: SparkSession, data_dir: str, folder: str = FULL_LOAD_FOLDER) -> DataFrame:
    """Files directly in a drop folder, in path order."""
    return manifest.file_manifest(tables.drop_files(spark, data_dir), folder)


def route_by_format(spark: SparkSession, data_dir: str, folder: str = FULL_LOAD_FOLDER) -> DataFrame:
    """Reader or skip reason of every file of a drop folder."""
    return manifest.route_by_format(tables.drop_files(spark, data_dir), folder)


def avg_price_per_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores, current prices and their mean per chain of the store list."""
    return analytics.avg_price_per_chain(current_prices(spark, data_dir), _stores(spark, data_dir))
