"""Jobs that set prices against the catalogue and against where stores are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook import tables
from pricebook.functions import exact_mean
from pricebook.functions.ids import product_id_pad
from pricebook.plans.inputs import current_prices, observations
from pricebook.plans.sql_common import sql_exact_mean, sql_latest, sql_observations, sql_product_pad

# Statements of the same results in DuckDB SQL, over views named like the tables.
PRODUCT_COVERAGE_BY_STORE_SQL = f"""
WITH catalogue AS (SELECT DISTINCT {sql_product_pad('id')} AS product_id FROM product_master
                   WHERE {sql_product_pad('id')} IS NOT NULL),
seen AS (SELECT * FROM ({sql_observations()}) WHERE store_id IS NOT NULL),
newest AS (SELECT store_id, max(snapshot_date) AS snapshot_date FROM seen GROUP BY store_id)
SELECT store_id, snapshot_date, count(DISTINCT c.product_id) AS n_products, (SELECT count(*) FROM catalogue) AS n_catalogue,
       count(DISTINCT c.product_id) / nullif((SELECT count(*) FROM catalogue), 0) AS coverage
FROM newest JOIN seen USING (store_id, snapshot_date)
LEFT JOIN catalogue c ON c.product_id = seen.product_id AND seen.price IS NOT NULL
GROUP BY store_id, snapshot_date
"""
PRICE_DISPERSION_BY_PROVINCE_SQL = f"""
SELECT provincia, product_id, count(*) AS n_stores, min(price) AS min_price, max(price) AS max_price,
       {sql_exact_mean('price')} AS avg_price, stddev_samp(price) AS stddev_price
FROM ({sql_latest(sql_observations())}) p
LEFT JOIN (SELECT DISTINCT id, provincia FROM store_master WHERE provincia IS NOT NULL) s ON s.id = p.store_id
GROUP BY provincia, product_id
"""


def product_coverage_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of the product catalogue that each store prices at its newest date."""
    catalogue = tables.product_master(spark, data_dir).select(product_id_pad("id").alias("product_id"))
    catalogue = catalogue.where("product_id is not null").distinct()
    n_catalogue = F.lit(catalogue.count()).cast("bigint")
    # A row per store, date and product first, so that repeated rows and a store with
    # very many of them shrink before they are shuffled.
    seen = observations(spark, data_dir).where("store_id is not null").groupBy("store_id", "snapshot_date", "product_id").agg(
        F.max(F.col("price").isNotNull()).alias("priced")
    )
    listed = seen.join(catalogue.withColumn("known", F.lit(True)), "product_id", "left")
    per_date = listed.groupBy("store_id", "snapshot_date").agg(F.count_if(F.col("priced") & F.col("known")).alias("n_products"))
    newest = per_date.groupBy("store_id").agg(
        F.max("snapshot_date").alias("snapshot_date"), F.max_by("n_products", "snapshot_date").alias("n_products")
    )
    return newest.withColumn("n_catalogue", n_catalogue).withColumn(
        "coverage", F.col("n_products") / F.nullif("n_catalogue", F.lit(0))
    )


def price_dispersion_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the current prices of each product spread over a province's stores.

    A store listed in several provinces counts in each, one without any under null.
    """
    provinces = tables.store_master(spark, data_dir).where("provincia is not null").select(
        F.col("id").alias("store_id"), "provincia"
    ).distinct()
    return current_prices(spark, data_dir).join(provinces, "store_id", "left").groupBy("provincia", "product_id").agg(
        F.count(F.lit(1)).alias("n_stores"), F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        exact_mean("price").alias("avg_price"), F.stddev_samp("price").alias("stddev_price"),
    )
