"""Current-price jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricebook.operators import analytics, consolidate
from pricebook.plans.inputs import current_prices, observations
from pricebook.plans.sql_common import sql_exact_mean, sql_latest, sql_observations

# Statements of the same results in DuckDB SQL, over views named like the tables.
LATEST_PRICE_SQL = sql_latest(sql_observations())
AVG_PRICE_FOR_STORE_SQL = f"""
SELECT '9-1-688' AS store_id, count(*) AS n_products, {sql_exact_mean('price')} AS avg_price
FROM ({LATEST_PRICE_SQL}) WHERE store_id = '9-1-688'
"""
AVG_PRICE_PER_STORE_SQL = f"""
SELECT store_id, count(*) AS n_products, {sql_exact_mean('price')} AS avg_price
FROM ({LATEST_PRICE_SQL}) GROUP BY store_id
"""
FILTER_BY_STORE_SQL = f"SELECT * FROM ({LATEST_PRICE_SQL}) WHERE store_id = '9-3-5218'"
LATEST_PRICE_UNION_SAME_DATE_SQL = sql_latest(sql_observations(same_date="union"))
LATEST_PRICE_AS_OF_SQL = sql_latest(
    f"SELECT * FROM ({sql_observations()}) WHERE snapshot_date <= DATE '2020-12-31'")
_PRICE_AND_SEEN_SQL = f"""
SELECT store_id, product_id,
       max_by(price, (snapshot_date, price)) FILTER (WHERE price IS NOT NULL) AS price,
       max(snapshot_date) FILTER (WHERE price IS NOT NULL) AS priced_date,
       max(snapshot_date) AS last_seen_date
FROM ({sql_observations()})
WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY store_id, product_id
"""
LATEST_PRICE_LAST_SEEN_SQL = f"""
SELECT store_id, product_id, price, last_seen_date AS snapshot_date
FROM ({_PRICE_AND_SEEN_SQL}) WHERE price IS NOT NULL
"""
OVERLAY_NON_NULL_SQL = f"""
SELECT store_id, product_id, price, last_seen_date AS snapshot_date FROM ({_PRICE_AND_SEEN_SQL})
"""
DATE_MODE_DIFFERENCES_SQL = f"""
SELECT store_id, product_id, price, priced_date, last_seen_date
FROM ({_PRICE_AND_SEEN_SQL}) WHERE price IS NOT NULL AND priced_date <> last_seen_date
"""
DISTINCT_KEYS_SQL = f"""
SELECT DISTINCT store_id, product_id FROM ({sql_observations()})
WHERE store_id IS NOT NULL AND product_id IS NOT NULL
"""



def latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last known price of every store and product of the full-load folder."""
    return current_prices(spark, data_dir)


def avg_price_for_store(spark: SparkSession, data_dir: str, store_id: str = analytics.ACCEPTANCE_STORE) -> DataFrame:
    """Average current price of one store (the acceptance query)."""
    return analytics.avg_price_for_store(current_prices(spark, data_dir, store_id=store_id), store_id)


def avg_price_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average current price and product count of every store."""
    return analytics.avg_price_per_store(current_prices(spark, data_dir))


def filter_by_store(spark: SparkSession, data_dir: str, store_id: str = analytics.SECOND_STORE) -> DataFrame:
    """Current prices of one store."""
    return analytics.filter_by_store(current_prices(spark, data_dir, store_id=store_id), store_id)


def latest_price_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current prices dated by the last snapshot that listed the key."""
    return consolidate.latest_price_last_seen(observations(spark, data_dir))


def latest_price_union_same_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current prices when sources sharing a date are all kept."""
    return current_prices(spark, data_dir, same_date="union")


def latest_price_as_of(spark: SparkSession, data_dir: str, day: str = "2020-12-31") -> DataFrame:
    """Current prices as they stood on ``day``."""
    return consolidate.latest_price_as_of(observations(spark, data_dir), day)


def overlay_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spine key with its newest non-null price and newest listing date."""
    return consolidate.overlay_non_null(observations(spark, data_dir))


def date_mode_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose price date differs from their last-seen date."""
    return consolidate.date_mode_differences(observations(spark, data_dir))


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store and product pair of the full-load folder, priced or not."""
    return consolidate.distinct_keys(observations(spark, data_dir))


def bonus_store_query(spark: SparkSession, data_dir: str, store_id: str = analytics.SECOND_STORE) -> DataFrame:
    """The second store the project presents: its current prices, most
    expensive first, beside each product's brand, name and presentation."""
    from pyspark.sql import functions as F

    from pricebook import tables
    from pricebook.functions import product_id_pad
    from pricebook.operators.ordering import with_position

    store = analytics.filter_by_store(current_prices(spark, data_dir, store_id=store_id), store_id)
    catalogue = (
        tables.product_master(spark, data_dir)
        .select(product_id_pad(F.col("id")).alias("product_id"),
                F.struct("marca", "nombre", "presentacion").alias("item"))
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id").agg(F.min("item").alias("item"))
    )
    described = store.join(catalogue, "product_id", "left").select(
        "store_id", "product_id", "price", "snapshot_date",
        F.col("item.marca").alias("marca"), F.col("item.nombre").alias("nombre"),
        F.col("item.presentacion").alias("presentacion"),
    )
    return with_position(described, [F.col("price").desc(), F.col("product_id")], name="price_rank")
