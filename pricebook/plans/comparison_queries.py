"""Jobs that compare prices: named price list, index, basket and suspect prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook import tables
from pricebook.functions.ids import product_id_pad
from pricebook.operators import analytics, comparisons, nearby
from pricebook.plans.inputs import current_prices, observations
from pricebook.plans.sql_common import sql_latest, sql_observations, sql_product_pad

# Statements of the same results in DuckDB SQL, over views named like the tables.
PRICE_INDEX_BY_CATEGORY_SQL = f"""
WITH history AS (
    SELECT store_id, product_id, snapshot_date, max(price) AS price FROM ({sql_observations(same_date="union")})
    WHERE store_id IS NOT NULL AND product_id <> '0000000000000' AND price IS NOT NULL
    GROUP BY store_id, product_id, snapshot_date),
dates AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier
          FROM (SELECT DISTINCT snapshot_date FROM history)),
categories AS (SELECT DISTINCT {sql_product_pad('id')} AS product_id, categoria1 FROM product_master),
sorted AS (SELECT h.*, c.categoria1 FROM history h LEFT JOIN categories c USING (product_id)),
steps AS (
    SELECT now.categoria1, now.snapshot_date, count(*) AS n_matched, exp(avg(ln(now.price / old.price))) AS price_ratio
    FROM sorted now JOIN dates d ON d.snapshot_date = now.snapshot_date
    JOIN history old ON old.store_id = now.store_id AND old.product_id = now.product_id AND old.snapshot_date = d.earlier
    WHERE now.price > 0 AND old.price > 0 GROUP BY ALL)
SELECT c.categoria1, d.snapshot_date, coalesce(n_matched, 0) AS n_matched, price_ratio,
       100 * exp(sum(ln(coalesce(price_ratio, 1))) OVER (PARTITION BY c.categoria1 ORDER BY d.snapshot_date)) AS price_index
FROM (SELECT DISTINCT categoria1 FROM sorted) c CROSS JOIN dates d
LEFT JOIN steps s ON s.categoria1 IS NOT DISTINCT FROM c.categoria1 AND s.snapshot_date = d.snapshot_date
"""
BASKET_COST_BY_STORE_SQL = f"""
WITH prices AS ({sql_latest(sql_observations())}),
basket AS (SELECT product_id, avg(price) AS usual_price FROM prices WHERE product_id <> '0000000000000'
           GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 20)
SELECT store_id, count(*) AS n_found, (SELECT count(*) FROM basket) - count(*) AS n_missing,
       sum(price) AS total_cost, sum(price) / nullif(sum(usual_price), 0) AS relative_cost
FROM prices JOIN basket USING (product_id) GROUP BY store_id
"""
SUSPECT_PRICES_SQL = f"""
WITH prices AS (SELECT * FROM ({sql_latest(sql_observations())}) WHERE product_id <> '0000000000000'),
typical AS (SELECT product_id, median(price) AS typical_price, count(*) AS n_stores
            FROM prices WHERE price > 0 GROUP BY product_id)
SELECT store_id, product_id, price, snapshot_date, typical_price, n_stores, price / typical_price AS price_factor
FROM prices JOIN typical USING (product_id)
WHERE n_stores >= 3 AND (price > typical_price * 5 OR price < typical_price / 5)
"""
NEARBY_STORE_PRICES_SQL = f"""
WITH prices AS (SELECT * FROM ({sql_latest(sql_observations())}) WHERE price > 0 AND product_id <> '0000000000000'),
places AS (SELECT DISTINCT id AS store_id, radians(latitud) AS lat, radians(longitud) AS lon FROM store_master
           WHERE abs(latitud) <= 90 AND abs(longitud) <= 180 AND latitud <> 0 AND longitud <> 0
             AND id IN (SELECT store_id FROM prices)),
distances AS (
    SELECT a.store_id, b.store_id AS neighbour_id, min(2 * 6371 * asin(sqrt(least(1,
        sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2)))) AS distance_km
    FROM places a JOIN places b ON a.store_id <> b.store_id GROUP BY ALL),
nearest AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY distance_km, neighbour_id) AS rank
            FROM distances QUALIFY rank <= 5)
SELECT n.store_id, n.neighbour_id, n.rank, n.distance_km, count(theirs.price) AS n_common,
       exp(avg(ln(own.price / theirs.price))) AS price_ratio
FROM nearest n JOIN prices own ON own.store_id = n.store_id
LEFT JOIN prices theirs ON theirs.store_id = n.neighbour_id AND theirs.product_id = own.product_id
GROUP BY ALL
"""


def price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current prices with the names of store and product."""
    return comparisons.with_names(
        current_prices(spark, data_dir), tables.store_master(spark, data_dir), tables.product_master(spark, data_dir)
    )


def price_index_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price index of each product category over the snapshot dates."""
    categories = tables.product_master(spark, data_dir).select(product_id_pad("id").alias("product_id"), F.col("categoria1"))
    return comparisons.price_index(analytics.price_history(observations(spark, data_dir, same_date="union")), categories)


def basket_cost_by_store(spark: SparkSession, data_dir: str, basket: list[str] | None = None) -> DataFrame:
    """What the most common products cost in each store."""
    return comparisons.basket_cost(current_prices(spark, data_dir), basket)


def suspect_prices(spark: SparkSession, data_dir: str, factor: float = 5.0) -> DataFrame:
    """Current prices that are probably typing errors."""
    return comparisons.suspect_prices(current_prices(spark, data_dir), factor)


def nearby_store_prices(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Prices of each store against those of the stores nearest to it."""
    return nearby.nearby_store_prices(current_prices(spark, data_dir), tables.store_master(spark, data_dir), k)
