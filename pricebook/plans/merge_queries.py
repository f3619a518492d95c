"""Jobs that merge the incremental folder into the stored price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricebook.operators import consolidate
from pricebook.plans.inputs import incoming_side, stored_side
from pricebook.plans.sql_common import sql_observations, sql_stored

# Statements of the same results in DuckDB SQL, over views named like the tables.
SCAN_PRICE_TABLE_SQL = sql_stored()
_CANDIDATES_SQL = f"""
SELECT store_id, product_id, price, snapshot_date, 0 AS side FROM ({SCAN_PRICE_TABLE_SQL})
UNION ALL
SELECT store_id, product_id, price, snapshot_date, 1 AS side FROM ({sql_observations("carga/entrada/")})
"""
_USABLE_SQL = f"""
SELECT * FROM ({_CANDIDATES_SQL})
WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL AND snapshot_date IS NOT NULL
"""
INCREMENTAL_UPSERT_SQL = f"""
SELECT store_id, product_id, arg_max(price, (snapshot_date, side, price)) AS price, max(snapshot_date) AS snapshot_date
FROM ({_USABLE_SQL}) GROUP BY store_id, product_id
"""
UPSERT_OUTCOME_COUNTS_SQL = f"""
WITH per_key AS (
  SELECT store_id, product_id, max(snapshot_date) FILTER (WHERE side = 0) AS s,
         max(snapshot_date) FILTER (WHERE side = 1) AS i
  FROM ({_USABLE_SQL}) GROUP BY store_id, product_id),
labelled AS (
  SELECT CASE WHEN s IS NULL THEN 'incoming_only' WHEN i IS NULL THEN 'stored_only'
              WHEN s > i THEN 'stored_newer' WHEN s < i THEN 'incoming_newer' ELSE 'same_date' END AS outcome
  FROM per_key),
outcomes(outcome) AS (VALUES ('incoming_only'), ('stored_only'), ('stored_newer'), ('incoming_newer'), ('same_date'))
SELECT o.outcome, count(l.outcome) AS n_keys FROM outcomes o LEFT JOIN labelled l USING (outcome) GROUP BY o.outcome
"""
UPSERT_CHANGE_LOG_SQL = f"""
SELECT store_id, product_id,
       CASE WHEN max(snapshot_date) FILTER (WHERE side = 0) IS NULL THEN 'inserted'
            WHEN arg_max(side, (snapshot_date, side, price)) = 1 THEN 'updated' ELSE 'unchanged' END AS action,
       arg_max(price, (snapshot_date, price)) FILTER (WHERE side = 0) AS old_price,
       max(snapshot_date) FILTER (WHERE side = 0) AS old_date,
       arg_max(price, (snapshot_date, side, price)) AS new_price, max(snapshot_date) AS new_date
FROM ({_USABLE_SQL}) GROUP BY store_id, product_id
"""
PAIR_STORED_INCOMING_SQL = f"""
SELECT coalesce(s.store_id, i.store_id) AS store_id, coalesce(s.product_id, i.product_id) AS product_id,
       s.price AS stored_price, s.snapshot_date AS stored_date, i.price AS incoming_price, i.snapshot_date AS incoming_date
FROM (SELECT * FROM ({SCAN_PRICE_TABLE_SQL}) WHERE store_id IS NOT NULL AND product_id IS NOT NULL) s
FULL OUTER JOIN (SELECT * FROM ({sql_observations("carga/entrada/")})
                 WHERE store_id IS NOT NULL AND product_id IS NOT NULL) i
  ON s.store_id = i.store_id AND s.product_id = i.product_id
"""
RESOLVE_NEWER_SQL = f"""
SELECT store_id, product_id, choice,
       CASE choice WHEN 'stored' THEN stored_price WHEN 'incoming' THEN incoming_price END AS price,
       CASE choice WHEN 'stored' THEN stored_date WHEN 'incoming' THEN incoming_date END AS snapshot_date
FROM (SELECT *, CASE WHEN incoming_price IS NULL THEN (CASE WHEN stored_price IS NOT NULL THEN 'stored' END)
                     WHEN stored_price IS NULL THEN 'incoming'
                     WHEN stored_date IS NULL OR incoming_date IS NULL THEN NULL
                     WHEN stored_date > incoming_date THEN 'stored' ELSE 'incoming' END AS choice
      FROM ({PAIR_STORED_INCOMING_SQL}))
"""
UNION_SNAPSHOTS_SQL = f"""
SELECT store_id, product_id, 'incoming' AS origin FROM ({sql_observations("carga/entrada/")})
WHERE store_id IS NOT NULL AND product_id IS NOT NULL
UNION ALL
SELECT store_id, product_id, 'stored' FROM ({SCAN_PRICE_TABLE_SQL})
WHERE store_id IS NOT NULL AND product_id IS NOT NULL
"""



def scan_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored price table, re-cleaned into the four price columns."""
    return stored_side(spark, data_dir)


def incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored prices merged with the incremental folder."""
    return consolidate.incremental_upsert(stored_side(spark, data_dir), incoming_side(spark, data_dir))


def pair_stored_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored and incoming rows of each key side by side."""
    return consolidate.pair_stored_incoming(stored_side(spark, data_dir), incoming_side(spark, data_dir))


def resolve_newer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored or incoming choice for every paired row."""
    return consolidate.resolve_newer(pair_stored_incoming(spark, data_dir))


def union_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key columns of incoming observations and stored rows, with origin."""
    return consolidate.union_snapshots(stored_side(spark, data_dir), incoming_side(spark, data_dir))


def upsert_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the merge per outcome."""
    return consolidate.upsert_outcome_counts(stored_side(spark, data_dir), incoming_side(spark, data_dir))


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the merge did to each key."""
    return consolidate.upsert_change_log(stored_side(spark, data_dir), incoming_side(spark, data_dir))
