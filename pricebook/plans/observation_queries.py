"""Jobs over the observations and sources of one drop folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook import tables
from pricebook.operators import analytics, consolidate, quality
from pricebook.operators.ingest import (
    FULL_LOAD_FOLDER,
    INCREMENTAL_FOLDER,
    kept_sources,
    normalise_folder,
    price_sources,
    resolve_sheet_index,
    stamp_snapshot_date as stamp_rows,
)
from pricebook.operators.ordering import with_position
from pricebook.plans.inputs import current_prices, ingested, observations
from pricebook.plans.sql_common import (
    sql_file_date,
    sql_kept,
    sql_latest,
    sql_observations,
    sql_price,
    sql_product_pad,
    sql_rows_with_sheet,
    sql_sheet_date,
    sql_sources,
    sql_store,
    sql_suffix,
)
from pricebook.session import checkpoint_dir

# Statements of the same results in DuckDB SQL, over views named like the tables.
INGEST_SNAPSHOTS_SQL = sql_observations()
PROJECT_COLUMNS_SQL = f"SELECT store_id, product_id, price, snapshot_date FROM ({INGEST_SNAPSHOTS_SQL})"
DROP_NULL_ROWS_SQL = f"""
SELECT store_id, product_id, price, snapshot_date FROM ({INGEST_SNAPSHOTS_SQL})
WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL
"""
NULL_COUNTS_SQL = f"""
WITH o AS ({INGEST_SNAPSHOTS_SQL})
SELECT 'store_id' AS column_name, count(*) FILTER (WHERE store_id IS NULL) AS n_null, count(*) AS n_rows FROM o
UNION ALL SELECT 'product_id', count(*) FILTER (WHERE product_id IS NULL), count(*) FROM o
UNION ALL SELECT 'price', count(*) FILTER (WHERE price IS NULL), count(*) FROM o
UNION ALL SELECT 'snapshot_date', count(*) FILTER (WHERE snapshot_date IS NULL), count(*) FROM o
"""
DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM snapshot_rows"
SNAPSHOT_COVERAGE_SQL = f"""
SELECT snapshot_date, count(DISTINCT (source, coalesce(sheet_index, -1))) AS n_sources, count(*) AS n_rows,
       count(DISTINCT store_id) AS n_stores, count(DISTINCT product_id) AS n_products,
       count(*) FILTER (WHERE price IS NULL) AS n_null_price
FROM ({sql_observations(same_date="union")}) GROUP BY snapshot_date
"""
SAME_DATE_PRICE_CONFLICTS_SQL = f"""
SELECT store_id, product_id, snapshot_date, count(*) AS n_rows, count(DISTINCT price) AS n_prices,
       min(price) AS min_price, max(price) AS max_price
FROM ({sql_observations(same_date="union")})
WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT price) >= 2
"""
LAST_SOURCE_PER_DATE_SQL = f"""
SELECT snapshot_date, count(*) AS n_sources, arg_max(source, (source, sheet_index)) AS kept_source,
       arg_max(sheet_index, (source, sheet_index)) AS kept_sheet_index
FROM ({sql_sources("setup/precios/")}) WHERE snapshot_date IS NOT NULL GROUP BY snapshot_date
"""
SNAPSHOT_DATES_SQL = f"""
SELECT snapshot_date, CAST(row_number() OVER (ORDER BY snapshot_date) AS INTEGER) AS position
FROM (SELECT DISTINCT snapshot_date FROM ({sql_sources("setup/precios/")}) WHERE snapshot_date IS NOT NULL)
"""
PRICE_HISTORY_SQL = f"""
SELECT store_id, product_id, snapshot_date, max(price) AS price, count(*) AS n_rows
FROM ({sql_observations(same_date="union")})
WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
"""
PRICE_CHANGES_SQL = f"""
SELECT * FROM (
  SELECT store_id, product_id, snapshot_date, price,
         lag(snapshot_date) OVER w AS prev_date, lag(price) OVER w AS prev_price,
         CASE WHEN lag(price) OVER w <> 0 THEN 100.0 * (price - lag(price) OVER w) / lag(price) OVER w END AS change_pct
  FROM ({PRICE_HISTORY_SQL})
  WINDOW w AS (PARTITION BY store_id, product_id ORDER BY snapshot_date))
WHERE prev_date IS NOT NULL AND price <> prev_price
"""
PRODUCT_PRICE_DISPERSION_SQL = f"""
SELECT product_id, count(*) AS n_stores, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS avg_price, stddev_samp(price) AS stddev_price
FROM ({sql_latest(sql_observations())}) GROUP BY product_id
"""
STALE_PRICES_SQL = f"""
WITH p AS ({sql_latest(sql_observations())})
SELECT store_id, product_id, price, snapshot_date,
       CAST(date_diff('day', snapshot_date, (SELECT max(snapshot_date) FROM p)) AS INTEGER) AS age_days
FROM p WHERE date_diff('day', snapshot_date, (SELECT max(snapshot_date) FROM p)) > 56
"""
SORT_BY_KEY_SQL = f"""
SELECT *, row_number() OVER (ORDER BY store_id, product_id) AS position FROM ({sql_latest(sql_observations())})
"""
CAPPED_EXTRACT_SQL = f"SELECT * FROM ({SORT_BY_KEY_SQL}) WHERE position <= 1008576"
NULL_PROFILE_BY_SOURCE_SQL = f"""
SELECT r.source_path AS source, r.sheet_index, count(*) AS n_rows,
       count(*) FILTER (WHERE {sql_store('r.sucursal_id', 'r.store_is_date')} IS NULL) AS n_null_store,
       count(*) FILTER (WHERE {sql_product_pad('r.producto_id')} IS NULL) AS n_bad_product,
       count(*) FILTER (WHERE {sql_price('r.precio')} IS NULL) AS n_null_price
FROM ({sql_rows_with_sheet("setup/precios/")}) r
JOIN ({sql_sources("setup/precios/")}) s ON r.source_path = s.source AND r.sheet_index IS NOT DISTINCT FROM s.sheet_index
GROUP BY r.source_path, r.sheet_index
"""
QUARANTINE_ROWS_SQL = f"""
SELECT * FROM (
  SELECT r.source_path AS source, r.sheet_index, r.sucursal_id, r.producto_id, r.precio,
         list_filter([CASE WHEN {sql_store('r.sucursal_id', 'r.store_is_date')} IS NULL THEN 'missing_store' END,
                      CASE WHEN {sql_product_pad('r.producto_id')} IS NULL THEN 'bad_product' END,
                      CASE WHEN trim(coalesce(r.precio, '')) <> '' AND {sql_price('r.precio')} IS NULL
                           THEN 'bad_price' END], lambda x: x IS NOT NULL) AS reasons
  FROM ({sql_rows_with_sheet("setup/precios/")}) r
  JOIN ({sql_kept("setup/precios/")}) k ON r.source_path = k.source AND r.sheet_index IS NOT DISTINCT FROM k.sheet_index)
WHERE len(reasons) > 0
"""
LATE_FILE_REPORT_SQL = f"""
WITH s AS (SELECT * FROM ({sql_sources("carga/entrada/")}) WHERE snapshot_date IS NOT NULL),
b AS (SELECT s.*, (SELECT max(e.snapshot_date) FROM s e WHERE e.landed_at < s.landed_at) AS newest_before FROM s)
SELECT source, sheet_index, snapshot_date, landed_at, newest_before FROM b WHERE newest_before > snapshot_date
"""
ALIGN_TO_KEYS_SQL = f"""
WITH o AS ({sql_observations()}),
d AS (SELECT min(snapshot_date) AS day FROM ({sql_kept("setup/precios/")})),
spine AS (SELECT DISTINCT store_id, product_id FROM o WHERE store_id IS NOT NULL AND product_id IS NOT NULL)
SELECT spine.store_id, spine.product_id, x.price, x.snapshot_date
FROM spine LEFT JOIN (SELECT * FROM o WHERE snapshot_date = (SELECT day FROM d)) x
  ON spine.store_id = x.store_id AND spine.product_id = x.product_id
"""
SKIPPED_SOURCES_SQL = f"""
WITH s AS ({sql_sources("setup/precios/")}),
k AS ({sql_kept("setup/precios/")})
SELECT s.source, s.sheet_index, s.sheet_name,
       CASE WHEN s.sheet_index IS NULL THEN (CASE WHEN {sql_suffix('s.source')} = 'json' THEN 'json' ELSE 'text' END)
            ELSE 'workbook' END AS format,
       s.snapshot_date, s.landed_at,
       CASE WHEN s.snapshot_date IS NULL THEN 'undated' ELSE 'replaced' END AS status
FROM s WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.source = s.source AND k.sheet_index IS NOT DISTINCT FROM s.sheet_index)
"""
PRICE_CHANGE_SUMMARY_BY_STORE_SQL = f"""
SELECT store_id, count(*) AS n_changes, count(*) FILTER (WHERE price > prev_price) AS n_increases,
       count(*) FILTER (WHERE price < prev_price) AS n_decreases, avg(change_pct) AS avg_change_pct
FROM ({PRICE_CHANGES_SQL}) GROUP BY store_id
"""
STAMP_SNAPSHOT_DATE_SQL = f"""
SELECT source_path, sheet_index, sucursal_id, producto_id, precio, snapshot_date FROM (
  SELECT *, CASE WHEN sheet_name IS NOT NULL THEN {sql_sheet_date("sheet_name")}
                 ELSE {sql_file_date("source_path")} END AS snapshot_date FROM snapshot_rows)
WHERE snapshot_date IS NOT NULL
"""



def ingest_snapshots(spark: SparkSession, data_dir: str, folder: str = FULL_LOAD_FOLDER,
                     same_date: str = "replace") -> DataFrame:
    """Cleaned, dated observations of one drop folder."""
    return observations(spark, data_dir, folder, same_date)


def skipped_sources(spark: SparkSession, data_dir: str, folder: str = FULL_LOAD_FOLDER,
                    same_date: str = "replace") -> DataFrame:
    """Sources of a folder that contribute nothing, with their status."""
    return ingested(spark, data_dir, folder, same_date).sources.where(F.col("status") != "kept")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four price columns of the full-load observations."""
    return quality.project_columns(observations(spark, data_dir))


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-load observations with store, product and price present."""
    return quality.drop_null_rows(observations(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per observation column of the full-load folder."""
    return quality.null_counts(observations(spark, data_dir))


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw price rows with exact repeats removed."""
    rows = tables.snapshot_rows(spark, data_dir)
    # Dealt out by content first: few rows repeat, so a task that looked for repeats in its
    # own piece of a file would hold nearly all of it.
    return rows.repartition(*rows.columns).dropDuplicates()


def stamp_snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of every folder with the date of their file or sheet name."""
    stamped = stamp_rows(tables.snapshot_rows(spark, data_dir))
    return stamped.select("source_path", "sheet_index", "sucursal_id", "producto_id", "precio", "snapshot_date")


def snapshot_coverage(spark: SparkSession, data_dir: str, folder: str = FULL_LOAD_FOLDER) -> DataFrame:
    """Per snapshot date: sources, rows, stores, products, missing prices."""
    return analytics.snapshot_coverage(observations(spark, data_dir, folder, "union"))


def _folder_rows(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Raw rows under a folder; the prefix reaches the scan, which skips other folders."""
    return tables.snapshot_rows(spark, data_dir).where(F.col("source_path").startswith(normalise_folder(folder)))


def null_profile_by_source(spark: SparkSession, data_dir: str, folder: str = FULL_LOAD_FOLDER) -> DataFrame:
    """Rows, missing stores, bad product ids and missing prices per source."""
    sources = price_sources(tables.drop_files(spark, data_dir), folder)
    rows = resolve_sheet_index(_folder_rows(spark, data_dir, folder), sources)
    return quality.null_profile_by_source(rows, sources)


def quarantine_rows(spark: SparkSession, data_dir: str, folder: str = FULL_LOAD_FOLDER) -> DataFrame:
    """Unusable raw rows of the kept sources of a folder, with reasons."""
    sources = price_sources(tables.drop_files(spark, data_dir), folder)
    rows = resolve_sheet_index(_folder_rows(spark, data_dir, folder), sources)
    return quality.quarantine_rows(rows, kept_sources(sources, "replace"))


def same_date_price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys carrying several prices on one snapshot date."""
    return quality.same_date_price_conflicts(observations(spark, data_dir, FULL_LOAD_FOLDER, "union"))


def last_source_per_date(spark: SparkSession, data_dir: str, folder: str = FULL_LOAD_FOLDER) -> DataFrame:
    """Which source wins each shared snapshot date."""
    return quality.last_source_per_date(price_sources(tables.drop_files(spark, data_dir), folder))


def snapshot_dates(spark: SparkSession, data_dir: str, folder: str = FULL_LOAD_FOLDER) -> DataFrame:
    """Dates of the dated sources of a folder, oldest first."""
    dates = (
        price_sources(tables.drop_files(spark, data_dir), folder)
        .where(F.col("snapshot_date").isNotNull()).select("snapshot_date").distinct()
    )
    return with_position(dates, ["snapshot_date"]).withColumn("position", F.col("position").cast("int"))


def late_file_report(spark: SparkSession, data_dir: str, folder: str = INCREMENTAL_FOLDER) -> DataFrame:
    """Sources that landed after a newer-dated source had already landed."""
    return quality.late_file_report(price_sources(tables.drop_files(spark, data_dir), folder))


def price_history(spark: SparkSession, data_dir: str, folder: str = FULL_LOAD_FOLDER) -> DataFrame:
    """Highest price of every key on every priced snapshot date."""
    return analytics.price_history(observations(spark, data_dir, folder, "union"))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price changes between consecutive priced dates of each key."""
    return analytics.price_changes(price_history(spark, data_dir))


def approx_distinct_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation count and approximate distinct products of every store,
    over both drop folders."""
    both = observations(spark, data_dir, FULL_LOAD_FOLDER, "union").unionByName(
        observations(spark, data_dir, INCREMENTAL_FOLDER, "union")
    )
    return analytics.approx_distinct_products_per_store(both)


def align_to_keys(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """The key spine left-joined to one snapshot date (default: the earliest
    kept date of the full-load folder)."""
    ing = ingested(spark, data_dir)
    if day is None:
        first = ing.kept.agg(F.min("snapshot_date")).first()[0]
        day = first
    spine = consolidate.distinct_keys(ing.observations)
    return consolidate.align_to_keys(spine, ing.observations, day)


def product_price_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of current prices of each product across stores."""
    return analytics.product_price_dispersion(current_prices(spark, data_dir))


def approx_median_price_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median current price of every store."""
    return analytics.approx_median_price_per_store(current_prices(spark, data_dir))


def stale_prices(spark: SparkSession, data_dir: str, days: int = 56) -> DataFrame:
    """Current prices not confirmed for more than ``days`` before the newest."""
    return analytics.stale_prices(current_prices(spark, data_dir), days)


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current prices numbered in store, then product order."""
    return analytics.sort_by_key(current_prices(spark, data_dir))


def capped_extract(spark: SparkSession, data_dir: str, cap: int = analytics.WORKBOOK_ROW_CAP) -> DataFrame:
    """The first ``cap`` current prices in key order."""
    checkpoint_dir(spark)
    return analytics.capped_extract(current_prices(spark, data_dir).checkpoint(), cap)


def price_change_summary_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: number of price changes, increases, decreases and mean change."""
    return analytics.price_change_summary_by_store(price_changes(spark, data_dir))
