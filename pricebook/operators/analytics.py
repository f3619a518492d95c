"""Queries over current prices and observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.functions import exact_mean
from pricebook.functions.prices import PRICE_SCALE
from pricebook.operators.consolidate import KEY, PRICE_COLUMNS, priced
from pricebook.operators.ordering import with_position
from pricebook.session import checkpoint_dir

ACCEPTANCE_STORE = "9-1-688"
SECOND_STORE = "9-3-5218"
# Row cap of one exported workbook extract.
WORKBOOK_ROW_CAP = 1_008_576
# percentile_approx accuracy: rank error at most n / accuracy.
MEDIAN_ACCURACY = 10_000
# Relative standard deviation of approx_count_distinct.
DISTINCT_RSD = 0.01


def filter_by_store(prices: DataFrame, store_id: str = SECOND_STORE) -> DataFrame:
    """Current prices of one store, matched as exact text."""
    return prices.where(F.col("store_id") == F.lit(store_id))


def avg_price_for_store(prices: DataFrame, store_id: str = ACCEPTANCE_STORE) -> DataFrame:
    """Exactly one row: the store, its number of current prices and their
    unweighted mean (null when it has none)."""
    return filter_by_store(prices, store_id).agg(
        F.count(F.lit(1)).alias("n_products"), exact_mean("price").alias("avg_price")
    ).select(F.lit(store_id).alias("store_id"), "n_products", "avg_price")


def avg_price_per_store(prices: DataFrame) -> DataFrame:
    """Number of current prices and their mean, for every store."""
    return prices.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n_products"), exact_mean("price").alias("avg_price")
    )


def store_price_report(prices: DataFrame, stores: DataFrame) -> DataFrame:
    """Per-store price summary beside the store's chain, town and province.

    ``stores`` is the store dimension (key ``store_id``).  When several
    dimension rows share an id, one of them supplies all three fields.
    """
    summary = prices.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n_products"),
        exact_mean("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    dim = stores.groupBy("store_id").agg(
        F.min(F.struct("cadena", "localidad", "provincia")).alias("dim")
    ).withColumn("in_dimension", F.lit(True))
    joined = summary.join(dim, "store_id", "left")
    return joined.select(
        "store_id", "n_products", "avg_price", "min_price", "max_price",
        F.coalesce("in_dimension", F.lit(False)).alias("in_dimension"),
        F.col("dim.cadena").alias("cadena"),
        F.col("dim.localidad").alias("localidad"),
        F.col("dim.provincia").alias("provincia"),
    )


def product_price_dispersion(prices: DataFrame) -> DataFrame:
    """How current prices of each product spread across stores."""
    return prices.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_stores"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
        F.stddev_samp("price").alias("stddev_price"),
    )


def approx_median_price_per_store(prices: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Approximate median current price of every store, from mergeable
    per-partition sketches; rank error at most ``n_products / accuracy``."""
    return prices.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.percentile_approx("price", 0.5, accuracy).alias("median_price"),
    )


def approx_distinct_products_per_store(observations: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact observation count and approximate distinct products per store."""
    keyed = observations.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
    return keyed.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("product_id", rsd).alias("approx_products"),
    )


def price_history(observations: DataFrame) -> DataFrame:
    """Highest price of every key on every date it was priced, with the number
    of observations behind it."""
    return priced(observations).groupBy(*KEY, "snapshot_date").agg(
        F.max("price").alias("price"), F.count(F.lit(1)).alias("n_rows")
    )


def price_changes(history: DataFrame) -> DataFrame:
    """Each change of a key's price between consecutive priced dates."""
    by_key = Window.partitionBy(*KEY).orderBy("snapshot_date")
    lagged = history.select(
        *KEY, "snapshot_date", "price",
        F.lag("snapshot_date").over(by_key).alias("prev_date"),
        F.lag("price").over(by_key).alias("prev_price"),
    )
    changed = lagged.where(F.col("prev_date").isNotNull() & (F.col("price") != F.col("prev_price")))
    pct = F.when(F.col("prev_price") != 0, F.lit(100.0) * (F.col("price") - F.col("prev_price")) / F.col("prev_price"))
    return changed.select(*KEY, "snapshot_date", "price", "prev_date", "prev_price", pct.alias("change_pct"))


def stale_prices(prices: DataFrame, days: int = 56) -> DataFrame:
    """Current prices dated more than ``days`` before the newest current date."""
    newest = prices.agg(F.max("snapshot_date").alias("_newest"))
    # A one-row side: broadcast without a size question.
    aged = prices.crossJoin(F.broadcast(newest)).withColumn(
        "age_days", F.datediff("_newest", "snapshot_date").cast("int")
    )
    return aged.where(F.col("age_days") > days).select(*PRICE_COLUMNS, "age_days")


def sort_by_key(prices: DataFrame) -> DataFrame:
    """Current prices numbered in ascending store, then product order (byte
    order of the text)."""
    return with_position(prices.select(*PRICE_COLUMNS), KEY)


def capped_extract(prices: DataFrame, cap: int = WORKBOOK_ROW_CAP) -> DataFrame:
    """The first ``cap`` current prices in key order, with their position.

    Counts by store tell in which store the extract ends, so prices of later stores are
    neither sorted nor written.
    """
    checkpoint_dir(prices.sparkSession)
    counts = prices.groupBy("store_id").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    before = F.sum("n").over(Window.orderBy("store_id")) - F.col("n")  # a row for each store
    last = counts.select("store_id", before.alias("before")).where(F.col("before") < cap).agg(F.max("store_id")).first()[0]
    return sort_by_key(prices.where(F.col("store_id") <= F.lit(last))).where(F.col("position") <= cap)


def snapshot_coverage(observations: DataFrame) -> DataFrame:
    """Per snapshot date: sources, rows, stores, products and missing prices."""
    return observations.groupBy("snapshot_date").agg(
        F.count_distinct(F.col("source"), F.coalesce(F.col("sheet_index"), F.lit(-1))).alias("n_sources"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("store_id").alias("n_stores"),
        F.count_distinct("product_id").alias("n_products"),
        F.count_if(F.col("price").isNull()).alias("n_null_price"),
    )


def price_change_summary_by_store(changes: DataFrame) -> DataFrame:
    """Per store: how many price changes its products had between consecutive
    priced dates, how many were increases or decreases, and the mean change
    in percent (changes from a zero price have no percent and are left out
    of the mean)."""
    return changes.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count_if(F.col("price") > F.col("prev_price")).alias("n_increases"),
        F.count_if(F.col("price") < F.col("prev_price")).alias("n_decreases"),
        F.avg("change_pct").alias("avg_change_pct"),
    )


def avg_price_per_chain(prices: DataFrame, stores: DataFrame) -> DataFrame:
    """Current prices summarised per chain (``cadena``) of the store dimension.

    A store id listed with several chains counts under the smallest chain
    name; stores missing from the dimension are grouped under a null chain.
    """
    chain = stores.groupBy("store_id").agg(F.min("cadena").alias("cadena"))
    as_decimal = F.col("price").try_cast(f"decimal(38,{PRICE_SCALE})")
    per_store = prices.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count(as_decimal).alias("_n_exact"),
        F.sum(as_decimal).alias("_sum"), F.sum("price").alias("_double_sum"),
    )
    joined = per_store.join(chain, "store_id", "left")
    return joined.groupBy("cadena").agg(
        F.count(F.lit(1)).alias("n_stores"),
        F.sum("_n").alias("n_prices"),
        (F.when(F.sum("_n_exact") == F.sum("_n"), F.sum("_sum").cast("double")).otherwise(F.sum("_double_sum"))
         / F.sum("_n")).alias("avg_price"),
    )
