"""Compare prices over time, between stores and with what is usual for a product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.functions.ids import product_id_pad
from pricebook.operators.consolidate import KEY
from pricebook.session import checkpoint_dir

# What a missing product id becomes when ids are padded.
MISSING_PRODUCT = "0" * 13
BASKET_SIZE = 20


def with_names(prices: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """``prices`` beside the chain and place of the store and the name of the product.

    ``stores`` and ``products`` are the raw lists.  Where several rows describe one id,
    all values come from the same one of them, so no price is repeated.
    """
    store = stores.groupBy(F.col("id").alias("store_id")).agg(
        F.min(F.struct("cadena", F.col("nombre").alias("sucursal"), "localidad", "provincia")).alias("store")
    )
    product = products.groupBy(product_id_pad("id").alias("product_id")).agg(
        F.min(F.struct(F.col("nombre").alias("producto"), "marca", "presentacion", "categoria1")).alias("product")
    )
    return prices.join(store, "store_id", "left").join(product, "product_id", "left").select(
        *KEY, "price", "snapshot_date", "store.*", "product.*"
    )


def price_index(history: DataFrame, categories: DataFrame) -> DataFrame:
    """A chained price index of each category: ``categoria1, snapshot_date, n_matched,
    price_ratio, price_index``.

    ``history`` has a price for each store, product and date; ``categories`` rows of
    ``product_id, categoria1``.  From one date to the next, only prices of the same
    product in the same store are compared, by the geometric mean of their ratios, so
    products that come and go do not move the index.  It starts at 100 and stays where
    nothing can be compared.
    """
    checkpoint_dir(history.sparkSession)
    before = Window.partitionBy(*KEY).orderBy("snapshot_date")
    earlier = history.where(F.col("product_id") != MISSING_PRODUCT).select(
        "product_id", "snapshot_date", "price", F.lag("snapshot_date").over(before).alias("earlier_date"),
        F.lag("price").over(before).alias("earlier_price"),
    )
    comparable = (F.col("price") > 0) & (F.col("earlier_price") > 0)
    # All stores of a product are one row for each pair of dates before categories are looked up.
    steps = earlier.groupBy("product_id", "snapshot_date", "earlier_date").agg(
        F.count_if(comparable).alias("n"),
        F.sum(F.when(comparable, F.log("price") - F.log("earlier_price"))).alias("change"),
    ).checkpoint()
    dates = sorted(row[0] for row in steps.select("snapshot_date").distinct().collect())
    if not dates:
        return history.sparkSession.createDataFrame(
            [], "categoria1 string, snapshot_date date, n_matched bigint, price_ratio double, price_index double"
        )
    adjacent = F.create_map(*(F.lit(date) for pair in zip(dates[1:], dates) for date in pair)) if len(dates) > 1 else None
    is_step = F.lit(False) if adjacent is None else F.col("earlier_date") == F.try_element_at(adjacent, F.col("snapshot_date"))
    by_category = steps.join(categories.distinct(), "product_id", "left").groupBy("categoria1", "snapshot_date").agg(
        F.sum(F.when(is_step, F.col("n")).otherwise(0)).alias("n"), F.sum(F.when(is_step, F.col("change"))).alias("change")
    )
    all_dates = by_category.select("categoria1").distinct().select(
        "categoria1", F.explode(F.array(*map(F.lit, dates))).alias("snapshot_date")
    )
    same = all_dates["categoria1"].eqNullSafe(by_category["categoria1"]) & (all_dates["snapshot_date"] == by_category["snapshot_date"])
    every = all_dates.join(by_category, same, "left").select(
        all_dates["*"], F.coalesce("n", F.lit(0)).cast("bigint").alias("n_matched"), "change"
    )
    so_far = Window.partitionBy("categoria1").orderBy("snapshot_date")
    return every.select(
        "categoria1", "snapshot_date", "n_matched",
        F.when(F.col("n_matched") > 0, F.exp(F.col("change") / F.col("n_matched"))).alias("price_ratio"),
        (100 * F.exp(F.coalesce(F.sum(
            F.when(F.col("n_matched") > 0, F.col("change") / F.col("n_matched"))
        ).over(so_far), F.lit(0.0)))).alias("price_index"),
    )


def common_products(prices: DataFrame, n: int = BASKET_SIZE) -> list[str]:
    """The ``n`` products that most stores price; ties go to the smaller id."""
    counted = prices.where(F.col("product_id") != MISSING_PRODUCT).groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return [row.product_id for row in counted.orderBy(F.desc("n"), "product_id").limit(n).collect()]


def basket_cost(prices: DataFrame, basket: list[str] | None = None) -> DataFrame:
    """What a basket of products costs in each store that has any of them.

    ``relative_cost`` sets the cost against the mean prices of the same products, so
    stores can be compared that lack some.  The default basket is :func:`common_products`.
    """
    checkpoint_dir(prices.sparkSession)
    if basket is None:
        prices = prices.checkpoint()
        basket = common_products(prices)
    wanted = prices.where(F.col("product_id").isin(sorted(set(basket))))
    usual = wanted.groupBy("product_id").agg(F.avg("price").alias("usual_price"))
    return wanted.join(usual, "product_id").groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n_found"), (F.lit(len(set(basket))) - F.count(F.lit(1))).cast("bigint").alias("n_missing"),
        F.sum("price").alias("total_cost"),
        (F.sum("price") / F.nullif(F.sum("usual_price"), F.lit(0.0))).alias("relative_cost"),
    )


def suspect_prices(prices: DataFrame, factor: float = 5.0, least_stores: int = 3) -> DataFrame:
    """Prices more than ``factor`` times above or below the median of their product, where
    at least ``least_stores`` stores have a price above zero."""
    checkpoint_dir(prices.sparkSession)
    known = prices.where(F.col("product_id") != MISSING_PRODUCT).checkpoint()
    typical = known.where("price > 0").groupBy("product_id").agg(
        F.percentile("price", F.lit(0.5)).alias("typical_price"), F.count(F.lit(1)).alias("n_stores")
    ).where(F.col("n_stores") >= least_stores)
    far = (F.col("price") > F.col("typical_price") * factor) | (F.col("price") < F.col("typical_price") / factor)
    return known.join(typical, "product_id").where(far).select(
        *KEY, "price", "snapshot_date", "typical_price", "n_stores", (F.col("price") / F.col("typical_price")).alias("price_factor")
    )
