"""Approximate aggregates stay within their stated error of the exact ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricebook.plans import observation_queries
from pricebook.plans.inputs import current_prices, observations
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_products_within_five_percent(spark, scale):
    d = data_dir(scale)
    approx = observation_queries.approx_distinct_products_per_store(spark, d)
    both = observations(spark, d, "setup/precios/", "union").unionByName(
        observations(spark, d, "carga/entrada/", "union"))
    exact = both.where("store_id is not null and product_id is not null").groupBy("store_id").agg(
        F.countDistinct("product_id").alias("exact"), F.count(F.lit(1)).alias("rows"))
    joined = approx.join(exact, "store_id", "full_outer")
    assert joined.where(F.col("exact").isNull() | F.col("approx_products").isNull()).count() == 0
    assert joined.where(F.col("n_rows") != F.col("rows")).count() == 0
    worst = joined.select(F.max(F.abs(F.col("approx_products") - F.col("exact")) / F.col("exact"))).first()[0]
    assert worst <= 0.05


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_median_rank_within_bound(spark, scale):
    d = data_dir(scale)
    med = observation_queries.approx_median_price_per_store(spark, d)
    ranked = current_prices(spark, d).join(med, "store_id")
    bounds = ranked.groupBy("store_id", "n_products").agg(
        F.sum(F.when(F.col("price") < F.col("median_price"), 1).otherwise(0)).alias("below"),
        F.sum(F.when(F.col("price") <= F.col("median_price"), 1).otherwise(0)).alias("upto"),
        F.count(F.lit(1)).alias("rows"))
    slack = 0.01 * F.col("n_products") + 1
    half = F.col("n_products") / 2
    bad = bounds.where(
        (F.col("rows") != F.col("n_products")) | (F.col("upto") < half - slack) | (F.col("below") + 1 > half + slack))
    assert bad.count() == 0
