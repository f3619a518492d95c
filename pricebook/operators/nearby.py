"""Find the stores nearest to each store, and compare their prices.

Stores are looked for within a small radius first.  Those that have too few others
there go on to a radius four times as long, until all have enough or the whole earth
is covered.  Within a radius, only stores in the same or a touching cell of a grid are
compared.  So city stores are never compared with the whole country, and a store that
gets to a long radius has few others around it.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebook.functions.ids import MISSING_PRODUCT_ID
from pricebook.operators.joins import materialise_small
from pricebook.session import checkpoint_dir

EARTH_RADIUS_KM = 6371.0
FIRST_RADIUS_KM = 4.0


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of two positions in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    chord = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), chord)))


def _cells(radius_km: float) -> Column:
    """Cell of a position in a grid in space; positions within the radius of each other lie
    in the same cell or in cells that touch."""
    angle = min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2)
    width = 2 * math.sin(angle) * (1 + 1e-6)
    lat, lon = F.radians("latitud"), F.radians("longitud")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return F.struct(*(F.floor(value / width).alias(name) for name, value in axes.items()))


def nearest_stores(positions: DataFrame, k: int = 5) -> DataFrame:
    """``store_id, neighbour_id, rank, distance_km``: the ``k`` nearest other stores of each.

    ``positions`` has ``store_id, latitud, longitud`` in degrees.  Of several positions of a
    store the nearest counts; equal distances go to the smaller id.
    """
    places = materialise_small(positions.select("store_id", "latitud", "longitud").distinct())
    waiting, radius, found = places.select("store_id").distinct(), FIRST_RADIUS_KM, []
    steps = F.array(*(F.lit(step) for step in (-1, 0, 1)))
    while True:
        everywhere = radius >= math.pi * EARTH_RADIUS_KM
        at = places.select(
            F.col("store_id").alias("neighbour_id"), F.col("latitud").alias("lat"), F.col("longitud").alias("lon"),
            _cells(radius).alias("cell"),
        )
        around = places.join(waiting, "store_id", "left_semi").withColumn("own", _cells(radius))
        for axis in "xyz":
            around = around.withColumn(f"d{axis}", F.explode(steps))
        around = around.withColumn("cell", F.struct(*((F.col(f"own.{axis}") + F.col(f"d{axis}")).alias(axis) for axis in "xyz")))
        near = around.join(at, "cell").where("store_id <> neighbour_id").groupBy("store_id", "neighbour_id").agg(
            F.min(distance_km(F.col("latitud"), F.col("longitud"), F.col("lat"), F.col("lon"))).alias("distance_km")
        )
        of_store = Window.partitionBy("store_id")
        ranked = near.where(F.lit(everywhere) | (F.col("distance_km") <= radius)).select(
            "*", F.row_number().over(of_store.orderBy("distance_km", "neighbour_id")).alias("rank"),
            F.count(F.lit(1)).over(of_store).alias("n"),
        )
        enough = materialise_small(ranked.where((F.lit(everywhere) | (F.col("n") >= k)) & (F.col("rank") <= k)).drop("n"))
        found.append(enough)
        waiting = materialise_small(waiting.join(enough, "store_id", "left_anti"))
        if everywhere or waiting.isEmpty():
            return reduce(DataFrame.unionByName, found).select("store_id", "neighbour_id", "rank", "distance_km")
        radius *= 4


def nearby_store_prices(prices: DataFrame, stores: DataFrame, k: int = 5) -> DataFrame:
    """Each store's prices against those of its ``k`` nearest stores.

    ``stores`` is the raw store list.  Stores without prices or a usable position are left
    out.  ``price_ratio`` is the geometric mean, over the ``n_common`` products that both
    price, of the store's price divided by the neighbour's.
    """
    checkpoint_dir(prices.sparkSession)
    known = prices.where((F.col("price") > 0) & (F.col("product_id") != MISSING_PRODUCT_ID)).select(
        "store_id", "product_id", F.log("price").alias("log_price")
    ).checkpoint()
    usable = (F.abs("latitud") <= 90) & (F.abs("longitud") <= 180) & (F.col("latitud") != 0) & (F.col("longitud") != 0)
    positions = stores.where(usable).select(F.col("id").alias("store_id"), "latitud", "longitud").join(
        known.select("store_id").distinct(), "store_id", "left_semi"
    )
    pairs = materialise_small(nearest_stores(positions, k))
    theirs = known.select(F.col("store_id").alias("neighbour_id"), "product_id", F.col("log_price").alias("their_log_price"))
    compared = (
        known.join(pairs.select("store_id", "neighbour_id"), "store_id").join(theirs, ["neighbour_id", "product_id"])
        .groupBy("store_id", "neighbour_id")
        .agg(F.count(F.lit(1)).alias("n"), F.exp(F.avg(F.col("log_price") - F.col("their_log_price"))).alias("price_ratio"))
    )
    return pairs.join(compared, ["store_id", "neighbour_id"], "left").select(
        "store_id", "neighbour_id", "rank", "distance_km", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_common"), "price_ratio"
    )
