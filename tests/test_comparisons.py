"""Named price lists, and comparisons in cases that the data tables do not hold.  All rows are made up."""

from __future__ import annotations

import datetime as dt

from pricebook.operators.comparisons import basket_cost, price_index, with_names
from pricebook.plans import comparison_queries, price_queries
from tests.conftest import data_dir

PRICES = "store_id string, product_id string, price double, snapshot_date date"


def test_price_list_keeps_every_price_once(spark):
    for scale in ("sf0.001", "odd"):
        named = comparison_queries.price_list(spark, data_dir(scale))
        prices = price_queries.latest_price(spark, data_dir(scale))
        assert named.select(prices.columns).exceptAll(prices).isEmpty() and named.count() == prices.count()
        assert named.where("producto is not null and cadena is not null").count() > named.count() / 2


def test_names_come_from_one_row(spark):
    day = dt.date(2020, 1, 6)
    prices = spark.createDataFrame([("1-1-1", "0000000000005", 2.0, day), ("none", "x", 1.0, day)], PRICES)
    stores = spark.createDataFrame(
        [("1-1-1", "b", None, "t", "p"), ("1-1-1", "a", "name", None, "q")], "id string, cadena string, nombre string, localidad string, provincia string"
    )
    products = spark.createDataFrame(
        [("5", "y", None, "1 kg", "c"), ("0000000000005", "x", "brand", None, "d")], "id string, nombre string, marca string, presentacion string, categoria1 string"
    )
    got = {row.store_id: tuple(row)[4:] for row in with_names(prices, stores, products).collect()}
    assert got == {"1-1-1": ("a", "name", None, "q", "x", "brand", None, "d"), "none": (None,) * 8}


def test_index_stays_where_nothing_can_be_compared(spark):
    days = [dt.date(2020, 1, day) for day in (6, 13, 20, 27)]
    rows = [("s", "a", price, day) for price, day in zip((10.0, 20.0, 40.0), (days[0], days[1], days[3]))]
    rows += [("s", "b", price, day) for price, day in zip((1.0, 0.0, 3.0, 6.0), days)]
    categories = spark.createDataFrame([("a", "A"), ("a", "A"), ("b", None), ("b", "B")], "product_id string, categoria1 string")
    got = {(row.categoria1, row.snapshot_date): (row.n_matched, row.price_ratio, round(row.price_index, 9))
           for row in price_index(spark.createDataFrame(rows, PRICES), categories).collect()}
    still = (0, None, 100.0)
    double = lambda index: (1, 2.0, index)
    close = {key: (n, ratio and round(ratio, 9), index) for key, (n, ratio, index) in got.items()}
    assert close == {
        **dict(zip([("A", day) for day in days], [still, double(200.0), (0, None, 200.0), (0, None, 200.0)])),
        **{(name, day): found for name in ("B", None) for day, found in zip(days, [still, still, still, double(200.0)])},
    }
    assert price_index(spark.createDataFrame([], PRICES), categories).count() == 0


def test_given_basket(spark):
    day = dt.date(2020, 1, 6)
    rows = [("s", "a", 1.0, day), ("t", "a", 3.0, day), ("t", "b", 4.0, day), ("u", "c", 5.0, day), ("v", "d", 0.0, day)]
    got = {tuple(row) for row in basket_cost(spark.createDataFrame(rows, PRICES), ["a", "b", "b", "d", "none"]).collect()}
    assert got == {("s", 1, 3, 1.0, 0.5), ("t", 2, 2, 7.0, 7 / 6), ("v", 1, 3, 0.0, None)}
