"""Properties of consolidation over generated observations."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricebook.operators import consolidate

OBS = "store_id string, product_id string, price double, snapshot_date date"
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

stores = st.sampled_from(["9-1-688", "9-3-5218", "10-1-1", None])
products = st.sampled_from(["0000000000001", "0000000000002", "0000000000003", None])
prices = st.one_of(st.none(), st.sampled_from([0.0, -3.0, 1.5, 2.25, 10.0, 99.99]))
dates = st.one_of(st.none(), st.integers(0, 6).map(lambda w: dt.date(2020, 1, 6) + dt.timedelta(weeks=w)))
observation = st.tuples(stores, products, prices, dates)
# Ingested observations always carry their source's date.
dated_observation = st.tuples(stores, products, prices, dates.filter(lambda d: d is not None))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@SETTINGS
@given(st.lists(observation, max_size=40))
def test_latest_price_keys_unique_and_complete(spark, data):
    obs = spark.createDataFrame(data, OBS)
    result = rows(consolidate.latest_price(obs))
    keys = [(r[0], r[1]) for r in result]
    assert len(keys) == len(set(keys))
    assert all(v is not None for r in result for v in r)
    usable = {(s, p) for s, p, pr, d in data if None not in (s, p, pr, d)}
    assert set(keys) == usable
    for s, p, price, day in result:
        newest = max(d for s2, p2, pr, d in data if (s2, p2) == (s, p) and pr is not None and d is not None)
        assert day == newest
        assert price == max(pr for s2, p2, pr, d in data if (s2, p2) == (s, p) and d == newest and pr is not None)


@SETTINGS
@given(st.lists(observation, max_size=40), st.integers(1, 9))
def test_partitioning_does_not_matter(spark, data, parts):
    obs = spark.createDataFrame(data, OBS)
    assert rows(consolidate.latest_price(obs)) == rows(consolidate.latest_price(obs.repartition(parts)))


@SETTINGS
@given(st.lists(observation, max_size=30), st.lists(observation, max_size=30))
def test_merge_is_idempotent(spark, stored_rows, incoming_rows):
    stored = spark.createDataFrame(stored_rows, OBS)
    incoming = spark.createDataFrame(incoming_rows, OBS)
    once = consolidate.incremental_upsert(stored, incoming)
    assert rows(consolidate.incremental_upsert(once, incoming)) == rows(once)


@SETTINGS
@given(st.lists(observation, max_size=30),
       st.lists(dated_observation, max_size=30, unique_by=lambda o: (o[0], o[1])))
def test_merge_equals_pair_choose_drop(spark, stored_rows, incoming_rows):
    # Stored side is one row per key, as a stored price table is.
    stored = consolidate.latest_price(spark.createDataFrame(stored_rows, OBS))
    incoming = spark.createDataFrame(incoming_rows, OBS)
    chosen = consolidate.resolve_newer(consolidate.pair_stored_incoming(stored, incoming))
    expected = chosen.where(F.col("price").isNotNull() & F.col("snapshot_date").isNotNull()).select(
        "store_id", "product_id", "price", "snapshot_date")
    assert rows(consolidate.incremental_upsert(stored, incoming)) == rows(expected)


@SETTINGS
@given(st.lists(observation, max_size=40), st.integers(1, 6))
def test_split_loads_equal_full_load(spark, data, cut_week):
    obs = spark.createDataFrame(data, OBS)
    cut = dt.date(2020, 1, 6) + dt.timedelta(weeks=cut_week)
    first = consolidate.latest_price(obs.where(F.col("snapshot_date") < cut))
    merged = consolidate.incremental_upsert(first, obs.where(F.col("snapshot_date") >= cut))
    assert rows(merged) == rows(consolidate.latest_price(obs))
