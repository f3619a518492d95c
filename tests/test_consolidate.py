"""Consolidation rules on small hand-built observations."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from pricebook.operators import analytics, consolidate
from pricebook.operators.ordering import with_position

D13, D20, D27 = dt.date(2020, 4, 13), dt.date(2020, 4, 20), dt.date(2020, 4, 27)
OBS = "store_id string, product_id string, price double, snapshot_date date"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_full_load_cases(spark):
    obs = spark.createDataFrame([
        ("9-1-688", "1", 10.0, D13), ("9-1-688", "1", 12.0, D20),
        ("9-1-688", "2", 20.0, D13), ("9-1-688", "2", None, D20),
        ("9-1-688", "3", None, D13), ("9-1-688", "3", None, D20),
        ("9-1-688", "4", 40.0, D13), ("9-1-688", "5", 8.0, D20), ("9-3-5218", "1", 7.0, D13),
        (None, "6", 1.0, D13),
    ], OBS)
    assert rows(consolidate.latest_price(obs)) == [
        ("9-1-688", "1", 12.0, D20), ("9-1-688", "2", 20.0, D13), ("9-1-688", "4", 40.0, D13),
        ("9-1-688", "5", 8.0, D20), ("9-3-5218", "1", 7.0, D13)]
    assert ("9-1-688", "2", 20.0, D20) in rows(consolidate.latest_price_last_seen(obs))
    assert consolidate.distinct_keys(obs).count() == 6
    avg = analytics.avg_price_for_store(consolidate.latest_price(obs)).first()
    assert (avg["n_products"], avg["avg_price"]) == (4, 20.0)
    none = analytics.avg_price_for_store(consolidate.latest_price(obs), "nowhere").first()
    assert (none["store_id"], none["n_products"], none["avg_price"]) == ("nowhere", 0, None)


def test_repeated_key_aligns_by_key(spark):
    obs = spark.createDataFrame([
        ("s", "A", 1.0, D13), ("s", "A", 1.0, D13), ("s", "B", 2.0, D13), ("s", "C", 3.0, D13),
        ("s", "C", 30.0, D20)], OBS)
    assert [(r[1], r[2]) for r in rows(consolidate.latest_price(obs))] == [("A", 1.0), ("B", 2.0), ("C", 30.0)]


def test_same_date_highest_price_wins(spark):
    obs = spark.createDataFrame([("s", "A", 5.0, D13), ("s", "A", 9.0, D13), ("s", "A", 1.0, D13)], OBS)
    assert rows(consolidate.latest_price(obs)) == [("s", "A", 9.0, D13)]


def test_incremental_cases(spark):
    stored = spark.createDataFrame([
        ("s", "1", 10.0, D13), ("s", "2", 20.0, D27), ("s", "3", 30.0, D20), ("s", "4", 40.0, D13),
        ("s", "5", 50.0, D13)], OBS)
    incoming = spark.createDataFrame([
        ("s", "1", 12.0, D20), ("s", "2", 21.0, D20), ("s", "3", 29.0, D20), ("s", "4", None, D20),
        ("s", "6", 60.0, D20), ("s", "7", None, D20)], OBS)
    merged = consolidate.incremental_upsert(stored, incoming)
    assert rows(merged) == [
        ("s", "1", 12.0, D20), ("s", "2", 20.0, D27), ("s", "3", 29.0, D20), ("s", "4", 40.0, D13),
        ("s", "5", 50.0, D13), ("s", "6", 60.0, D20)]
    again = consolidate.incremental_upsert(merged, incoming)
    assert rows(again) == rows(merged)
    counts = {r["outcome"]: r["n_keys"] for r in consolidate.upsert_outcome_counts(stored, incoming).collect()}
    assert counts == {"incoming_only": 1, "stored_only": 2, "stored_newer": 1, "incoming_newer": 1, "same_date": 1}
    log = {r["product_id"]: r["action"] for r in consolidate.upsert_change_log(stored, incoming).collect()}
    assert log == {"1": "updated", "2": "unchanged", "3": "updated", "4": "unchanged", "5": "unchanged",
                   "6": "inserted"}


def test_resolve_newer_truth_table(spark):
    pairs = spark.createDataFrame([
        ("s", "a", 1.0, D13, None, D20), ("s", "b", None, None, 2.0, D20), ("s", "c", None, D13, None, D20),
        ("s", "d", 1.0, None, 2.0, D20), ("s", "e", 1.0, D27, 2.0, D20), ("s", "f", 1.0, D13, 2.0, D20),
        ("s", "g", 1.0, D20, 2.0, D20)],
        "store_id string, product_id string, stored_price double, stored_date date, "
        "incoming_price double, incoming_date date")
    got = {r["product_id"]: (r["choice"], r["price"]) for r in consolidate.resolve_newer(pairs).collect()}
    assert got == {"a": ("stored", 1.0), "b": ("incoming", 2.0), "c": (None, None), "d": (None, None),
                   "e": ("stored", 1.0), "f": ("incoming", 2.0), "g": ("incoming", 2.0)}


def test_result_does_not_depend_on_partitioning(spark):
    rnd = random.Random(7)
    data = [(f"s{rnd.randint(0, 5)}", f"p{rnd.randint(0, 30)}", rnd.choice([None, 1.0, 2.5, 3.0]),
             dt.date(2020, 1, 1) + dt.timedelta(days=7 * rnd.randint(0, 8))) for _ in range(2000)]
    obs = spark.createDataFrame(data, OBS)
    base = rows(consolidate.latest_price(obs))
    assert rows(consolidate.latest_price(obs.repartition(13))) == base
    assert rows(consolidate.latest_price(obs.orderBy(F.rand(3)).coalesce(1))) == base


def test_positions_match_a_full_sort(spark):
    rnd = random.Random(11)
    keys = {(f"{rnd.randint(1, 40)}-1-{rnd.randint(1, 900)}", f"{rnd.randint(0, 10**6):013d}") for _ in range(3000)}
    df = spark.createDataFrame(sorted(keys, key=lambda k: rnd.random()), "store_id string, product_id string")
    got = [(r["store_id"], r["product_id"], r["position"])
           for r in with_position(df, ["store_id", "product_id"], num_partitions=7).collect()]
    want = [(s, p, i + 1) for i, (s, p) in enumerate(sorted(keys, key=lambda k: (k[0].encode(), k[1].encode())))]
    assert sorted(got, key=lambda r: r[2]) == want


def test_capped_extract(spark):
    prices = spark.createDataFrame([("10-1-1", "1", 1.0, D13), ("9-1-688", "1", 2.0, D13), ("9-1-688", "2", 3.0, D13)], OBS)
    got = [(r["store_id"], r["position"]) for r in analytics.capped_extract(prices, 2).orderBy("position").collect()]
    assert got == [("10-1-1", 1), ("9-1-688", 2)]


def test_missing_store_option(spark):
    from pricebook.operators.ingest import clean_rows

    raw = spark.createDataFrame(
        [(None, False, "2288", "1.5", dt.date(2020, 4, 6), "f.csv", None)],
        "sucursal_id string, store_is_date boolean, producto_id string, precio string, "
        "snapshot_date date, source_path string, sheet_index int")
    assert clean_rows(raw).first()["store_id"] is None
    assert clean_rows(raw, missing_store="nan").first()["store_id"] == "nan"


def test_sheet_position_resolved_from_name(spark):
    from pricebook.operators.ingest import resolve_sheet_index

    sources = spark.createDataFrame(
        [("b.xlsx", 0, "semana_20200518"), ("b.xlsx", 1, "Resumen"), ("a.csv", None, None)],
        "source string, sheet_index int, sheet_name string")
    rows = spark.createDataFrame(
        [("b.xlsx", "Resumen", None), ("b.xlsx", None, 0), ("b.xlsx", None, None), ("a.csv", None, None),
         ("b.xlsx", "otra", None)],
        "source_path string, sheet_name string, sheet_index int")
    got = sorted(((r["sheet_name"] or ""), r["sheet_index"] if r["sheet_index"] is not None else -1)
                 for r in resolve_sheet_index(rows, sources).collect())
    assert got == [("", -1), ("", -1), ("", 0), ("Resumen", 1), ("otra", -1)]
