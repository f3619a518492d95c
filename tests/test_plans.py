"""Plan shape: filters reach the scan, no Python in the hot path, one key shuffle."""

from __future__ import annotations

from pricebook.operators.analytics import capped_extract
from pricebook.operators.consolidate import incremental_upsert
from pricebook.plans import dimension_queries, observation_queries, price_queries
from pricebook.plans.inputs import incoming_side, stored_side
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_price_plan(spark):
    text = plan(price_queries.latest_price(spark, data_dir("sf0.001")))
    assert "EvalPython" not in text
    assert text.count("hashpartitioning(store_id") == 1
    assert "StringStartsWith(source_path,setup/precios/)" in text


def test_upsert_plan_shuffles_once_on_key(spark):
    d = data_dir("sf0.001")
    text = plan(incremental_upsert(stored_side(spark, d), incoming_side(spark, d)))
    assert "EvalPython" not in text
    assert text.count("hashpartitioning(store_id") == 1


def test_store_filter_is_applied_before_the_key_shuffle(spark):
    text = plan(price_queries.avg_price_for_store(spark, data_dir("sf0.001")))
    before_shuffle = text.split("hashpartitioning(store_id")[1]
    assert "= 9-1-688" in before_shuffle


def test_single_store_filter_reaches_the_scan(spark):
    text = plan(price_queries.avg_price_for_store(spark, data_dir("sf0.001")))
    assert "Or(EqualTo(sucursal_id,9-1-688),EqualTo(store_is_date,true))" in text.replace(" ", "")


def test_hot_store_is_split_across_position_partitions(spark):
    import random

    from pyspark.sql import functions as F

    from pricebook.operators.ordering import with_position

    rnd = random.Random(5)
    # One store holds a third of the rows.
    keys = [("9-1-688" if i % 3 == 0 else f"{rnd.randint(1, 50)}-1-{i}", f"{i:013d}") for i in range(6000)]
    df = spark.createDataFrame(keys, "store_id string, product_id string")
    positioned = with_position(df, ["store_id", "product_id"], num_partitions=8)
    sizes = [r["count"] for r in positioned.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 2 * (6000 / 8)


def test_spread_splits_a_group_of_identical_rows(spark):
    from pyspark.sql import functions as F

    from pricebook.operators.ingest import spread_for_cleaning

    # A third of the rows are exact copies of one row; the input is one partition.
    rows = [("f.csv", "9-1-688", "2288", "1.5")] * 3000 + [("f.csv", "9-1-688", f"{i}", "2") for i in range(6000)]
    df = spark.createDataFrame(rows, "source_path string, sucursal_id string, producto_id string, precio string")
    spread = spread_for_cleaning(df.coalesce(1))
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    target = spark.sparkContext.defaultParallelism
    assert len(sizes) == target and max(sizes) < 2 * 9000 / target


def test_source_profiles_read_one_folder(spark):
    for job in (observation_queries.null_profile_by_source, observation_queries.quarantine_rows):
        assert "StringStartsWith(source_path,setup/precios/)" in plan(job(spark, data_dir("sf0.001")))


def test_reports_leave_the_stores_table_alone(spark):
    spark.range(3).createOrReplaceTempView("stores")
    dimension_queries.store_price_report(spark, data_dir("sf0.001"))
    dimension_queries.avg_price_per_chain(spark, data_dir("sf0.001"))
    assert spark.table("stores").columns == ["id"]
    spark.catalog.dropTempView("stores")


def test_small_extract_ends_within_a_store(spark):
    prices = price_queries.latest_price(spark, data_dir("sf0.001")).checkpoint()
    ordered = sorted(tuple(row) for row in prices.collect())
    for cap in (0, 1, 500, len(ordered), len(ordered) + 5):
        got = [tuple(row) for row in capped_extract(prices, cap).orderBy("position").collect()]
        assert got == [(*row, place) for place, row in enumerate(ordered[:cap], 1)]


def test_repeats_are_looked_for_only_after_rows_are_dealt_out(spark):
    text = plan(observation_queries.dedup_rows(spark, data_dir("sf0.001")))
    after_shuffle, before_shuffle = text.split("hashpartitioning(source_path")
    assert "Aggregate" in after_shuffle and "Aggregate" not in before_shuffle
