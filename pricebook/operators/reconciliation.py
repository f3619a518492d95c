"""Account for the raw rows of a folder after a load, and compare two price tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.operators.consolidate import KEY, PRICE_COLUMNS, latest_price
from pricebook.operators.ingest import (
    FULL_LOAD_FOLDER, clean_rows, file_format, in_folder, ingest, normalise_folder, spread_for_cleaning,
)
from pricebook.session import checkpoint_dir


def load_reconciliation(rows: DataFrame, files: DataFrame, folder: str = FULL_LOAD_FOLDER) -> DataFrame:
    """What became of every raw row of a folder: ``source, sheet_index, outcome, n_rows``.

    A row counts under the first of these that holds: 'unknown_suffix' (no reader for its
    file), 'undated' (no date in the name of its file or sheet, or no such sheet),
    'replaced' (another source of that date is kept), 'missing_store', 'bad_product',
    'no_price', 'current' (the price table holds its price and date), 'superseded'.
    The counts add up to the rows of the folder.
    """
    checkpoint_dir(rows.sparkSession)
    sheets = ingest(rows, files, folder).sources.groupBy("source").agg(
        F.collect_list(F.struct("sheet_index", "sheet_name", "snapshot_date", "status")).alias("sheets")
    ).withColumnRenamed("source", "listed")
    inside = rows.where(F.col("source_path").startswith(normalise_folder(folder)) & in_folder(F.col("source_path"), folder))
    placed = spread_for_cleaning(inside).join(sheets, F.col("source_path") == F.col("listed"), "left")
    # By the sheet's name, else by its position; a plain file is a single source without either.
    sheet = F.coalesce(
        F.get(F.filter("sheets", lambda one: one["sheet_name"] == F.col("sheet_name")), F.lit(0)),
        F.get(F.filter("sheets", lambda one: one["sheet_index"] == F.col("sheet_index")), F.lit(0)),
        F.get(F.filter("sheets", lambda one: one["sheet_index"].isNull()), F.lit(0)),
    )
    found = placed.withColumn("sheet", sheet).withColumns({
        "sheet_index": F.col("sheet.sheet_index"), "snapshot_date": F.col("sheet.snapshot_date"),
    })
    status = F.coalesce("sheet.status", F.lit("undated"))
    left_out = F.when(file_format(F.col("source_path")).isNull(), "unknown_suffix").when(status != "kept", status)
    dropped = clean_rows(found.where(left_out.isNull())).withColumn(
        "outcome",
        F.when(F.col("store_id").isNull(), "missing_store").when(F.col("product_id").isNull(), "bad_product")
        .when(F.col("price").isNull(), "no_price"),
    )
    # Repeated rows are counted together before prices are looked up.
    usable = dropped.groupBy("source", "sheet_index", "outcome", *(
        F.when(F.col("outcome").isNull(), F.col(name)).alias(name) for name in PRICE_COLUMNS
    )).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    current = latest_price(usable).select(
        *KEY, F.col("price").alias("current_price"), F.col("snapshot_date").alias("current_date")
    )
    is_current = (F.col("price") == F.col("current_price")) & (F.col("snapshot_date") == F.col("current_date"))
    judged = usable.join(current, KEY, "left").select(
        "source", "sheet_index", F.coalesce("outcome", F.when(is_current, "current").otherwise("superseded")).alias("outcome"), "n"
    )
    others = found.where(left_out.isNotNull()).groupBy(
        F.col("source_path").alias("source"), "sheet_index", left_out.alias("outcome")
    ).agg(F.count(F.lit(1)).alias("n"))
    return judged.unionByName(others).groupBy("source", "sheet_index", "outcome").agg(F.sum("n").alias("n_rows"))


def changed_prices(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys whose price or date differs between two price tables, with both values; those
    of a table that lacks the key are null."""
    old = before.select(*KEY, F.col("price").alias("old_price"), F.col("snapshot_date").alias("old_date"))
    new = after.select(*KEY, F.col("price").alias("new_price"), F.col("snapshot_date").alias("new_date"))
    same = F.col("old_price").eqNullSafe(F.col("new_price")) & F.col("old_date").eqNullSafe(F.col("new_date"))
    return old.join(new, KEY, "full").where(~same)
