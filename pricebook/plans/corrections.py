"""Jobs that check what a load made of its files, and take a file out of it again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook import tables
from pricebook.functions import export_file_name
from pricebook.operators import reconciliation
from pricebook.operators.consolidate import PRICE_COLUMNS, latest_price
from pricebook.operators.ingest import FULL_LOAD_FOLDER, ingest, price_sources
from pricebook.operators.quality import last_source_per_date
from pricebook.plans.loads import Layout, full_load
from pricebook.plans.sql_common import (
    sql_kept, sql_latest, sql_observations, sql_price, sql_product_pad, sql_sources, sql_store, sql_suffix,
)
from pricebook.session import run_folder
from pricebook.sinks.exports import export_snapshots_csv
from pricebook.sinks.tables import VersionedTable

# Statements of the same results in DuckDB SQL, over views named like the tables.
LOAD_RECONCILIATION_SQL = f"""
WITH sources AS ({sql_sources(FULL_LOAD_FOLDER)}), kept AS ({sql_kept(FULL_LOAD_FOLDER)}),
latest AS ({sql_latest(sql_observations())}),
placed AS (
    SELECT r.source_path AS source, coalesce(named.sheet_index, numbered.sheet_index) AS sheet_index,
           {sql_store('r.sucursal_id', 'r.store_is_date')} AS store_id, {sql_product_pad('r.producto_id')} AS product_id,
           {sql_price('r.precio')} AS price
    FROM snapshot_rows r
    LEFT JOIN sources named ON named.source = r.source_path AND named.sheet_name = r.sheet_name
    LEFT JOIN sources numbered ON numbered.source = r.source_path AND numbered.sheet_index = r.sheet_index
    WHERE starts_with(r.source_path, '{FULL_LOAD_FOLDER}') AND strpos(substr(r.source_path, {len(FULL_LOAD_FOLDER) + 1}), '/') = 0)
SELECT p.source, p.sheet_index, CASE
    WHEN {sql_suffix('p.source')} NOT IN ('csv', 'txt', 'json', 'xlsx', 'xlsm') THEN 'unknown_suffix'
    WHEN s.snapshot_date IS NULL THEN 'undated' WHEN k.source IS NULL THEN 'replaced'
    WHEN p.store_id IS NULL THEN 'missing_store' WHEN p.product_id IS NULL THEN 'bad_product'
    WHEN p.price IS NULL THEN 'no_price'
    WHEN l.price = p.price AND l.snapshot_date = s.snapshot_date THEN 'current' ELSE 'superseded' END AS outcome,
    count(*) AS n_rows
FROM placed p
LEFT JOIN sources s ON s.source = p.source AND s.sheet_index IS NOT DISTINCT FROM p.sheet_index
LEFT JOIN kept k ON k.source = p.source AND k.sheet_index IS NOT DISTINCT FROM p.sheet_index
LEFT JOIN latest l ON l.store_id = p.store_id AND l.product_id = p.product_id
GROUP BY ALL
"""
WITHDRAW_NEWEST_FILE_SQL = f"""
WITH remaining_files AS (
    SELECT * FROM drop_files
    WHERE path NOT IN (SELECT source FROM ({sql_kept(FULL_LOAD_FOLDER)}) ORDER BY snapshot_date DESC LIMIT 1)),
old AS ({sql_latest(sql_observations())}),
new AS ({sql_latest(sql_observations()).replace('drop_files', 'remaining_files')})
SELECT store_id, product_id, old.price AS old_price, old.snapshot_date AS old_date,
       new.price AS new_price, new.snapshot_date AS new_date
FROM old FULL JOIN new USING (store_id, product_id)
WHERE old.price IS DISTINCT FROM new.price OR old.snapshot_date IS DISTINCT FROM new.snapshot_date
"""


def withdraw_file(spark: SparkSession, path: str, rows: DataFrame, files: DataFrame, out_root: str,
                  same_date: str = "replace", folder: str = FULL_LOAD_FOLDER) -> DataFrame:
    """Take one file, a workbook with all its sheets, out of the price table under ``out_root``.

    The new table is what a load of the folder without the file gives: earlier prices come
    back, and so does a source that the file had replaced on its date.  It becomes current
    once complete; until then, and as an older version after that, the previous one can be
    read.  The CSV exports of the file's dates are written anew, to a folder of this run; a
    date without prices gets a file with a header only.  Returns the keys whose price or
    date changed, with the values before and after.  A path that is not in the folder
    changes nothing.
    """
    layout = Layout(out_root.rstrip("/"))
    table = VersionedTable(spark, layout.table("prices"))
    before = table.read()
    withdrawn = price_sources(files.where(F.col("path") == path), folder).where("snapshot_date is not null")
    # One row for each date in the file.
    dates = [row[0] for row in withdrawn.select("snapshot_date").distinct().collect()]
    if not dates:
        return reconciliation.changed_prices(before, before)
    observations = ingest(rows, files.where(F.col("path") != path), folder, same_date).observations
    written = export_snapshots_csv(observations.where(F.col("snapshot_date").isin(dates)), layout.csv_exports)
    left = {row.snapshot_date for row in written.collect()}
    for date in sorted(set(dates) - left):
        name = spark.range(1).select(export_file_name(F.lit(date))).first()[0]
        nothing = spark.createDataFrame([], observations.select(*PRICE_COLUMNS).schema)
        nothing.coalesce(1).write.option("header", True).csv(f"{layout.csv_exports}/file_name={name}")
    return reconciliation.changed_prices(before, table.replace(latest_price(observations), "prices"))


# Jobs over a data folder.

def load_reconciliation(spark: SparkSession, data_dir: str, folder: str = FULL_LOAD_FOLDER) -> DataFrame:
    """What became of every raw row of a folder, counted by source and outcome."""
    return reconciliation.load_reconciliation(tables.snapshot_rows(spark, data_dir), tables.drop_files(spark, data_dir), folder)


def load_and_withdraw(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Full load of a data folder, then one of its files taken out again; by default the
    one that gave the newest snapshot."""
    rows, files = tables.snapshot_rows(spark, data_dir), tables.drop_files(spark, data_dir)
    out = run_folder(spark, "withdrawals")
    full_load(spark, rows, files, tables.store_master(spark, data_dir), tables.product_master(spark, data_dir), out)
    if path is None:
        path = last_source_per_date(price_sources(files, FULL_LOAD_FOLDER)).orderBy(F.desc("snapshot_date")).first()["kept_source"]
    return withdraw_file(spark, path, rows, files, out)
