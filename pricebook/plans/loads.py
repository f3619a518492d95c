"""Full and incremental loads, and the jobs that write tables or exports.

Every writing job takes an output folder ``out_root`` (shared storage).  The
``(spark, data_dir)`` entry points write under a new folder of the session's
warehouse for each call, so reruns never collide.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook import tables
from pricebook.operators import analytics, consolidate
from pricebook.operators.dimensions import PRODUCT_KEY, STORE_KEY, load_dimension
from pricebook.operators.ingest import FULL_LOAD_FOLDER, INCREMENTAL_FOLDER, OBSERVATION_COLUMNS, ingest
from pricebook.plans.inputs import ingested, stored_side
from pricebook.session import checkpoint_dir, run_folder
from pricebook.sinks import exports
from pricebook.sinks.tables import VersionedTable, create_table as create_catalog_table, write_by_date
from pricebook.plans.sql_common import sql_latest, sql_observations, sql_stored

# Statements of the returned tables in DuckDB SQL, over views named like the tables.
FULL_LOAD_SQL = sql_latest(sql_observations())
INCREMENTAL_LOAD_SQL = f"""
SELECT store_id, product_id, arg_max(price, (snapshot_date, side, price)) AS price, max(snapshot_date) AS snapshot_date
FROM (SELECT store_id, product_id, price, snapshot_date, 0 AS side FROM ({sql_stored()})
      UNION ALL
      SELECT store_id, product_id, price, snapshot_date, 1 AS side FROM ({sql_observations("carga/entrada/")}))
WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY store_id, product_id
"""
REPLACE_TABLE_SQL = INCREMENTAL_LOAD_SQL
LOAD_THEN_UPDATE_SQL = INCREMENTAL_LOAD_SQL.replace(sql_stored(), FULL_LOAD_SQL)
WRITE_OBSERVATIONS_TABLE_SQL = sql_observations()
EXPORT_SNAPSHOTS_CSV_SQL = f"""
SELECT snapshot_date, 'Precios_Semana_' || strftime(snapshot_date, '%Y-%m-%d') || '.csv' AS file_name,
       count(*) AS n_rows
FROM ({sql_observations()}) GROUP BY snapshot_date
"""
CREATE_TABLE_SQL = """
SELECT DISTINCT id AS store_id, comercio, bandera, cadena, razon_social, provincia, localidad, direccion,
       latitud, longitud, nombre, formato
FROM store_master
"""


class EmptyFolderError(RuntimeError):
    """Raised when a full load finds no dated price source."""


@dataclass(frozen=True)
class Layout:
    """Where a load writes: versioned tables, and a new folder for the
    observations and exports of each run, so none holds rows of an earlier one."""

    root: str
    run: str = field(default_factory=lambda: f"run-{uuid.uuid4().hex[:12]}")

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    @property
    def observations(self) -> str:
        return f"{self.root}/observations/{self.run}"

    @property
    def csv_exports(self) -> str:
        return f"{self.root}/exports/csv/{self.run}"

    @property
    def workbook_exports(self) -> str:
        return f"{self.root}/exports/workbooks/{self.run}"


def _file_uri(path: str) -> str:
    """``file:/x`` (as Spark writes local paths) as the URI ``file:///x``."""
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path[len("file:"):]
    return path


def write_workbooks(prices: DataFrame, out_dir: str, cap: int = analytics.WORKBOOK_ROW_CAP) -> DataFrame:
    """Workbook shards of the capped, key-ordered extract; returns the manifest."""
    spark = prices.sparkSession
    checkpoint_dir(spark)
    extract = analytics.capped_extract(prices, cap)
    return exports.export_workbooks(extract, _file_uri(out_dir)).checkpoint(eager=True)


def full_load(spark: SparkSession, rows: DataFrame, files: DataFrame, store_master: DataFrame,
              product_master: DataFrame, out_root: str, same_date: str = "replace",
              folder: str = FULL_LOAD_FOLDER) -> DataFrame:
    """Rebuild stores, products and prices from the full-load folder.

    Fails before writing anything when the folder has no dated source.  The
    observations are written first (partitioned by date) and everything else
    reads that table, which cuts the lineage and lets the exports reuse it.
    New table versions become current only once complete.  Returns the new
    price table.
    """
    layout = Layout(out_root.rstrip("/"))
    ing = ingest(rows, files, folder, same_date)
    if ing.kept.limit(1).count() == 0:
        raise EmptyFolderError(f"no dated price source in {folder}")
    observations = write_by_date(ing.observations, layout.observations)
    VersionedTable(spark, layout.table("stores")).replace(load_dimension(store_master, STORE_KEY), "stores")
    VersionedTable(spark, layout.table("products")).replace(load_dimension(product_master, PRODUCT_KEY), "products")
    prices = VersionedTable(spark, layout.table("prices")).replace(consolidate.latest_price(observations), "prices")
    exports.export_snapshots_csv(observations, layout.csv_exports)
    write_workbooks(prices, layout.workbook_exports)
    return prices


def incremental_load(spark: SparkSession, stored: DataFrame, rows: DataFrame, files: DataFrame,
                     out_root: str) -> DataFrame:
    """Merge the incremental folder into ``stored`` prices and replace the
    price table; dimensions are untouched.

    ``stored`` holds store_id, product_id, price and snapshot_date.  A folder
    without a dated source leaves the stored prices, deduplicated to one row
    per key.  The incoming observations are written once, partitioned by
    date, and both the merge and the exports read them.  Exports cover the
    incoming sources only.  Returns the new price table.
    """
    layout = Layout(out_root.rstrip("/"))
    # Written once: the merge and the export both read the stored copy.
    incoming = write_by_date(ingest(rows, files, INCREMENTAL_FOLDER, "replace").observations, layout.observations)
    merged = consolidate.incremental_upsert(stored, incoming)
    prices = VersionedTable(spark, layout.table("prices")).replace(merged, "prices")
    exports.export_snapshots_csv(incoming, layout.csv_exports)
    write_workbooks(prices, layout.workbook_exports)
    return prices


def current_prices_or(spark: SparkSession, out_root: str, fallback: DataFrame) -> DataFrame:
    """The current price table under ``out_root`` (the result of the last
    load), or ``fallback`` when no load has completed there yet."""
    table = VersionedTable(spark, Layout(out_root.rstrip("/")).table("prices"))
    if table.current_path() is None:
        return fallback
    return table.read().select("store_id", "product_id", "price", "snapshot_date")


# Jobs over a data folder.

def full_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full load of a data folder into a new output folder."""
    return full_load(
        spark, tables.snapshot_rows(spark, data_dir), tables.drop_files(spark, data_dir),
        tables.store_master(spark, data_dir), tables.product_master(spark, data_dir),
        run_folder(spark, "full_load"),
    )


def incremental_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental load of a data folder onto its stored price table."""
    return incremental_load(
        spark, stored_side(spark, data_dir), tables.snapshot_rows(spark, data_dir),
        tables.drop_files(spark, data_dir), run_folder(spark, "incremental_load"),
    )


def load_then_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full load of a data folder, then its incremental folder merged into that
    table, in one output folder.  The version before the merge stays there."""
    out = run_folder(spark, "load_then_update")
    rows, files = tables.snapshot_rows(spark, data_dir), tables.drop_files(spark, data_dir)
    prices = full_load(
        spark, rows, files, tables.store_master(spark, data_dir), tables.product_master(spark, data_dir), out
    )
    return incremental_load(spark, prices, rows, files, out)


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged prices as the new current version of the price table."""
    from pricebook.plans.merge_queries import incremental_upsert

    table = VersionedTable(spark, run_folder(spark, "prices"))
    table.write(stored_side(spark, data_dir).transform(consolidate.latest_price))
    return table.replace(incremental_upsert(spark, data_dir), "prices")


def export_snapshots_csv(spark: SparkSession, data_dir: str, folder: str = FULL_LOAD_FOLDER) -> DataFrame:
    """Dated CSV export of the kept snapshots of a folder."""
    observations = ingested(spark, data_dir, folder).observations
    return exports.export_snapshots_csv(observations, run_folder(spark, "csv_exports"))


def export_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook shards of the capped extract of the current prices."""
    from pricebook.plans.inputs import current_prices

    return write_workbooks(current_prices(spark, data_dir), run_folder(spark, "workbooks"))


def write_observations_table(spark: SparkSession, data_dir: str, folder: str = FULL_LOAD_FOLDER) -> DataFrame:
    """The observations of a folder written partitioned by date, read back."""
    observations = ingested(spark, data_dir, folder).observations.select(*OBSERVATION_COLUMNS)
    written = write_by_date(observations, run_folder(spark, "observations"))
    return written.select(*OBSERVATION_COLUMNS)


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the stores table in a new database; refuses an existing table."""
    from pricebook.plans.dimension_queries import load_store_dimension

    database = f"pricebook_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database}")
    return create_catalog_table(load_store_dimension(spark, data_dir), f"{database}.stores")


def quarantine_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantined raw rows of the full-load folder to their own
    table and return it read back."""
    from pricebook.plans.observation_queries import quarantine_rows

    path = run_folder(spark, "quarantine")
    quarantine_rows(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
