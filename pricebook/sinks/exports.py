"""Exports: one dated CSV folder per snapshot, workbook shards of an extract."""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebook.functions import export_file_name
from pricebook.operators.consolidate import PRICE_COLUMNS
from pricebook.sources.workbooks import workbook_bytes

# Rows per workbook shard.
SHARD_ROWS = 100_000

MANIFEST_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("first_position", T.LongType()),
    T.StructField("n_rows", T.LongType()),
])


def export_snapshots_csv(observations: DataFrame, out_dir: str) -> DataFrame:
    """Write each snapshot date's observations to its own CSV folder.

    The folder of a date is ``file_name=Precios_Semana_<YYYY-MM-DD>.csv``
    under ``out_dir``; it holds store_id, product_id, price and snapshot_date
    with a header in each part file and no row index.  Repeats and null prices
    are kept.  A rerun replaces only the dates it writes.  Rows are range
    partitioned on (date, key) first, so a large date is written by many
    tasks.  Returns one row per written date with its row count.
    """
    rows = observations.select(*PRICE_COLUMNS).withColumn("file_name", export_file_name("snapshot_date"))
    rows = rows.where(F.col("snapshot_date").isNotNull())
    spark = observations.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        rows.repartitionByRange(parts, "snapshot_date", "store_id", "product_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .partitionBy("file_name")
        .csv(out_dir)
    )
    return rows.groupBy("snapshot_date", "file_name").agg(F.count(F.lit(1)).alias("n_rows"))


def read_snapshot_csv(spark, out_dir: str) -> DataFrame:
    """Read exported snapshot CSVs back into the four price columns."""
    schema = "store_id STRING, product_id STRING, price DOUBLE, snapshot_date DATE"
    return spark.read.schema(schema).options(header=True, escape='"').csv(out_dir).select(*PRICE_COLUMNS)


def export_workbooks(extract: DataFrame, out_dir: str, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Write a positioned extract as workbook shards, in parallel.

    ``extract`` holds the price columns and a 1-based ``position``.  Shard
    ``k`` holds positions ``k*shard_rows+1`` to ``(k+1)*shard_rows``, so a
    group never exceeds ``shard_rows`` rows.  Each shard is written by one
    task to a temporary name in ``out_dir`` and moved into place, so a
    retried task never leaves a partial or duplicate shard.  ``out_dir`` is a
    folder shared by the executors: a local path or any URI that pyarrow's
    file systems resolve (``file://``, ``hdfs://``, ``s3://``, ...).
    Returns the manifest: path, first_position, n_rows.
    """
    header = PRICE_COLUMNS

    def write_shard(pdf: pd.DataFrame) -> pd.DataFrame:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(out_dir) if "://" in out_dir else (
            pafs.LocalFileSystem(), out_dir)
        filesystem.create_dir(base, recursive=True)
        pdf = pdf.sort_values("position")
        first = int(pdf["position"].iloc[0])
        shard = (first - 1) // shard_rows
        final = f"{base.rstrip('/')}/precios-{shard:06d}.xlsx"
        prices = [None if pd.isna(p) else float(p) for p in pdf["price"].tolist()]
        dates = [None if pd.isna(d) else d for d in pdf["snapshot_date"].tolist()]
        rows = list(zip(pdf["store_id"].tolist(), pdf["product_id"].tolist(), prices, dates))
        tmp = f"{base.rstrip('/')}/.tmp-{shard:06d}-{uuid.uuid4().hex}.xlsx"
        with filesystem.open_output_stream(tmp) as fh:
            fh.write(workbook_bytes([("precios", header, rows)]))
        filesystem.move(tmp, final)
        shown = final if "://" not in out_dir else out_dir.rstrip("/") + final[len(base.rstrip("/")):]
        return pd.DataFrame({"path": [shown], "first_position": [first], "n_rows": [len(pdf)]})

    shards = extract.withColumn("_shard", F.floor((F.col("position") - 1) / shard_rows))
    return shards.groupBy("_shard").applyInPandas(
        write_shard, MANIFEST_SCHEMA
    )
