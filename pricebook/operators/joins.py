"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import uuid

from pricebook.session import checkpoint_dir

# Largest side, in rows, that is shipped whole to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join only after checking its row count.

    Meant for metadata-sized sides such as the source list of a folder: the
    count is a small job, and past ``max_rows`` the join falls back to a
    shuffle join chosen by Spark.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def materialise_small(df: DataFrame) -> DataFrame:
    """Write a metadata-sized DataFrame once as a small Parquet table in the
    session's shared checkpoint folder and read it back.

    Besides making later counts cheap, this cuts its lineage: the optimizer
    can no longer copy the side's derived predicates (file-name parsing, for
    instance) through join keys onto every row of a large side.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/side-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
