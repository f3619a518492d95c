"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from pricebook.session import checkpoint_dir


def stored(frame: DataFrame) -> DataFrame:
    """``frame`` written once as a table in the session's checkpoint folder, so that
    later steps neither compute it again nor depend on the executors that did."""
    spark = frame.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
