"""Global row positions without sending the rows through one task.

A window with no partition moves every row to a single task.  Instead the
rows are range-partitioned on the order columns and sorted inside each
partition, and that layout is written once as a reliable checkpoint so both
passes below read identical partitions.  A tiny aggregate then counts the
rows of every partition; the running sum of those counts (one row per
partition) gives each partition's offset, and a row's position is its
partition's offset plus its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebook.session import checkpoint_dir

# monotonically_increasing_id() puts the partition id in the upper 31 bits.
_PARTITION_SHIFT = 33


def with_position(df: DataFrame, order: list[Column | str], name: str = "position",
                  num_partitions: int | None = None) -> DataFrame:
    """``df`` with a 1-based BIGINT ``name`` ranking rows by ``order``.

    Rows that tie on every order column get distinct, arbitrary positions.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols).checkpoint(eager=True)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), _PARTITION_SHIFT)
    )
    sizes = ranged.groupBy(F.spark_partition_id().alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # One row per partition: a bounded, broadcastable side.
    positioned = tagged.join(F.broadcast(offsets), "_pid", "left")
    return positioned.withColumn(
        name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1).cast("bigint")
    ).drop("_pid", "_local", "_offset")
