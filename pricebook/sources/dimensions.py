"""Read the dimension files: the store list CSV and the product Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_store_csv(spark: SparkSession, path: str, key: str = "id") -> DataFrame:
    """The store list with a header, column types inferred.

    A first pass infers types; each column then gets the narrowest of
    BIGINT, DOUBLE or STRING that fits, and the key is always text.  The
    second pass reads with that schema, so text columns keep their exact
    characters.  Empty fields read as null.
    """
    options = {"header": True, "multiLine": True, "escape": '"'}
    inferred = spark.read.options(inferSchema=True, **options).csv(path).schema
    fields = []
    for f in inferred.fields:
        if f.name != key and isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            kind = T.LongType()
        elif f.name != key and isinstance(f.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            kind = T.DoubleType()
        else:
            kind = T.StringType()
        fields.append(T.StructField(f.name, kind))
    df = spark.read.schema(T.StructType(fields)).options(**options).csv(path)
    return df.select(*[
        F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f.name) for f in fields
    ])


def read_product_parquet(spark: SparkSession, path: str) -> DataFrame:
    """The product catalogue as delivered."""
    return spark.read.parquet(path)
