"""Store and product dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame

STORE_KEY = "store_id"
PRODUCT_KEY = "product_id"


def rename_key(dim: DataFrame, key: str, source_key: str = "id") -> DataFrame:
    """Rename a dimension's id column to the price table's key name; values,
    other columns and repeats are untouched."""
    return dim.withColumnRenamed(source_key, key)


def load_dimension(raw: DataFrame, key: str, source_key: str = "id") -> DataFrame:
    """Drop exact repeated rows (nulls equal nulls) and rename the key.

    Rows that share an id but differ elsewhere all survive; id values are
    kept as delivered.
    """
    return rename_key(raw.dropDuplicates(), key, source_key)
