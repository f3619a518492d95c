"""Each job equals its DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from pricebook.plans import (
    dimension_queries,
)
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_store_report_numbers_match_sql(spark, scale):
    job = dimension_queries.store_price_report(spark, data_dir(scale))
    assert_same_rows(job, dimension_queries.STORE_PRICE_REPORT_SQL, scale,
                     columns=["store_id", "n_products", "avg_price", "min_price", "max_price", "in_dimension"])
