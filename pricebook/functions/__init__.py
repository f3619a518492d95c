"""Column expressions that clean raw price cells.

Each function takes and returns Spark Columns, so cleaning stays inside
whole-stage code generation and runs on every executor.
"""

from pricebook.functions.dates import (
    date_from_file_name,
    date_from_sheet_name,
    date_sort_key,
    export_file_name,
    file_name,
    format_iso_date,
    parse_iso_date,
)
from pricebook.functions.ids import (
    MISSING_PRODUCT_ID,
    product_id_pad,
    product_id_plain,
    product_id_suffix,
    product_id_trim,
    repair_store_id,
    store_id_to_string,
)
from pricebook.functions.prices import coerce_price, exact_mean

__all__ = [
    "MISSING_PRODUCT_ID",
    "exact_mean",
    "export_file_name",
    "file_name",
    "parse_iso_date",
    "product_id_plain",
]
