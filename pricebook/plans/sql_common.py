"""DuckDB statements of the cleaning rules, used to test the Spark jobs.

The input tables are DuckDB views named like the tables of
:mod:`pricebook.tables`.  The templates below state each rule in plain SQL;
the per-query statements beside the jobs compose them.
"""

from __future__ import annotations

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.
SQL_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def sql_price(col: str) -> str:
    """Raw price text to DOUBLE, null unless a plain finite number."""
    t = f"trim({col})"
    return (f"(CASE WHEN regexp_matches({t}, '{SQL_NUMBER}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def sql_product_plain(col: str) -> str:
    t = f"trim({col})"
    digits = (f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]*([.][0-9]*)?$') "
              f"THEN regexp_extract({t}, '^[+-]?([0-9]*)', 1) "
              f"ELSE CAST(CAST(floor(abs(TRY_CAST({t} AS DECIMAL(38,10)))) AS HUGEINT) AS VARCHAR) END)")
    mag = f"coalesce(nullif(ltrim({digits}, '0'), ''), CASE WHEN {digits} IS NOT NULL THEN '0' END)"
    return (f"(CASE WHEN regexp_matches({t}, '{SQL_NUMBER}') THEN "
            f"(CASE WHEN starts_with({t}, '-') AND {mag} <> '0' THEN '-' ELSE '' END) || {mag} "
            f"ELSE {t} END)")


def sql_product_suffix(col: str) -> str:
    return f"TRY_CAST(regexp_extract(right({sql_product_plain(col)}, 13), '^([0-9]+)$', 1) AS BIGINT)"


def sql_product_pad(col: str) -> str:
    return (f"(CASE WHEN {col} IS NULL OR trim({col}) = '' THEN '0000000000000' "
            f"ELSE lpad(CAST({sql_product_suffix(col)} AS VARCHAR), 13, '0') END)")


def sql_store(col: str, flag: str) -> str:
    day = f"TRY_CAST(try_strptime(regexp_extract({col}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '%Y-%m-%d') AS DATE)"
    repaired = (f"coalesce(CAST(day({day}) AS VARCHAR) || '-' || CAST(month({day}) AS VARCHAR) || '-' "
                f"|| lpad(CAST(year({day}) AS VARCHAR), 4, '0'), {col})")
    return f"(CASE WHEN coalesce({flag}, false) THEN {repaired} ELSE {col} END)"


def sql_yyyymmdd(digits: str) -> str:
    return f"TRY_CAST(try_strptime(nullif({digits}, ''), '%Y%m%d') AS DATE)"


def sql_file_date(path: str) -> str:
    name = f"regexp_extract({path}, '[^/]*$')"
    return sql_yyyymmdd(f"regexp_extract({name}, '(^|[^0-9])([0-9]{{8}})\\.[^.]*$', 2)")


def sql_sheet_date(sheet: str) -> str:
    return sql_yyyymmdd(f"regexp_extract(rtrim({sheet}), '(^|[^0-9])([0-9]{{8}})$', 2)")


def sql_suffix(path: str) -> str:
    return f"lower(regexp_extract(regexp_extract({path}, '[^/]*$'), '\\.([^.]*)$', 1))"


def sql_sources(folder: str) -> str:
    """Sources of a folder: source, sheet_index, sheet_name, snapshot_date, landed_at."""
    n = len(folder)
    return f"""
    SELECT path AS source, CAST(NULL AS INTEGER) AS sheet_index, CAST(NULL AS VARCHAR) AS sheet_name,
           {sql_file_date('path')} AS snapshot_date, modified AS landed_at
    FROM drop_files
    WHERE starts_with(path, '{folder}') AND strpos(substr(path, {n + 1}), '/') = 0
      AND {sql_suffix('path')} IN ('csv', 'txt', 'json')
    UNION ALL
    SELECT path, CAST(idx - 1 AS INTEGER), sheet_name, {sql_sheet_date('sheet_name')}, modified
    FROM (SELECT path, modified, unnest(sheet_names) AS sheet_name,
                 generate_subscripts(sheet_names, 1) AS idx
          FROM drop_files
          WHERE starts_with(path, '{folder}') AND strpos(substr(path, {n + 1}), '/') = 0
            AND {sql_suffix('path')} IN ('xlsx', 'xlsm'))
    """


def sql_kept(folder: str, same_date: str = "replace") -> str:
    dated = f"SELECT * FROM ({sql_sources(folder)}) WHERE snapshot_date IS NOT NULL"
    if same_date == "union":
        return dated
    return (f"SELECT * FROM ({dated}) QUALIFY row_number() OVER "
            f"(PARTITION BY snapshot_date ORDER BY source DESC, sheet_index DESC NULLS LAST) = 1")


def sql_rows_with_sheet(folder: str) -> str:
    """Raw rows, a workbook row's missing sheet position taken from its sheet name."""
    return f"""
    SELECT r.* REPLACE (coalesce(r.sheet_index, s.sheet_index) AS sheet_index)
    FROM snapshot_rows r
    LEFT JOIN (SELECT source, sheet_name, sheet_index FROM ({sql_sources(folder)}) WHERE sheet_index IS NOT NULL) s
      ON r.sheet_index IS NULL AND r.source_path = s.source AND r.sheet_name = s.sheet_name
    """


def sql_observations(folder: str = "setup/precios/", same_date: str = "replace") -> str:
    """Observations of a folder: store_id, product_id, price, snapshot_date, source, sheet_index."""
    return f"""
    SELECT {sql_store('r.sucursal_id', 'r.store_is_date')} AS store_id,
           {sql_product_pad('r.producto_id')} AS product_id,
           {sql_price('r.precio')} AS price,
           k.snapshot_date, r.source_path AS source, r.sheet_index
    FROM ({sql_rows_with_sheet(folder)}) r
    JOIN ({sql_kept(folder, same_date)}) k
      ON r.source_path = k.source AND r.sheet_index IS NOT DISTINCT FROM k.sheet_index
    """


def sql_latest(observations_sql: str) -> str:
    """Current prices of an observations statement."""
    return f"""
    SELECT store_id, product_id, max_by(price, (snapshot_date, price)) AS price, max(snapshot_date) AS snapshot_date
    FROM ({observations_sql})
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL AND snapshot_date IS NOT NULL
    GROUP BY store_id, product_id
    """


def sql_stored() -> str:
    """The stored price table re-cleaned."""
    return f"""
    SELECT CASE WHEN sucursal_id <> 'nan' THEN sucursal_id END AS store_id,
           {sql_product_pad('producto_id')} AS product_id,
           CAST(precio AS DOUBLE) AS price,
           CASE WHEN regexp_matches(actualizado, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                THEN TRY_CAST(try_strptime(actualizado, '%Y-%m-%d') AS DATE) END AS snapshot_date
    FROM stored_prices
    """


def sql_exact_mean(col: str) -> str:
    return f"CAST(sum(CAST({col} AS DECIMAL(38,2))) AS DOUBLE) / count({col})"
