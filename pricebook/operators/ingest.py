"""Turn raw price rows of a drop folder into cleaned, dated observations.

A *source* is a price file lying directly in the folder (``.csv``, ``.txt``,
``.json``, ``.xlsx`` or ``.xlsm``, any case), or one sheet of a workbook.  Its
snapshot date is written at the end of the file name, or at the end of the
sheet name for workbook sheets.  Undated sources contribute nothing.

When several sources share a date, ``same_date="replace"`` keeps only the last
one by byte order of path, then sheet position, as a re-issued file replaces
the earlier one; ``same_date="union"`` keeps them all, for snapshots split
over several part files.

The source list comes from the file listing (``drop_files``): it is metadata,
one row per file or sheet, and is joined to the raw rows by broadcast after a
size check.  Cleaning is a single projection of column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.functions import (
    coerce_price,
    date_from_file_name,
    date_from_sheet_name,
    file_name,
    product_id_pad,
    repair_store_id,
)
from pricebook.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_bounded, materialise_small

FULL_LOAD_FOLDER = "setup/precios/"
INCREMENTAL_FOLDER = "carga/entrada/"

# Readers by lower-case file suffix.
FORMAT_BY_SUFFIX = {"csv": "text", "txt": "text", "json": "json", "xlsx": "workbook", "xlsm": "workbook"}

SAME_DATE_MODES = ("replace", "union")

OBSERVATION_COLUMNS = ["store_id", "product_id", "price", "snapshot_date", "source", "sheet_index"]


def normalise_folder(folder: str) -> str:
    """Folder prefix ending in '/' (the empty prefix means the drop root)."""
    return folder if folder == "" or folder.endswith("/") else folder + "/"


def in_folder(path: Column, folder: str) -> Column:
    """True for paths lying directly in ``folder``, not in a subfolder."""
    prefix = normalise_folder(folder)
    return path.startswith(prefix) & (F.locate("/", path, len(prefix) + 1) == 0)


def file_format(path: Column) -> Column:
    """Reader of a path by its suffix: 'text', 'json', 'workbook' or null."""
    suffix = F.lower(F.regexp_extract(file_name(path), r"\.([^.]*)$", 1))
    mapping = F.create_map(*[F.lit(x) for kv in FORMAT_BY_SUFFIX.items() for x in kv])
    return F.element_at(mapping, suffix)


def folder_files(files: DataFrame, folder: str) -> DataFrame:
    """Rows of the file listing that lie directly in ``folder``."""
    return files.where(in_folder(F.col("path"), folder))


def price_sources(files: DataFrame, folder: str) -> DataFrame:
    """Every price source of a folder, dated or not.

    Columns: source, sheet_index, sheet_name, format, snapshot_date, landed_at.
    A plain file is one source with null sheet fields; a workbook gives one
    source per sheet, in sheet order.
    """
    listed = folder_files(files, folder).withColumn("format", file_format(F.col("path")))
    plain = listed.where(F.col("format").isin("text", "json")).select(
        F.col("path").alias("source"),
        F.lit(None).cast("int").alias("sheet_index"),
        F.lit(None).cast("string").alias("sheet_name"),
        "format",
        date_from_file_name(F.col("path")).alias("snapshot_date"),
        F.col("modified").alias("landed_at"),
    )
    sheets = (
        listed.where(F.col("format") == "workbook")
        .select("path", "format", "modified", F.posexplode("sheet_names").alias("pos", "sheet_name"))
        .select(
            F.col("path").alias("source"),
            F.col("pos").cast("int").alias("sheet_index"),
            "sheet_name",
            "format",
            date_from_sheet_name(F.col("sheet_name")).alias("snapshot_date"),
            F.col("modified").alias("landed_at"),
        )
    )
    return plain.unionByName(sheets)


def kept_sources(sources: DataFrame, same_date: str = "replace") -> DataFrame:
    """Dated sources whose rows are kept, with ``n_sources`` sharing the date.

    With "replace" one source per date survives: the last by byte order of
    path, then sheet position.  With "union" every dated source is kept.
    """
    if same_date not in SAME_DATE_MODES:
        raise ValueError(f"same_date must be one of {SAME_DATE_MODES}, got {same_date!r}")
    dated = sources.where(F.col("snapshot_date").isNotNull())
    # One aggregate per date, combined map-side: how many sources share it,
    # and the last of them by path, then sheet position.
    per_date = dated.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("n_sources"),
        F.max(F.struct(F.col("source").alias("_src"), F.col("sheet_index").alias("_sheet"))).alias("_last"),
    )
    joined = dated.join(per_date, "snapshot_date")
    if same_date == "replace":
        joined = joined.where(
            (F.col("source") == F.col("_last._src")) & F.col("sheet_index").eqNullSafe(F.col("_last._sheet"))
        )
    return joined.drop("_last")


def materialise_sources(sources: DataFrame) -> DataFrame:
    """A source list as the small table that joins use: source, sheet
    position, date and landing time."""
    return materialise_small(
        sources.select(F.col("source"), F.col("sheet_index").alias("_sheet"), "snapshot_date", "landed_at")
    )


def prepare_sources(sources: DataFrame) -> DataFrame:
    """The join side of a source list, materialised and broadcast after a
    size check."""
    return broadcast_if_bounded(materialise_sources(sources))


def join_sources(rows: DataFrame, side: DataFrame, how: str = "inner") -> DataFrame:
    """Join raw rows to a prepared source list on path and sheet position."""
    joined = rows.join(
        side,
        (rows["source_path"] == side["source"]) & rows["sheet_index"].eqNullSafe(side["_sheet"]),
        how,
    )
    if how in ("left_anti", "left_semi"):
        return joined
    return joined.drop("_sheet", "source").withColumnRenamed("landed_at", "source_landed_at")


def attach_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Inner-join raw rows to a source list on path and sheet position.

    The source list is metadata-sized: it is materialised, counted and then
    broadcast, so the raw rows are never shuffled for this join.
    """
    return join_sources(rows, prepare_sources(sources))


def sheet_lookup(sources: DataFrame) -> DataFrame:
    """(workbook, sheet name) to sheet position, from a source list."""
    return sources.where(F.col("sheet_index").isNotNull()).select(
        F.col("source").alias("_wb"), F.col("sheet_name").alias("_wb_sheet"), F.col("sheet_index").alias("_wb_index"))


def fill_sheet_index(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Fill a workbook row's missing sheet position from its sheet name,
    using a prepared :func:`sheet_lookup`."""
    needs = F.col("sheet_index").isNull() & F.col("sheet_name").isNotNull()
    looked_up = rows.join(
        lookup,
        needs & (rows["source_path"] == lookup["_wb"]) & (rows["sheet_name"] == lookup["_wb_sheet"]),
        "left",
    )
    return looked_up.withColumn("sheet_index", F.coalesce(F.col("sheet_index"), F.col("_wb_index"))).drop(
        "_wb", "_wb_sheet", "_wb_index")


def resolve_sheet_index(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Fill a workbook row's missing sheet position from its sheet name.

    A row that names its sheet but lost the position still belongs to that
    sheet; the position is looked up in the source list (one row per sheet,
    materialised and broadcast).  Rows of plain files are untouched.
    """
    return fill_sheet_index(rows, broadcast_if_bounded(materialise_small(sheet_lookup(sources))))


def spread_for_cleaning(rows: DataFrame) -> DataFrame:
    """Give the cleaning expressions at least one partition per core.

    A large input spans many files and row groups and is left as scanned.
    A scan with fewer partitions than the default parallelism (one big row
    group) is hash-partitioned on a per-row id.  The id depends only on the
    row's place in its scan split, so a retried task sends every row to the
    same partition, and identical rows, a hot store or a hot file are spread
    over all partitions rather than sent to one.
    """
    target = rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() >= target:
        return rows
    return rows.repartition(target, F.monotonically_increasing_id())


def clean_rows(rows: DataFrame, missing_store: str | None = None) -> DataFrame:
    """Project dated raw rows onto the observation columns.

    A missing store id stays null and is left out of consolidation; with
    ``missing_store`` given (the legacy text ``"nan"``), it becomes that text
    and is kept as a store of its own.
    """
    store = repair_store_id(F.col("sucursal_id"), F.col("store_is_date"))
    if missing_store is not None:
        store = F.coalesce(store, F.lit(missing_store))
    return rows.select(
        store.alias("store_id"),
        product_id_pad(F.col("producto_id")).alias("product_id"),
        coerce_price(F.col("precio")).alias("price"),
        F.col("snapshot_date"),
        F.col("source_path").alias("source"),
        F.col("sheet_index"),
    )


@dataclass(frozen=True)
class Ingested:
    """Result of ingesting one folder.

    ``observations`` holds one row per raw row of a kept source.  ``sources``
    lists every source of the folder with its ``status``: 'kept', 'replaced'
    (another source of the same date won) or 'undated'.  ``kept`` is the
    materialised list of kept sources joined to the rows.
    """

    observations: DataFrame
    sources: DataFrame
    kept: DataFrame


def ingest(rows: DataFrame, files: DataFrame, folder: str = FULL_LOAD_FOLDER,
           same_date: str = "replace", missing_store: str | None = None) -> Ingested:
    """Cleaned, dated observations of one drop folder, with its source report."""
    sources = price_sources(files, folder)
    kept = kept_sources(sources, same_date)
    # The folder's whole source list, with each source's status, is written
    # once as a small table; the sheet lookup and the kept-source join side
    # are both read from it.
    listed = materialise_small(_source_status(sources, kept))
    bounded = listed.count() <= BROADCAST_MAX_ROWS

    def side(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if bounded else df

    kept_side = listed.where(F.col("status") == "kept").select(
        "source", F.col("sheet_index").alias("_sheet"), "snapshot_date", "landed_at")
    prefix = normalise_folder(folder)
    folder_rows = fill_sheet_index(
        spread_for_cleaning(rows.where(F.col("source_path").startswith(prefix))), side(sheet_lookup(listed)))
    observations = clean_rows(join_sources(folder_rows, side(kept_side)), missing_store)
    return Ingested(observations=observations, sources=listed, kept=kept_side)


def _source_status(sources: DataFrame, kept: DataFrame) -> DataFrame:
    marks = kept.select(
        F.col("source").alias("_k_source"), F.col("sheet_index").alias("_k_sheet"), F.lit(True).alias("_kept")
    )
    joined = sources.join(
        marks,
        (sources["source"] == marks["_k_source"]) & sources["sheet_index"].eqNullSafe(marks["_k_sheet"]),
        "left",
    )
    status = (
        F.when(F.col("snapshot_date").isNull(), F.lit("undated"))
        .when(F.col("_kept"), F.lit("kept"))
        .otherwise(F.lit("replaced"))
    )
    return joined.select("source", "sheet_index", "sheet_name", "format", "snapshot_date", "landed_at",
                         status.alias("status"))


def observations(rows: DataFrame, files: DataFrame, folder: str = FULL_LOAD_FOLDER,
                 same_date: str = "replace") -> DataFrame:
    """Observations of a folder: store_id, product_id, price, snapshot_date,
    source and sheet_index, one per raw row of a kept source."""
    return ingest(rows, files, folder, same_date).observations


def snapshot_date_of_row() -> Column:
    """The date in a raw row's sheet name when it has one, otherwise in its file name."""
    return F.when(
        F.col("sheet_name").isNotNull(), date_from_sheet_name(F.col("sheet_name"))
    ).otherwise(date_from_file_name(F.col("source_path")))


def stamp_snapshot_date(rows: DataFrame) -> DataFrame:
    """Raw rows of any folder with the date of their file or sheet name.

    Rows with no date are left out; no folder or same-date rule applies.
    """
    return rows.withColumn("snapshot_date", snapshot_date_of_row()).where(F.col("snapshot_date").isNotNull())


def rows_that_may_be_store(rows: DataFrame, store_id: str) -> DataFrame:
    """Raw rows that can yield ``store_id`` after store-id repair.

    Repair only rewrites date cells, so a row ends up as ``store_id`` only if
    its raw id is exactly that text or it is a date cell.  Both tests are
    plain column comparisons that reach the Parquet scan, where row groups
    and dictionary pages of other stores can be skipped.
    """
    return rows.where((F.col("sucursal_id") == F.lit(store_id)) | (F.col("store_is_date") == F.lit(True)))
