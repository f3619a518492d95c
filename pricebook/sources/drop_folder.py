"""Read a folder of price files as they were delivered, damaged ones among them.

Every file is judged by itself: it gives either rows or the finding that it cannot be
read, and never affects another file.  :func:`read_drop_folder` returns the raw rows
that :func:`pricebook.operators.ingest.ingest` takes, and a listing of the files with
what was found.  Only readable files should compete for a date, so pass on the listing's
``readable`` rows.

* Delimited text: one scan finds each file's opening line, its last one and whether all
  of its lines are valid UTF-8.  From that follow charset, delimiter, header and an
  unlabelled leading index.  Files of one dialect are then one CSV scan.
* JSON: a document is read whole, by one task.
* Workbooks: one task for each sheet, whose result is written once.
"""

from __future__ import annotations

import csv
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from xml.etree.ElementTree import ParseError

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebook.operators.ingest import file_format, normalise_folder
from pricebook.operators.joins import materialise_small
from pricebook.sinks.tables import list_files
from pricebook.sources.json_files import is_complete_document, rows_of_document
from pricebook.sources.manifest import BYTE_ORDER_MARKS
from pricebook.sources.text import DESCRIPTION_COLUMN, PRICE_FIELDS, Dialect, literal_path, read_delimited_prices, relative_source
from pricebook.sources.workbooks import (
    PIECE_BYTES, SHEET_ROW_SCHEMA, in_pieces, joined_pieces, sheet_names, single_sheet_files, workbook_pieces,
)

RAW_SCHEMA = ("source_path string, sheet_name string, sheet_index int, sucursal_id string, producto_id string, "
              "precio string, extra string, store_is_date boolean")
_BOOK_SCHEMA = T.StructType([*SHEET_ROW_SCHEMA.fields, T.StructField("sheets", T.ArrayType(T.StringType())),
                             T.StructField("is_row", T.BooleanType())])
_DAMAGED_BOOK = (zipfile.BadZipFile, zlib.error, ParseError, KeyError, ValueError, IndexError, EOFError, NotImplementedError)


@dataclass(frozen=True)
class DropFolder:
    """``rows``: raw rows of all readable files.  ``files``: ``path, length, modified,
    format, readable, sheet_names`` of every file directly in the folder."""

    rows: DataFrame
    files: DataFrame


def read_drop_folder(spark: SparkSession, root: str, folder: str, known: frozenset[tuple] = frozenset()) -> DropFolder:
    """Read the files that lie directly in ``folder`` under ``root``; paths are relative to ``root``.

    Files whose ``(path, length, modified)`` is in ``known`` are passed over.
    """
    base = root.rstrip("/")
    prefix = normalise_folder(folder)
    found = [(prefix + name, *rest) for name, *rest in list_files(spark, f"{base}/{prefix}")]
    found = [file for file in found if file not in known]
    listing = materialise_small(spark.createDataFrame(found, "path string, length bigint, modified timestamp_ntz").withColumn(
        "format", file_format(F.col("path"))
    ))
    by_format: dict[str | None, list[str]] = {}
    for row in listing.select("path", "format").collect():
        by_format.setdefault(row.format, []).append(row.path)
    paths = lambda kind: [f"{base}/{literal_path(path)}" for path in sorted(by_format.get(kind, []))]

    rows, readable = spark.createDataFrame([], RAW_SCHEMA), spark.createDataFrame([], "path string, sheet_names array<string>")
    no_sheet = [F.lit(None).cast("string").alias("sheet_name"), F.lit(None).cast("int").alias("sheet_index")]
    if paths("text"):
        dialects = text_dialects(spark, root, paths("text"))
        text = read_delimited_prices(spark, root, dialects, [*PRICE_FIELDS, DESCRIPTION_COLUMN])
        rows = rows.union(text.select("source_path", *no_sheet, *PRICE_FIELDS, DESCRIPTION_COLUMN, F.lit(False)))
        readable = readable.union(spark.createDataFrame([(path, None) for path, _ in dialects], readable.schema))
    if paths("json"):
        documents = spark.read.option("wholetext", True).text(paths("json")).select(
            relative_source(F.col("_metadata.file_path"), root).alias("source_path"), "value"
        )
        complete = materialise_small(documents.where(is_complete_document(F.col("value"))).select("source_path"))
        records = documents.join(complete, "source_path", "left_semi").select(
            "source_path", F.explode(rows_of_document(F.col("value"))).alias("row")
        )
        rows = rows.union(records.select("source_path", *no_sheet, "row.*", F.lit(None).cast("string"), F.lit(False)))
        readable = readable.union(complete.select("source_path", F.lit(None)))
    if paths("workbook"):
        books = materialise_small(_read_books(spark, root, paths("workbook")))
        whole = books.where("not is_row").groupBy("source_path").agg(
            F.any_value("sheets").alias("sheets"), F.bool_and(F.col("sheets").isNotNull()).alias("whole")
        ).where("whole").select("source_path", "sheets")
        held = books.where("is_row").join(F.broadcast(whole.select("source_path")), "source_path", "left_semi")
        rows = rows.union(held.select(
            "source_path", "sheet_name", "sheet_index", *PRICE_FIELDS, F.lit(None).cast("string"), "is_date"
        ))
        readable = readable.union(whole)
    files = listing.join(readable.withColumn("readable", F.lit(True)), "path", "left").withColumn(
        "readable", F.coalesce("readable", F.lit(False))
    )
    return DropFolder(rows, materialise_small(files))


def text_dialects(spark: SparkSession, root: str, paths: list[str]) -> list[tuple[str, Dialect]]:
    """The dialect of each text file that has a line, told from all of its bytes.

    Lines never cut a UTF-8 character, so a file is valid if all of its lines are, and
    its parts can be tested by different tasks.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        relative_source(F.col("_metadata.file_path"), root).alias("path"), "value",
        F.monotonically_increasing_id().alias("place"), (F.col("_metadata.file_block_start") == 0).alias("opening"),
    )
    filled = F.when(F.col("opening") & (F.octet_length("value") > 3), F.col("place"))
    found = lines.groupBy("path").agg(
        F.bool_and(F.is_valid_utf8("value")).alias("valid"),
        F.min_by(F.col("value").cast("binary"), filled).alias("first"),
        F.max_by(F.col("value").cast("binary"), filled).alias("last"),
    )
    return [(row.path, _dialect(bytes(row.first), bytes(row.last), row.valid)) for row in found.where("first is not null").collect()]


def _dialect(first: bytes, last: bytes, valid_utf8: bool) -> Dialect:
    """A file's dialect by its first line and another complete one."""
    marked = next((charset for mark, charset in BYTE_ORDER_MARKS if first.startswith(bytes.fromhex(mark))), None)
    encoding = marked or ("UTF-8" if valid_utf8 else "ISO-8859-1")
    if encoding.endswith("LE") and last != first:
        # The line before ended in the middle of its line feed.
        last = last[3 if "32" in encoding else 1:]
    header, data = (line.decode(encoding, errors="ignore").strip("\ufeff\r\n\0") for line in (first, last))
    delimiter = "|" if "|" in header else ","
    fields = lambda line: next(csv.reader([line], delimiter=delimiter), [])
    return Dialect(encoding, delimiter, tuple(fields(header)), len(fields(data)) == len(fields(header)) + 1)


def _read_books(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    """The rows of all workbooks, and one more for each sheet with the names of its
    workbook's sheets; these are null where something cannot be read to its end, and then
    no row of the workbook counts."""
    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["path", "position", "piece", "content"]
        for (path,), book in joined_pieces(batches, ["path"]):
            n = 0
            try:
                for position, single in single_sheet_files(book):
                    for piece, content in enumerate(iter(lambda: single.read(PIECE_BYTES), b"")):
                        yield pd.DataFrame([[path, position, piece, content]], columns=columns)
                    n += 1
                damaged = False
            except _DAMAGED_BOOK:
                damaged = True
            if damaged:
                # An empty file is no workbook either.
                yield pd.DataFrame([[path, -1, 0, b""]], columns=columns)
            elif not n:
                book.seek(0)
                yield pd.DataFrame([[path, -1, 0, book.read()]], columns=columns)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for (path, position), single in joined_pieces(batches, ["path", "position"]):
            sheets = None
            try:
                for rows in workbook_pieces(path, single, only=position):
                    yield rows.assign(sheets=None, is_row=True).astype(object)
                sheets = sheet_names(single)
            except _DAMAGED_BOOK:
                pass
            yield pd.DataFrame([[path, *[None] * 6, sheets, False]], columns=_BOOK_SCHEMA.names, dtype=object)

    contents = spark.read.format("binaryFile").load(paths).select(
        relative_source(F.col("_metadata.file_path"), root).alias("path"), "content"
    )
    # Spark puts small files into one task, and both steps take long for their bytes.
    parted = in_pieces(contents.repartition(len(paths))).mapInPandas(part, "path string, position int, piece int, content binary")
    singles = materialise_small(parted)
    n_sheets = singles.where("piece = 0").count()
    return singles.repartitionByRange(max(1, n_sheets), "path", "position").sortWithinPartitions(
        "path", "position", "piece"
    ).mapInPandas(read, _BOOK_SCHEMA)
