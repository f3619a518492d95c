"""Price workbooks (.xlsx / .xlsm): read every sheet, write extract shards.

No spreadsheet library is needed: a workbook is a zip of XML parts, and a
price sheet is a header row and rows of three or four cells.  The codec
below runs inside executor tasks, one workbook per task; parallelism comes
from the number of workbooks (reading) or shards (writing).
"""

from __future__ import annotations

import datetime as dt
import io
import re
import shutil
import tempfile
import zipfile
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_CELL, _VALUE, _TEXT = (f"{{{_NS['m']}}}{tag}" for tag in "cvt")
# Built-in number formats that display dates (ECMA-376, 18.8.30).
_BUILTIN_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47}
_EPOCH_1900 = dt.date(1899, 12, 30)
_EPOCH_1904 = dt.date(1904, 1, 1)

SHEET_ROW_SCHEMA = T.StructType([
    T.StructField("source_path", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("sheet_index", T.IntegerType()),
    T.StructField("sucursal_id", T.StringType()),
    T.StructField("producto_id", T.StringType()),
    T.StructField("precio", T.StringType()),
    T.StructField("is_date", T.BooleanType()),
])

PRICE_HEADER = ["sucursal_id", "producto_id", "precio"]
PIECE_ROWS = 20_000
PIECE_BYTES = 8 << 20
# Position of the date format among the styles of written workbooks.
DATE_STYLE = 1


def _column_index(ref: str) -> int:
    return _column_number(ref.rstrip("0123456789"))


@cache
def _column_number(column: str) -> int:
    letters = re.match(r"[A-Z]+", column).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _number_text(raw: str) -> str:
    value = float(raw)
    if value.is_integer() and abs(value) < 1e16:
        return str(int(value))
    return repr(value)


def _serial_to_text(serial: float, date1904: bool) -> str:
    days = int(serial)
    if date1904:
        day = _EPOCH_1904 + dt.timedelta(days=days)
    elif days >= 61:
        day = _EPOCH_1900 + dt.timedelta(days=days)
    else:
        # Serials before March 1900 count from 1899-12-31 (no false leap day yet).
        day = dt.date(1899, 12, 31) + dt.timedelta(days=days)
    return f"{day.isoformat()} 00:00:00"


class _Book:
    def __init__(self, content: bytes | BinaryIO):
        self.zip = zipfile.ZipFile(io.BytesIO(content) if isinstance(content, bytes) else content)
        names = set(self.zip.namelist())
        wb = ET.fromstring(self.zip.read("xl/workbook.xml"))
        pr = wb.find("m:workbookPr", _NS)
        self.date1904 = pr is not None and pr.get("date1904") in ("1", "true")
        rels = ET.fromstring(self.zip.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", _NS)}
        self.sheets = []
        for sheet in wb.find("m:sheets", _NS).findall("m:sheet", _NS):
            target = targets[sheet.get(f"{{{_NS['r']}}}id")]
            target = target.lstrip("/")
            part = target if target.startswith("xl/") else "xl/" + target
            self.sheets.append((sheet.get("name"), part))
        self.shared = []
        if "xl/sharedStrings.xml" in names:
            for si in ET.fromstring(self.zip.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                self.shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        self.date_styles = set()
        if "xl/styles.xml" in names:
            styles = ET.fromstring(self.zip.read("xl/styles.xml"))
            custom = set()
            fmts = styles.find("m:numFmts", _NS)
            if fmts is not None:
                for f in fmts.findall("m:numFmt", _NS):
                    code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", f.get("formatCode", "")).lower()
                    if re.search(r"[dy]", code) or re.search(r"m.*[dy]|[dy].*m", code):
                        custom.add(int(f.get("numFmtId")))
            xfs = styles.find("m:cellXfs", _NS)
            if xfs is not None:
                for i, xf in enumerate(xfs.findall("m:xf", _NS)):
                    fid = int(xf.get("numFmtId", "0"))
                    if fid in _BUILTIN_DATE_FORMATS or fid in custom:
                        self.date_styles.add(i)

    def rows(self, part: str):
        """Yield each row as a list of (text, is_date) cells, by column.  Rows are parsed
        one at a time, so memory does not grow with the sheet."""
        with self.zip.open(part) as sheet:
            for row in self._row_elements(sheet):
                yield self._cells(row)

    @staticmethod
    def _row_elements(sheet):
        main, data = f"{{{_NS['m']}}}", None
        for event, element in ET.iterparse(sheet, ("start", "end")):
            if event == "start" and data is None and element.tag == main + "sheetData":
                data = element
            elif event == "end" and data is not None and element.tag == main + "row":
                yield element
                data.clear()

    def _cells(self, row) -> list[tuple[str | None, bool]]:
        cells = {}
        for c in row.findall(_CELL):
            idx = _column_index(c.get("r")) if c.get("r") else len(cells)
            kind = c.get("t", "n")
            v = c.find(_VALUE)
            text, is_date = None, False
            if kind == "s" and v is not None:
                text = self.shared[int(v.text)]
            elif kind == "inlineStr":
                text = "".join([t.text or "" for t in c.iter(_TEXT)])
            elif kind in ("str", "e") and v is not None:
                text = v.text or ""
            elif kind == "b" and v is not None:
                text = "TRUE" if v.text == "1" else "FALSE"
            elif v is not None and v.text is not None:
                if int(c.get("s", "0")) in self.date_styles:
                    text, is_date = _serial_to_text(float(v.text), self.date1904), True
                else:
                    text = _number_text(v.text)
            cells[idx] = (text, is_date)
        width = max(cells) + 1 if cells else 0
        return [cells.get(i, (None, False)) for i in range(width)]


def in_pieces(contents: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Files given as ``path, content``, cut into consecutive rows of at most ``piece_bytes``."""
    last = F.floor(F.greatest(F.octet_length("content") - 1, F.lit(0)) / piece_bytes).cast("int")
    return contents.select("path", "content", F.explode(F.sequence(F.lit(0), last)).alias("piece")).select(
        "path", F.substring("content", F.col("piece") * piece_bytes + 1, F.lit(piece_bytes)).alias("content")
    )


def joined_pieces(batches: Iterator[pd.DataFrame], key: list[str]) -> Iterator[tuple[tuple, BinaryIO]]:
    """Each ``key`` with its file, joined on disk from the ``content`` of consecutive rows, so
    that memory does not grow with the file."""
    rows = (row for batch in batches for row in zip(zip(*[batch[name] for name in key]), batch["content"]))
    for at, pieces in groupby(rows, itemgetter(0)):
        with tempfile.TemporaryFile() as file:
            file.writelines(piece for _, piece in pieces)
            yield at, file


def single_sheet_files(content: bytes | BinaryIO) -> Iterator[tuple[int, BinaryIO]]:
    """For each sheet its position and a workbook that lists all sheets but holds only
    this one, so that different tasks can read the sheets.  Its file closes at the next."""
    book = _Book(content)
    common = {"xl/workbook.xml", "xl/_rels/workbook.xml.rels", "xl/sharedStrings.xml", "xl/styles.xml"}
    for position, (_, part) in enumerate(book.sheets):
        with tempfile.TemporaryFile() as single:
            with zipfile.ZipFile(single, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as z:
                for name in [*sorted(common & set(book.zip.namelist())), part]:
                    with book.zip.open(name) as source, z.open(name, "w", force_zip64=True) as target:
                        shutil.copyfileobj(source, target, 1 << 20)
            single.seek(0)
            yield position, single


def single_sheet_books(content: bytes) -> Iterator[tuple[int, bytes]]:
    """The workbooks of :func:`single_sheet_files` as bytes."""
    for position, single in single_sheet_files(content):
        yield position, single.read()


def workbook_pieces(path: str, content: bytes | BinaryIO, most_rows: int = PIECE_ROWS,
                    only: int | None = None) -> Iterator[pd.DataFrame]:
    """Rows of every sheet of one workbook, or of the one at position ``only``, bound to the
    price header by name, some at a time."""
    book = _Book(content)
    columns, out = [f.name for f in SHEET_ROW_SCHEMA.fields], []
    for index, (name, part) in enumerate(book.sheets):
        if only not in (None, index):
            continue
        rows = book.rows(part)
        header = next(rows, None)
        if header is None:
            continue
        names = [(h[0] or "").strip() for h in header]
        places = [names.index(col) if col in names else None for col in PRICE_HEADER]
        for cells in rows:
            store, product, price = [cells[i] if i is not None and i < len(cells) else (None, False) for i in places]
            out.append((path, name, index, store[0], product[0], price[0], store[1]))
            if len(out) == most_rows:
                yield pd.DataFrame(out, columns=columns)
                out = []
    yield pd.DataFrame(out, columns=columns)


def read_workbook(path: str, content: bytes) -> pd.DataFrame:
    """Rows of every sheet of one workbook, all at once."""
    return pd.concat(workbook_pieces(path, content), ignore_index=True)


def read_sheets(content: bytes) -> list[tuple[str, list[str], list[list[str | None]]]]:
    """Every sheet of a workbook as (name, header, rows of cell text)."""
    book = _Book(content)
    out = []
    for name, part in book.sheets:
        rows = book.rows(part)
        header = [h[0] for h in next(rows, [])]
        out.append((name, header, [[c[0] for c in r] for r in rows]))
    return out


def sheet_names(content: bytes | BinaryIO) -> list[str]:
    """Sheet names of a workbook, in workbook order."""
    return [name for name, _ in _Book(content).sheets]


def scan_workbook_sheets(spark: SparkSession, paths: list[str], root: str | None = None) -> DataFrame:
    """Every sheet row of many workbooks, as raw text cells.

    Each workbook is read by one task through ``mapInPandas``.  Numbers come
    back as their shortest decimal text (integers without a fraction) and
    date cells as ``YYYY-MM-DD 00:00:00`` with ``is_date`` true.  With
    ``root`` given, source paths are made relative to it.
    """
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    strip = None if root is None else root.rstrip("/") + "/"

    def parse(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rel = path
                if strip is not None:
                    rel = path.split(strip, 1)[-1] if strip in path else path
                yield from workbook_pieces(rel, content)

    return files.mapInPandas(parse, SHEET_ROW_SCHEMA)


def _cell(ref: str, value, date_style: int) -> str:
    if value is None:
        return ""
    kind = type(value)
    if kind is str:
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
    if kind is float:
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    if kind is int:
        return f'<c r="{ref}"><v>{value}</v></c>'
    if kind is bool:
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        return f'<c r="{ref}" s="{date_style}"><v>{(value - _EPOCH_1900).days}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(str(value))}</t></is></c>'


def _column_letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def workbook_bytes(sheets: list[tuple[str, list[str], Iterable[tuple]]]) -> bytes:
    """An .xlsx file as :func:`write_workbook` writes it."""
    buf = io.BytesIO()
    write_workbook(buf, sheets)
    return buf.getvalue()


def write_workbook(file: BinaryIO, sheets: list[tuple[str, list[str], Iterable[tuple]]]) -> None:
    """Write an .xlsx file holding ``(name, header, rows)`` sheets, row by row.

    Strings become inline strings, numbers numeric cells and dates date
    cells in the 1900 system; None leaves the cell empty.
    """
    write_row_elements(file, [(name, _written_rows(chain([header], rows))) for name, header, rows in sheets])


def _written_rows(rows: Iterable[tuple]) -> Iterator[str]:
    letters: list[str] = []
    for r, values in enumerate(rows, start=1):
        if len(values) > len(letters):
            letters = [_column_letters(c) for c in range(len(values))]
        cells = "".join([_cell(f"{letters[c]}{r}", v, DATE_STYLE) for c, v in enumerate(values)])
        yield f'<row r="{r}">{cells}</row>'


def write_row_elements(file: BinaryIO, sheets: list[tuple[str, Iterable[str]]]) -> None:
    """Write an .xlsx file from ``(name, text)`` sheets, where the pieces of text join to the
    sheet's ``row`` elements.  Cells of style ``DATE_STYLE`` show dates."""
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as z:
        overrides = "".join(
            f'<Override PartName="/xl/worksheets/sheet{i + 1}.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            for i in range(len(sheets))
        )
        z.writestr("[Content_Types].xml", (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            '<Override PartName="/xl/styles.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
            f"{overrides}</Types>"))
        z.writestr("_rels/.rels", (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
            'officeDocument" Target="xl/workbook.xml"/></Relationships>'))
        sheet_xml = "".join(
            f'<sheet name="{escape(name)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (name, _) in enumerate(sheets)
        )
        z.writestr("xl/workbook.xml", (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<workbook xmlns="{_NS["m"]}" xmlns:r="{_NS["r"]}"><sheets>{sheet_xml}</sheets></workbook>'))
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
            f'relationships/worksheet" Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(sheets))
        )
        styles_id = len(sheets) + 1
        rels += (f'<Relationship Id="rId{styles_id}" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
                 'relationships/styles" Target="styles.xml"/>')
        z.writestr("xl/_rels/workbook.xml.rels", (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>'))
        z.writestr("xl/styles.xml", (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<styleSheet xmlns="{_NS["m"]}">'
            '<numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy-mm-dd"/></numFmts>'
            '<fonts count="1"><font/></fonts><fills count="1"><fill/></fills><borders count="1"><border/></borders>'
            '<cellStyleXfs count="1"><xf/></cellStyleXfs>'
            '<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="164" applyNumberFormat="1"/></cellXfs>'
            '</styleSheet>'))
        for i, (_, rows) in enumerate(sheets):
            with (
                z.open(f"xl/worksheets/sheet{i + 1}.xml", "w", force_zip64=True) as part,
                io.TextIOWrapper(part, "utf-8", newline="") as sheet,
            ):
                sheet.write('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                            f'<worksheet xmlns="{_NS["m"]}"><sheetData>')
                sheet.writelines(rows)
                sheet.write("</sheetData></worksheet>")
