"""Reading a folder of price files, some of them damaged.  All files are made up."""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import random
import tempfile
import tracemalloc
import zipfile

import pandas as pd
import pytest

from pricebook.operators.consolidate import latest_price
from pricebook.operators.ingest import ingest
from pricebook.plans.folder_loads import load_drop_folder, price_file_report
from pricebook.sources.drop_folder import read_drop_folder
from pricebook.sources.workbooks import (
    PIECE_ROWS, in_pieces, joined_pieces, single_sheet_books, single_sheet_files, workbook_bytes, workbook_pieces,
)

HEADER = "sucursal_id,producto_id,precio\n"
BOOK = workbook_bytes([("semana_20200518", ["sucursal_id", "producto_id", "precio"], [("9-1-688", 8, 2.5)] * 3), ("Resumen", ["x"], [])])
DOCUMENT = json.dumps({"precio": ["3", None], "sucursal_id": ["9-1-688", "9-1-688"], "producto_id": ["7", "6"]}).encode()
FILES = {
    "only header_20200106.csv": HEADER.encode(),
    "late accent_20200113.csv": (HEADER + "9-1-688,1,5\n" * 300 + "ñ-1-1,1,6\n").encode(),
    "latin_20200120.txt": ("sucursal_id|producto_id|precio|descripción\n" + "9-1-688|1|7|té\n" * 40 + "|||\n").encode("latin-1"),
    "wide_20200127.csv": "﻿".encode("utf-16-le") + "precio,sucursal_id,producto_id\r\n8,ñ-1-1,1\r\n".encode("utf-16-le"),
    "index [1]_20200203.CSV": (HEADER + "0,9-1-688,1,9\n1,9-1-688,2,10\n").encode(),
    "100% & más_20200210.json": b'\xef\xbb\xbf[{"sucursal_id": "9-1-688", "precio": "11", "producto_id": "1"}]',
    "columns_20200217.json": DOCUMENT, "zz columns_20200217.json": DOCUMENT[: len(DOCUMENT) // 2],
    "zz list_20200210.json": b'[{"sucursal_id": "9-1-688", "precio": "99", "producto_id": "1"}, {"sucur',
    "book.xlsx": BOOK, "zz book.xlsx": BOOK[: len(BOOK) // 2], "zzz.xlsm": b"no workbook", "undated.csv": (HEADER + "1,2,3\n").encode(),
    "empty_20200224.csv": b"", "empty_20200224.json": b"", "notes.md": b"prices of the week",
}
REPORT = {
    "only header_20200106.csv": ("read", 0), "late accent_20200113.csv": ("read", 301), "latin_20200120.txt": ("read", 41),
    "wide_20200127.csv": ("read", 1), "index [1]_20200203.CSV": ("read", 2), "100% & más_20200210.json": ("read", 1),
    "columns_20200217.json": ("read", 2), "zz columns_20200217.json": ("unreadable", None), "zz list_20200210.json": ("unreadable", None),
    "book.xlsx": ("read", 3), "zz book.xlsx": ("unreadable", None), "zzz.xlsm": ("unreadable", None), "undated.csv": ("undated", 1),
    "empty_20200224.csv": ("unreadable", None), "empty_20200224.json": ("unreadable", None), "notes.md": ("unknown_suffix", None),
}


@pytest.fixture(scope="module")
def root():
    root = tempfile.mkdtemp(prefix="drop folder-")
    os.makedirs(os.path.join(root, "in", "old"))
    for name, content in {**FILES, "old/p_20210101.csv": (HEADER + "9-1-688,1,1000\n").encode()}.items():
        with open(os.path.join(root, "in", name), "wb") as file:
            file.write(content)
    return root


def test_every_file_is_reported_by_itself(spark, root):
    report = {row.path: (row.status, row.n_rows) for row in price_file_report(spark, root, "in/").collect()}
    assert report == {f"in/{name}": found for name, found in REPORT.items()}


def test_damaged_files_cost_no_price(spark, root):
    read = read_drop_folder(spark, root, "in/")
    history = ingest(read.rows, read.files.where("readable"), "in/").observations.where("price is not null").distinct()
    got = {(row.snapshot_date, row.store_id, int(row.product_id), row.price) for row in history.collect()}
    day = lambda month, day: dt.date(2020, month, day)
    assert got == {
        (day(1, 13), "9-1-688", 1, 5.0), (day(1, 13), "ñ-1-1", 1, 6.0), (day(1, 20), "9-1-688", 1, 7.0),
        (day(1, 27), "ñ-1-1", 1, 8.0), (day(2, 3), "9-1-688", 1, 9.0), (day(2, 3), "9-1-688", 2, 10.0),
        (day(2, 10), "9-1-688", 1, 11.0), (day(2, 17), "9-1-688", 7, 3.0), (day(5, 18), "9-1-688", 8, 2.5),
    }


def test_load_from_files(spark, root, scratch_dir):
    stores, products, out = (os.path.join(tempfile.mkdtemp(dir=scratch_dir), name) for name in ("s.csv", "p.parquet", "out"))
    with open(stores, "w") as file:
        file.write("id,nombre\n9-1-688,Centro\n")
    spark.createDataFrame([("1", "x")], "id string, nombre string").write.parquet(products)
    prices = load_drop_folder(spark, root, stores, products, out, "in/")
    read = read_drop_folder(spark, root, "in/")
    expected = latest_price(ingest(read.rows, read.files.where("readable"), "in/").observations)
    assert sorted(map(tuple, prices.collect())) == sorted(map(tuple, expected.collect())) and prices.count() == 5
    skipped = {row.path[3:]: row.reason for row in spark.table("skipped_files").collect()}
    assert skipped == {name: status for name, (status, _) in REPORT.items() if status != "read"}
    assert spark.table("stores").first().nombre == "Centro" and spark.table("products").count() == 1


def test_folder_without_files(spark):
    root = tempfile.mkdtemp(prefix="none-")
    os.makedirs(os.path.join(root, "in"))
    assert price_file_report(spark, root, "in/").count() == 0


def test_workbook_rows_come_some_at_a_time():
    rows = [("9-1-688", n, 1) for n in range(25)]
    book = workbook_bytes([("a_20200106", ["sucursal_id", "producto_id", "precio"], iter(rows)), ("b", ["x"], [])])
    pieces = list(workbook_pieces("p", book, most_rows=10))
    assert [len(piece) for piece in pieces] == [10, 10, 5]
    assert [product for piece in pieces for product in piece["producto_id"]] == [str(n) for n in range(25)]


def test_workbook_damaged_behind_many_rows_adds_none(spark):
    root, changed = tempfile.mkdtemp(prefix="late damage-"), io.BytesIO()
    os.makedirs(os.path.join(root, "in"))
    whole = workbook_bytes([("a_20200106", ["sucursal_id", "producto_id", "precio"], [("9-1-688", 1, 1)] * (PIECE_ROWS + 5))])
    # Cut on purpose: the sheet ends in the middle of its last row.
    with zipfile.ZipFile(io.BytesIO(whole)) as source, zipfile.ZipFile(changed, "w") as target:
        for name in source.namelist():
            target.writestr(name, source.read(name)[: -60 if "sheet1" in name else None])
    with open(os.path.join(root, "in", "book.xlsx"), "wb") as file:
        file.write(changed.getvalue())
    read = read_drop_folder(spark, root, "in/")
    assert read.rows.count() == 0 and [row.readable for row in read.files.collect()] == [False]


def test_sheets_of_a_workbook_can_be_read_apart():
    header = ["sucursal_id", "producto_id", "precio"]
    book = workbook_bytes([("a_20200106", header, [("9-1-688", 1, 2.5)] * 2), ("b_20200113", header, [(None, None, None), ("x & y", 3, None)])])
    singles = list(single_sheet_books(book))
    apart = [row for at, single in singles for piece in workbook_pieces("p", single, only=at) for row in piece.itertuples(index=False, name=None)]
    assert [at for at, _ in singles] == [0, 1] and len(apart) == 4
    assert repr(apart) == repr([row for piece in workbook_pieces("p", book) for row in piece.itertuples(index=False, name=None)])
    with zipfile.ZipFile(io.BytesIO(singles[1][1])) as second:
        assert [name for name in second.namelist() if "sheets/" in name] == ["xl/worksheets/sheet2.xml"]


def test_files_are_cut_and_joined_without_loss(spark):
    files = {"a": bytes(range(256)) * 3, "b": b"", "c": b"x" * 100, "d": b"y" * 101}
    pieces = in_pieces(spark.createDataFrame(list(files.items()), "path string, content binary").coalesce(1), 100).toPandas()
    assert pieces["content"].map(len).max() == 100 and len(pieces) == 8 + 1 + 1 + 2
    assert {path: file.seek(0) or file.read() for (path,), file in joined_pieces(iter([pieces[:5], pieces[5:]]), ["path"])} == files


def test_parting_a_workbook_needs_less_memory_than_its_bytes():
    # Random digits, which hardly shrink.
    texts = ((random.randbytes(4000).hex(), 1, 1) for _ in range(4000))
    book = workbook_bytes([("a_20200106", ["sucursal_id", "producto_id", "precio"], texts)])
    batches = (pd.DataFrame({"path": ["p"], "content": [book[at:at + 100_000]]}) for at in range(0, len(book), 100_000))
    tracemalloc.start()
    try:
        singles = [at for _, file in joined_pieces(batches, ["path"]) for at, _ in single_sheet_files(file)]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert singles == [0] and peak < len(book) / 2
