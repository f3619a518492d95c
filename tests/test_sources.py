"""File profiles and readers on hand-made files of every dialect.

All file contents below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from pricebook.sources.dimensions import read_store_csv

def _key(row):
    return tuple((v is None, "" if v is None else v) for v in row)


LISTING = "path string, length bigint, modified timestamp_ntz, head binary, sheet_names array<string>"
NOW = dt.datetime(2020, 1, 1)


def listing(spark, heads):
    return spark.createDataFrame([(p, len(h), NOW, h, None) for p, h in heads.items()], LISTING)


def test_store_csv_types(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="stores-"), "sucursal.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('id,comercio,latitud,nombre\n9-1-688,9,-34.6,"Café, centro"\n1-1-12,1,,\n'
                 '0042,10,0.0,"dos\nlíneas"\n')
    df = read_store_csv(spark, path)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("id", "string"), ("comercio", "bigint"), ("latitud", "double"), ("nombre", "string")]
    rows = {r["id"]: r for r in df.collect()}
    assert rows["0042"]["nombre"] == "dos\nlíneas" and rows["9-1-688"]["nombre"] == "Café, centro"
    assert rows["1-1-12"]["nombre"] is None and rows["1-1-12"]["latitud"] is None
    assert df.where(F.col("id") == "0042").count() == 1


def test_drop_root_to_current_prices(spark):
    """Files of every format under a drop root read, ingested and consolidated."""
    from pricebook.operators.consolidate import latest_price
    from pricebook.operators.ingest import ingest
    from pricebook.sources.drop_folder import read_drop_folder
    from pricebook.sources.workbooks import workbook_bytes

    root = tempfile.mkdtemp(prefix="root-")
    folder = os.path.join(root, "setup", "precios")
    os.makedirs(os.path.join(folder, "old"))
    with open(os.path.join(folder, "p_20200406.csv"), "w", encoding="utf-8") as fh:
        fh.write("sucursal_id,producto_id,precio\n9-1-688,2288,10\n9-1-688,3,5\n")
    with open(os.path.join(folder, "p_20200413.txt"), "wb") as fh:
        fh.write("sucursal_id|producto_id|precio|descripción\n9-1-688|2288|12|Café\n".encode("iso-8859-1"))
    with open(os.path.join(folder, "p_20200420.json"), "w", encoding="utf-8") as fh:
        json.dump({"sucursal_id": {"0": "9-1-688"}, "producto_id": {"0": "3"}, "precio": {"0": "n/d"}}, fh)
    with open(os.path.join(folder, "book.xlsx"), "wb") as fh:
        fh.write(workbook_bytes([("semana_20200427", ["sucursal_id", "producto_id", "precio"],
                                  [(dt.date(2012, 1, 1), 7790000000001, 7.5)])]))
    with open(os.path.join(folder, "old", "p_20200101.csv"), "w", encoding="utf-8") as fh:
        fh.write("sucursal_id,producto_id,precio\n9-1-688,2288,1\n")
    read = read_drop_folder(spark, root, "setup/precios/")
    assert read.rows.count() == 5
    prices = latest_price(ingest(read.rows, read.files, "setup/precios/").observations)
    assert sorted(tuple(r) for r in prices.collect()) == [
        ("1-1-2012", "7790000000001", 7.5, dt.date(2020, 4, 27)),
        ("9-1-688", "0000000000003", 5.0, dt.date(2020, 4, 6)),
        ("9-1-688", "0000000002288", 12.0, dt.date(2020, 4, 13)),
    ]


def test_all_formats_give_the_same_observations(spark):
    """One made-up snapshot delivered in every format cleans to the same rows."""
    from pricebook.operators.ingest import ingest
    from pricebook.sources.drop_folder import read_drop_folder
    from pricebook.sources.workbooks import workbook_bytes

    cells = [("9-1-688", "2288", "10.50"), ("9-1-688", "7790000000001.0", "n/d"), ("1-1-12", "", "3"),
             ("9-3-5218", "10-1-7790000000002", "-3"), ("9-3-5218", "abc", "1e2")]
    root = tempfile.mkdtemp(prefix="formats-")
    folder = os.path.join(root, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "a_20200106.csv"), "w", encoding="utf-8") as fh:
        fh.write("sucursal_id,producto_id,precio\n" + "".join(f"{s},{p},{x}\n" for s, p, x in cells))
    with open(os.path.join(folder, "b_20200113.txt"), "wb") as fh:
        text = "sucursal_id|producto_id|precio|descripción\n" + "".join(f"{s}|{p}|{x}|Té\n" for s, p, x in cells)
        fh.write(text.encode("iso-8859-1"))
    with open(os.path.join(folder, "c_20200120.json"), "w", encoding="utf-8") as fh:
        json.dump([{"sucursal_id": s, "producto_id": p, "precio": x} for s, p, x in cells], fh)
    with open(os.path.join(folder, "d_20200127.json"), "w", encoding="utf-8") as fh:
        json.dump({k: {str(i): c[j] for i, c in enumerate(cells)}
                   for j, k in enumerate(["sucursal_id", "producto_id", "precio"])}, fh)

    def numeric(text):
        try:
            value = float(text)
        except ValueError:
            return text or None
        return int(value) if value.is_integer() and "e" not in text else value

    with open(os.path.join(folder, "e.xlsx"), "wb") as fh:
        fh.write(workbook_bytes([("semana_20200203", ["sucursal_id", "producto_id", "precio"],
                                  [(s, numeric(p), numeric(x)) for s, p, x in cells])]))
    read = read_drop_folder(spark, root, "in/")
    obs = ingest(read.rows, read.files, "in/").observations
    per_date = {}
    for r in obs.collect():
        per_date.setdefault(r["snapshot_date"], []).append((r["store_id"], r["product_id"], r["price"]))
    assert len(per_date) == 5
    versions = [sorted(v, key=_key) for v in per_date.values()]
    assert all(v == versions[0] for v in versions)
    assert ("9-1-688", "0000000002288", 10.5) in versions[0] and ("1-1-12", "0000000000000", 3.0) in versions[0]


def _hand_made_workbook(date1904: bool) -> bytes:
    """A workbook laid out like spreadsheet software writes it: shared
    strings, a built-in date style, a sparse row and columns out of order."""
    import io
    import zipfile

    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared = ["precio", "sucursal_id", "producto_id", "9-1-688", "abc"]
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{main}" xmlns:r="{rel}"><workbookPr date1904="{int(date1904)}"/>'
                   '<sheets><sheet name="Resumen" sheetId="7" r:id="rId9"/>'
                   '<sheet name="semana_20200518" sheetId="3" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId9" Type="ws" Target="worksheets/a.xml"/>'
                   '<Relationship Id="rId2" Type="ws" Target="/xl/worksheets/b.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">' + "".join(
            f"<si><t>{t}</t></si>" if t != "abc" else "<si><r><t>a</t></r><r><t>bc</t></r></si>" for t in shared)
            + "</sst>")
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{main}"><cellXfs count="2"><xf numFmtId="0"/>'
                                    '<xf numFmtId="14"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/a.xml", f'<worksheet xmlns="{main}"><sheetData/></worksheet>')
        serial = 38361 - (1462 if date1904 else 0)
        z.writestr("xl/worksheets/b.xml", (
            f'<worksheet xmlns="{main}"><sheetData>'
            '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
            '<row r="2"><c r="A2"><v>12.5</v></c><c r="B2" t="s"><v>3</v></c><c r="C2"><v>7790000000001</v></c></row>'
            f'<row r="4"><c r="B4" s="1"><v>{serial}</v></c><c r="C4" t="s"><v>4</v></c></row>'
            '</sheetData></worksheet>'))
    return buf.getvalue()


def test_workbook_reader_handles_spreadsheet_layout(spark):
    from pricebook.sources.workbooks import read_workbook

    for date1904 in (False, True):
        rows = read_workbook("x.xlsx", _hand_made_workbook(date1904))
        got = [tuple(r) for r in rows.itertuples(index=False)]
        assert got == [
            ("x.xlsx", "semana_20200518", 1, "9-1-688", "7790000000001", "12.5", False),
            ("x.xlsx", "semana_20200518", 1, "2005-01-09 00:00:00", "abc", None, True),
        ]
