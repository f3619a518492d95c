"""Queries without a SQL statement, checked against plain-Python versions."""

from __future__ import annotations

import codecs

import pytest
from pricebook.plans import price_queries
from tests.conftest import data_dir

BOMS = [(b"\xff\xfe\x00\x00", "UTF-32LE"), (b"\x00\x00\xfe\xff", "UTF-32BE"), (b"\xef\xbb\xbf", "UTF-8"),
        (b"\xff\xfe", "UTF-16LE"), (b"\xfe\xff", "UTF-16BE")]


def python_encoding(head: bytes):
    for mark, name in BOMS:
        if head.startswith(mark):
            return name, True, len(mark)
    try:
        codecs.getincrementaldecoder("utf-8")().decode(head, final=False)
        return "UTF-8", False, 0
    except UnicodeDecodeError:
        return "ISO-8859-1", False, 0


def split_outside_quotes(line: str, delimiter: str) -> list[str]:
    fields, current, quoted = [], "", False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == delimiter and not quoted:
            fields.append(current)
            current = ""
        else:
            current += ch
    fields.append(current)
    return fields


def python_profile(path: str, head: bytes):
    encoding, bom, skip = python_encoding(head)
    codec = {"UTF-16LE": "utf-16-le", "UTF-16BE": "utf-16-be", "UTF-32BE": "utf-32-be",
             "UTF-32LE": "utf-32-le"}.get(encoding, encoding.lower())
    text = head[skip:].decode(codec, errors="replace")
    lines = text.split("\n")
    first = lines[0].removesuffix("\r")
    delimiter = "|" if "|" in first else ","
    header = split_outside_quotes(first, delimiter)
    has_index = len(lines) >= 3 and len(split_outside_quotes(lines[1].removesuffix("\r"), delimiter)) == len(header) + 1
    return encoding, bom, delimiter, header, has_index


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_bonus_query_orders_the_store_by_price(spark, scale):
    d = data_dir(scale)
    got = [(r["product_id"], r["price"], r["price_rank"]) for r in price_queries.bonus_store_query(spark, d).collect()]
    store = [(r["product_id"], r["price"]) for r in price_queries.filter_by_store(spark, d).collect()]
    ranked = sorted(store, key=lambda t: (-t[1], t[0]))
    assert sorted(got, key=lambda t: t[2]) == [(p, price, i + 1) for i, (p, price) in enumerate(ranked)]
