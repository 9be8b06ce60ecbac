"""Spreadsheet workbooks (.xlsx) read in parallel, one file per task.

A workbook is a zip of XML parts; the standard library is enough to read one
sheet's cells.  The first row of the sheet holds the headers; the other rows
are cast to the declared schema (a value that does not fit becomes NULL).  Numbers
are kept as written, so long ids and cents stay exact.  A date cell holds the number
of days since the end of 1899.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Day 0 of date cells, right from 1 March 1900 on.
DAY_ZERO = dt.datetime(1899, 12, 30)
ROWS_AT_ONCE = 10_000
_REF = re.compile(r"([A-Z]+)(\d+)")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_part(z: zipfile.ZipFile, sheet) -> str | None:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = wb.findall("m:sheets/m:sheet", _NS)
    if isinstance(sheet, int):
        if not 0 <= sheet - 1 < len(sheets):
            return None
        chosen = sheets[sheet - 1]
    else:
        found = [s for s in sheets if s.get("name") == sheet]
        if not found:
            return None
        chosen = found[0]
    rid = chosen.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return None


def _cells(row: ET.Element, shared: list[str]) -> list:
    values: dict[int, object] = {}
    for c in row.findall("m:c", _NS):
        idx = _col_index(_REF.match(c.get("r")).group(1)) if c.get("r") else len(values)
        kind = c.get("t")
        v = c.find("m:v", _NS)
        if kind == "s" and v is not None:
            values[idx] = shared[int(v.text)]
        elif kind == "inlineStr":
            values[idx] = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
        elif kind == "b" and v is not None:
            values[idx] = v.text == "1"
        elif v is not None and v.text is not None:
            values[idx] = v.text if kind in ("str", "d", "e") else Decimal(v.text)
    width = max(values) + 1 if values else 0
    return [values.get(i) for i in range(width)]


def sheet_rows(data: bytes, sheet=1) -> Iterator[list]:
    """Cell values of one sheet (by 1-based position or by name), row by row.  Only the
    row at hand is held, as a sheet takes many times its file's size when parsed."""
    z = zipfile.ZipFile(io.BytesIO(data))
    part = _sheet_part(z, sheet)
    if part is None:
        return
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
        for si in sst.findall("m:si", _NS):
            shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
    with z.open(part) as xml:
        rows = None
        for event, element in ET.iterparse(xml, events=("start", "end")):
            if event == "start" and element.tag == f"{{{_NS['m']}}}sheetData":
                rows = element
            elif event == "end" and rows is not None and element.tag == f"{{{_NS['m']}}}row":
                yield _cells(element, shared)
                rows.clear()


def _moment(value) -> dt.datetime:
    if isinstance(value, Decimal):
        return DAY_ZERO + dt.timedelta(seconds=round(value * 86400))
    return dt.datetime.fromisoformat(value)


def _convert(value, dtype: T.DataType):
    if value is None or value == "":
        return None
    try:
        if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
            number = Decimal(value)
            return int(number) if number == int(number) else None
        if isinstance(dtype, T.DecimalType):
            return Decimal(value).quantize(Decimal(1).scaleb(-dtype.scale), ROUND_HALF_UP)
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            return float(value)
        if isinstance(dtype, T.DateType):
            return _moment(value).date()
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            return _moment(value)
        if isinstance(dtype, T.BooleanType):
            return value if isinstance(value, bool) else str(value).lower() in ("true", "1", "yes")
        if isinstance(value, Decimal) and value == int(value):
            return str(int(value))
        return str(value)
    except (TypeError, ValueError, OverflowError, InvalidOperation):
        return None


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType | str, sheet=1) -> DataFrame:
    """Rows of one sheet from every ``.xlsx`` file under ``path`` as
    ``(source_file, <schema columns>)``; columns are matched to headers by name."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    fields = schema.fields
    out_schema = T.StructType([T.StructField("source_file", T.StringType())] + fields)

    def rows_of(name: str, content: bytes) -> Iterator[list]:
        rows = sheet_rows(content, sheet)
        pos = {str(h) if h is not None else "": i for i, h in enumerate(next(rows, []))}
        for r in rows:
            yield [name] + [_convert(r[pos[f.name]] if f.name in pos and pos[f.name] < len(r) else None, f.dataType)
                            for f in fields]

    def run(batches):
        for pdf in batches:
            for name, content in zip(pdf["path"], pdf["content"]):
                rows = rows_of(name, bytes(content))
                while part := list(islice(rows, ROWS_AT_ONCE)):
                    yield pd.DataFrame(part, columns=[f.name for f in out_schema.fields])

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    return files.mapInPandas(run, out_schema)
