"""Cells of HTML tables in stored pages, parsed in parallel per page."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

CELL_SCHEMA = "page_id long, table_no int, row_no int, col_no int, is_header boolean, value string"
_WS = re.compile(r"\s+")


class _TableCells(HTMLParser):
    """Collects (table, row, col, is_header, text) for every table cell; a cell
    belongs to the innermost open table, and ``line_break`` stands for each ``<br>``."""

    def __init__(self, line_break: str = ""):
        super().__init__(convert_charrefs=True)
        self.line_break = line_break
        self.cells = []
        self.tables = 0
        self.last_row = {}
        self.stack = []

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.stack.append({"no": self.tables, "row": -1, "col": -1, "cell": None})
            self.tables += 1
        elif not self.stack:
            return
        elif tag == "br":
            self.handle_data(self.line_break)
        elif tag == "tr":
            t = self.stack[-1]
            self._close_cell(t)
            t["row"] += 1
            t["col"] = -1
            self.last_row[t["no"]] = t["row"]
        elif tag in ("td", "th"):
            t = self.stack[-1]
            self._close_cell(t)
            if t["row"] < 0:
                t["row"] = 0
            t["col"] += 1
            t["cell"] = {"header": tag == "th", "text": []}

    def handle_endtag(self, tag):
        if not self.stack:
            return
        if tag in ("td", "th", "tr"):
            self._close_cell(self.stack[-1])
        elif tag == "table":
            self._close_cell(self.stack[-1])
            self.stack.pop()

    def handle_data(self, data):
        for t in self.stack:
            if t["cell"] is not None:
                t["cell"]["text"].append(data)

    def _close_cell(self, t):
        c = t["cell"]
        if c is not None:
            text = _WS.sub(" ", "".join(c["text"])).strip()
            self.cells.append((t["no"], t["row"], t["col"], c["header"], text))
            t["cell"] = None

    def close(self):
        super().close()
        while self.stack:
            self._close_cell(self.stack.pop())


def parse_cells(page: str | None) -> list[tuple]:
    if not page:
        return []
    p = _TableCells()
    p.feed(page)
    p.close()
    return p.cells


def html_tables(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", index: int | None = None) -> DataFrame:
    """One row per cell of each ``<table>`` (or only the ``index``-th, from 0)."""

    def run(batches):
        for pdf in batches:
            rows = []
            for pid, doc in zip(pdf[id_col], pdf[html_col]):
                for t, r, c, h, v in parse_cells(doc):
                    if index is None or t == index:
                        rows.append((pid, t, r, c, h, v))
            yield pd.DataFrame(rows, columns=["page_id", "table_no", "row_no", "col_no", "is_header", "value"])

    return pages.select(id_col, html_col).mapInPandas(run, CELL_SCHEMA)


def parse_records(page: str | None, index: int, fields: dict[str, str]) -> list[dict]:
    """Rows of the ``index``-th table (from 0) below its header row, each with its
    ``row_no`` (from 1) and the text of the columns headed as ``fields`` says, in any case.
    Missing columns and cells are None; of equal headers the first counts."""
    if not page:
        return []
    p = _TableCells(line_break=" ")
    p.feed(page)
    p.close()
    cells = {(row, col): text for table, row, col, _, text in p.cells if table == index}
    columns = {}
    for (row, col), text in cells.items():
        if row == 0:
            columns.setdefault(text.lower(), col)
    return [{"row_no": row, **{name: cells.get((row, columns.get(header.lower()))) for name, header in fields.items()}}
            for row in range(1, p.last_row.get(index, 0) + 1)]


def html_records(pages: DataFrame, index: int, fields: dict[str, str], html_col: str = "html") -> DataFrame:
    """The records of one table of each page, as text, beside the page's other columns."""
    kept = [f for f in pages.schema.fields if f.name != html_col]
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept], "row_no int", *[f"`{n}` string" for n in fields]])

    def run(batches):
        for batch in batches:
            found = [(i, record) for i, page in enumerate(batch.column(html_col).to_pylist()) for record in parse_records(page, index, fields)]
            page_of = pa.array([i for i, _ in found], pa.int64())
            columns = {f.name: batch.column(f.name).take(page_of) for f in kept}
            columns["row_no"] = pa.array([record["row_no"] for _, record in found], pa.int32())
            columns |= {n: pa.array([record[n] for _, record in found], pa.string()) for n in fields}
            yield pa.RecordBatch.from_pydict(columns)

    return pages.mapInArrow(run, schema)
