"""Sheets are read row by row, on a made-up workbook."""

import io
import tracemalloc
import zipfile

from quarry.sources.workbook import sheet_rows

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows: int) -> bytes:
    cells = "".join(f'<row r="{i}"><c r="A{i}"><v>{i}</v></c><c r="C{i}" t="inlineStr"><is><t>name {i}</t></is></c></row>'
                    for i in range(1, rows + 1))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}"><sheets><sheet name="s" r:id="a"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                                 '<Relationship Id="a" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{_MAIN}"><sheetData>{cells}</sheetData></worksheet>')
    return out.getvalue()


def test_memory_does_not_grow_with_the_sheet():
    data = workbook(20_000)
    tracemalloc.start()
    count = 0
    for count, row in enumerate(sheet_rows(data, "s"), start=1):
        assert row == [count, None, f"name {count}"]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == 20_000 and peak < 2_000_000
    assert list(sheet_rows(data, "other")) == []
