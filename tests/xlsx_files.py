"""Tiny .xlsx files for the reader tests, written with a shared-strings table."""

from __future__ import annotations

import zipfile
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def write_xlsx(path: str, sheets: dict[str, dict[int, list[str | None]]]) -> None:
    """``sheets``: name -> {sheet row number: cells}. Rows left out are blank."""
    strings: list[str] = []
    index: dict[str, int] = {}

    def sid(text: str) -> int:
        if text not in index:
            index[text] = len(strings)
            strings.append(text)
        return index[text]

    parts = {}
    for n, (name, rows) in enumerate(sheets.items(), start=1):
        body = []
        for r in sorted(rows):
            cells = "".join(
                f'<c r="{_col(c)}{r}" t="s"><v>{sid(v)}</v></c>' for c, v in enumerate(rows[r]) if v is not None
            )
            body.append(f'<row r="{r}">{cells}</row>')
        parts[f"xl/worksheets/sheet{n}.xml"] = f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(body)}</sheetData></worksheet>'
    names = list(sheets)
    parts["xl/workbook.xml"] = (f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                                + "".join(f'<sheet name="{escape(s)}" sheetId="{i}" r:id="rId{i}"/>'
                                          for i, s in enumerate(names, start=1)) + "</sheets></workbook>")
    parts["xl/_rels/workbook.xml.rels"] = (f'<Relationships xmlns="{PKG}">' + "".join(
        f'<Relationship Id="rId{i}" Type="{REL}/worksheet" Target="/xl/worksheets/sheet{i}.xml"/>'
        for i in range(1, len(names) + 1)) + "</Relationships>")
    parts["xl/sharedStrings.xml"] = (f'<sst xmlns="{MAIN}">' + "".join(
        f"<si><t>{escape(s)}</t></si>" for s in strings) + "</sst>")
    parts["[Content_Types].xml"] = '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>'
    with zipfile.ZipFile(path, "w") as z:
        for name, xml in parts.items():
            z.writestr(name, xml)
