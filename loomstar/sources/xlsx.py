"""A minimal XLSX reader for worksheet rows, run inside Spark tasks.

Only the standard library is used (zipfile and ElementTree), so the module can be shipped to
executors by value. It reads the first sheet in workbook order: cell A1 is the title, row 2
the headers, later rows the data. Values are raw: text as stored, numbers as their shortest
decimal text with whole numbers written without '.0', booleans as 'true' / 'false'.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections import Counter
import xml.etree.ElementTree as ET
from decimal import Decimal

_NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_NS_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"^([A-Za-z]+)([0-9]+)$")


def number_text(value: float) -> str:
    """A number as JavaScript's String(n) writes it: shortest round-trip digits."""
    if value != value:
        return "NaN"
    if value in (float("inf"), float("-inf")):
        return "Infinity" if value > 0 else "-Infinity"
    if value == 0:
        return "0"
    sign, digits, exp = Decimal(repr(value)).as_tuple()
    s = "".join(map(str, digits)).rstrip("0") or "0"
    exp += len("".join(map(str, digits))) - len(s)
    k = len(s)
    n = k + exp
    if k <= n <= 21:
        out = s + "0" * (n - k)
    elif 0 < n <= 21:
        out = s[:n] + "." + s[n:]
    elif -6 < n <= 0:
        out = "0." + "0" * (-n) + s
    else:
        e = n - 1
        out = s[0] + ("." + s[1:] if k > 1 else "") + "e" + ("+" if e > 0 else "-") + str(abs(e))
    return ("-" if sign else "") + out


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(elem) -> str:
    """Text of a string item: its own <t>, or the <t> of each rich-text run; phonetic runs skipped."""
    parts = []
    for child in elem:
        if child.tag == f"{_NS_MAIN}t":
            parts.append(child.text or "")
        elif child.tag == f"{_NS_MAIN}r":
            t = child.find(f"{_NS_MAIN}t")
            if t is not None:
                parts.append(t.text or "")
    return "".join(parts)


def _first_sheet_path(zf: zipfile.ZipFile) -> str | None:
    names = set(zf.namelist())
    if "xl/workbook.xml" not in names:
        return None
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = wb.find(f"{_NS_MAIN}sheets")
    if sheets is None or len(sheets) == 0:
        return None
    rid = sheets[0].get(f"{_NS_REL}id")
    target = None
    if "xl/_rels/workbook.xml.rels" in names and rid:
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(f"{_NS_PKG}Relationship"):
            if rel.get("Id") == rid:
                target = rel.get("Target")
                break
    if target is None:
        target = "worksheets/sheet1.xml"
    path = target.lstrip("/") if target.startswith("/") else "xl/" + target
    return path if path in names else None


def _cell_value(c, shared: list[str]):
    t = c.get("t", "n")
    if t == "inlineStr":
        is_elem = c.find(f"{_NS_MAIN}is")
        return _text_of(is_elem) if is_elem is not None else None
    v = c.find(f"{_NS_MAIN}v")
    if v is None or v.text is None:
        return None
    if t == "s":
        idx = int(v.text)
        return shared[idx] if 0 <= idx < len(shared) else None
    if t in ("str", "e"):
        return v.text
    if t == "b":
        return "true" if v.text.strip() in ("1", "true") else "false"
    try:
        return number_text(float(v.text))
    except ValueError:
        return v.text


def header_names(texts: list[str | None]) -> list[str]:
    """A name for each column: its header, numbered from the second time that header stands there."""
    times: Counter[str] = Counter()
    names = []
    for text in texts:
        header = text or "__EMPTY"
        names.append(f"{header}_{times[header]}" if times[header] else header)
        times[header] += 1
    return names


def read_sheet(content: bytes):
    """(readable, title, rows) for a workbook, as _parse_sheet reads it.

    Bytes that can't be read as a workbook, for whatever reason (no archive, encrypted, damaged
    data, malformed cells), give (False, None, []), so that one bad file never stops the others.
    """
    try:
        return _parse_sheet(content)
    except (zipfile.BadZipFile, zlib.error, ET.ParseError, LookupError, ValueError, OSError, EOFError, RuntimeError, AttributeError, TypeError):
        return False, None, []


def _parse_sheet(content: bytes):
    """(readable, title, rows) for a workbook; rows are (row_no, [(header, value), ...]).
 Duplicate headers get '_1', '_2'; a column
    without a header is '__EMPTY' (then '__EMPTY_1'). Rows with no non-empty cell are skipped.
    """
    zf = zipfile.ZipFile(io.BytesIO(content))
    path = _first_sheet_path(zf)
    if path is None:
        return False, None, []
    shared: list[str] = []
    if "xl/sharedStrings.xml" in zf.namelist():
        sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in sst.iter(f"{_NS_MAIN}si")]
    sheet = ET.fromstring(zf.read(path))
    data = sheet.find(f"{_NS_MAIN}sheetData")
    grid: dict[int, dict[int, str]] = {}
    min_col, max_col = None, None
    if data is not None:
        next_row = 1
        for row in data.iter(f"{_NS_MAIN}row"):
            r = int(row.get("r")) if row.get("r") else next_row
            next_row = r + 1
            next_col = 0
            cells = grid.setdefault(r, {})
            for c in row.iter(f"{_NS_MAIN}c"):
                ref = c.get("r")
                m = _REF.match(ref) if ref else None
                col = _col_index(m.group(1)) if m else next_col
                next_col = col + 1
                value = _cell_value(c, shared)
                min_col = col if min_col is None else min(min_col, col)
                max_col = col if max_col is None else max(max_col, col)
                if value is not None:
                    cells[col] = value
    title = grid.get(1, {}).get(0)
    if title == "":
        title = None
    if min_col is None:
        return True, title, []
    columns = range(min_col, max_col + 1)
    headers = dict(zip(columns, header_names([grid.get(2, {}).get(c) for c in columns])))
    rows = []
    for r in sorted(k for k in grid if k >= 3):
        cells = [(headers[c], v) for c, v in sorted(grid[r].items()) if v != "" and c in headers]
        if cells:
            rows.append((r, cells))
    return True, title, rows


def scan_batches(batches, key_field: str):
    """mapInArrow body: (key, content) batches -> one 'file' line per input and one per data row."""
    import pyarrow as pa

    cell_type = pa.list_(pa.struct([("header", pa.string()), ("value", pa.string())]))
    schema = pa.schema(
        [
            ("file_no", pa.int64()),
            (key_field, pa.string()),
            ("kind", pa.string()),
            ("readable", pa.bool_()),
            ("title", pa.string()),
            ("data_rows", pa.int64()),
            ("row_no", pa.int64()),
            ("cells", cell_type),
        ]
    )
    for batch in batches:
        cols = batch.to_pydict()
        out = {name: [] for name in schema.names}
        for file_no, key, content in zip(cols["file_no"], cols[key_field], cols["content"]):
            readable, title, rows = read_sheet(content) if content else (False, None, [])
            for name, value in (
                ("file_no", file_no), (key_field, key), ("kind", "file"), ("readable", readable), ("title", title),
                ("data_rows", len(rows) if readable else None), ("row_no", None), ("cells", None),
            ):
                out[name].append(value)
            for row_no, cells in rows:
                for name, value in (
                    ("file_no", file_no), (key_field, key), ("kind", "row"), ("readable", True), ("title", title),
                    ("data_rows", None), ("row_no", row_no), ("cells", [{"header": h, "value": v} for h, v in cells]),
                ):
                    out[name].append(value)
        yield pa.RecordBatch.from_pydict(out, schema=schema)
