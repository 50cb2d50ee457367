"""Workbook (.xlsx) source and sink with plain cell values: no styles or formulas.

Reading: Spark's ``binaryFile`` source lists and loads the workbooks of a folder, and each
executor unpacks its files (``zipfile`` + ``xml.etree``) inside ``mapInPandas``, so
workbooks are read in parallel. Cell text comes from inline or shared strings.

Writing: rows are range-partitioned and sorted by the caller's key, and each task writes
one workbook of its sorted slice, so output order follows the part number. A sheet holds at
most ``MAX_SHEET_ROWS`` rows, which bounds what one task writes. Workbooks are written
with Python file I/O on the executors, so the output folder must be a path every executor
can write (a shared mount).
"""

from __future__ import annotations

import io
import os
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_SHEET_ROWS = 1_048_575
NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}


def column_number(ref: str) -> int:
    """1-based column number of a cell reference such as 'B12'."""
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n


def column_letters(n: int) -> str:
    out = ""
    while n:
        n, r = divmod(n - 1, 26)
        out = chr(65 + r) + out
    return out


def sheet_rows(content: bytes) -> list[tuple[int, dict[int, str]]]:
    """(row number, {column number: text}) for the first sheet of a workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in book.namelist():
            root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")))
        sheet = sorted(n for n in book.namelist() if n.startswith("xl/worksheets/sheet"))[0]
        root = ElementTree.fromstring(book.read(sheet))
    rows = []
    for row in root.iter(f"{{{NS['m']}}}row"):
        cells = {}
        for c in row.findall("m:c", NS):
            kind = c.get("t")
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{NS['m']}}}t"))
            else:
                v = c.find("m:v", NS)
                if v is None:
                    continue
                text = shared[int(v.text)] if kind == "s" else (v.text or "")
            cells[column_number(c.get("r", "A"))] = text
        rows.append((int(row.get("r")), cells))
    return rows


def read_workbooks(spark: SparkSession, folder: str, columns: list[str], first_row: int = 2) -> DataFrame:
    """``(file_name, row_no, *columns)`` from the first sheet of every workbook in ``folder``.

    Rows before ``first_row`` (the header) are skipped; a missing cell reads as NULL.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder).select("path", "content")
    schema = "file_name string, row_no bigint, " + ", ".join(f"{c} string" for c in columns)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                name = os.path.basename(path)
                for row_no, cells in sheet_rows(bytes(content)):
                    if row_no < first_row:
                        continue
                    out.append([name, row_no, *[cells.get(i + 1) for i in range(len(columns))]])
            yield pd.DataFrame(out, columns=["file_name", "row_no", *columns])

    return files.mapInPandas(parse, schema)


def _cell(ref: str, value) -> str:
    if value is None or (isinstance(value, float) and pd.isna(value)):
        return ""
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return f'<c r="{ref}"><v>{value}</v></c>'
    text = escape(str(value))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def workbook_bytes(header: list[str], rows: list[tuple], row_numbers: list[int] | None = None) -> bytes:
    """A one-sheet workbook: the header in row 1, then one row per tuple."""
    lines = []
    head = "".join(_cell(f"{column_letters(i + 1)}1", h) for i, h in enumerate(header))
    lines.append(f'<row r="1">{head}</row>')
    for k, row in enumerate(rows):
        r = row_numbers[k] if row_numbers else k + 2
        cells = "".join(_cell(f"{column_letters(i + 1)}{r}", v) for i, v in enumerate(row))
        lines.append(f'<row r="{r}">{cells}</row>')
    sheet = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        f'<worksheet xmlns="{NS["m"]}"><sheetData>{"".join(lines)}</sheetData></worksheet>'
    )
    parts = {
        "[Content_Types].xml": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            '<Override PartName="/xl/worksheets/sheet1.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            "</Types>"
        ),
        "_rels/.rels": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
            'officeDocument" Target="xl/workbook.xml"/></Relationships>'
        ),
        "xl/workbook.xml": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<workbook xmlns="{NS["m"]}" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
            'worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
        ),
        "xl/worksheets/sheet1.xml": sheet,
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as book:
        for name, text in parts.items():
            book.writestr(name, text)
    return buf.getvalue()


def local_path(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


def write_sorted_workbooks(df: DataFrame, folder: str, sort_cols: list[str], header: list[str]) -> DataFrame:
    """Write ``df`` sorted by ``sort_cols`` as workbooks ``part-NNNNN.xlsx`` in ``folder``.

    Returns a manifest ``(file, rows)``. Parts follow the global sort order.
    """
    rows = df.count()
    parts = max(1, -(-rows // MAX_SHEET_ROWS))
    ordered = df.repartitionByRange(parts, *sort_cols).sortWithinPartitions(*sort_cols)
    target = local_path(folder)
    cols = df.columns

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        frames = list(batches)
        data = pd.concat(frames) if frames else pd.DataFrame(columns=cols)
        part = TaskContext.get().partitionId()
        name = f"part-{part:05d}.xlsx"
        records = [tuple(None if pd.isna(v) else v for v in rec) for rec in data[cols].itertuples(index=False)]
        os.makedirs(target, exist_ok=True)
        with open(os.path.join(target, name), "wb") as fh:
            fh.write(workbook_bytes(header, records))
        yield pd.DataFrame({"file": [name], "rows": [len(records)]})

    return ordered.select(*cols).mapInPandas(write, "file string, rows bigint")


def write_workbook_per_group(df: DataFrame, folder: str, group: str, columns: list[str], header: list[str], row_col: str) -> DataFrame:
    """One workbook per value of ``group`` (file name = the value), cells at ``row_col`` rows."""
    target = local_path(folder)

    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(row_col)
        name = str(pdf[group].iloc[0])
        records = [tuple(None if pd.isna(v) else v for v in rec) for rec in pdf[columns].itertuples(index=False)]
        os.makedirs(target, exist_ok=True)
        with open(os.path.join(target, name), "wb") as fh:
            fh.write(workbook_bytes(header, records, [int(r) for r in pdf[row_col]]))
        return pd.DataFrame({"file": [name], "rows": [len(records)]})

    return df.groupBy(group).applyInPandas(write, "file string, rows bigint")


def manifest_done(manifest: DataFrame) -> int:
    """Run a write manifest and return the number of rows written."""
    return int(manifest.agg(F.sum("rows")).first()[0] or 0)
