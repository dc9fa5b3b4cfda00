"""Loading a folder of spreadsheet workbooks (.xlsx) as one table.

Each workbook's bytes are read with Spark's ``binaryFile`` source and decoded
on the executors (an .xlsx file is a zip of XML parts); the first sheet's
first row is the header. Cells come out in long form ``(path, row, column,
text)``, the header names across files form the (bounded) column list, and
one pivot builds the table. A column whose values all read as integers
becomes bigint, as numbers double, as True/False boolean; the rest stay text.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.text import NUMBER_PATTERN, full_match

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
#: Built-in number formats that show a date or a time.
DATE_FORMATS = {*range(14, 23), *range(45, 48)}
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
CELLS = 20_000  #: decoded cells after which a task hands them on


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Cell styles that show their number as a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    styles = ElementTree.fromstring(z.read("xl/styles.xml"))
    plain = lambda code: re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    own = {int(f.get("numFmtId")) for f in styles.findall("m:numFmts/m:numFmt", _NS) if re.search("[dmyh]", plain(f.get("formatCode")), re.I)}
    return {i for i, xf in enumerate(styles.findall("m:cellXfs/m:xf", _NS)) if int(xf.get("numFmtId", 0)) in DATE_FORMATS | own}


def _date_text(serial: str) -> str:
    """ISO text of a day number that counts from the end of 1899, with the time if there is one."""
    when = dt.datetime(1899, 12, 30) + dt.timedelta(seconds=round(float(serial) * 86400))
    return when.date().isoformat() if when.time() == dt.time() else when.isoformat(" ")


def first_sheet_cells(content: bytes) -> list[tuple[int, int, str]]:
    """(row, column, text) of every cell of the workbook's first sheet that holds neither nothing nor an error."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        sheet = book.find("m:sheets/m:sheet", _NS)
        rid = sheet.get(f"{{{_NS['r']}}}id")
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("rel:Relationship", _NS) if r.get("Id") == rid)
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in ElementTree.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS)]
        cells, dates = [], _date_styles(z)
        root = ElementTree.fromstring(z.read(path))
        for row in root.iter(f"{{{_NS['m']}}}row"):
            r = int(row.get("r"))
            for c in row.findall("m:c", _NS):
                kind = c.get("t")
                v = c.find("m:v", _NS)
                if kind == "s" and v is not None:
                    text = shared[int(v.text)]
                elif kind == "inlineStr":
                    text = _text(c.find("m:is", _NS))
                elif kind == "b" and v is not None:
                    text = "True" if v.text == "1" else "False"
                elif kind == "e":
                    continue
                elif v is not None:
                    text = _date_text(v.text) if kind in (None, "n") and int(c.get("s", 0)) in dates else v.text
                else:
                    continue
                cells.append((r, _column_index(c.get("r")), text))
        return cells


def _decode(batches):
    """Cells in frames of about ``CELLS`` rows, so a task never holds those of all its workbooks."""
    frame = lambda rows: pd.DataFrame(rows, columns=["path", "row", "col", "text", "error"])
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                for r, c, text in first_sheet_cells(bytes(content)):
                    out.append((path, r, c, text, None))
            except (zipfile.BadZipFile, KeyError, ElementTree.ParseError, StopIteration) as err:
                out.append((path, 0, 0, None, type(err).__name__))
            if len(out) >= CELLS:
                yield frame(out)
                out = []
        yield frame(out)


def workbook_cells(files: DataFrame) -> DataFrame:
    """Long form of the first sheet of every ``path, content`` row; unreadable files give one row with ``error``."""
    return files.select("path", "content").mapInPandas(_decode, "path string, row int, col int, text string, error string")


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """All workbooks of a folder as one table, see ``workbook_table``."""
    return workbook_table(spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder))


def workbook_table(files: DataFrame) -> DataFrame:
    """Workbooks given as ``path, content`` as one table: ``source_file`` plus one
    column per header name (files lacking a column have NULL there)."""
    cells = workbook_cells(files).where(F.col("error").isNull()).persist()
    header = cells.where(F.col("row") == 1).select("path", "col", F.col("text").alias("name"))
    names = [r["name"] for r in header.select("name").distinct().collect()]
    order = {r["name"]: r["c"] for r in header.groupBy("name").agg(F.min("col").alias("c")).collect()}
    names.sort(key=lambda n: (order[n], n))
    body = cells.where(F.col("row") > 1).join(header, ["path", "col"])
    wide = body.groupBy(F.col("path").alias("source_file"), "row").pivot("name", names).agg(F.first("text"))
    checks = []
    for i, n in enumerate(names):
        c = F.col(n)
        digits = full_match(c, INTEGER_PATTERN)
        fits = ~digits | c.try_cast("bigint").isNotNull()
        checks += [
            F.bool_and(c.isNull() | (digits & fits)).alias(f"i{i}"),
            F.bool_and(c.isNull() | (full_match(c, NUMBER_PATTERN) & fits)).alias(f"n{i}"),
            F.bool_and(c.isNull() | c.isin("True", "False")).alias(f"b{i}"),
        ]
    kinds = wide.agg(*checks).first().asDict() if names else {}
    cols = [F.col("source_file"), (F.col("row") - 1).alias("row_number")]
    for i, n in enumerate(names):
        c = F.col(n)
        if kinds.get(f"i{i}"):
            cols.append(c.cast("bigint").alias(n))
        elif kinds.get(f"n{i}"):
            cols.append(c.cast("double").alias(n))
        elif kinds.get(f"b{i}"):
            cols.append((c == "True").alias(n))
        else:
            cols.append(c)
    return wide.select(*cols)
