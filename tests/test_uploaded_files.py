"""Uploaded documents and files that are odd or broken. All records are made up for the tests."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest
from tablelens.sources import files, workbooks
from tablelens.sources.tables import read_table


def test_long_integers_keep_their_digits(spark):
    text = spark.createDataFrame([("12345678901234567890", "1", "2.5"), ("7", "2", None)], "a string, b string, c string")
    typed = files.infer_types(text)
    assert dict(typed.dtypes) == {"a": "string", "b": "bigint", "c": "double"}
    assert typed.first().a == "12345678901234567890"


def test_cells_of_many_workbooks_come_in_small_frames(spark, tables_dir, monkeypatch):
    monkeypatch.setattr(workbooks, "CELLS", 50)
    files = read_table(spark, tables_dir, "workbook_files").withColumnRenamed("file_name", "path").toPandas()
    one = len(workbooks.first_sheet_cells(bytes(files["content"][0])))
    many = pd.DataFrame({"path": [str(i) for i in range(40)], "content": [files["content"][0]] * 39 + [b"made up: no workbook"]})
    frames = list(workbooks._decode(iter([many])))
    assert max(map(len, frames)) < 50 + one
    whole = pd.concat(frames)
    assert len(whole) == 39 * one + 1 and whole["error"].tolist()[-1] == "BadZipFile"
