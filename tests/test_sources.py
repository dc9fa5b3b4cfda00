"""Upload parsing, the employee master upsert and export round trips."""

from __future__ import annotations

import datetime as dt
import os

import pytest

HEADER = "employee_id,name,age,salary,department,experience_years,performance_score,satisfaction_rating,remote_work,hire_date"
# made-up employee lines: quoting, missing-value tokens and broken lines
CSV_LINES = [
    (1, 1, HEADER),
    (1, 2, '7,"Doe, ""JJ""",41,50000,Sales,3,3.5,4,True,2020-01-31'),
    (1, 3, "8,Ana,NA,N/A,,None,null,NaN,false,2019-02-03"),
    (1, 4, "9,Short,30"),
    (1, 5, "10,Bad,abc,1,x,1,1.0,1,True,2020-01-01"),
    (2, 1, "name,employee_id,age,salary,department,experience_years,performance_score,satisfaction_rating,remote_work,hire_date"),
    (2, 2, "Zoë,11,25,40000,Ops,1,4.25,5,False,2021-13-01"),
    (2, 3, "Yan,7,42,51000,Sales,4,3.6,4,True,2021-03-01"),
]
JSON_LINES = [
    (3, 1, "["),
    (3, 2, '{"employee_id": 12, "name": "Łukasz", "age": 33, "remote_work": true, "hire_date": "2018-05-06"},'),
    (3, 3, '{"employee_id": 7, "name": "Late", "salary": null}'),
    (3, 4, "]"),
    (4, 1, "[{\"employee_id\": 13,"),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(f, f"f{f}", "csv", n, t) for f, n, t in CSV_LINES] + [(f, f"f{f}", "json", n, t) for f, n, t in JSON_LINES]
    return spark.createDataFrame(rows, "file_id bigint, file_name string, file_type string, line_no int, line string")


def test_read_csv_and_json_files(spark, tmp_path):
    from tablelens.sources import files

    # made-up staff rows with missing-value tokens and a quoted comma
    (tmp_path / "staff.csv").write_text(
        'name,age,salary,remote,hired\n"Lee, Ann",34,51000.5,True,2020-01-02\nBo,NA,N/A,false,2021-03-04\n'
    )
    df = files.read_csv(spark, str(tmp_path / "staff.csv"))
    assert dict(df.dtypes) == {"name": "string", "age": "bigint", "salary": "double", "remote": "boolean", "hired": "string"}
    rows = {r["name"]: r for r in df.collect()}
    assert rows["Lee, Ann"]["salary"] == 51000.5 and rows["Bo"]["age"] is None and rows["Bo"]["remote"] is False
    (tmp_path / "cols.json").write_text('{"a": {"0": "1", "1": "2"}, "b": {"0": "x", "1": null}}')
    cols = files.read_json(spark, str(tmp_path / "cols.json"))
    assert sorted(map(tuple, cols.collect()), key=str) == [(1, "x"), (2, None)]
    (tmp_path / "recs.json").write_text('[{"a": 1, "b": "x"}, {"a": 2}]')
    recs = files.read_json(spark, str(tmp_path / "recs.json"))
    assert sorted((r["a"], r["b"]) for r in recs.collect()) == [(1, "x"), (2, None)]
