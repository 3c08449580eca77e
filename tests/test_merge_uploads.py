"""Stacked CSV uploads against a file-by-file statement of the rules."""

import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from tablekit.functions.sequence import with_total_before
from tablekit.plans import uploads

from .test_sheets import _names


def stacked(files):
    """Merged column names and (file_id, source file, cells) rows in order."""
    tables, columns = [], {}
    for f in sorted(files, key=lambda f: f.file_id):
        text = bytes(f.content).decode("utf-8", errors="replace").removeprefix("﻿").replace("\r\n", "\n")
        records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        if records:
            names = _names(records[0])
            for name in names:
                columns.setdefault(name.lower(), name)
            tables.append((f, [n.lower() for n in names], records[1:]))
    rows = []
    for f, names, records in tables:
        for r in records:
            cells = dict(zip(names, [*r, *[""] * len(names)], strict=False))
            rows.append((f.file_id, f.path.split("/")[-1], [cells.get(c, "") for c in columns]))
    return list(columns.values()), rows


def check(spark, tables_dir, out):
    want_names, want = stacked(spark.read.parquet(os.path.join(tables_dir, "upload_files.parquet")).collect())
    got = uploads.merge_uploads(spark, tables_dir, out, "2025-01-02 03:04:05").orderBy("row_id").collect()
    assert [r.row_id for r in got] == list(range(1, len(want) + 1))
    assert {r.import_time for r in got} <= {"2025-01-02 03:04:05"}
    crlf = [[c.replace("\r\n", "\n") for c in r.cells] for r in got]
    assert [(r.file_id, r.source_file, c) for r, c in zip(got, crlf, strict=True)] == want
    table = spark.read.parquet(f"{out}/merged")
    return want_names, table


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_given_uploads(spark, data_dir, tmp_out, folder):
    names, table = check(spark, os.path.join(data_dir, folder), tmp_out)
    assert table.columns == ["row_id", *names, "来源文件名", "导入时间"]
    assert table.where(F.col(f"`{names[0]}`").isNull()).count() == 0


def test_columns_of_odd_files(spark, tmp_out):
    files = [
        (7, "/in/b.csv", b"\xef\xbb\xbfName, name ,row_id\r\nx,y,z,beyond\r\n\r\nshort\r\n"), (2, "/in/a.csv", b"only,HEADER"), (3, "/in/none.csv", b""),
        (9, "/in/b.csv", '来源文件名,header,"NAME"\n"a,\nb",é,\n'.encode()),
    ]
    rows = [(i, p, None, len(c), bytearray(c)) for i, p, c in files]
    schema = "file_id long, path string, modified_at timestamp_ntz, size long, content binary"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_out}/upload_files.parquet")
    names, table = check(spark, tmp_out, f"{tmp_out}/out")
    assert names == ["only", "HEADER", "Name", "name_2", "row_id", "来源文件名"]
    assert table.columns == ["row_id", "only", "HEADER", "Name", "name_2", "row_id_2", "来源文件名", "导入时间"]
    assert [tuple(r)[1:7] for r in table.orderBy("row_id").collect()] == [
        ("", "", "x", "y", "z", "b.csv"), ("", "", "short", "", "", "b.csv"), ("", "é", "", "", "", "b.csv"),
    ]
    spark.createDataFrame([], schema).write.parquet(f"{tmp_out}/empty/upload_files.parquet")
    assert uploads.merge_uploads(spark, f"{tmp_out}/empty").count() == 0


def test_totals_before_each_row(spark):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("k"), (F.col("id") % 5).alias("n")).repartition(7)
    got = with_total_before(rows, [F.col("k")], "n", "before").orderBy("k").collect()
    total = 0
    for r in got:
        assert r.before == total
        total += r.n
