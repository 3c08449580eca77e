"""Loading and exporting: CSV uploads, single-file CSV, workbooks, databases, snapshots."""

import csv
import io
import os
import tempfile
import zipfile
import xml.etree.ElementTree as ET
from pathlib import Path

import pytest

from tablekit.plans import edits as edit_jobs
from tablekit.plans import uploads
from tablekit.sources.store import TableStore
from tablekit.sources.workbooks import write_grouped_workbooks

# Made-up upload files for the test: a BOM, quoted commas and line breaks,
# repeated and blank headers, a blank line, short and long rows, a stray
# invalid byte, a GBK-encoded file and a header-only file.
UPLOADS = [
    (1, "/up/a.csv", "﻿id,\"名 称\",id,,amount\r\n1,\"x, y\",a,b,1.5\r\n\r\n2,\"multi\nline\"\r\n3,z,c,d,2,extra\n".encode("utf-8")),
    (2, "/up/b.csv", b"col\xff,b\nv\xfe,w"),
    (3, "/up/c.csv", "名称,金额\n散客,10\n".encode("gbk")),
    (4, "/up/d.csv", b"only,header\r\n"),
]


def test_workbooks_per_group(spark):
    out = tempfile.mkdtemp()
    rows = [(i, "A" * 40 if i % 3 else None, f"v{i}", "x,\"y\"<&>") for i in range(1, 31)] + [(31, "", "w", None)]
    df = spark.createDataFrame(rows, "row_id bigint, region string, a string, b string")
    manifest = {(r.region, r.sheet_no): r for r in write_grouped_workbooks(df, "region", ["region", "a", "b"], out).collect()}
    assert manifest[("A" * 40, 1)].sheet_title == "A" * 31 and manifest[("A" * 40, 1)].data_rows == 20
    assert manifest[(None, 1)].sheet_title == "空" and manifest[("", 1)].data_rows == 1
    book = manifest[("A" * 40, 1)].workbook
    with zipfile.ZipFile(book) as zf:
        sheet = ET.fromstring(zf.read("xl/worksheets/sheet1.xml"))
    ns = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
    texts = [t.text for t in sheet.iterfind(".//m:row[2]//m:t", ns)]
    assert texts == ["A" * 40, "v1", "x,\"y\"<&>"]


def test_restore_needs_snapshot_and_restores_schema(spark, small_dir):
    store = TableStore(spark, tempfile.mkdtemp())
    ledger = spark.read.parquet(os.path.join(small_dir, "order_sheet.parquet"))
    store.write("t", ledger)
    with pytest.raises(LookupError):
        store.restore("t")
    restored = edit_jobs.restore_table(spark, small_dir, tempfile.mkdtemp())
    assert restored.columns == ledger.columns
    assert sorted(tuple(r) for r in restored.collect()) == sorted(tuple(r) for r in ledger.collect())
