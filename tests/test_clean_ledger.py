"""Cleaning the ledger in one run against a row-by-row statement of its steps."""

import datetime as dt
import math
import os
import re

import pytest

from tablekit.plans import ledger
from tablekit.sources.store import TableStore

NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
DATES = [
    (r"(\d{4})-(\d{1,2})-(\d{1,2})", "ymd"), (r"(\d{4})/(\d{1,2})/(\d{1,2})", "ymd"), (r"(\d{1,2})/(\d{1,2})/(\d{4})", "dmy"),
    (r"(\d{1,2})/(\d{1,2})/(\d{4})", "mdy"), (r"(\d{4})(\d\d)(\d\d)", "ymd"), (r"(\d{4})[-](\d{1,2})[-](\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})", "ymdHMS"),
    (r"(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})", "ymdHMS"),
]


def cleaned_date(text):
    for pattern, order in DATES:
        if text is not None and (m := re.fullmatch(pattern, text.strip(), re.ASCII)):
            p = dict(zip(order, map(int, m.groups()), strict=True))
            try:
                return str(dt.datetime(p["y"], p["m"], p["d"], p.get("H", 0), p.get("M", 0), p.get("S", 0)).date())
            except ValueError:
                continue
    return text


def cleaned_number(text):
    if text is None or not re.fullmatch(NUMBER, text.strip()) or math.isinf(float(text)):
        return text
    return repr(float(text))


def by_hand(rows):
    """Cleaned rows, and how many each step changed or removed."""
    counts, kept = [0] * 5, {}
    for r in sorted(rows, key=lambda r: r["row_id"]):
        new = dict(r)
        new["region"] = r["region"] or "未知"
        new["remark"] = None if r["remark"] is None else re.sub(r"\s*[,，;]+\s*", ", ", r["remark"])
        new["order_date"], new["amount"] = cleaned_date(r["order_date"]), cleaned_number(r["amount"])
        for i, c in enumerate(("region", "remark", "order_date", "amount")):
            counts[i] += new[c] != r[c]
        key = tuple(v for c, v in new.items() if c != "row_id")
        counts[4] += key in kept
        kept.setdefault(key, new)
    return sorted(map(lambda r: tuple(r.values()), kept.values())), counts


def check(spark, tables_dir, out):
    sheet = spark.read.parquet(os.path.join(tables_dir, "order_sheet.parquet"))
    got = ledger.clean_ledger(spark, tables_dir, out)
    want, counts = by_hand([r.asDict() for r in sheet.collect()])
    assert got.columns == sheet.columns and sorted(map(tuple, got.collect())) == want
    report = spark.read.parquet(f"{out}/cleaning_report").orderBy("step_no").collect()
    assert [r.rows for r in report] == counts
    # cleaning twice changes nothing
    got.write.parquet(f"{out}/again/order_sheet.parquet")
    again = ledger.clean_ledger(spark, f"{out}/again", f"{out}/second")
    assert sorted(map(tuple, again.collect())) == want
    assert {r.rows for r in spark.read.parquet(f"{out}/second/cleaning_report").collect()} == {0}
    store = TableStore(spark, out)
    restored = store.restore("order_sheet")
    assert sorted(map(repr, restored.collect())) == sorted(map(repr, sheet.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_ledger(spark, data_dir, tmp_out, folder):
    check(spark, os.path.join(data_dir, folder), tmp_out)


def test_odd_cells(spark, small_dir, tmp_out):
    sheet = spark.read.parquet(os.path.join(small_dir, "order_sheet.parquet"))
    amounts = ["1e7", "1e16", "1e-4", "0.00001234", "1e400", "-0", " +.5 ", "１２", "9007199254740993", "1.7976931348623157e308", "5e-324", "12.", "1_0", "123456789012345678"]
    remarks = [" , a　，;b ; ", ",,", "a,, ;b", "\n,\t", "", None, "x" * 5000 + " " * 5000, "a", "a", "a", "a", "a", "a", "a"]
    dates = ["2024-2-30", "29/2/2024", "2/29/2024", "2024-01-02 25:00:00", " 2024/1/2 3:4:5 ", "20240131", "2024013", "", None, "x", "x", "x", "x", "x"]
    blank = dict.fromkeys(sheet.columns)
    rows = [blank | {"row_id": i, "amount": a, "remark": r, "order_date": d} for i, (a, r, d) in enumerate(zip(amounts, remarks, dates, strict=True))]
    rows += [blank | {"row_id": 100}, blank | {"row_id": 99}, blank | {"row_id": 101, "remark": ""}]
    spark.createDataFrame([tuple(r.values()) for r in rows], sheet.schema).write.parquet(f"{tmp_out}/order_sheet.parquet")
    check(spark, tmp_out, f"{tmp_out}/out")


def test_empty_ledger(spark, small_dir, tmp_out):
    spark.read.parquet(os.path.join(small_dir, "order_sheet.parquet")).limit(0).write.parquet(f"{tmp_out}/order_sheet.parquet")
    check(spark, tmp_out, f"{tmp_out}/out")
