"""Column health, repeated values and free-form dates against Python statements of the rules."""

import datetime as dt
import os
import re
from collections import Counter

import pytest

from tablekit.plans import contacts, ledger, pastes

WS = "\\t\\n\\x0b\\x0c\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
TRIM = re.compile(f"^[{WS}]+|[{WS}]+$")
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
SHAPES = [re.compile(p) for p in (r"[0-9]{4}[-/年][0-9]{1,2}[-/月][0-9]{1,2}日?", r"[0-9]{1,2}[-/][0-9]{1,2}[-/][0-9]{4}", r"[0-9]{8}")]


def trim(v):
    return TRIM.sub("", v or "")


def shaped(v):
    return any(p.fullmatch(v) for p in SHAPES)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_quality_check(spark, folder):
    df = spark.read.parquet(os.path.join(folder, "contact_sheet.parquet"))
    rows = df.collect()
    got = {r.column_name: (r.type, r.empty_count, r.empty_rate, r.duplicate_count, list(r.issues), r.level)
           for r in contacts.quality_check(spark, folder).collect()}
    for c in [c for c in df.columns if c != "row_id"]:
        vals = [trim(r[c]) for r in rows]
        present = [v for v in vals if v]
        numbers = [v for v in present if NUMBER.fullmatch(v)]
        dates = [v for v in present if shaped(v)]
        kind = "text"
        if present and len(numbers) >= 0.7 * len(present):
            kind = "number"
        elif present and len(dates) >= 0.7 * len(present):
            kind = "date"
        empty = len(vals) - len(present)
        dup = sum(n - 1 for n in Counter(present).values() if n > 1)
        issues = []
        if empty:
            issues.append("empty")
        if dup:
            issues.append("duplicate")
        if kind == "number" and any(float(v) < 0 for v in numbers):
            issues.append("negative")
        if kind == "date" and any(not shaped(v) for v in present):
            issues.append("bad_date")
        level = "error" if {"negative", "bad_date"} & set(issues) else ("warning" if issues else "ok")
        assert got[c] == (kind, empty, round(empty / len(vals), 2), dup, issues, level), c


def test_top_duplicates(spark, folder):
    df = spark.read.parquet(os.path.join(folder, "order_sheet.parquet"))
    rows = sorted(df.collect(), key=lambda r: r.row_id)
    got = {}
    for r in ledger.top_duplicates(spark, folder).collect():
        got.setdefault(r.column_name, {})[r.rank] = (r.value, r["count"], r.surplus)
    for c in [c for c in df.columns if c != "row_id"]:
        first, counts = {}, Counter()
        for r in rows:
            v = trim(r[c])
            if v:
                counts[v] += 1
                first.setdefault(v, r.row_id)
        repeated = [(v, n) for v, n in counts.items() if n > 1]
        surplus = sum(n - 1 for _, n in repeated)
        top = sorted(repeated, key=lambda x: (-x[1], first[x[0]]))[:3]
        want = {i + 1: (v, n, surplus) for i, (v, n) in enumerate(top)}
        assert got.get(c, {}) == want, c


WEEK = "日一二三四五六"


def js_like_date(s):
    s = trim(s)
    if re.fullmatch(r"[0-9]{10}", s):
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(s))
    if re.fullmatch(r"[0-9]{13}", s):
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(s))
    for p in (r"([0-9]{4})\s*年\s*([0-9]{1,2})\s*月\s*([0-9]{1,2})\s*日?(?:\s*([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?)?",
              r"([0-9]{4})[-/.]([0-9]{1,2})[-/.]([0-9]{1,2})(?:[ T]([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?)?"):
        m = re.fullmatch(p, s)
        if m:
            try:
                return dt.datetime(*(int(g or 0) for g in m.groups()))
            except ValueError:
                return None
    return None


def test_normalize_dates(spark, folder):
    erp = spark.read.parquet(os.path.join(folder, "erp_export.parquet")).collect()
    got = {r.row_id: (r.iso, r.slash, r.cn, r.cn_padded, r.time, r.full, r.weekday, r.epoch, r.epoch_ms)
           for r in pastes.normalize_dates(spark, folder).collect()}
    for r in erp:
        d = js_like_date(r.order_date)
        if d is None:
            assert got[r.row_id] == (None,) * 9, r.order_date
            continue
        epoch = int((d - dt.datetime(1970, 1, 1)).total_seconds() // 1)
        want = (d.strftime("%Y-%m-%d"), f"{d.year}/{d.month}/{d.day}", f"{d.year}年{d.month}月{d.day}日",
                d.strftime("%Y年%m月%d日"), d.strftime("%H:%M:%S"), d.strftime("%Y-%m-%d %H:%M:%S"),
                "星期" + WEEK[(d.weekday() + 1) % 7], epoch, epoch * 1000)
        assert got[r.row_id] == want, r.order_date
