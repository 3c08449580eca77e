"""Money jobs against exact Python arithmetic on the same tables."""

import datetime as dt
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

WS = "\\t\\n\\x0b\\x0c\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
TRIM = re.compile(f"^[{WS}]+|[{WS}]+$")
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
D = r"([0-9]{1,2})"
FORMATS = [
    (rf"([0-9]{{4}})-{D}-{D}", "ymd"), (rf"([0-9]{{4}})/{D}/{D}", "ymd"), (rf"{D}/{D}/([0-9]{{4}})", "dmy"),
    (rf"{D}/{D}/([0-9]{{4}})", "mdy"), (r"([0-9]{4})([0-9]{2})([0-9]{2})", "ymd"),
    (rf"([0-9]{{4}})-{D}-{D} {D}:{D}:{D}", "ymd"), (rf"([0-9]{{4}})/{D}/{D} {D}:{D}:{D}", "ymd"),
]


def trim(v):
    return TRIM.sub("", v or "")


def day(v):
    s = trim(v)
    for pattern, order in FORMATS:
        m = re.fullmatch(pattern, s)
        if not m:
            continue
        g = m.groups()
        parts = {k: int(g[order.index(k)]) for k in "ymd"}
        if len(g) > 3 and not (int(g[3]) < 24 and int(g[4]) < 60 and int(g[5]) < 60):
            continue
        try:
            return dt.date(parts["y"], parts["m"], parts["d"])
        except ValueError:
            continue
    return None


def amount(v):
    s = trim(v)
    return Decimal(s) if NUMBER.fullmatch(s) else None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _rates(spark, folder):
    return {r.currency: Decimal(repr(r.rate_to_cny)) for r in spark.read.parquet(os.path.join(folder, "fx_rates.parquet")).collect()}


def test_float_text_and_typed_columns(spark, folder):
    from tablekit.plans import ledger

    rows = {r.row_id: r for r in spark.read.parquet(os.path.join(folder, "order_sheet.parquet")).collect()}
    conv = {r.row_id: (r.amount, r.status) for r in ledger.convert_number(spark, folder).collect()}
    typed = {r.row_id: r for r in ledger.typed_order_ledger(spark, folder).collect()}
    for rid, r in rows.items():
        a = amount(r.amount)
        if r.amount in (None, ""):
            assert conv[rid] == (r.amount, "empty")
        elif a is None:
            assert conv[rid] == (r.amount, "failed")
        else:
            assert conv[rid] == (repr(float(trim(r.amount))), "converted")
        t = typed[rid]
        want_value = a.quantize(Decimal("0.01"), ROUND_HALF_UP) if a is not None else None
        assert t.amount_value == want_value
        q = trim(r.quantity)
        assert t.quantity_value == (int(q) if re.fullmatch(r"[0-9]+", q) else None)
        assert t.order_day == day(r.order_date)
        code = trim(r.currency).upper()
        assert t.currency_code == (code or None)
