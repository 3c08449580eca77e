"""Dry runs, added columns, looser options and snapshots equal plain statements of their rules."""

import os
import re

import pytest

from tablekit.plans import edits, ledger, pastes
from tablekit.sources.store import TableStore

SPACE = re.compile("[\\t\\n\\x0b\\x0c\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")


def trim(text: str) -> str:
    return re.sub(f"^{SPACE.pattern}|{SPACE.pattern}$", "", text)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def rows(spark, folder):
    return spark.read.parquet(os.path.join(folder, "order_sheet.parquet")).collect()


def test_split_preview(spark, folder, rows):
    split = [(r.row_id, r.remark, [trim(p) for p in r.remark.split(",")]) for r in rows if "," in (r.remark or "")]
    totals = (len(split), max(len(p) for _, _, p in split), len(rows))
    want = sorted((i, text, " | ".join(parts), *totals) for i, text, parts in split)
    assert sorted(tuple(r) for r in ledger.preview_split(spark, folder).collect()) == want


def test_cleaning_preview(spark, folder, rows):
    got = {r.operation: tuple(r)[1:] for r in ledger.preview_cleaning(spark, folder).collect()}
    number = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
    reads = [bool(number.fullmatch(trim(r.amount))) for r in rows if r.amount]
    joined = [r.remark for r in rows if r.remark and re.sub(r"\s*[,，;]+\s*", ", ", r.remark) != r.remark]
    assert got == {
        "deduplicate": (len(rows) - len({tuple(r)[1:] for r in rows}), 0, len(rows)),
        "fill_empty": (sum(not r.region for r in rows), 0, len(rows)),
        "regex_replace": (len(joined), 0, len(rows)),
        "convert_number": (sum(reads), len(reads) - sum(reads), len(rows)),
        "convert_string": (sum(bool(r.quantity) for r in rows), 0, len(rows)),
    }


def test_added_column(spark, folder, rows):
    key = lambda r: tuple((v is not None, v) for v in r)
    got = ledger.add_column(spark, folder)
    assert got.columns[-1] == "reviewed"
    assert sorted(map(key, got.collect())) == sorted(key((*r, "否")) for r in rows)


def test_lines_without_case_and_space(spark, folder):
    texts = spark.read.parquet(os.path.join(folder, "text_pastes.parquet")).collect()
    want = []
    for r in texts:
        raw, kept = re.split("\r?\n", r.text or ""), {}
        for line in (SPACE.sub("", x) for x in raw):
            if line:
                kept.setdefault(line.lower(), line)
        want.append((r.paste_id, len(raw), len(kept), list(kept.values())))
    assert sorted(tuple(r) for r in pastes.dedupe_lines_options(spark, folder).collect()) == sorted(want)


def test_snapshot_is_replaced_only_when_complete(spark, folder, rows, tmp_out):
    assert edits.snapshot_table(spark, folder, tmp_out).count() == len(rows)
    store = TableStore(spark, tmp_out)
    store.snapshot_of("order_sheet", spark.range(3))
    os.makedirs(f"{tmp_out}/_snapshot_order_sheet/v3")  # a copy that was broken off
    assert store.restore("order_sheet").count() == 3
