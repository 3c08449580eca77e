"""Pairs of (job, reference SQL) and a DuckDB runner for comparing them."""

import math
import os

import duckdb

TABLES = ("order_sheet", "erp_export", "contact_sheet", "sheet_rows", "upload_files", "text_pastes",
          "table_edits", "fx_rates", "orders")


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def normalise(rows) -> list[tuple]:
    def cell(v):
        if isinstance(v, float):
            return round(v, 6) if not math.isnan(v) else "nan"
        if isinstance(v, list):
            return tuple(cell(x) for x in v)
        return v

    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)
