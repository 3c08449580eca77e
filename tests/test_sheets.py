"""Loading raw sheet rows equals a sheet-by-sheet Python statement of the rules."""

import os
import re

import pytest


def _blank(v) -> bool:
    return v is None or v.strip() == ""


def _name(raw) -> str:
    s = (raw or "").strip().replace('"', "").replace("'", "").replace("`", "")
    return "".join(ch for ch in s if ch.isprintable()).strip()


def _names(header):
    return _distinct([_name(h) or f"Column_{i + 1}" for i, h in enumerate(header)])


def _loaded_names(header, keep):
    """Names given after blank columns are gone; a blank cell is named by its place in the full header."""
    return _distinct([f"Column{i + 1}" if _blank(header[i]) else _name(header[i]) or f"Column_{k}" for k, i in enumerate(keep, start=1)])


def _distinct(base):
    out = []
    for i, n in enumerate(base):
        taken = {m.lower() for m in out}
        free = (f"{n}_{k}" for k in range(2, i + 3) if f"{n}_{k}".lower() not in taken)
        out.append(next(free) if n.lower() in taken else n)
    return out


def brute_force(rows):
    by_sheet = {}
    for r in rows:
        by_sheet.setdefault((r.file_name, r.sheet_name), {})[r.row_no] = r
    out = {}
    for key, sheet in by_sheet.items():
        ordered = [sheet[n] for n in sorted(sheet)]
        scored = [(sum(not _blank(c) for c in (r.cells or [])), r) for r in ordered if 1 <= r.row_no <= 10]
        best = max((s for s, _ in scored), default=-1)
        header = next(r for s, r in scored if s == best) if best >= 2 else ordered[0]
        width = len(header.cells or [])
        data = []
        for r in ordered:
            if r.row_no <= header.row_no:
                continue
            cells, types = list(r.cells or []), list(r.cell_types or [])
            fixed = []
            for i in range(width):
                v = cells[i] if i < len(cells) and cells[i] is not None else ""
                t = types[i] if i < len(types) else None
                if t == "n" and re.fullmatch(r"-?[0-9]+\.0", v):
                    v = v[:-2]
                fixed.append(v)
            if any(not _blank(v) for v in fixed):
                data.append(fixed)
        keep = [i for i in range(width) if any(not _blank(row[i]) for row in data)]
        names = _loaded_names(header.cells or [], keep)
        for row_id, row in enumerate(data, start=1):
            for new_pos, i in enumerate(keep, start=1):
                out[(*key, row_id, new_pos)] = (key[1].replace(" ", "_").replace("-", "_"), names[new_pos - 1], row[i])
    return out


def _header_rows(rows):
    by_sheet = {}
    for r in rows:
        by_sheet.setdefault((r.file_name, r.sheet_name), {})[r.row_no] = r
    out = {}
    for key, sheet in by_sheet.items():
        ordered = [sheet[n] for n in sorted(sheet)]
        scored = [(sum(not _blank(c) for c in (r.cells or [])), r) for r in ordered if 1 <= r.row_no <= 10]
        best = max((s for s, _ in scored), default=-1)
        out[key] = (next(r for s, r in scored if s == best) if best >= 2 else ordered[0], ordered)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_headers_cells_and_blank_columns(spark, data_dir, folder):
    from tablekit.plans import workbooks

    tables_dir = os.path.join(data_dir, folder)
    rows = spark.read.parquet(os.path.join(tables_dir, "sheet_rows.parquet")).collect()
    heads = _header_rows(rows)
    names = {(r.file_name, r.sheet_name, r.position): (r.raw, r.name) for r in workbooks.normalize_headers(spark, tables_dir).collect()}
    cells = {(r.file_name, r.sheet_name, r.row_no): list(r.cells) for r in workbooks.normalize_cells(spark, tables_dir).collect()}
    kept = {(r.file_name, r.sheet_name, r.position): (r.header, r.new_position)
            for r in workbooks.drop_blank_columns(spark, tables_dir).collect()}
    want_names, want_cells, want_kept = {}, {}, {}
    for key, (header, ordered) in heads.items():
        hc = header.cells or []
        for i, (raw, name) in enumerate(zip(hc, _names(hc)), start=1):
            want_names[(*key, i)] = (raw, name)
        data = []
        for r in ordered:
            if r.row_no <= header.row_no:
                continue
            cs, ts = list(r.cells or []), list(r.cell_types or [])
            fixed = []
            for i in range(len(hc)):
                v = cs[i] if i < len(cs) and cs[i] is not None else ""
                if (ts[i] if i < len(ts) else None) == "n" and re.fullmatch(r"-?[0-9]+\.0", v):
                    v = v[:-2]
                fixed.append(v)
            want_cells[(*key, r.row_no)] = fixed
            data.append(fixed)
        keep = [i for i in range(len(hc)) if not data or any(not _blank(row[i]) for row in data)]
        for new, i in enumerate(keep, start=1):
            want_kept[(*key, i + 1)] = (hc[i], new)
    assert names == want_names
    assert cells == want_cells
    assert kept == want_kept


def test_sheet_names_that_look_like_numbers_stay_text(spark, tmp_out):
    from tablekit.plans import workbooks

    rows = [("01.xlsx", "01", 1, ["a", "b"], ["s", "s"]), ("01.xlsx", "01", 2, ["1.0", "x"], ["n", "s"]),
            ("01.xlsx", "2024", 1, ["c", "d"], ["s", "s"]), ("01.xlsx", "2024", 2, ["y", ""], ["s", "s"])]
    df = spark.createDataFrame(rows, "file_name string, sheet_name string, row_no int, cells array<string>, cell_types array<string>")
    df.write.parquet(os.path.join(tmp_out, "sheet_rows.parquet"))
    out = workbooks.load_workbooks(spark, tmp_out, os.path.join(tmp_out, "loaded"))
    got = sorted((r.sheet_name, r.column_name, r.value) for r in out.collect())
    assert got == [("01", "a", "1"), ("01", "b", "x"), ("2024", "c", "y")]


def test_every_sheet_is_one_table_and_a_rerun_replaces_it(spark, tmp_out):
    from tablekit.plans import workbooks

    names = [("a=1/2.xlsx", "x y"), ("a=1/2.xlsx", "100%"), ("b'#.xlsx", "x y")]
    rows = [(*name, n, [f"h{n}", "k"] if n == 1 else [f"v{n}", None], ["s", "s"]) for name in names for n in range(1, 30)]
    df = spark.createDataFrame(rows, "file_name string, sheet_name string, row_no int, cells array<string>, cell_types array<string>")
    df.repartition(5).write.parquet(os.path.join(tmp_out, "sheet_rows.parquet"))
    out = os.path.join(tmp_out, "loaded")
    for _ in range(2):
        returned = workbooks.load_workbooks(spark, tmp_out, out)
    written = spark.read.parquet(os.path.join(out, "tables"))
    assert sorted(written.select(*returned.columns).collect()) == sorted(returned.collect())
    assert returned.count() == 28 * len(names)
    assert len(written.inputFiles()) == len(names)
