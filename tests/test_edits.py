"""Edit-log replay equals a straightforward one-edit-at-a-time replay."""

import os

from pyspark.sql import functions as F

from tablekit.operators import edit

COLUMNS = ["order_no", "line_no", "customer", "product", "quantity", "unit_price", "amount", "currency",
           "order_date", "status", "region", "sales_rep", "remark"]


def brute_force(table_rows, edit_rows):
    """Apply edits one by one in (edited_at, edit_id) order."""
    table = {r["row_id"]: dict(r) for r in table_rows}
    next_id = max(table) + 1 if table else 1
    seen, log = set(), []
    for e in edit_rows:
        if e["edit_id"] not in seen:
            seen.add(e["edit_id"])
            log.append(e)
    log.sort(key=lambda e: (e["edited_at"], e["edit_id"]))
    rejected = 0
    for e in log:
        if e["action"] == "insert":
            vals = list(e["row_values"] or [])[: len(COLUMNS)]
            vals += [""] * (len(COLUMNS) - len(vals))
            table[next_id] = {"row_id": next_id, **dict(zip(COLUMNS, vals))}
            next_id += 1
        elif e["action"] == "delete":
            if e["row_id"] in table:
                del table[e["row_id"]]
            else:
                rejected += 1
        elif e["action"] == "update":
            if e["row_id"] in table and e["column_name"] in COLUMNS:
                table[e["row_id"]][e["column_name"]] = e["new_value"]
            else:
                rejected += 1
    return table, rejected


def _check(spark, tables_dir):
    ledger = spark.read.parquet(os.path.join(tables_dir, "order_sheet.parquet"))
    edits = spark.read.parquet(os.path.join(tables_dir, "table_edits.parquet"))
    final, rejected = edit.replay(ledger, edits)
    want, want_rejected = brute_force([r.asDict() for r in ledger.collect()], [r.asDict() for r in edits.collect()])
    got = {r.row_id: r.asDict() for r in final.collect()}
    assert got.keys() == want.keys()
    for rid, row in want.items():
        assert got[rid] == row, rid
    assert rejected.count() == want_rejected


def test_replay_small(spark, small_dir):
    _check(spark, small_dir)


def test_replay_odd(spark, data_dir):
    _check(spark, os.path.join(data_dir, "odd"))


def test_late_insert_takes_its_place(spark):
    table = spark.createDataFrame([(1, *["x"] * 13)], "row_id bigint, " + ", ".join(f"{c} string" for c in COLUMNS))
    schema = "edit_id bigint, edited_at timestamp, action string, row_id bigint, column_name string, new_value string, row_values array<string>"
    rows = [
        (2, "2024-01-02 00:00:00", "insert", None, None, None, ["B"]),
        (1, "2024-01-01 00:00:00", "insert", None, None, None, ["A"]),
        (3, "2024-01-03 00:00:00", "update", 2, "customer", "c2", None),
        (4, "2023-12-31 00:00:00", "update", 3, "customer", "too early", None),
        (3, "2024-01-03 00:00:00", "update", 2, "customer", "c2", None),
    ]
    edits = spark.createDataFrame(rows, schema.replace("timestamp", "string")).withColumn("edited_at", F.to_timestamp("edited_at"))
    final, rejected = edit.replay(table, edits)
    got = {r.row_id: (r.order_no, r.customer) for r in final.collect()}
    assert got == {1: ("x", "x"), 2: ("A", "c2"), 3: ("B", "")}
    assert [r.edit_id for r in rejected.collect()] == [4]


def test_cell_updates_send_no_side_whole_to_every_task(spark, tmp_path):
    from tablekit.operators.edit import latest_updates

    ledger = [(n, f"a{n}", None) for n in range(50)]
    log = [(n, n, "update", n % 60, "b" if n % 2 else "a", f"new{n}") for n in range(120)] + [(200, 200, "update", 1, "none", "x")]
    spark.createDataFrame(ledger, "row_id long, a string, b string").write.parquet(str(tmp_path / "t"))
    spark.createDataFrame(log, "edit_id long, edited_at long, action string, row_id long, column_name string, new_value string"
                          ).write.parquet(str(tmp_path / "e"))
    # read from files, whose small size on disk invites a broadcast
    found = latest_updates(spark.read.parquet(str(tmp_path / "t")), spark.read.parquet(str(tmp_path / "e")))
    want = {(n, "b" if n % 2 else "a", None if n % 2 else f"a{n}", f"new{n + 60}", n + 60) for n in range(50)}
    assert {tuple(r) for r in found.collect()} == want
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
