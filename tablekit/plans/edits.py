"""Editing the order ledger from its edit log, with snapshots and undo."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import edit
from ..operators.browse import ROW_ID, user_columns
from ..session import job_dir, read_table
from ..sources.store import TableStore

log = logging.getLogger(__name__)
LEDGER = "order_sheet"


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, LEDGER), read_table(spark, tables_dir, "table_edits")


def apply_table_edits(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Snapshot the ledger, replay the whole edit log, write the edited table.

    Rejected edits are written beside the table with their reason. Returns
    the edited table as written.
    """
    ledger, edits = _inputs(spark, tables_dir)
    store = TableStore(spark, store_root or job_dir(spark, "table_store"))
    # the snapshot is the untouched ledger; the edited table becomes version 1
    base = store.snapshot_of(LEDGER, ledger)
    final, rejected = edit.replay(base, edits)
    out = store.write(LEDGER, final)
    rejected.write.mode("overwrite").parquet(f"{store.root}/_rejected_edits_{LEDGER}")
    return out


def update_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ledger cell set by the update edits, with old and new value."""
    ledger, edits = _inputs(spark, tables_dir)
    return edit.latest_updates(ledger, edits)


def insert_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows carried by insert edits, numbered after the ledger's last row id."""
    ledger, edits = _inputs(spark, tables_dir)
    width = len(user_columns(ledger))
    return edit.numbered_inserts(edits, width, edit.max_row_id(ledger) + 1).select(ROW_ID, "edit_id", "cells")


def delete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many ledger rows the delete edits remove, and how many remain."""
    ledger, edits = _inputs(spark, tables_dir)
    remaining = edit.delete_rows(ledger, edits)
    kept = remaining.count()
    return ledger.agg((F.count(F.lit(1)) - F.lit(kept)).cast("long").alias("deleted")).withColumn(
        "remaining", F.lit(kept).cast("long")
    )


def snapshot_table(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Save a full copy of the ledger; it replaces an earlier one in the same store."""
    ledger, _ = _inputs(spark, tables_dir)
    store = TableStore(spark, store_root or job_dir(spark, "table_store"))
    return store.snapshot_of(LEDGER, ledger)


def restore_table(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Snapshot, edit (log replay and dropping remark), then undo to the snapshot."""
    ledger, edits = _inputs(spark, tables_dir)
    store = TableStore(spark, store_root or job_dir(spark, "table_store"))
    base = store.snapshot_of(LEDGER, ledger)
    final, _ = edit.replay(base, edits)
    store.write(LEDGER, edit.drop_columns(final, ["remark"]))
    return store.restore(LEDGER)


# Reference SQL (DuckDB) for the single-action edit jobs.

DELETE_ROWS_SQL = """
WITH gone AS (SELECT DISTINCT row_id FROM table_edits WHERE action = 'delete' AND row_id IS NOT NULL),
     d AS (SELECT count(*) AS deleted FROM order_sheet WHERE row_id IN (SELECT row_id FROM gone))
SELECT d.deleted, (SELECT count(*) FROM order_sheet) - d.deleted AS remaining FROM d
"""

UPDATE_CELLS_SQL = """
WITH e AS (SELECT DISTINCT edit_id, edited_at, row_id, column_name, new_value FROM table_edits WHERE action = 'update'),
     w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id, column_name ORDER BY edited_at DESC, edit_id DESC) AS rn FROM e)
           WHERE rn = 1 AND column_name IN ('order_no', 'line_no', 'customer', 'product', 'quantity', 'unit_price', 'amount',
                                            'currency', 'order_date', 'status', 'region', 'sales_rep', 'remark'))
SELECT w.row_id, w.column_name,
       CASE w.column_name WHEN 'order_no' THEN o.order_no WHEN 'line_no' THEN o.line_no WHEN 'customer' THEN o.customer
            WHEN 'product' THEN o.product WHEN 'quantity' THEN o.quantity WHEN 'unit_price' THEN o.unit_price
            WHEN 'amount' THEN o.amount WHEN 'currency' THEN o.currency WHEN 'order_date' THEN o.order_date
            WHEN 'status' THEN o.status WHEN 'region' THEN o.region WHEN 'sales_rep' THEN o.sales_rep
            WHEN 'remark' THEN o.remark END AS old_value,
       w.new_value, w.edit_id
FROM w JOIN order_sheet o USING (row_id)
"""
