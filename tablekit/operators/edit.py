"""Row edits from an edit log: cell updates, row deletes and row inserts.

An edit log row has ``edit_id``, ``edited_at``, ``action`` (``update``,
``delete``, ``insert``), ``row_id``, ``column_name``, ``new_value`` and
``row_values`` (cells of an inserted row in table column order). Copies of
one ``edit_id`` are one edit. Edits apply in ``(edited_at, edit_id)`` order.

Replaying a log is expressed as set operations, not a loop: each row's life
is an interval (from its insert, or from the start, to its first delete
after that), an update applies when it falls inside the interval, and the
last applied update per cell wins. Everything groups by ``row_id``; the
per-row figures are aggregations that Spark combines per task, so a row
edited very often does not overload one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.joins import small_side
from ..functions.sequence import with_position
from ..session import cut_lineage
from .browse import ROW_ID, user_columns

ORDER = "__order"


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def distinct_edits(edits: DataFrame) -> DataFrame:
    """One row per ``edit_id`` (delivered copies are identical) with its order."""
    return edits.dropDuplicates(["edit_id"]).withColumn(ORDER, F.struct("edited_at", "edit_id"))


def aligned_cells(row_values: Column, width: int) -> Column:
    """``row_values`` cut at ``width`` and padded with ``''``."""
    vals = F.coalesce(row_values, F.array().cast("array<string>"))
    return F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.when(i < F.size(vals), F.get(vals, i)).otherwise(F.lit("")))


def max_row_id(table: DataFrame) -> int:
    """Largest ``row_id`` of the table (0 when empty); one number."""
    return int(table.agg(F.max(ROW_ID).alias("m")).first().m or 0)


def numbered_inserts(edits: DataFrame, width: int, first_row_id: int) -> DataFrame:
    """Insert edits in order with their new ``row_id`` and aligned ``cells``.

    The k-th insert (by edited_at, then edit_id) gets ``first_row_id + k - 1``;
    numbering runs in parallel over the sorted inserts.
    """
    inserts = distinct_edits(edits).filter(F.col("action") == "insert")
    numbered = with_position(inserts, [F.col("edited_at").asc(), F.col("edit_id").asc()], "__k")
    return numbered.select(
        (F.col("__k") + F.lit(first_row_id - 1)).alias(ROW_ID),
        "edit_id",
        ORDER,
        aligned_cells(F.col("row_values"), width).alias("cells"),
    )


def latest_updates(table: DataFrame, edits: DataFrame) -> DataFrame:
    """Per (row_id, column_name) the latest update aimed at an existing cell.

    Updates naming a row or column the table lacks are ignored. Gives
    ``row_id``, ``column_name``, ``old_value``, ``new_value`` and ``edit_id``.
    Both sides grow with the table and files say little of their size in
    memory, so they are joined by a shuffle and never sent whole to every task.
    """
    cols = user_columns(table)
    updates = distinct_edits(edits).filter((F.col("action") == "update") & F.col("column_name").isin(cols))
    latest = updates.groupBy(ROW_ID, "column_name").agg(
        F.max_by(F.struct("new_value", "edit_id"), F.col(ORDER)).alias("__w")
    )
    current = table.select(ROW_ID, F.array(*[_q(c).cast("string") for c in cols]).alias("__cells")).hint("merge")
    place = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    return latest.join(current, ROW_ID).select(
        ROW_ID,
        "column_name",
        F.get("__cells", place - 1).alias("old_value"),
        F.col("__w.new_value").alias("new_value"),
        F.col("__w.edit_id").alias("edit_id"),
    )


def delete_rows(table: DataFrame, edits: DataFrame) -> DataFrame:
    """The table without rows named by delete edits (unknown ids remove nothing)."""
    ids = edits.filter((F.col("action") == "delete") & F.col(ROW_ID).isNotNull()).select(ROW_ID).distinct()
    return table.join(ids, ROW_ID, "left_anti")


def replay(table: DataFrame, edits: DataFrame, first_insert_id: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply the whole log; returns ``(final table, rejected edits)``.

    An update is rejected when its row does not exist at that moment or its
    column is not a table column; a delete when its row does not exist. The
    k-th insert gets row id ``first_insert_id + k - 1`` (by default one past
    the table's largest ``row_id``). Untouched rows keep every value; the
    final table has the input's columns in order.
    """
    cols = user_columns(table)
    width = len(cols)
    log = distinct_edits(edits)
    first = first_insert_id if first_insert_id is not None else max_row_id(table) + 1
    inserts = numbered_inserts(edits, width, first)

    # when each row starts to exist: NULL for rows present from the start
    born = table.select(ROW_ID, F.lit(None).cast(log.schema[ORDER].dataType).alias("__born")).unionByName(
        inserts.select(ROW_ID, F.col(ORDER).alias("__born"))
    )
    targeted = log.filter(F.col("action").isin("update", "delete"))
    # a row id is known when it is a row of the table or of an insert; only
    # the ids the log names are looked up, so the table's ids are not
    # shuffled when that list is small enough to send to every task
    named = small_side(targeted.select(ROW_ID).where(F.col(ROW_ID).isNotNull()).distinct())
    present = born.join(named, ROW_ID, "left_semi").select(ROW_ID, F.lit(True).alias("__present"), "__born")
    located = targeted.join(present, ROW_ID, "left")
    known = F.coalesce(F.col("__present"), F.lit(False))
    alive_from = known & (F.col("__born").isNull() | (F.col(ORDER) > F.col("__born")))
    deaths = located.filter((F.col("action") == "delete") & alive_from).groupBy(ROW_ID).agg(F.min(ORDER).alias("__died"))
    located = located.join(deaths, ROW_ID, "left")
    alive = alive_from & (F.col("__died").isNull() | (F.col(ORDER) < F.col("__died")))
    is_delete = F.col("action") == "delete"
    column_ok = F.col("column_name").isin(cols)
    verdict = (
        F.when(is_delete & alive_from & (F.col(ORDER) == F.col("__died")), F.lit(None))
        .when(is_delete, F.lit("row_missing"))
        .when(~alive, F.lit("row_missing"))
        .when(~F.coalesce(column_ok, F.lit(False)), F.lit("unknown_column"))
    )
    # every targeted edit judged once; the final table and the rejected list
    # both read this materialised verdict instead of re-deriving it
    judged = cut_lineage(located.withColumn("__reason", verdict), "edit_verdicts")
    rejected = judged.filter(F.col("__reason").isNotNull()).select(
        "edit_id", "edited_at", "action", ROW_ID, "column_name", "new_value", F.col("__reason").alias("reason")
    )
    applied = judged.filter(F.col("__reason").isNull() & (F.col("action") == "update"))
    last = applied.groupBy(ROW_ID, "column_name").agg(F.max_by(F.struct("new_value"), F.col(ORDER)).alias("__w"))
    changes = last.groupBy(ROW_ID).agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", F.col("__w.new_value")))).alias("__set")
    )
    removed = judged.filter(F.col("__reason").isNull() & is_delete).select(ROW_ID)
    base = table.select(ROW_ID, *[_q(c) for c in cols]).unionByName(
        inserts.select(ROW_ID, *[F.get(F.col("cells"), i).alias(c) for i, c in enumerate(cols)])
    )
    survivors = base.join(removed, ROW_ID, "left_anti").join(changes, ROW_ID, "left")
    final = survivors.select(
        ROW_ID,
        *[
            F.when(F.coalesce(F.map_contains_key("__set", F.lit(c)), F.lit(False)), F.element_at("__set", F.lit(c)))
            .otherwise(_q(c)).alias(c)
            for c in cols
        ],
    )
    return final, rejected


def drop_columns(table: DataFrame, names: Sequence[str]) -> DataFrame:
    for n in names:
        if n not in table.columns:
            raise ValueError(f"column {n} does not exist")
    return table.drop(*names)
