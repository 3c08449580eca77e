"""Consecutive numbering of a sorted DataFrame without a single-task window.

A ``row_number()`` over the whole table moves every row into one task. Here
the sort range-partitions the rows, each partition numbers its rows locally,
and a running total of the per-partition counts (one row per partition, so a
bounded, broadcast table) turns local numbers into global ones. The tagged
rows are written once so that both passes see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

_PID = "__tk_pid"
_MID = "__tk_mid"


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position", start: int = 1) -> DataFrame:
    """Add ``name``, the 1-based place of each row in ``order``.

    ``order`` must be a total order (end it with a unique key). The sorted
    rows are tagged with their partition and their place in it and written
    once to the shared folder: the range boundaries of a sort come from
    random sampling, so a second pass over the unsorted input could cut the
    partitions differently. Counting per partition and numbering both read
    the written rows.
    """
    tagged = (
        df.orderBy(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    tagged = cut_lineage(tagged, "positions")
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__tk_n"))
    # bounded by the number of partitions
    offsets = counts.select(
        _PID,
        (F.sum("__tk_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))).alias("__tk_before"),
    ).fillna(0, subset=["__tk_before"])
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), _PID)
        .withColumn(name, (F.col("__tk_before") + local + F.lit(start)).cast("long"))
        .drop(_PID, _MID, "__tk_before")
    )


def with_total_before(df: DataFrame, order: Sequence[Column], amount: str, name: str) -> DataFrame:
    """Add ``name``, the sum of ``amount`` over all rows before each one in ``order``.

    Like :func:`with_position`, the sorted rows are written once; each partition
    adds up its own and gets what the partitions before it hold.
    """
    tagged = cut_lineage(df.orderBy(*order).withColumn(_PID, F.spark_partition_id()), "totals")
    before = F.coalesce(F.sum("__tk_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # bounded by the number of partitions
    offsets = tagged.groupBy(_PID).agg(F.sum(amount).alias("__tk_n")).select(_PID, before.alias("__tk_before"))
    own = F.sum(amount).over(Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    return tagged.withColumn("__tk_own", own).join(F.broadcast(offsets), _PID).withColumn(
        name, (F.coalesce("__tk_own", F.lit(0)) + F.col("__tk_before")).cast("long")
    ).drop(_PID, "__tk_own", "__tk_before")


def page_of(df: DataFrame, order: Sequence[Column], page: int, page_size: int, name: str = "position") -> DataFrame:
    """Rows at places ``(page-1)*size+1 .. page*size`` of ``order``, numbered.

    Shallow pages use a top-k (each task keeps only the first rows); deep pages
    number the whole sorted table in parallel and filter the range.
    """
    first = (page - 1) * page_size
    if first + page_size <= 100_000:
        top = df.orderBy(*order).offset(first).limit(page_size) if first else df.orderBy(*order).limit(page_size)
        return top.withColumn(name, (F.row_number().over(Window.orderBy(*order)) + F.lit(first)).cast("long"))
    numbered = with_position(df, order, name)
    return numbered.filter((F.col(name) > first) & (F.col(name) <= first + page_size))


def number_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``, the 1-based place of each row inside its group.

    Rows are numbered across the whole sorted table in parallel and each
    group's first number is subtracted (one row per group), so a large group
    is spread over many tasks instead of one window partition.
    """
    numbered = with_position(df, [*(F.col(g).asc() for g in groups), *order], "__tk_g")
    first = numbered.groupBy(*groups).agg(F.min("__tk_g").alias("__tk_g0"))
    return numbered.join(first, list(groups)).withColumn(
        name, (F.col("__tk_g") - F.col("__tk_g0") + 1).cast("int")
    ).drop("__tk_g", "__tk_g0")
