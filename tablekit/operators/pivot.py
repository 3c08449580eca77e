"""Grouped summaries and cross tables.

Keys are exact texts that are neither NULL nor ``''``. Values are read as
loose numbers, as the workbench does, unless a numeric column is given.
Missing cells of a cross table are 0 for every aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.sequence import with_position
from ..functions.values import exact_or_double, is_empty, loose_decimal, loose_number

AGGREGATES = ("sum", "count", "avg", "min", "max")
# Upper bound on the distinct values that the grid form turns into columns.
MAX_PIVOT_VALUES = 10_000


def _value(df: DataFrame, column: str) -> Column:
    c = F.col(f"`{column}`")
    if dict(df.dtypes)[column] == "string":
        return loose_number(c)
    return c


def _aggregate(func: str, value: Column, exact: Column | None = None) -> Column:
    """``func`` over ``value``; sums and averages use ``exact`` (a decimal
    form of the value) when given, so they do not depend on the partitioning.
    Where a value or the total is too large for it, doubles are summed."""
    if func not in AGGREGATES:
        raise ValueError(f"aggregate must be one of {AGGREGATES}")
    if func == "count":
        return F.count(F.lit(1))
    if func in ("sum", "avg") and exact is not None:
        return exact_or_double(func, exact, value)
    return getattr(F, func)(value)


def _exact(df: DataFrame, column: str) -> Column | None:
    c = F.col(f"`{column}`")
    dtype = dict(df.dtypes)[column]
    if dtype == "string":
        return loose_decimal(c)
    if dtype in ("double", "float"):
        return c.try_cast("decimal(30,6)")
    return None


def group_summary(df: DataFrame, row_field: str, value_field: str, func: str = "sum", name: str | None = None) -> DataFrame:
    """One aggregate per non-empty key, with ``row_count`` and a ``rank``.

    The rank orders groups by the aggregate descending, ties by key in binary
    order; it is numbered in parallel over the groups.
    """
    name = name or f"{func}_{value_field}"
    keyed = df.filter(~is_empty(row_field))
    groups = keyed.groupBy(F.col(f"`{row_field}`").alias(row_field)).agg(
        _aggregate(func, _value(df, value_field), _exact(df, value_field)).alias(name), F.count(F.lit(1)).alias("row_count")
    )
    ranked = with_position(groups, [F.col(name).desc_nulls_last(), F.col(f"`{row_field}`").asc()], "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def pivot_values(df: DataFrame, column: str, limit: int = MAX_PIVOT_VALUES) -> list[str]:
    """Distinct non-empty values of ``column`` in text order (a bounded list)."""
    rows = (
        df.filter(~is_empty(column)).select(F.col(f"`{column}`").alias("v")).distinct()
        .orderBy("v").limit(limit + 1).collect()
    )
    if len(rows) > limit:
        raise ValueError(f"{column} has more than {limit} distinct values to pivot on")
    return [r.v for r in rows]


def crosstab(df: DataFrame, row_field: str, col_field: str, value_field: str | None, func: str = "sum", value_name: str | None = None) -> DataFrame:
    """Long-form cross table: one row per (row key, column key), zero-filled.

    Column keys stay values, so any number of them and any text works. The
    zeros are rows of their own, one per row key and column key, that the last
    aggregation merges with the cells that exist.
    """
    value_name = value_name or ("count" if func == "count" else f"{func}_{value_field}")
    keyed = df.filter(~is_empty(row_field))
    value = _value(df, value_field) if value_field else F.lit(1)
    agg = _aggregate(func, value, _exact(df, value_field) if value_field else None)
    row, column = F.col(f"`{row_field}`").alias("r"), F.col(f"`{col_field}`").alias("c")
    out_type = "bigint" if func == "count" else "double"
    cells = keyed.filter(~is_empty(col_field)).groupBy(row, column).agg(agg.cast(out_type).alias("v"))
    values = df.filter(~is_empty(col_field)).agg(F.collect_set(column)).scalar()
    zeros = keyed.select(row).distinct().select("r", F.explode(values).alias("c"), F.lit(None).cast(out_type).alias("v"))
    filled = cells.union(zeros).groupBy("r", "c").agg(F.coalesce(F.max("v"), F.lit(0).cast(out_type)).alias("v"))
    return filled.select(F.col("r").alias(row_field), F.col("c").alias(col_field), F.col("v").alias(value_name))


def crosstab_wide(df: DataFrame, row_field: str, col_field: str, value_field: str | None, func: str = "sum") -> DataFrame:
    """The cross table as a grid: one row per row key, one column per column
    value in text order, every missing cell 0."""
    keyed = df.filter(~is_empty(row_field))
    values = pivot_values(df, col_field)
    value = _value(df, value_field) if value_field else F.lit(1)
    agg = _aggregate(func, value, _exact(df, value_field) if value_field else None)
    if not values:
        return keyed.select(F.col(f"`{row_field}`").alias(row_field)).distinct()
    wide = keyed.groupBy(F.col(f"`{row_field}`").alias(row_field)).pivot(col_field, values).agg(agg)
    out_type = "bigint" if func == "count" else "double"
    return wide.select(
        F.col(f"`{row_field}`"), *[F.coalesce(F.col(f"`{v}`").cast(out_type), F.lit(0).cast(out_type)).alias(v) for v in values]
    )
