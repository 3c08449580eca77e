"""Column profiles: numeric stats, value counts, type guesses, repeats, health.

Each profile reads the table once: per-column figures come from one
aggregation over all columns, and value counts go through Spark's partial
(map-side) aggregation before the shuffle, so a hot value costs one row per
task, not one row per cell.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.values import (
    exact_or_double,
    has_date_shape,
    is_empty,
    is_strict_number,
    loose_prefix,
    strict_number,
    strip_ws,
)
from ..session import ship_package
from .browse import ROW_ID, user_columns

NUMBER_SHARE = 0.7
DATE_SHARE = 0.7


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _rows_per_column(summary: DataFrame, columns: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn a one-row summary with ``<i>__<field>`` columns into a row per column."""
    structs = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"`{i}__{f}`").alias(f) for f in fields])
        for i, c in enumerate(columns)
    ]
    return summary.select("*", F.inline(F.array(*structs)))


def table_stats(df: DataFrame) -> DataFrame:
    """Count, sum, avg, min and max of the loose numbers of every column.

    Cells that are NULL or ``''`` are skipped. Figures are rounded to 2 places
    and NULL when a column has no read cells. Sums and averages are exact
    decimals, so they do not depend on the partitioning. The numeric prefix
    of each cell is extracted once, in a projection before the aggregation.
    """
    cols = user_columns(df)
    prefixes = df.select(*[F.when(~is_empty(_q(c)), loose_prefix(_q(c))).alias(f"p{i}") for i, c in enumerate(cols)])
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for i in range(len(cols)):
        p = F.col(f"p{i}")
        v = F.when(p.isNotNull(), F.coalesce(p.try_cast("double"), F.lit(0.0)))
        d = F.when(p.isNotNull(), F.when(p == "", F.lit(0).cast("decimal(38,10)")).otherwise(p.try_cast("decimal(38,10)")))
        aggs += [
            F.count(p).alias(f"{i}__non_empty"),
            F.round(exact_or_double("sum", d, v), 2).alias(f"{i}__sum"),
            F.round(exact_or_double("avg", d, v), 2).alias(f"{i}__avg"),
            F.round(F.min(v), 2).alias(f"{i}__min"),
            F.round(F.max(v), 2).alias(f"{i}__max"),
        ]
    summary = prefixes.agg(*aggs)
    out = _rows_per_column(summary, cols, ["non_empty", "sum", "avg", "min", "max"])
    return out.select(
        "column_name", "row_count", F.lit(len(cols)).alias("column_count"), "non_empty", "sum", "avg", "min", "max"
    )


def value_counts(df: DataFrame, column: str, limit: int | None = 100) -> DataFrame:
    """Most frequent non-empty values by count, then value; ``rank`` from 1."""
    counts = df.filter(~is_empty(column)).groupBy(_q(column).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col("value").asc()]
    if limit is not None:
        counts = counts.orderBy(*order).limit(limit)
        return counts.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "value", "count")
    from ..functions.sequence import with_position

    return with_position(counts, order, "rank").select(F.col("rank").cast("int"), "value", "count")


# -- one-pass frequent values (Misra-Gries summaries) -------------------------

def approx_value_counts(df: DataFrame, column: str, top: int = 100, error: float = 0.001) -> DataFrame:
    """Estimate the ``top`` most frequent non-empty values in one pass.

    Each task keeps a Misra-Gries summary of at most ``k = ceil(1/error)``
    counters, merged batch by batch; summaries are summed after a small
    shuffle (at most ``k`` rows per task). Estimates never exceed the true
    count and fall short of it by at most ``error * N``, so every value above
    ``N / top`` is kept.
    """
    k = int(1 / error) + 1
    values = df.select(_q(column).alias("value")).filter(~is_empty("value"))

    def shrink(counts: pd.Series) -> pd.Series:
        # keep at most k counters by subtracting the (k+1)-th largest
        if len(counts) <= k:
            return counts
        counts = counts - counts.nlargest(k + 1).iloc[-1]
        return counts[counts > 0]

    def summarize(batches):
        summary = pd.Series(dtype="int64")
        for batch in batches:
            batch_counts = batch["value"].value_counts()
            summary = shrink(summary.add(batch_counts, fill_value=0).astype("int64"))
        if len(summary):
            yield pd.DataFrame({"value": summary.index.astype(object), "count": summary.values.astype("int64")})

    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("count", T.LongType())])
    ship_package(df.sparkSession)
    partial = values.mapInPandas(summarize, schema)
    merged = partial.groupBy("value").agg(F.sum("count").alias("count"))
    order = [F.col("count").desc(), F.col("value").asc()]
    return merged.orderBy(*order).limit(top)


def approx_column_profile(df: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Per column: exact non-blank count, estimated distinct and surplus counts.

    Distinct values come from HyperLogLog++ sketches (``relative_error`` is the
    standard error; 0.02 keeps 95 % of estimates within 4 %).
    """
    cols = user_columns(df)
    stripped = df.select(*[strip_ws(_q(c)).alias(f"s{i}") for i, c in enumerate(cols)])
    aggs = []
    for i in range(len(cols)):
        v = F.when(F.col(f"s{i}") != "", F.col(f"s{i}"))
        aggs += [F.count(v).alias(f"{i}__non_blank"), F.approx_count_distinct(v, relative_error).alias(f"{i}__distinct_estimate")]
    out = _rows_per_column(stripped.agg(*aggs), cols, ["non_blank", "distinct_estimate"])
    return out.select(
        "column_name",
        F.col("non_blank").cast("long").alias("non_blank"),
        F.col("distinct_estimate").cast("long").alias("distinct_estimate"),
        (F.col("non_blank") - F.col("distinct_estimate")).cast("long").alias("surplus_estimate"),
    )


def _type_of(number_ratio: Column, date_ratio: Column, non_blank: Column) -> Column:
    return (
        F.when(non_blank == 0, F.lit("text"))
        .when(number_ratio >= NUMBER_SHARE, F.lit("number"))
        .when(date_ratio >= DATE_SHARE, F.lit("date"))
        .otherwise(F.lit("text"))
    )


def infer_column_types(df: DataFrame) -> DataFrame:
    """Guess number, date or text per column by the 70 % rules.

    Over stripped non-blank values: number if at least 70 % are strict
    numbers, else date if at least 70 % have a date shape, else text.
    """
    cols = user_columns(df)
    stripped = df.select(*[strip_ws(_q(c)).alias(f"s{i}") for i, c in enumerate(cols)])
    aggs = []
    for i in range(len(cols)):
        s = F.col(f"s{i}")
        present = F.coalesce(s != "", F.lit(False))
        aggs += [
            F.count_if(present).alias(f"{i}__non_blank"),
            F.count_if(present & is_strict_number(s)).alias(f"{i}__numbers"),
            F.count_if(present & has_date_shape(s)).alias(f"{i}__dates"),
        ]
    out = _rows_per_column(stripped.agg(*aggs), cols, ["non_blank", "numbers", "dates"])
    number_ratio = F.coalesce(F.try_divide(F.col("numbers"), F.col("non_blank")), F.lit(0.0)).cast("double")
    date_ratio = F.coalesce(F.try_divide(F.col("dates"), F.col("non_blank")), F.lit(0.0)).cast("double")
    return out.select(
        "column_name",
        _type_of(number_ratio, date_ratio, F.col("non_blank")).alias("type"),
        number_ratio.alias("number_ratio"),
        date_ratio.alias("date_ratio"),
        F.col("non_blank").cast("long").alias("non_blank"),
    )


def to_long(df: DataFrame, columns: Sequence[str] | None = None, keys: Sequence[str] = (ROW_ID,)) -> DataFrame:
    """One row per (key, column): ``column_position``, ``column_name``, ``value``."""
    columns = list(columns) if columns is not None else user_columns(df)
    cells = F.array(*[
        F.struct(F.lit(i + 1).alias("column_position"), F.lit(c).alias("column_name"), _q(c).cast("string").alias("value"))
        for i, c in enumerate(columns)
    ])
    return df.select(*[_q(k) for k in keys], F.inline(cells))


def top_duplicates(df: DataFrame, top: int = 3) -> DataFrame:
    """Per column, surplus repeated values and the ``top`` most repeated.

    Values are stripped, blanks ignored, compared exactly. Ties go to the value
    seen first (smallest ``row_id``). The rank filter lets Spark keep only the
    top rows of each task before the shuffle.
    """
    long = to_long(df).withColumn("value", strip_ws("value")).filter(F.col("value") != "")
    counts = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("count"), F.min(ROW_ID).alias("first_row")
    ).filter(F.col("count") > 1)
    surplus = counts.groupBy("column_name").agg(F.sum(F.col("count") - 1).alias("surplus"))
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("first_row").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.join(surplus, "column_name").select(
        "column_name", F.col("rank").cast("int"), "value", "count", F.col("surplus").cast("long")
    )


def column_health(long: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Health report per column of a long table.

    ``long`` has ``group_cols``, ``column_name`` and ``value`` (one row per
    cell). Values are stripped with NULL read as ``''``. Gives type (70 %
    rules), ``empty_count`` (blank cells), ``rows``, ``duplicate_count``
    (surplus copies of non-blank values), the issues ``empty``, ``duplicate``,
    ``negative`` (number columns), ``bad_date`` (date columns) and a level.
    """
    keys = [*group_cols, "column_name"]
    s = F.coalesce(strip_ws("value"), F.lit(""))
    cells = long.select(*keys, s.alias("v"))
    present = F.col("v") != ""
    per_column = cells.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~present).alias("empty_count"),
        F.count_if(present).alias("non_blank"),
        F.count_if(present & is_strict_number("v")).alias("numbers"),
        F.count_if(present & has_date_shape(F.col("v"))).alias("dates"),
        F.count_if(present & (strict_number("v") < 0)).alias("negatives"),
        F.count_if(present & ~has_date_shape(F.col("v"))).alias("not_dates"),
    )
    repeats = (
        cells.filter(present).groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
        .groupBy(*keys).agg(F.sum(F.col("n") - 1).alias("duplicate_count"))
    )
    report = per_column.join(repeats, keys, "left").fillna(0, subset=["duplicate_count"])
    number_ratio = F.try_divide(F.col("numbers"), F.col("non_blank"))
    date_ratio = F.try_divide(F.col("dates"), F.col("non_blank"))
    ctype = _type_of(F.coalesce(number_ratio, F.lit(0.0)), F.coalesce(date_ratio, F.lit(0.0)), F.col("non_blank"))
    report = report.withColumn("type", ctype)
    issues = F.array_compact(F.array(
        F.when(F.col("empty_count") > 0, F.lit("empty")),
        F.when(F.col("duplicate_count") > 0, F.lit("duplicate")),
        F.when((F.col("type") == "number") & (F.col("negatives") > 0), F.lit("negative")),
        F.when((F.col("type") == "date") & (F.col("not_dates") > 0), F.lit("bad_date")),
    ))
    report = report.withColumn("issues", issues)
    level = (
        F.when(F.array_contains("issues", "negative") | F.array_contains("issues", "bad_date"), F.lit("error"))
        .when(F.size("issues") > 0, F.lit("warning"))
        .otherwise(F.lit("ok"))
    )
    return report.withColumn("level", level)


def quality_check(df: DataFrame) -> DataFrame:
    """Health report of every column of one table (see :func:`column_health`)."""
    report = column_health(to_long(df))
    return report.select(
        "column_name",
        "type",
        F.col("empty_count").cast("long"),
        F.round(F.col("empty_count") / F.col("rows"), 2).cast("double").alias("empty_rate"),
        F.col("duplicate_count").cast("long"),
        "issues",
        "level",
    )


def quality_summary(report: DataFrame, total_rows: Column) -> DataFrame:
    """One row: rows, columns, healthy/warning/error columns and issue kinds."""
    return report.agg(
        F.count(F.lit(1)).cast("int").alias("total_columns"),
        F.count_if(F.col("level") == "ok").cast("int").alias("healthy_columns"),
        F.count_if(F.col("level") == "warning").cast("int").alias("warning_columns"),
        F.count_if(F.col("level") == "error").cast("int").alias("error_columns"),
        F.coalesce(F.sum(F.size("issues")), F.lit(0)).cast("int").alias("total_issues"),
    ).select(total_rows.alias("total_rows"), "*")
