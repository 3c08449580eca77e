"""Several cleaning steps over a table in one pass, with a count for each.

The steps change cells one after another; rows that are then equal are reduced
to the first. The counts travel with the rows through that reduction and are
taken while the result is written, so the table is read once and a task that
runs again after a lost executor does not count twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..functions.values import convert_date, is_empty, python_float_text, strict_number
from .browse import ROW_ID
from .clean import python_pattern_to_java, python_replacement_to_java

REMOVED = "remove_repeats"


@dataclass(frozen=True)
class CellStep:
    """A step that gives the cells of one column new text."""

    name: str
    column: str
    new_text: Callable[[Column], Column]


def fill(column: str, value: str) -> CellStep:
    """Put ``value`` where a cell is NULL or ``''``."""
    return CellStep("fill_empty", column, lambda c: F.when(is_empty(c), F.lit(value)).otherwise(c))


def replace(column: str, pattern: str, replacement: str) -> CellStep:
    """Replace every match of a Python-style pattern."""
    return CellStep("regex_replace", column, lambda c: F.regexp_replace(c, python_pattern_to_java(pattern), python_replacement_to_java(replacement)))


def to_date(column: str, fmt: str = "yyyy-MM-dd") -> CellStep:
    """Print real dates in one format; other text stays."""
    return CellStep("convert_date", column, lambda c: F.coalesce(F.date_format(convert_date(c), fmt), c))


def to_number(column: str) -> CellStep:
    """Print numbers as the shortest text of their 64-bit float; other text, and numbers beyond its range, stay."""
    def new_text(c: Column) -> Column:
        number = strict_number(c)
        return F.when(F.abs(number) < float("inf"), python_float_text(number)).otherwise(c)

    return CellStep("convert_number", column, new_text)


def clean(df: DataFrame, steps: Sequence[CellStep]) -> tuple[DataFrame, Observation]:
    """Apply the steps, then keep the row with the smallest row id of rows equal in all other columns.

    Equal means the same exact text; NULL differs from ``''``. Once the result
    has been written or counted, the observation holds how many rows each step
    changed (``step_1``, ``step_2``, ...) and how many repeats were removed.
    """
    changed = [f"__changed_{i}" for i in range(1, len(steps) + 1)]
    rows = df
    for flag, step in zip(changed, steps, strict=True):
        rows = rows.withColumn("__new", step.new_text(F.col(f"`{step.column}`")))
        rows = rows.withColumn(flag, (~F.col("__new").eqNullSafe(F.col(f"`{step.column}`"))).cast("long")).withColumn(step.column, F.col("__new")).drop("__new")
    keys = [F.col(f"`{c}`") for c in df.columns if c != ROW_ID]
    first = rows.groupBy(*keys).agg(F.min(ROW_ID).alias(ROW_ID), F.count("*").alias("__copies"), *(F.sum(c).alias(c) for c in changed))
    counts = Observation()
    zero = F.lit(0).cast("long")
    observed = first.observe(
        counts, *(F.coalesce(F.sum(c), zero).alias(f"step_{i}") for i, c in enumerate(changed, start=1)),
        F.coalesce(F.sum(F.col("__copies") - 1), zero).alias(REMOVED),
    )
    return observed.select(*(F.col(f"`{c}`") for c in df.columns)), counts


def report(df: DataFrame, steps: Sequence[CellStep], counts: Observation) -> DataFrame:
    """One row per step: ``step_no``, ``step``, ``column_name`` and the ``rows`` it changed or removed."""
    found = counts.get
    lines = [(i, step.name, step.column, found[f"step_{i}"]) for i, step in enumerate(steps, start=1)]
    lines.append((len(steps) + 1, REMOVED, None, found[REMOVED]))
    return df.sparkSession.createDataFrame(lines, "step_no int, step string, column_name string, rows long")
