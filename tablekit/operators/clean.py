"""Cleaning steps and their dry-run preview.

Each step is written once as a ``(row_id, before, after, status)`` change
table; applying a step and previewing it read the same expressions, so a
preview always matches what the step would do. ``status`` is ``converted``
(or ``changed``/``filled``/``removed``) for affected rows, ``failed`` for
values a conversion could not read, ``empty`` for NULL or ``''`` and NULL
for untouched rows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.values import (
    convert_date as parse_convert_date,
    is_empty,
    is_strict_number,
    python_float_text,
    strict_number,
    strip_ws,
)
from .browse import ROW_ID, user_columns


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


# -- deduplication ------------------------------------------------------------

def deduplicate(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Keep the row with the smallest ``row_id`` per key (default: all columns).

    Keys compare exactly: no trimming, NULL differs from ``''`` and equals
    NULL. Unknown key columns are ignored unless none is left. The first row
    of each key is picked by an aggregation, which Spark combines per task
    before the shuffle, so a key holding a third of the table stays cheap.
    """
    cols = user_columns(df)
    keys = [k for k in (keys or cols) if k in cols] or (None if keys else cols)
    if not keys:
        raise ValueError("none of the key columns exists")
    others = [c for c in df.columns if c not in keys]
    first = F.min_by(F.struct(*[_q(c) for c in others]), F.col(ROW_ID)).alias("__first")
    kept = df.groupBy(*[_q(k).alias(k) for k in keys]).agg(first)
    return kept.select(*[_q(k) for k in keys], "__first.*").select(*[_q(c) for c in df.columns])


# -- single-column steps --------------------------------------------------------

def fill_empty(df: DataFrame, column: str, value: str) -> DataFrame:
    """Change table of filling NULL or ``''`` cells of ``column`` with ``value``."""
    c = _q(column)
    return df.select(
        ROW_ID,
        c.alias("before"),
        F.when(is_empty(c), F.lit(value)).otherwise(c).alias("after"),
        F.when(is_empty(c), F.lit("filled")).alias("status"),
    )


def python_pattern_to_java(pattern: str) -> str:
    """Re-state a Python regular expression for Spark (Java) matching.

    Python's ``\\d``, ``\\w`` and ``\\s`` are Unicode-aware, so the pattern runs
    with ``(?U)``; named groups are renamed to Java's syntax. An invalid
    pattern raises ``re.error``.
    """
    re.compile(pattern)
    java = re.sub(r"\(\?P<", "(?<", pattern)
    java = re.sub(r"\(\?P=(\w+)\)", r"\\k<\1>", java)
    return "(?U)" + java


def python_replacement_to_java(replacement: str) -> str:
    """Re-state a Python ``re.sub`` replacement for Java.

    ``\\1``, ``\\g<1>`` and ``\\g<name>`` become ``$1`` and ``${name}``; a
    literal ``$`` is escaped; Python escapes such as ``\\n`` become characters.
    """
    out = []
    i = 0
    escapes = {"n": "\n", "t": "\t", "r": "\r", "f": "\f", "v": "\v", "a": "\a", "\\": "\\\\"}
    while i < len(replacement):
        ch = replacement[i]
        if ch == "\\" and i + 1 < len(replacement):
            nxt = replacement[i + 1]
            m = re.match(r"\\g<(\w+)>", replacement[i:])
            if m:
                g = m.group(1)
                out.append("$" + g if g.isdigit() else "${" + g + "}")
                i += len(m.group(0))
                continue
            m = re.match(r"\\(\d{1,2})", replacement[i:])
            if m:
                out.append("$" + m.group(1))
                i += len(m.group(0))
                continue
            if nxt in escapes:
                out.append(escapes[nxt])
                i += 2
                continue
            out.append("\\\\" + nxt if nxt != "$" else "\\$")
            i += 2
            continue
        out.append("\\$" if ch == "$" else ch)
        i += 1
    return "".join(out)


def regex_replace(df: DataFrame, column: str, pattern: str, replacement: str) -> DataFrame:
    """Change table of a Python-style regex substitution over ``column``.

    All non-overlapping matches are replaced; NULL stays NULL; ``changed``
    rows are those whose text differs.
    """
    c = _q(column)
    new = F.regexp_replace(c, python_pattern_to_java(pattern), python_replacement_to_java(replacement))
    changed = F.coalesce(new != c, F.lit(False))
    return df.select(ROW_ID, c.alias("before"), new.alias("after"), F.when(changed, F.lit("changed")).alias("status"))


def split_parts(column: str, delimiter: str = ",", max_splits: int = 0) -> Column:
    """Parts of ``column`` split on a literal delimiter, each stripped."""
    limit = max_splits + 1 if max_splits > 0 else -1
    parts = F.split(_q(column), re.escape(delimiter) if delimiter else ",", limit)
    return F.transform(parts, lambda p: strip_ws(p))


def split_width(df: DataFrame, column: str, delimiter: str = ",", max_splits: int = 0) -> int:
    """Largest number of parts over non-empty cells (one number)."""
    row = df.filter(~is_empty(column)).agg(F.max(F.size(split_parts(column, delimiter, max_splits))).alias("n")).first()
    return int(row.n or 0)


def split_column_long(df: DataFrame, column: str, delimiter: str = ",", max_splits: int = 0) -> DataFrame:
    """One row per (row_id, part_no) for parts 1..n; missing parts are ``''``.

    ``n`` is the widest split over non-empty cells; nothing is produced when
    it is at most 1. NULL or ``''`` cells give all ``''``.
    """
    n = split_width(df, column, delimiter, max_splits)
    if n <= 1:
        return df.select(ROW_ID, F.lit(0).alias("part_no"), F.lit("").alias("part")).limit(0)
    parts = F.when(is_empty(column), F.array().cast("array<string>")).otherwise(split_parts(column, delimiter, max_splits))
    padded = F.transform(F.sequence(F.lit(1), F.lit(n)), lambda i: F.coalesce(F.get(parts, i - 1), F.lit("")))
    return df.select(ROW_ID, F.posexplode(padded).alias("pos", "part")).select(
        ROW_ID, (F.col("pos") + 1).cast("int").alias("part_no"), "part"
    )


def split_column(df: DataFrame, column: str, delimiter: str = ",", max_splits: int = 0) -> DataFrame:
    """Append ``<column>_1..n`` holding the stripped parts; the source stays."""
    n = split_width(df, column, delimiter, max_splits)
    if n <= 1:
        return df
    parts = F.when(is_empty(column), F.array().cast("array<string>")).otherwise(split_parts(column, delimiter, max_splits))
    return df.select("*", *[F.coalesce(F.get(parts, i), F.lit("")).alias(f"{column}_{i + 1}") for i in range(n)])


def split_change(df: DataFrame, column: str, delimiter: str = ",", max_splits: int = 0) -> DataFrame:
    """Change table of splitting ``column``: rows that split into more than one
    part are ``changed``; ``after`` shows the stripped parts as a JSON list."""
    parts = F.when(is_empty(column), F.array().cast("array<string>")).otherwise(split_parts(column, delimiter, max_splits))
    return df.select(
        ROW_ID,
        _q(column).alias("before"),
        F.to_json(parts).alias("after"),
        F.when(F.size(parts) > 1, F.lit("changed")).alias("status"),
    )


def convert_number(df: DataFrame, column: str) -> DataFrame:
    """Change table rewriting strict numbers as Python float text.

    ``30`` becomes ``30.0`` and ``1e7`` becomes ``10000000.0``. NULL and ``''``
    are ``empty``; other non-numbers keep their value and are ``failed``.
    """
    parsed = df.select(ROW_ID, _q(column).alias("before"), strict_number(_q(column)).alias("__v"))
    status = (
        F.when(is_empty("before"), F.lit("empty"))
        .when(F.col("__v").isNotNull(), F.lit("converted"))
        .otherwise(F.lit("failed"))
    )
    after = F.when(F.col("__v").isNotNull(), python_float_text(F.col("__v"))).otherwise(F.col("before"))
    return parsed.select(ROW_ID, "before", after.alias("after"), status.alias("status"))


def convert_date(df: DataFrame, column: str, fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Change table printing parsed dates in ``fmt`` (Spark datetime pattern).

    Parsing tries the seven cleaning formats in order (day-first wins). NULL
    and ``''`` are ``empty``; values that do not parse keep their value and are
    ``failed``.
    """
    parsed = df.select(ROW_ID, _q(column).alias("before"), parse_convert_date(_q(column)).alias("__d"))
    status = (
        F.when(is_empty("before"), F.lit("empty"))
        .when(F.col("__d").isNotNull(), F.lit("converted"))
        .otherwise(F.lit("failed"))
    )
    after = F.when(F.col("__d").isNotNull(), F.date_format("__d", fmt)).otherwise(F.col("before"))
    return parsed.select(ROW_ID, "before", after.alias("after"), status.alias("status"))


def convert_string(df: DataFrame, column: str) -> DataFrame:
    """Change table of marking a column as text: values stay, non-empty count."""
    c = _q(column)
    return df.select(ROW_ID, c.alias("before"), c.cast("string").alias("after"), F.when(~is_empty(c), F.lit("converted")).alias("status"))


def apply_change(df: DataFrame, change: DataFrame, column: str) -> DataFrame:
    """Write a change table's ``after`` back into ``column`` by ``row_id``."""
    updated = change.select(ROW_ID, F.col("after").alias("__after"))
    return df.join(updated, ROW_ID, "left").select(
        *[F.col("__after").alias(c) if c == column else _q(c) for c in df.columns]
    )


AFFECTED = ("converted", "changed", "filled", "removed")


def preview_counts(change: DataFrame) -> DataFrame:
    """One row: how many rows a change table affects, fails on, and holds."""
    return change.agg(
        F.count_if(F.col("status").isin(*AFFECTED)).alias("affected_count"),
        F.count_if(F.col("status") == "failed").alias("failed_count"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def preview_samples(change: DataFrame, samples: int = 5) -> DataFrame:
    """The first affected rows of a change table, numbered, smallest ``row_id`` first."""
    top = change.filter(F.col("status").isin(*AFFECTED)).orderBy(ROW_ID).limit(samples)
    return top.select(F.row_number().over(Window.orderBy(ROW_ID)).cast("int").alias("sample_no"), ROW_ID, "before", "after")


def preview(change: DataFrame, samples: int = 5) -> DataFrame:
    """Dry run of a change table: counts and the first affected rows.

    One row per sample (``sample_no`` 1..samples, smallest ``row_id`` first)
    with ``affected_count``, ``failed_count`` and ``total_rows`` repeated; the
    table itself is not touched.
    """
    counts = preview_counts(change).first()
    return preview_samples(change, samples).select("*", *[F.lit(n).cast("long").alias(c) for c, n in counts.asDict().items()])


def typed_ledger(df: DataFrame) -> DataFrame:
    """Typed views of the ledger's amount, quantity, date and currency.

    ``amount_value`` is the strict number as ``decimal(20,2)`` rounded half
    up; ``quantity_value`` needs all ASCII digits; ``order_day`` uses the
    cleaning date formats; ``currency_code`` is stripped and upper-cased.
    Raw columns stay.
    """
    amount = F.when(is_strict_number("amount"), strip_ws("amount").try_cast("decimal(20,2)"))
    qty = strip_ws("quantity")
    currency = F.upper(strip_ws("currency"))
    return df.select(
        "*",
        amount.alias("amount_value"),
        F.when(qty.rlike("^[0-9]+$"), qty.try_cast("bigint")).alias("quantity_value"),
        parse_convert_date("order_date").alias("order_day"),
        F.when(currency != "", currency).alias("currency_code"),
    )


def deduplicate_change(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Change table of :func:`deduplicate`: rows it would remove are ``removed``."""
    kept = deduplicate(df, keys).select(F.col(ROW_ID).alias("__kept"))
    flagged = df.select(ROW_ID).join(kept, F.col(ROW_ID) == F.col("__kept"), "left")
    return flagged.select(
        ROW_ID,
        F.lit(None).cast("string").alias("before"),
        F.lit(None).cast("string").alias("after"),
        F.when(F.col("__kept").isNull(), F.lit("removed")).alias("status"),
    )


def with_row_id(df: DataFrame, order: Sequence[Column], name: str = ROW_ID) -> DataFrame:
    """Number rows 1..n in ``order`` (which must end in a unique key), in parallel.

    For Parquet files the load order is the file path and
    ``_metadata.row_index``; rows that already carry a unique key keep it.
    """
    from ..functions.sequence import with_position

    return with_position(df, list(order), name)
