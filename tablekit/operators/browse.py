"""Browsing a table: column filters, free-text search, text sort and pages.

Filters AND together. ``contains`` is SQL ``LIKE '%text%'`` ignoring case
(``%`` and ``_`` in the text stay wildcards); a list filter keeps exact,
untrimmed matches; the search matches when any single cell contains the text,
so text spread across two neighbouring cells never matches. Sorting is by the
raw text in binary order with ties by ``row_id``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.sequence import page_of, with_position

ROW_ID = "row_id"
LIST_SEPARATOR = "|||"


def user_columns(df: DataFrame) -> list[str]:
    """The table's columns in order, without ``row_id``."""
    return [c for c in df.columns if c != ROW_ID]


def like_pattern(text: str) -> str:
    """``%text%`` for ``ilike``; backslashes are doubled so they stay literal."""
    return "%" + text.replace("\\", "\\\\") + "%"


def contains(column: str, text: str) -> Column:
    """The cell matches ``LIKE '%text%'`` ignoring case; NULL never matches.

    The predicate is NULL for a NULL cell, which a filter drops; it is left
    bare so that the scan can take it.
    """
    return F.col(f"`{column}`").ilike(like_pattern(text))


def in_list(column: str, values: Sequence[str] | str) -> Column:
    """The cell equals one of the values exactly; ``'a|||b'`` means a list."""
    if isinstance(values, str):
        values = values.split(LIST_SEPARATOR)
    return F.col(f"`{column}`").isin(list(values))


def column_filter(column: str, value) -> Column | None:
    """One browse filter: a list (or ``|||`` text) is exact, text is contains.

    A blank text filter is ignored and gives None.
    """
    if isinstance(value, (list, tuple)):
        return in_list(column, value)
    if value is None or str(value).strip() == "":
        return None
    if LIST_SEPARATOR in value:
        return in_list(column, value)
    return contains(column, value)


def search_condition(columns: Sequence[str], text: str) -> Column:
    """Any single cell of ``columns`` contains ``text``."""
    conds = [contains(c, text) for c in columns]
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def filter_contains(df: DataFrame, column: str, text: str) -> DataFrame:
    if text is None or text.strip() == "":
        return df
    return df.filter(contains(column, text))


def filter_in(df: DataFrame, column: str, values) -> DataFrame:
    return df.filter(in_list(column, values))


def search(df: DataFrame, text: str) -> DataFrame:
    """Rows where some column other than ``row_id`` contains the text.

    Adds ``matched_columns``: the names of the matching columns in order.
    """
    cols = user_columns(df)
    matched = F.filter(
        F.array(*[F.when(contains(c, text), F.lit(c)) for c in cols]), lambda x: x.isNotNull()
    )
    return df.withColumn("matched_columns", matched).filter(F.size("matched_columns") > 0)


def sort_order(df: DataFrame, column: str | None, descending: bool = False) -> list[Column]:
    """Text order on ``column`` with ties by ``row_id``; unknown column sorts by id.

    Ascending puts NULL first, descending puts it last.
    """
    if column is None or column not in df.columns or column == ROW_ID:
        return [F.col(ROW_ID).desc() if (descending and column == ROW_ID) else F.col(ROW_ID).asc()]
    c = F.col(f"`{column}`")
    return [c.desc_nulls_last() if descending else c.asc_nulls_first(), F.col(ROW_ID).asc()]


def sort_rows(df: DataFrame, column: str | None, descending: bool = False, name: str = "position") -> DataFrame:
    """All rows with their 1-based place in the text sort, numbered in parallel."""
    return with_position(df, sort_order(df, column, descending), name)


def paginate(df: DataFrame, page: int = 1, page_size: int = 100, order: Sequence[Column] | None = None) -> DataFrame:
    """One page of rows with ``position``; pages start at 1, sizes are 1..5000."""
    if page < 1:
        raise ValueError("page starts at 1")
    if not 1 <= page_size <= 5000:
        raise ValueError("page size must be within 1..5000")
    return page_of(df, order or [F.col(ROW_ID).asc()], page, page_size)


def total_pages(total: int, page_size: int) -> int:
    return (total + page_size - 1) // page_size if total else 0


def browse(
    df: DataFrame,
    filters: Mapping[str, object] | None = None,
    search_text: str | None = None,
    sort_column: str | None = None,
    descending: bool = False,
    page: int = 1,
    page_size: int = 100,
) -> tuple[DataFrame, int]:
    """Filter, search, sort and cut one page; also returns the match count.

    The count is one number computed by a separate aggregation.
    """
    conds = []
    for column, value in (filters or {}).items():
        if column not in df.columns:
            continue
        cond = column_filter(column, value)
        if cond is not None:
            conds.append(cond)
    if search_text is not None and search_text.strip() != "":
        conds.append(search_condition(user_columns(df), search_text))
    matched = df
    for cond in conds:
        matched = matched.filter(cond)
    total = matched.count()
    return paginate(matched, page, page_size, sort_order(matched, sort_column, descending)), total
