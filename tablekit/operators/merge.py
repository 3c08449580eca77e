"""Stacking tables with different columns.

``union`` keeps every column in first-seen order; ``common`` keeps the
columns all sources share, in the first source's order. Missing and NULL
cells become ``''``, every row is kept, and new row ids follow the sources
in order, then each source's ``row_id``. Provenance columns can record the
source name and one import time per merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sequence import with_position
from .browse import ROW_ID, user_columns

SOURCE_COLUMN = "来源文件名"
IMPORTED_COLUMN = "导入时间"


def merged_columns(sources: Sequence[DataFrame], mode: str) -> list[str]:
    if mode == "union":
        seen: dict[str, None] = {}
        for df in sources:
            for c in user_columns(df):
                seen.setdefault(c, None)
        return list(seen)
    if mode == "common":
        first = user_columns(sources[0])
        common = [c for c in first if all(c in df.columns for df in sources[1:])]
        if not common:
            raise ValueError("the sources share no column")
        return common
    raise ValueError("mode must be union or common")


def merge_tables(
    sources: Sequence[tuple[str, DataFrame]],
    mode: str = "union",
    add_source: bool = False,
    imported_at: str | None = None,
) -> DataFrame:
    """Stack ``(name, table)`` sources into one table with new row ids 1..n."""
    if len(sources) < 1:
        raise ValueError("no sources")
    cols = merged_columns([df for _, df in sources], mode)
    parts = []
    for i, (name, df) in enumerate(sources):
        cells = [
            F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(c) if c in df.columns else F.lit("").alias(c)
            for c in cols
        ]
        extra = []
        if add_source:
            extra = [F.lit(name).alias(SOURCE_COLUMN), F.lit(imported_at or "").alias(IMPORTED_COLUMN)]
        parts.append(df.select(F.lit(i).alias("__src"), F.col(ROW_ID).alias("__rid"), *cells, *extra))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    if add_source:
        cols = [c for c in cols if c not in (SOURCE_COLUMN, IMPORTED_COLUMN)] + [SOURCE_COLUMN, IMPORTED_COLUMN]
    numbered = with_position(stacked, [F.col("__src").asc(), F.col("__rid").asc()], ROW_ID)
    return numbered.select(ROW_ID, *[F.col(f"`{c}`") for c in cols])
