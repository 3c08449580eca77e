"""Stacking uploaded CSV files whose columns are only known once they are read.

The files' header names decide the merged table's columns. Only these names
reach the driver, to build the plan that follows; records stay where they were
parsed, each chunk of a file with the places of its columns in the merged ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.sequence import with_total_before
from ..operators.browse import ROW_ID
from ..operators.merge import IMPORTED_COLUMN, SOURCE_COLUMN
from ..session import cut_lineage
from .csv_uploads import csv_chunks, header_names

#: A table wider than this cannot be written with one named column each.
MOST_COLUMNS = 20_000


def merged_names(chunks: DataFrame, most: int = MOST_COLUMNS) -> list[str]:
    """The distinct names of all files, ignoring case, in first-seen order by file id."""
    seen = chunks.where("first_row = 1").select("file_id", F.posexplode("names").alias("at", "name"))
    place = F.struct("file_id", "at")
    names = seen.groupBy(F.lower("name").alias("lower")).agg(F.min(place).alias("place"), F.min_by("name", place).alias("name"))
    found = names.orderBy("place").select("name").limit(most + 1).collect()
    if len(found) > most:
        raise ValueError(f"the files have more than {most} different columns together")
    return [row.name for row in found]


def merge_uploads(files: DataFrame, imported_at: str) -> tuple[DataFrame, list[str]]:
    """Stack the CSV files (``file_id``, ``path``, ``content``) by column name, ignoring case.

    Returns the merged rows and the merged columns' names. Rows have row_id
    (1..n by file id, then place in the file), file_id, source_file,
    import_time and ``cells``, one value for each merged column, ``''`` where
    the file lacks it. Files with only a header add their columns; empty files
    and tables add nothing.
    """
    chunks = cut_lineage(csv_chunks(files).withColumn("names", header_names(F.col("header"))).drop("header"), "csv_chunks")
    names = merged_names(chunks)
    sizes = chunks.select("file_id", "first_row", F.size("records").alias("n"))
    before = with_total_before(sizes, [F.col("file_id").asc(), F.col("first_row").asc()], "n", "before")
    wanted = F.split(F.lit("\n".join(name.lower() for name in names)), "\n") if names else F.array().cast("array<string>")
    placed = chunks.withColumn("lower", F.transform("names", F.lower)).withColumn("places", F.transform(wanted, lambda n: F.array_position("lower", n).cast("int")))
    paths = files.select("file_id", F.element_at(F.split("path", "/"), -1).alias("source_file"))
    rows = placed.join(before.select("file_id", "first_row", "before"), ["file_id", "first_row"]).join(paths, "file_id").select(
        "file_id", "source_file", "before", "places", F.posexplode("records").alias("at", "record"),
    )

    def cell(place: Column) -> Column:
        return F.when(place > 0, F.coalesce(F.get("record", place - 1), F.lit(""))).otherwise("")

    merged = rows.select(
        (F.col("before") + F.col("at") + 1).cast("long").alias(ROW_ID), "file_id", "source_file",
        F.lit(imported_at).alias("import_time"), F.transform("places", cell).alias("cells"),
    )
    return merged, names


def named_table(merged: DataFrame, names: list[str]) -> DataFrame:
    """The merged rows with one column per name, and the source file and import time at the end.

    A merged column called like one of these two gives way to it; one called
    like the row id keeps its values under the next free name.
    """
    own = {SOURCE_COLUMN.lower(), IMPORTED_COLUMN.lower()}
    taken, columns = {ROW_ID, *(name.lower() for name in names)}, []
    for i, name in enumerate(names):
        if name.lower() in own:
            continue
        if name.lower() == ROW_ID:
            name = next(f"{name}_{k}" for k in range(2, len(names) + 3) if f"{name}_{k}".lower() not in taken)
        columns.append(F.get("cells", F.lit(i)).alias(name))
    return merged.select(ROW_ID, *columns, F.col("source_file").alias(SOURCE_COLUMN), F.col("import_time").alias(IMPORTED_COLUMN))
