"""Jobs over raw workbook rows (``sheet_rows``): headers, cleaning, loading, health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profile, sheets
from ..session import job_dir, read_table
from ..sources.sheet_tables import write_sheet_tables

SHEET = sheets.SHEET


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sheet_rows")


def detect_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The header row of every uploaded sheet and the rows above it."""
    return sheets.headers(_rows(spark, tables_dir)).select(*SHEET, "header_row_no", "header_cells", "dropped_rows")


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Safe, unique column names for each sheet's header cells."""
    return sheets.header_names(sheets.headers(_rows(spark, tables_dir)))


def normalize_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows below each header as fixed-width text cells."""
    return sheets.data_rows(_rows(spark, tables_dir))


def drop_blank_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet rows with some non-blank cell, with per-sheet removed counts."""
    return sheets.drop_blank_rows(_rows(spark, tables_dir))


def drop_blank_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header positions kept after dropping columns blank in every data row."""
    rows = _rows(spark, tables_dir)
    hdr = sheets.headers(rows)
    return sheets.kept_columns(hdr, sheets.data_rows(rows, hdr)).select(*SHEET, "position", "header", "new_position")


def sheet_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts per sheet, and each file's main sheet."""
    return sheets.sheet_inventory(_rows(spark, tables_dir))


def load_workbooks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every sheet as a clean table and write one table per sheet.

    Tables are written under ``out_dir`` in folders by file and sheet, each
    under a fixed name: a rerun after a stop writes the whole set again in its
    place, so sheets are neither lost nor doubled. Returns the long form.
    """
    out_dir = out_dir or job_dir(spark, "workbook_tables")
    long = sheets.load_sheets(_rows(spark, tables_dir))
    return write_sheet_tables(long, f"{out_dir}/tables")


def quality_check_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health report of every column of every loaded sheet."""
    long = sheets.load_sheets(_rows(spark, tables_dir))
    report = profile.column_health(long, SHEET)
    return report.select(
        *SHEET, "column_name", "type", F.col("empty_count").cast("long"), F.col("duplicate_count").cast("long"), "issues", "level"
    )


# Reference SQL (DuckDB) for the sheet inventory.
SHEET_INVENTORY_SQL = """
WITH r AS (SELECT DISTINCT ON (file_name, sheet_name, row_no) * FROM sheet_rows),
     s AS (SELECT file_name, sheet_name, count(*) AS row_count, CAST(COALESCE(max(len(cells)), 0) AS INTEGER) AS column_count
           FROM r GROUP BY 1, 2),
     m AS (SELECT file_name, arg_min(sheet_name, (-row_count, sheet_name)) AS main FROM s GROUP BY 1)
SELECT s.file_name, s.sheet_name, s.row_count, s.column_count, s.sheet_name = m.main AS is_main
FROM s JOIN m USING (file_name)
"""

# Blank cells for DuckDB: NULL or only Unicode white space.
_NON_BLANK = r"lambda c: c IS NOT NULL AND regexp_replace(c, '[\t\n\x0B\f\r\x{85}\p{Z}]', '', 'g') <> ''"

DROP_BLANK_ROWS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (file_name, sheet_name, row_no) * FROM sheet_rows),
     f AS (SELECT *, len(list_filter(cells, {_NON_BLANK})) > 0 AS keep FROM r)
SELECT file_name, sheet_name, row_no, cells,
       count(*) FILTER (WHERE NOT keep) OVER (PARTITION BY file_name, sheet_name) AS removed
FROM f QUALIFY keep
"""

DETECT_HEADER_SQL = f"""
WITH r AS (SELECT DISTINCT ON (file_name, sheet_name, row_no) * FROM sheet_rows),
     s AS (SELECT *, CASE WHEN row_no BETWEEN 1 AND 10 THEN len(list_filter(cells, {_NON_BLANK})) ELSE -1 END AS score FROM r),
     best AS (SELECT file_name, sheet_name, arg_max(row_no, (score, -row_no)) AS best_row, max(score) AS best_score,
                     min(row_no) AS first_row FROM s GROUP BY 1, 2),
     h AS (SELECT file_name, sheet_name,
                  CAST(CASE WHEN best_score >= 2 THEN best_row ELSE first_row END AS INTEGER) AS header_row_no FROM best)
SELECT h.file_name, h.sheet_name, h.header_row_no, r.cells AS header_cells,
       (SELECT count(*) FROM r r2 WHERE r2.file_name = h.file_name AND r2.sheet_name = h.sheet_name
                                   AND r2.row_no < h.header_row_no) AS dropped_rows
FROM h JOIN r ON r.file_name = h.file_name AND r.sheet_name = h.sheet_name AND r.row_no = h.header_row_no
"""
