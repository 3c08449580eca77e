"""tablekit: spreadsheet-style table work on Spark.

Every operation is a function from DataFrames to DataFrames built on Spark's
own expressions: loading CSV uploads and workbook rows, browsing and
filtering, cleaning with dry-run previews, validation and profiling, pivots,
comparing and reconciling two exports, merging, edits with snapshots, text
jobs over whole columns, exports, read-only SQL and streaming versions of the
load, reconcile, edit and validation jobs.
"""

__version__ = "0.1.0"
