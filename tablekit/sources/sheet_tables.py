"""Writing loaded workbook sheets as Parquet, one table per sheet.

A folder of workbooks holds very many small sheets, and a Spark file writer
costs far more to start than such a sheet costs to write. Spark therefore
brings the rows of each sheet together in order, and the tasks write one file
per sheet while the rows stream through them.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ..operators.sheets import SHEET
from ..session import cut_lineage, ship_package
from .workbooks import _local

#: Characters that Spark writes as ``%XX`` in the folder names of partition values.
_ESCAPED = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def partition_folder(column: str, value: str) -> str:
    """The folder of one partition value, named as Spark's readers expect it."""
    return f"{column}=" + (_ESCAPED.sub(lambda m: f"%{ord(m[0]):02X}", value) or "__HIVE_DEFAULT_PARTITION__")


def _sheet_starts(batch: pa.RecordBatch) -> list[int]:
    """Places in the batch where another sheet begins, and its end."""
    changed = np.zeros(max(batch.num_rows - 1, 0), dtype=bool)
    for name in SHEET:
        values = batch.column(name)
        changed |= pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    return [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]


def _writer(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq
        from pyarrow import fs as pafs

        files, base = pafs.FileSystem.from_uri(root if "://" in root else "file://" + root)
        sheet = writer = unfinished = None

        def finish() -> None:
            # a table gets its name once it is whole, so a stopped run leaves no half tables
            writer.close()
            files.move(unfinished, posixpath.join(posixpath.dirname(unfinished), "table.parquet"))

        for batch in batches:
            if not batch.num_rows:
                continue
            starts = _sheet_starts(batch)
            for start, stop in zip(starts, starts[1:]):
                found = tuple(batch.column(name)[start].as_py() for name in SHEET)
                rows = batch.slice(start, stop - start).drop_columns(SHEET)
                if found != sheet:
                    if writer is not None:
                        finish()
                    sheet = found
                    folder = posixpath.join(base, *(partition_folder(c, v) for c, v in zip(SHEET, found)))
                    files.create_dir(folder, recursive=True)
                    unfinished = posixpath.join(folder, f".{uuid.uuid4().hex}")
                    writer = pq.ParquetWriter(unfinished, rows.schema, filesystem=files)
                writer.write_batch(rows)
            yield batch
        if writer is not None:
            finish()

    return run


def write_sheet_tables(long: DataFrame, out_dir: str) -> DataFrame:
    """Write each sheet of :func:`~tablekit.operators.sheets.load_sheets` as a table of its own.

    Tables lie under ``out_dir`` in folders by file and sheet, readable as one
    partitioned table; one that is there already is replaced. Returns the rows written.
    """
    ship_package(long.sparkSession)
    ordered = long.repartition(*SHEET).sortWithinPartitions(*SHEET, "row_id", "column_position")
    return cut_lineage(ordered.mapInArrow(_writer(_local(out_dir)), long.schema), "loaded_sheets")
