"""Writing tables as .xlsx workbooks, one workbook per group of rows.

A workbook sheet holds at most 1,048,576 rows, header included, so a group
is cut into sheets of 1,048,575 data rows. Sheets are rendered in parts of
``PART_ROWS`` rows (in ``row_id`` order, text cells written inline); a second,
small step per group zips the rendered parts into the workbook by streaming
them, so no task ever holds more than one part of a sheet.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.sequence import number_within
from ..operators.browse import ROW_ID
from ..session import ship_package

MAX_SHEET_ROWS = 1_048_576
MAX_TITLE = 31
#: Rows of a sheet that are rendered, and held in memory, at a time.
PART_ROWS = 10_000
EMPTY_TITLE = "空"

_ILLEGAL_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f￾￿]")
_TITLE_BAD = re.compile(r"[\[\]:*?/\\]")


def column_letter(i: int) -> str:
    """Spreadsheet column name of 0-based index ``i`` (A, B, ..., AA, ...)."""
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def xml_text(v) -> str:
    s = "" if v is None else str(v)
    s = _ILLEGAL_XML.sub("", s)
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace('"', "&quot;")


def sheet_xml_rows(rows: Sequence[Sequence], first_row: int) -> str:
    out = []
    for r, row in enumerate(rows, start=first_row):
        cells = "".join(
            f'<c r="{column_letter(i)}{r}" t="inlineStr"><is><t xml:space="preserve">{xml_text(v)}</t></is></c>'
            for i, v in enumerate(row) if v is not None
        )
        out.append(f'<row r="{r}">{cells}</row>')
    return "".join(out)


def _open_output(path: str):
    from pyarrow import fs as pafs

    filesystem, inner = pafs.FileSystem.from_uri(path if "://" in path else "file://" + path)
    filesystem.create_dir(posixpath.dirname(inner), recursive=True)
    return filesystem.open_output_stream(inner)


def _open_input(path: str):
    from pyarrow import fs as pafs

    filesystem, inner = pafs.FileSystem.from_uri(path if "://" in path else "file://" + path)
    return filesystem.open_input_stream(inner)


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") and not path.startswith("file://") else path


def write_grouped_workbooks(df: DataFrame, group: str, columns: Sequence[str], out_dir: str,
                            max_sheet_rows: int = MAX_SHEET_ROWS, part_rows: int = PART_ROWS) -> DataFrame:
    """Write one workbook per value of ``group`` and return the manifest.

    NULL and ``''`` are separate groups, both titled 空. Sheet titles are the
    group text cut to 31 characters (characters a title may not hold become
    ``_``); a group larger than a sheet (``max_sheet_rows`` rows with the
    header) continues in further sheets titled ``<title>_2``, ... The manifest has one row per (group, sheet_no) with the title,
    the number of data rows and the workbook path.
    """
    out_dir = _local(out_dir)
    per_sheet = max_sheet_rows - 1
    keyed = df.select(
        F.col(f"`{group}`").alias("__group"),
        F.when(F.col(f"`{group}`").isNull(), F.lit("n")).otherwise(F.concat(F.lit("v"), F.col(f"`{group}`"))).alias("__key"),
        ROW_ID,
        *[F.col(f"`{c}`").cast("string").alias(f"c{i}") for i, c in enumerate(columns)],
    )
    numbered = number_within(keyed, ["__key"], [F.col(ROW_ID).asc()], "__pos")
    chunked = numbered.withColumn("sheet_no", (F.floor((F.col("__pos") - 1) / per_sheet) + 1).cast("int")).withColumn(
        "__row", (F.col("__pos") - 1) % per_sheet
    ).withColumn("part_no", F.floor(F.col("__row") / part_rows).cast("int"))
    header = list(columns)
    width = len(columns)

    def render(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("__row")
        key = pdf["__key"].iloc[0]
        group_value = pdf["__group"].iloc[0]
        sheet_no, part_no, first = (int(pdf[c].iloc[0]) for c in ("sheet_no", "part_no", "__row"))
        digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
        part = posixpath.join(out_dir, "parts", digest, f"sheet{sheet_no}-{part_no}.xml")
        rows = pdf[[f"c{i}" for i in range(width)]].astype(object).where(pdf[[f"c{i}" for i in range(width)]].notna(), None).values.tolist()
        body = (sheet_xml_rows([header], 1) if first == 0 else "") + sheet_xml_rows(rows, first + 2)
        with _open_output(part) as f:
            f.write(body.encode("utf-8"))
        title = EMPTY_TITLE if group_value is None or group_value == "" else _TITLE_BAD.sub("_", group_value)[:MAX_TITLE]
        if sheet_no > 1:
            # later sheets of a large group need their own names
            suffix = f"_{sheet_no}"
            title = title[:MAX_TITLE - len(suffix)] + suffix
        return pd.DataFrame({
            "group_key": [key], "group_value": [group_value], "sheet_no": [sheet_no], "sheet_title": [title],
            "data_rows": [len(rows)], "part_no": [part_no], "part": [part], "digest": [digest],
        })

    manifest_schema = T.StructType([
        T.StructField("group_key", T.StringType()), T.StructField("group_value", T.StringType()),
        T.StructField("sheet_no", T.IntegerType()), T.StructField("sheet_title", T.StringType()),
        T.StructField("data_rows", T.LongType()), T.StructField("part_no", T.IntegerType()), T.StructField("part", T.StringType()),
        T.StructField("digest", T.StringType()),
    ])
    ship_package(df.sparkSession)
    parts = chunked.groupBy("__key", "sheet_no", "part_no").applyInPandas(render, manifest_schema)
    parts_path = posixpath.join(out_dir, "sheets")
    parts.write.mode("overwrite").parquet(parts_path)
    parts = df.sparkSession.read.parquet(parts_path)
    sheets = parts.groupBy("group_key", "group_value", "sheet_no", "sheet_title").agg(F.sum("data_rows").alias("data_rows"))

    def assemble(pdf: pd.DataFrame) -> pd.DataFrame:
        import zipfile

        pdf = pdf.sort_values(["sheet_no", "part_no"])
        digest = pdf["digest"].iloc[0]
        in_sheets = [(sheet_no, rows["sheet_title"].iloc[0], list(rows["part"])) for sheet_no, rows in pdf.groupby("sheet_no")]
        titles = [title for _, title, _ in in_sheets]
        names = titles
        path = posixpath.join(out_dir, "workbooks", f"{digest}.xlsx")
        with _open_output(path) as raw, zipfile.ZipFile(raw, "w", zipfile.ZIP_DEFLATED) as zf:
            sheets_ct = "".join(
                f'<Override PartName="/xl/worksheets/sheet{i + 1}.xml" '
                f'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
                for i in range(len(titles))
            )
            zf.writestr("[Content_Types].xml", (
                '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
                '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                '<Default Extension="xml" ContentType="application/xml"/>'
                '<Override PartName="/xl/workbook.xml" '
                'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
                f"{sheets_ct}</Types>"
            ))
            zf.writestr("_rels/.rels", (
                '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
                "</Relationships>"
            ))
            zf.writestr("xl/workbook.xml", (
                '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                + "".join(f'<sheet name="{xml_text(n)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names))
                + "</sheets></workbook>"
            ))
            zf.writestr("xl/_rels/workbook.xml.rels", (
                '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                + "".join(
                    f'<Relationship Id="rId{i + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                    for i in range(len(names))
                )
                + "</Relationships>"
            ))
            for i, (_, _, rendered) in enumerate(in_sheets):
                with zf.open(f"xl/worksheets/sheet{i + 1}.xml", "w", force_zip64=True) as dst:
                    dst.write(b'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                              b'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>')
                    for part in rendered:
                        with _open_input(part) as src:
                            while chunk := src.read(1 << 20):
                                dst.write(chunk)
                    dst.write(b"</sheetData></worksheet>")
        return pd.DataFrame({
            "group_key": pdf["group_key"].iloc[0], "sheet_no": [sheet_no for sheet_no, _, _ in in_sheets], "workbook": path,
        })

    books_schema = T.StructType([
        T.StructField("group_key", T.StringType()), T.StructField("sheet_no", T.IntegerType()), T.StructField("workbook", T.StringType()),
    ])
    books = parts.select("group_key", "sheet_no", "sheet_title", "part_no", "part", "digest").groupBy("group_key").applyInPandas(assemble, books_schema)
    return sheets.join(books, ["group_key", "sheet_no"]).select(
        F.col("group_value").alias(group), "sheet_no", "sheet_title", "data_rows", "workbook"
    )
