"""Reading one large CSV file in parallel, quoted line breaks included.

Spark reads the file's lines block by block. Whether a block begins inside a
quoted cell depends on all text before it, so a first pass works out, for each
block, how quotes stand at its end if it begins outside a quoted cell and if it
begins inside one. Put together in order, these answers tell how every block
begins. The second pass parses the records of each block; the few that reach
over a block's end are joined from their pieces.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sequence import with_total_before
from ..operators.browse import ROW_ID
from ..session import cut_lineage, ship_package
from .csv_uploads import CHUNK_CHARS, decode_upload, header_names, parse_records

RECORDS = pa.list_(pa.list_(pa.string()))


def ends_inside(line: bytes, inside: bool) -> bool:
    """Whether a line that begins inside or outside a quoted cell ends inside one.

    A quote opens a cell only where the cell begins; inside, two stand for one.
    """
    at = 0
    while True:
        if inside:
            at = line.find(b'"', at) + 1
            if not at:
                return True
            if line[at:at + 1] == b'"':
                at += 1
                continue
        elif line[at:at + 1] == b'"':
            inside, at = True, at + 1
            continue
        inside, at = False, line.find(b",", at) + 1
        if not at:
            return False


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    for batch in batches:
        yield from zip(batch.column("block").to_pylist(), batch.column("line").to_pylist(), strict=True)


def _block_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block: how it ends if it begins outside or inside, and whether a quoted cell open at its start closes in it."""
    found: dict[int, list[bool]] = {}
    for block, line in _lines(batches):
        ends = found.setdefault(block, [False, True, False])
        if b'"' in line:
            outside = ends_inside(line, ends[0])
            ends[1] = outside if ends[0] == ends[1] else ends_inside(line, ends[1])
            ends[0] = outside
        ends[2] |= not ends[1]
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(found), *(pa.array([e[i] for e in found.values()]) for i in range(3))], ["block", "outside", "inside", "closes"])


def _parsed(block: int, at: int, records: list[list[str]], chain: int | None = None, piece: bytes | None = None) -> pa.RecordBatch:
    values = ((block, pa.int64()), (at, pa.int64()), (records, RECORDS), (chain, pa.int64()), (piece, pa.binary()))
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in values], ["block", "at", "records", "chain", "piece"])


def _parse(opened: dict[int, int]):
    """Parse blocks; ``opened`` names, for blocks that begin inside a quoted cell, the block whose last record it belongs to."""
    def finish(block: int, at: int, held: list[bytes]) -> tuple[int, pa.RecordBatch]:
        records = list(parse_records(decode_upload(b"".join(held)) if not block else b"".join(held).decode("utf-8", errors="replace")))
        return at + len(records), _parsed(block, at, records)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        current, at, inside, whole, record, size = None, 0, False, [], [], 0

        def rest() -> Iterator[pa.RecordBatch]:
            last = at
            if whole:
                last, parsed = finish(current, at, whole)
                yield parsed
            if record:
                yield _parsed(current, last, [], opened[current] if head else current, b"".join(record))

        head = False
        for block, line in _lines(batches):
            if block != current:
                yield from rest()
                current, at, whole, record, size = block, 0, [], [], 0
                head = inside = block in opened
            record.append(line + b"\n")
            size += len(line) + 1
            inside = ends_inside(line, inside) if b'"' in line else inside
            if inside:
                continue
            if head:
                yield _parsed(block, -1, [], opened[block], b"".join(record))
                head = False
            else:
                whole += record
            record = []
            if size >= CHUNK_CHARS and whole:
                at, parsed = finish(block, at, whole)
                yield parsed
                whole, size = [], 0
        yield from rest()

    return run


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(2**31 - 1)
    for batch in batches:
        for block, at, pieces in zip(*(batch.column(c).to_pylist() for c in ("block", "at", "pieces")), strict=True):
            text = b"".join(p["piece"] for p in pieces)
            yield _parsed(block, at, list(parse_records(decode_upload(text) if not block and not at else text.decode("utf-8", errors="replace"))))


def large_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``record_no`` (from 0, the header) and ``cells`` of every record of one CSV file.

    The result is that of parsing the file whole, whatever the size of the
    blocks (``spark.sql.files.maxPartitionBytes``). Only one small row per
    block reaches the driver.
    """
    ship_package(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("line"))
    ends = lines.mapInArrow(_block_ends, "block long, outside boolean, inside boolean, closes boolean").collect()
    opened, inside, chain = {}, False, 0
    for end in sorted(ends, key=lambda e: e.block):
        if inside:
            opened[end.block] = chain
        chain = chain if inside and not end.closes else end.block
        inside = end.inside if inside else end.outside
    schema = "block long, at long, records array<array<string>>, chain long, piece binary"
    parsed = cut_lineage(lines.mapInArrow(_parse(opened), schema), "csv_records")
    pieces = parsed.where("piece IS NOT NULL").groupBy("chain").agg(
        F.max(F.when(F.col("block") == F.col("chain"), F.col("at"))).alias("at"), F.sort_array(F.collect_list(F.struct("block", "piece"))).alias("pieces"),
    )
    over_ends = pieces.withColumnRenamed("chain", "block").mapInArrow(_joined, schema)
    records = cut_lineage(parsed.where("piece IS NULL").union(over_ends).withColumn("n", F.size("records")), "csv_records")
    before = with_total_before(records.select("block", "at", "n").where("n > 0"), [F.col("block").asc(), F.col("at").asc()], "n", "before")
    numbered = records.join(before.select("block", "at", "before"), ["block", "at"]).select("before", F.posexplode("records").alias("place", "cells"))
    return numbered.select((F.col("before") + F.col("place")).cast("long").alias("record_no"), "cells")


def read_large_csv(spark: SparkSession, path: str) -> DataFrame:
    """One CSV file as an all-text table with ``row_id`` 1..n in file order.

    Columns are named by the header as uploads are; records are cut or padded
    with ``''`` to its width. An empty file gives a table without columns of its own.
    """
    records = large_csv_records(spark, path)
    header = records.where("record_no = 0").select(header_names(F.col("cells")).alias("names")).first()
    columns = [F.coalesce(F.get("cells", F.lit(i)), F.lit("")).alias(name) for i, name in enumerate(header.names if header else [])]
    return records.where("record_no > 0").select(F.col("record_no").alias(ROW_ID), *columns)
