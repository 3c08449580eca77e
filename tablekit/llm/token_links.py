"""Map the tokens of one vocabulary onto those of another.

Two tokenizers cut the same bytes differently. Where a token of each ends at
the same byte, the two are linked, and the tokens between such places form a
group. How often a pair of ids is linked tells which token of one vocabulary
stands for which of the other.

The counts come from an inverted index. Documents are numbered and taken in
blocks; for every pair and block a bitmap says which documents have the pair,
and further bitmaps hold, digit by digit, how often more than once. Blocks do
not overlap, so a pair's documents are the union of its bitmaps and set bits
are only added up. A pair's score then goes back to documents along the same
bitmaps.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.batches import text_slices
from tablekit.llm.groups import consecutive_groups
from tablekit.llm.packing import encoder
from tablekit.llm.sentence_pieces import MARKER, segmenter
from tablekit.llm.shingles import text_buffers
from tablekit.session import cut_lineage, ship_package

#: Documents of a block; a bitmap of them takes ``BLOCK // 8`` bytes.
BLOCK_BITS = 12
BLOCK = 1 << BLOCK_BITS
#: Text that is aligned at once, if no single text is longer.
ALIGN_BYTES = 2 << 20
#: Links that are sorted at once (or those of a single document), and bitmaps that are read at once.
POST_LINKS, READ_ROWS = 1 << 20, 2048


class _Vocabularies:
    """Both tokenizers, the bytes of their tokens, and their ids as text with what may follow one."""

    def __init__(self, byte_level: str, pieces: str):
        self.bytes_a, self.pieces = encoder(byte_level), segmenter(pieces)
        model = self.pieces.model
        size = model.get_piece_size()
        self.table_a = pa.array([self.bytes_a.token_bytes.get(i, b"") for i in range(max(self.bytes_a.token_bytes) + 1)], pa.binary())
        self.table_b = pa.array([self._piece_bytes(model, i) for i in range(size)], pa.binary())
        self.size = max(len(self.table_a), size)
        self.written = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(self.size)])

    @staticmethod
    def _piece_bytes(model, i: int) -> bytes:
        piece = model.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else piece.replace(MARKER, " ").encode()

    def ids_a(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [self.bytes_a.ids(" " + t, marks=False) if t else np.empty(0, np.uint32) for t in texts.to_pylist()]
        return np.concatenate(found).astype(np.int64), np.cumsum([0, *map(len, found)])


@lru_cache(maxsize=1)
def _vocabularies(byte_level: str, pieces: str) -> _Vocabularies:
    return _Vocabularies(byte_level, pieces)


def _spelled(table: pa.Array, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a row of tokens, and where each begins and the last ends."""
    taken = table.take(pa.array(ids))
    data = taken.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), np.frombuffer(taken.buffers()[1], np.int32)[:len(ids) + 1]


def _same(left: np.ndarray, at_left: np.ndarray, right: np.ndarray, at_right: np.ndarray) -> np.ndarray:
    """Whether each text has the same bytes on both sides."""
    edges = zip(at_left[:-1], at_left[1:], at_right[:-1], at_right[1:], strict=True)
    return np.array([np.array_equal(left[a:b], right[c:d]) for a, b, c, d in edges], dtype=bool)


def _written_groups(own: _Vocabularies, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, ends_b: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Each text's groups as ``a,a|b;a|b,b``, made of ids written out with what follows them."""
    after_a, after_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
    line = np.empty(len(a) + len(b), dtype=np.int64)
    line[np.arange(len(a)) + np.append(0, after_b)[np.cumsum(last_a) - last_a]] = a + own.size * last_a
    codes = b + own.size * 2 * last_b
    codes[ends_b - 1] += own.size
    line[np.arange(len(b)) + np.append(after_a, 0)[np.cumsum(last_b) - last_b]] = codes
    data, places = _spelled(own.written, line)
    bounds = np.ascontiguousarray(places[np.append(0, np.cumsum(sizes))])
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(bounds), pa.py_buffer(data))


def _align(byte_level: str, pieces: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _vocabularies(byte_level, pieces)
        for batch in text_slices(batches, most=ALIGN_BYTES):
            texts = batch.column("text").fill_null("")
            data, places = text_buffers(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")))
            (a, at_a), (b, at_b) = own.ids_a(texts), own.pieces.ids(texts)
            usable = places[1:] > places[:-1]
            for table, ids, at in ((own.table_a, a, at_a), (own.table_b, b, at_b)):
                spelled, begins = _spelled(table, ids)
                usable &= _same(data, places, spelled, begins[at])
            n_a, n_b = np.diff(at_a) * usable, np.diff(at_b) * usable
            a, b = a[np.repeat(usable, np.diff(at_a))], b[np.repeat(usable, np.diff(at_b))].astype(np.int64)
            ends_a, ends_b = _spelled(own.table_a, a)[1][1:], _spelled(own.table_b, b)[1][1:]
            here, there = (np.zeros(int(ends_a[-1]) + 1 if len(ends_a) else 1, dtype=bool) for _ in range(2))
            here[ends_a], there[ends_b] = True, True
            last_a, last_b = there[ends_a], here[ends_b]
            groups = _written_groups(own, a, b, last_a, last_b, np.cumsum(n_b)[usable], n_a + n_b)
            bounds = np.append(0, np.cumsum(last_a))[np.append(0, np.cumsum(n_a))]
            offsets = pa.array(bounds.astype(np.int32))
            links = [pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32))) for ids in (a[last_a], b[last_b])]
            columns = [batch.column("id"), pa.array(n_a), pa.array(n_b), pa.array(np.diff(bounds)), groups, *links]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_a", "n_b", "n_groups", "groups", "link_a", "link_b"])

    return run


def aligned_tokens(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text with both vocabularies and group the tokens by shared ends.

    ``byte_level`` is a byte-level BPE file (A), which gets a space before the
    text; ``pieces`` a SentencePiece model (B), which puts one there itself.
    Special tokens written out in a text are plain text. Returns the id column,
    n_a, n_b, n_groups, ``groups`` as text (``a1,a2|b1;a3|b2,b3``) and the
    linked ids in order, ``link_a`` and ``link_b``. One row per input row;
    texts that are null, empty, or that the tokens of either side do not spell
    out exactly, have no tokens. Other columns are left out, whatever their names.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n_a long, n_b long, n_groups long, groups string, link_a array<int>, link_b array<int>"
    return texts.mapInArrow(_align(byte_level, pieces), schema).withColumnRenamed("id", id_col)


def bitmaps(groups: np.ndarray, places: np.ndarray) -> pa.Array:
    """One compressed bitmap for each group of places; ``groups`` rise from 0, places within each.

    Few places are stored as 16-bit numbers, others as a bit for every place of
    the block. Only the latter are ``BLOCK // 8`` bytes long.
    """
    sizes = np.bincount(groups)
    dense = sizes * 2 >= BLOCK // 8
    units = np.where(dense, BLOCK // 16, sizes)
    starts = np.cumsum(units) - units
    out = np.empty(int(units.sum()), dtype="<u2")
    listed = ~dense[groups]
    rank = np.arange(len(groups)) - (np.cumsum(sizes) - sizes)[groups]
    out[(starts[groups] + rank)[listed]] = places[listed]
    bits = np.zeros((int(dense.sum()), BLOCK), dtype=bool)
    bits[(np.cumsum(dense) - 1)[groups[~listed]], places[~listed]] = True
    out[starts[dense][:, None] + np.arange(BLOCK // 16)] = np.packbits(bits, axis=1, bitorder="little").view("<u2")
    offsets = np.append(0, np.cumsum(units * 2)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(out)])


def bitmap_places(maps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each set bit, the number of its bitmap and its place."""
    sizes = pc.binary_length(maps).to_numpy(zero_copy_only=False)
    dense = sizes == BLOCK // 8
    few = np.frombuffer(b"".join(maps.filter(pa.array(~dense)).to_pylist()), dtype="<u2")
    many = np.frombuffer(b"".join(maps.filter(pa.array(dense)).to_pylist()), dtype=np.uint8).reshape(-1, BLOCK // 8)
    row, place = np.nonzero(np.unpackbits(many, axis=1, bitorder="little"))
    rows = np.concatenate([np.repeat(np.flatnonzero(~dense), sizes[~dense] // 2), np.flatnonzero(dense)[row]])
    return rows, np.concatenate([few.astype(np.int64), place])


def _documents_together(rows: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """First document and the one after the last, for documents of one block that have ``POST_LINKS`` links together."""
    start = 0
    while start < len(rows):
        block_end = start + int(np.argmax(np.append(rows[start:] >> BLOCK_BITS != rows[start] >> BLOCK_BITS, True)))
        stop = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + POST_LINKS, side="right"))
        stop = min(max(start + 1, stop), block_end)
        yield start, stop
        start = stop


def _post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column("row").to_numpy()
        sizes = pc.list_value_length(batch.column("link_a")).to_numpy()
        for start, stop in _documents_together(rows, np.cumsum(sizes)):
            a, b = (batch.column(c).slice(start, stop - start).flatten().to_numpy() for c in ("link_a", "link_b"))
            if not len(a):
                continue
            pairs, number = np.unique(a.astype(np.int64) << 32 | b, return_inverse=True)
            places = np.repeat(rows[start:stop] & BLOCK - 1, sizes[start:stop])
            found, times = np.unique(number << BLOCK_BITS | places, return_counts=True)
            for plane in range(1 + int(times.max() - 1).bit_length()):
                chosen = found[(times - 1) >> (plane - 1) & 1 == 1] if plane else found
                if len(chosen):
                    number, groups = np.unique(chosen >> BLOCK_BITS, return_inverse=True)
                    keys = [pairs[number], np.full(len(number), rows[start] >> BLOCK_BITS), np.full(len(number), plane, np.int32)]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, keys), bitmaps(groups, chosen & BLOCK - 1)], ["pair", "block", "plane", "docs"])


def postings(links: DataFrame) -> DataFrame:
    """Bitmaps of the documents that have each pair of linked ids, by block of documents.

    Takes ``row`` (a number of the document, close ones for documents that lie
    together), link_a and link_b. ``pair`` is A's id times 2**32 plus B's.
    Plane 0 has the documents with the pair; plane k those where binary digit
    k - 1 of the further times is set.
    """
    return links.select("row", "link_a", "link_b").mapInArrow(_post, "pair long, block long, plane int, docs binary")


def _weight() -> Column:
    """How many links a set bit of a plane stands for."""
    return F.when(F.col("plane") == 0, F.lit(1)).otherwise(F.expr("shiftleft(1L, plane - 1)")).cast("long")


def pair_counts(posted: DataFrame) -> DataFrame:
    """For each pair, its documents, its links, and whether its B id has no pair with more links."""
    bits = F.when(F.length("docs") == BLOCK // 8, F.bitmap_count("docs")).otherwise(F.length("docs") / 2).cast("long")
    counts = posted.groupBy("pair").agg(
        F.sum(F.when(F.col("plane") == 0, bits).otherwise(0)).alias("documents"), F.sum(bits * _weight()).alias("links"),
    ).withColumns({"a": F.shiftright("pair", 32).cast("int"), "b": F.col("pair").bitwiseAND(F.lit(2**32 - 1)).cast("int")})
    # one row for each entry of vocabulary B
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    return counts.join(F.broadcast(most), "b").select("pair", "a", "b", "documents", "links", (F.col("links") == F.col("most")).alias("best"))


def _return(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in consecutive_groups(batches, ["block"]):
        totals = np.zeros((3, BLOCK), dtype=np.int64)
        for part in block.to_batches(max_chunksize=READ_ROWS):
            rows, places = bitmap_places(part.column("docs"))
            weight, links, best = (part.column(c).to_numpy(zero_copy_only=False).astype(np.int64)[rows] for c in ("weight", "links", "best"))
            for total, values in zip(totals, (weight, weight * best, weight * links), strict=True):
                np.add.at(total, places, values)
        used = np.flatnonzero(totals[0])
        row = (block.column("block")[0].as_py() << BLOCK_BITS) + used
        yield pa.RecordBatch.from_arrays([pa.array(row), *(pa.array(t[used]) for t in totals)], ["row", "n_links", "n_best", "count_sum"])


def scored_links(aligned: DataFrame) -> DataFrame:
    """Each document's links weighed by how common they are in the whole corpus.

    Takes the rows of ``aligned_tokens`` and replaces link_a and link_b by
    n_links, n_best (links whose pair no other pair of the same B id exceeds)
    and count_sum (the sum of the links' own counts).
    """
    kept = [c for c in aligned.columns if c not in ("link_a", "link_b")]
    held = cut_lineage(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    posted = cut_lineage(postings(held), "postings")
    scored = posted.withColumn("weight", _weight()).join(pair_counts(posted).select("pair", "links", "best"), "pair")
    back = scored.select("block", "docs", "weight", "links", "best").repartition("block").sortWithinPartitions("block")
    totals = back.mapInArrow(_return, "row long, n_links long, n_best long, count_sum long")
    sums = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")]
    return held.drop("link_a", "link_b").join(totals, "row", "left").select(*kept, *sums)
