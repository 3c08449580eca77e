"""Pack tokenised documents into training sequences of a fixed length.

Only the number of pieces of each length decides how well they pack, so the
plan is made from that histogram: one count per length, however large the
corpus. Pieces above a third of a sequence fit at most twice; they are matched
greedily, the longest first with the longest partner that fits. The shorter
ones then go, longest first, where they leave the least room. The plan gives
every piece of a length its place by its rank among them.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablekit.session import cut_lineage, ship_package

SEQUENCE_TOKENS = 2048
#: How byte-level BPE splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteEncoder:
    """Ids by a byte-level BPE file of the tokenizers library.

    They are that library's ids, found in a quarter of its time. The file's
    ids must rise in the order of its merges, as they do in files it trains.
    """

    def __init__(self, path: str):
        letters = _byte_letters()
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        #: The bytes of each token that text can have, by id.
        self.token_bytes = {i: bytes(letters[c] for c in token) for token, i in content["model"]["vocab"].items() if token not in special}
        ranks = {token: i for i, token in self.token_bytes.items()}
        self._fast = tiktoken.Encoding(path, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._path = path

    @cached_property
    def _slow(self) -> Tokenizer:
        return Tokenizer.from_file(self._path)

    def ids(self, text: str, marks: bool = True) -> np.ndarray:
        """The ids of a text. With ``marks`` special tokens written out in it count as such."""
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all" if marks else set(), disallowed_special=())
        except ValueError:  # a run of white space too long for the faster way's pattern
            self._slow.encode_special_tokens = not marks
            return np.array(self._slow.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@lru_cache(maxsize=2)
def encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


def _pieces(tokenizer: str, size: int, end_id: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encoding.ids(text.as_py() or "").astype("<u4").tobytes() + end_id.to_bytes(4, "little")
                total = len(ids) // 4
                start, stop = 0, total % size or min(total, size)
                for piece in range(-(-total // size)):
                    part = ids[start * 4:stop * 4]
                    own = np.frombuffer(part, "<u4").tolist() if with_ids else None
                    rows.append((doc, piece, start, stop - start, zlib.crc32(part), own))
                    start, stop = stop, stop + size
            columns = list(zip(*rows, strict=True)) or [()] * 6
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays[:5 + with_ids], ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids])

    return run


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE_TOKENS, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts and cut those longer than a sequence.

    Every text ends with ``end_id``; a null text is empty. Only the first piece
    of a cut text may be shorter than ``size``. Returns doc_id, piece, start,
    length, ids_crc32 and, if asked for, the ids.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<long>" * with_ids
    return texts.mapInArrow(_pieces(tokenizer, size, end_id, with_ids), schema)


@dataclass
class _Bins:
    """Equal sequences under construction: how many, their room, and (length, copies) in order."""

    count: int
    room: int
    slots: tuple[tuple[int, int], ...] = ()

    def filled(self, count: int, length: int, copies: int) -> _Bins:
        return _Bins(count, self.room - length * copies, (*self.slots, (length, copies)))


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[_Bins]:
    """Sequences that hold ``counts[length]`` pieces of every length."""
    left = {length: n for length, n in counts.items() if n}
    by_room: dict[int, list[_Bins]] = {}

    def add(bins: _Bins) -> None:
        if bins.count:
            by_room.setdefault(bins.room, []).append(bins)

    large = sorted((length for length in left if length * 3 > size), reverse=True)
    for length in large:
        for partner in large:
            if length + partner > size or partner > length or not left[partner]:
                continue
            n = left[length] // 2 if partner == length else min(left[length], left[partner])
            add(_Bins(n, size).filled(n, length, 1).filled(n, partner, 1))
            left[length] -= n
            left[partner] -= n
        add(_Bins(left[length], size).filled(left[length], length, 1))
        left[length] = 0
    for length in sorted((length for length in left if length * 3 <= size), reverse=True):
        while n := left[length]:
            room = min((r for r, bins in by_room.items() if r >= length and bins), default=None)
            bins = by_room[room].pop() if room else _Bins(-(-n // (size // length)), size)
            copies = min(bins.room // length, n)
            used = min(bins.count, n // copies)
            add(bins.filled(used, length, copies))
            add(_Bins(bins.count - used, bins.room, bins.slots))
            left[length] -= used * copies
    return [b for bins in by_room.values() for b in bins]


def _places(bins: list[_Bins]) -> dict[int, np.ndarray]:
    """For each length, rows of (first rank, first sequence, offset, copies side by side)."""
    out: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for group in bins:
        offset = 0
        for length, copies in group.slots:
            rank = used.get(length, 0)
            out.setdefault(length, []).append((rank, sequence, offset, copies))
            used[length] = rank + group.count * copies
            offset += length * copies
        sequence += group.count
    return {length: np.array(rows, dtype=np.int64) for length, rows in out.items()}


def _place(places: dict[int, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (batch.column(c).to_numpy() for c in ("length", "rank"))
            sequence, offset = np.empty_like(ranks), np.empty_like(ranks)
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                rows = places[int(length)]
                row = rows[np.searchsorted(rows[:, 0], ranks[own], side="right") - 1]
                within = ranks[own] - row[:, 0]
                sequence[own] = row[:, 1] + within // row[:, 3]
                offset[own] = row[:, 2] + within % row[:, 3] * length
            kept = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sequence), pa.array(offset)], [*kept, "sequence_id", "offset"]
            )

    return run


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece (column ``length``, at most ``size``) a sequence and an offset in it.

    Adds sequence_id and offset; offsets are gapless from 0. An empty table
    stays empty, and repeated rows are pieces of their own.
    """
    held = cut_lineage(pieces.withColumn("task", F.spark_partition_id()), "pieces")
    counts = cut_lineage(held.groupBy("task", "length").agg(F.count("*").alias("n")), "lengths")
    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    own = F.row_number().over(Window.partitionBy("task", "length").orderBy("doc_id", "piece")) - 1
    ranked = held.withColumn("own", own).join(
        counts.select("task", "length", before.alias("before")).hint("merge"), ["task", "length"]
    )
    columns = [c for c in pieces.columns if c != "rank"]
    ranked = ranked.select(*columns, (F.col("own") + F.col("before")).cast("long").alias("rank"))
    schema = ", ".join(f"`{n}` {t}" for n, t in ranked.drop("rank").dtypes)
    return ranked.mapInArrow(_place(_places(plan_sequences(totals, size))), f"{schema}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """The finished training sequences: ids in order, and where each piece begins.

    Takes a packed table that carries ``ids``.
    """
    parts = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts"))
    return parts.select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.offset").alias("offsets"), F.col("parts.doc_id").alias("doc_ids")
    )
