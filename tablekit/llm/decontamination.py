"""Benchmark items that appear inside documents.

A short item inside a long document makes their Jaccard similarity tiny, so a
document is searched in windows that fit the item. Items are partitioned by
size; for each partition the document is cut into overlapping windows of about
twice the items' size, a circulant MinHash of every window is held against the
items' hashes, and each item met is verified by exact containment: the share of
its word shingles that the document holds. The smallest items share too little
with any window for that; their shingles are looked up one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.near_duplicates import circulant_minima
from tablekit.llm.shingles import WORDS_PER_SHINGLE, sequence_hashes, shared_count, shingles_of, word_hashes
from tablekit.session import ship_package

COORDINATES = 32
SMALLEST = 8
ITEMS_PER_PASS = 50_000
_FOUND = "doc_id long, item_id long, containment double"


@dataclass
class _Items:
    """A block of items: ids, shingle sets and, by size partition, sorted keys with their items.

    Keys are MinHash coordinates, and in the smallest partition the shingles.
    """

    ids: list[int]
    sets: list[np.ndarray]
    by_size: dict[int, tuple[np.ndarray, np.ndarray]]


def _prepare(rows: list) -> _Items:
    """Sign items; a partition's name is the largest number of shingles in it."""
    texts = pa.array([r.text for r in rows], pa.string())
    sets = list(shingles_of(texts, plain=True))
    sizes: dict[int, list[int]] = {}
    for i, found in enumerate(sets):
        if len(found):
            size = SMALLEST
            while size < len(found):
                size *= 2
            sizes.setdefault(size, []).append(i)
    by_size = {}
    for size, members in sizes.items():
        if size == SMALLEST:
            keys = np.concatenate([sets[i] for i in members])
            order = np.argsort(keys)
            by_size[size] = (keys[order], np.repeat(members, [len(sets[i]) for i in members])[order])
            continue
        bounds = np.cumsum([0] + [len(sets[i]) for i in members[:-1]])
        values = circulant_minima(np.concatenate([sets[i] for i in members]), bounds, COORDINATES)
        keys = _keys(values).ravel()
        order = np.argsort(keys)
        by_size[size] = (keys[order], np.tile(members, COORDINATES)[order])
    return _Items([r.item_id for r in rows], sets, by_size)


def _keys(minima: np.ndarray) -> np.ndarray:
    """Tell equal values of different coordinates (rows) apart."""
    return (np.arange(len(minima), dtype=np.uint64)[:, None] << np.uint64(32)) | minima


class _Index:
    """Looks up the items of one size partition by their keys."""

    def __init__(self, keys: np.ndarray, members: np.ndarray) -> None:
        self.keys, self.members = keys, members
        self.shift = np.uint64(64 - min(26, max(12, int(len(keys) * 16).bit_length())))
        self.known = np.zeros(1 << (64 - int(self.shift)), dtype=bool)
        self.known[self._slot(keys)] = True

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def met(self, keys: np.ndarray) -> set[int]:
        """Items that have any of these keys."""
        keys = keys[self.known[self._slot(keys)]]
        if not len(keys):
            return set()
        first, last = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        return {int(m) for a, b in zip(first, last, strict=True) for m in self.members[a:b]}


def _search(items: _Items, least: float):
    short = {items.sets[i].tobytes(): i for i in range(len(items.sets)) if len(items.sets[i]) == 1}

    def one_text(words: np.ndarray, indexes: dict[int, _Index]) -> dict[int, float]:
        runs = sequence_hashes(words, WORDS_PER_SHINGLE)
        if not len(runs):
            whole = sequence_hashes(words, len(words)).tobytes() if len(words) else b""
            return {i: 1.0 for i in range(len(items.sets)) if whole and items.sets[i].tobytes() == whole} if whole in short else {}
        candidates, size = set(), SMALLEST
        minima = circulant_minima(runs, np.arange(0, len(runs), size), COORDINATES)
        while size <= max(items.by_size, default=0):
            if size == SMALLEST and size in indexes:
                candidates |= indexes[size].met(runs)
            elif size in indexes:
                windows = np.minimum(minima, np.append(minima[:, 1:], minima[:, -1:], axis=1))
                candidates |= indexes[size].met(_keys(windows).ravel())
            if minima.shape[1] % 2:
                minima = np.append(minima, minima[:, -1:], axis=1)
            minima = np.minimum(minima[:, ::2], minima[:, 1::2])
            size *= 2
        if not candidates:
            return {}
        held = np.unique(runs)
        shares = {i: shared_count(items.sets[i], held) / len(items.sets[i]) for i in candidates}
        return {i: share for i, share in shares.items() if share >= least}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = {size: _Index(*found) for size, found in items.by_size.items()}
        for batch in batches:
            words, bounds = word_hashes(batch.column("text"), plain=True)
            rows = [
                (doc, items.ids[i], share)
                for doc, start, end in zip(batch.column("doc_id").to_pylist(), bounds[:-1], bounds[1:], strict=True)
                for i, share in sorted(one_text(words[start:end], indexes).items())
            ]
            columns = list(zip(*rows, strict=True)) or [(), (), ()]
            types = (pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "item_id", "containment"]
            )

    return run


def contaminated(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", least: float = 0.8,
    items_per_pass: int = ITEMS_PER_PASS,
) -> DataFrame:
    """Find documents that hold at least ``least`` of an item's five-word shingles.

    Returns doc_id, item_id and containment, one row per pair found. Words are
    split at white space and ASCII punctuation and compared in lower case. The
    items are a stated query set: they pass over the documents in blocks of
    ``items_per_pass``, so a task holds one block however many items there are.
    Null or word-less texts and items match nothing; an item of fewer than five
    words matches a text that consists of exactly these words. Repeated
    documents are reported each time; a repeated item is one item.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    wanted = items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text"))
    wanted = wanted.where("text IS NOT NULL").distinct()
    passes = max(1, -(-wanted.count() // items_per_pass))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = [
        texts.mapInArrow(_search(_prepare(wanted.where(block == n).collect()), least), _FOUND) for n in range(passes)
    ]
    return reduce(DataFrame.union, found)
