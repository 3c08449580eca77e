"""Near-equal embedding vectors by lattice hashing.

Unit vectors are projected at random to eight dimensions, several times over,
and each image is decoded to its nearest point of the E8 lattice, whose cells
are close to round. Vectors meet where one's own cell is among the cells that
the other probes: its own and two neighbours. The cosine in double precision
decides each link.

Equal vectors are one class throughout. A crowded cell is compared with itself
in blocks, and what leaves a block is a count and one link per vector, never
the pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.components import connected_components
from tablekit.llm.groups import consecutive_groups, in_blocks
from tablekit.llm.shingles import mix
from tablekit.session import cut_lineage, ship_package

TABLES = 10
CELL_WIDTH = 0.6
PROBES = 3
BLOCK = 1024


def _nearest_even(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest and the next point of D8: whole numbers with an even sum."""
    rounded = np.rint(points)
    error = points - rounded
    order = np.argsort(-np.abs(error), axis=1)
    step = np.where(error >= 0, 1.0, -1.0)
    rows = np.arange(len(points))
    odd = rounded.sum(axis=1) % 2 == 1
    near, far = rounded.copy(), rounded.copy()
    near[rows[odd], order[odd, 0]] += step[odd, order[odd, 0]]
    far[rows[odd], order[odd, 1]] += step[odd, order[odd, 1]]
    for k in (0, 1):
        far[rows[~odd], order[~odd, k]] += step[~odd, order[~odd, k]]
    return near, far


def lattice_cells(points: np.ndarray) -> np.ndarray:
    """Doubled E8 points near each row of eight numbers: its cell and two neighbours.

    Shape (rows, 3, 8); the first is the nearest lattice point.
    """
    whole, next_whole = _nearest_even(points)
    half, next_half = (p + 0.5 for p in _nearest_even(points - 0.5))
    closer = (((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1))[:, None]
    cells = [np.where(closer, whole, half), np.where(closer, half, whole), np.where(closer, next_whole, next_half)]
    return np.rint(np.stack(cells, axis=1) * 2).astype(np.int64)


def _projections(size: int, tables: int) -> np.ndarray:
    random = np.random.Generator(np.random.PCG64(size))
    return random.standard_normal((tables, size, 8)) / np.sqrt(8) / CELL_WIDTH


def cell_keys(units: np.ndarray, groups: np.ndarray, tables: int) -> np.ndarray:
    """A 64-bit key per vector, table and probed cell, shape (rows, tables, 3).

    Vectors of different groups or sizes never share a key.
    """
    keys = np.empty((len(units), tables, PROBES), dtype=np.uint64)
    for t, projection in enumerate(_projections(units.shape[1], tables)):
        cells = lattice_cells(units @ projection).astype(np.uint64)
        key = mix(groups.astype(np.uint64) * np.uint64(tables) + np.uint64(t))[:, None] + np.uint64(units.shape[1])
        key = np.repeat(key, PROBES, axis=1)
        for k in range(8):
            key = mix(key * np.uint64(0x9FB21C651E98DF25) + cells[:, :, k])
        keys[:, t] = key
    return keys.view(np.int64)


def _sign(tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column("label").to_pylist()
            vectors = batch.column("vector").to_pylist()
            names: list[bytes | None] = [None] * len(vectors)
            keys: list[np.ndarray | None] = [None] * len(vectors)
            by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
            for i, vector in enumerate(vectors):
                if groups[i] is None or not vector or None in vector:
                    continue
                value = np.array(vector, dtype=np.float64)
                if np.isfinite(value).all() and value.any():
                    by_size.setdefault(len(value), []).append((i, value))
            for found in by_size.values():
                rows = [i for i, _ in found]
                units = np.stack([v for _, v in found])
                units = units / np.abs(units).max(axis=1, keepdims=True)
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                own = cell_keys(units, np.array([groups[i] for i in rows]), tables)
                for i, (_, value), key in zip(rows, found, own, strict=True):
                    names[i] = hashlib.blake2b(f"{groups[i]}:".encode() + (value + 0.0).tobytes(), digest_size=16).digest()
                    keys[i] = key.ravel()
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(names, pa.binary()), pa.array(keys, pa.list_(pa.int64())), batch.column("vector")],
                ["id", "name", "cells", "vector"],
            )

    return run


def _roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest member of each row's component among ``count`` rows."""
    root = np.arange(count)
    while True:
        new = root.copy()
        np.minimum.at(new, left, root[right])
        np.minimum.at(new, right, root[left])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(least: float, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.iinfo(np.int64).max
        for block in consecutive_groups(batches, ["cell", "low", "high"]):
            block = block.sort_by("node")
            node, copies, chunk, home = (block.column(c).to_numpy() for c in ("node", "copies", "chunk", "home"))
            units = np.array(block.column("vector").to_pylist(), dtype=np.float64)
            units /= np.abs(units).max(axis=1, keepdims=True)
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            cells = np.array(block.column("cells").to_pylist(), dtype=np.int64).reshape(len(node), tables, PROBES)
            near = units @ units.T >= least
            if block.column("low")[0] != block.column("high")[0]:
                near &= chunk[:, None] != chunk
            left, right = np.nonzero(np.triu(near & (home[:, None] | home), 1))
            if not len(left):
                continue
            # a pair may meet in several cells: it counts in the one with the smallest key
            first = np.full(len(left), none)
            for a, b in ((left, right), (right, left)):
                own = cells[a, :, 0]
                met = (own[:, :, None] == cells[b]).any(axis=2)
                first = np.minimum(first, np.where(met, own, none).min(axis=1))
            counted = first == block.column("cell")[0].as_py()
            links = np.bincount(left[counted], copies[right[counted]], len(node)) + np.bincount(right[counted], copies[left[counted]], len(node))
            root = _roots(len(node), left, right)
            told = np.union1d(left, right)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[told]), pa.array(node[root[told]]), pa.array(links[told].astype(np.int64))], ["a", "b", "links"]
            )

    return run


def near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    least: float = 0.93, tables: int = TABLES,
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least``.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable over links, itself
    included) and ``kept`` (true for that smallest one). Vectors that are null,
    empty, zero or hold null or non-finite components link with nothing, nor do
    those without a label or id. Labels are whole numbers. Repeated rows are
    vectors of their own and link with each other.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    signed = cut_lineage(rows.mapInArrow(_sign(tables), "id long, name binary, cells array<long>, vector array<double>"), "vectors")
    classes = signed.where("name IS NOT NULL AND id IS NOT NULL").groupBy("name").agg(
        F.min("id").alias("node"), F.count("*").alias("copies"), F.first("cells").alias("cells"), F.first("vector").alias("vector")
    )
    classes = cut_lineage(classes, "classes")
    members = classes.select("node", F.posexplode("cells").alias("place", "cell"))
    members = members.groupBy("node", "cell").agg(F.max(F.col("place") % PROBES == 0).alias("home"))
    crowded = members.groupBy("cell").agg(F.count("*").alias("n"), F.max("home").alias("met")).where("n > 1 AND met")
    met = members.join(crowded.select("cell"), "cell")
    blocks = in_blocks(met, "cell", F.col("node"), BLOCK).join(classes, "node")
    blocks = blocks.repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high")
    found = cut_lineage(blocks.mapInArrow(_compare(least, tables), "a long, b long, links long"), "links")
    linked = connected_components(found.select("a", "b"))
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = classes.join(counts, "node", "left").join(linked, "node", "left").select(
        "name", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component_id", "node").alias("found")
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("found", "id"))
    return signed.join(groups, "name", "left").select(
        F.col("id").alias(id_col), F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
