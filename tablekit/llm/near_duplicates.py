"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

A document's set holds its distinct shingles of five words. Two random
permutations make every signature coordinate: the first scatters the set, the
second is shifted by one place per coordinate, and the smallest image is the
coordinate. Bands of coordinates propose candidates, and the full shingle sets
decide each link.

Groups of copies never become all their pairs. Equal sets are one class from
the start. Within a band's bucket every class is first compared with one hub,
the class that meets the most others. Where the classes around a hub still form
several components, 64-byte sketches of them are compared block by block, and
only pairs that could join two components are read and compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.components import connected_components
from tablekit.llm.groups import consecutive_groups, in_blocks
from tablekit.llm.shingles import digest, mix, shared_count, shingles_of
from tablekit.session import cut_lineage, ship_package

BANDS = 16
ROWS_PER_BAND = 5
SALTS = 32
SKETCH_BITS = 512
SKETCH_SLACK = 0.08  # over three standard deviations of the estimate
BLOCK = 2048
_FIRST = np.uint64(0xA0761D6478BD642F)
_SECOND = np.uint32(0x9E3779B1)
_THIRD = np.uint32(0x85EBCA77)
_COMPARED = (pa.int64(), pa.int64(), pa.bool_(), pa.binary())
_NAMES = ["a", "b", "linked", "sketch"]
_SIGNATURE = "id long, set_key binary, n_shingles long, bands array<long>"


def circulant_minima(values: np.ndarray, bounds: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash of several sets laid end to end, each from its bound on.

    Returns one row per coordinate and one column per set.
    """
    scattered = (mix(values * _FIRST) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((coordinates, len(bounds)), dtype=np.uint32)
    at_once = max(1, 50_000 // max(1, len(values)))
    for k in range(0, coordinates, at_once):
        shifts = np.arange(k, min(coordinates, k + at_once), dtype=np.uint32)
        image = scattered + shifts[:, None]
        image *= _SECOND
        image ^= image >> np.uint32(15)
        image *= _THIRD
        out[k:k + at_once] = np.minimum.reduceat(image, bounds, axis=1)
    return out


def band_keys(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band for each non-empty set, shape (sets, bands)."""
    keys = np.empty((len(sets), bands), dtype=np.int64)
    start = 0
    while start < len(sets):
        stop, size = start, 0
        while stop < len(sets) and (stop == start or size + len(sets[stop]) <= 30_000):
            size += len(sets[stop])
            stop += 1
        group = sets[start:stop]
        bounds = np.concatenate([[0], np.cumsum([len(s) for s in group])])
        signature = circulant_minima(np.concatenate(group), bounds[:-1], bands * rows).astype(np.uint64)
        for band in range(bands):
            key = np.full(len(group), band + 1, dtype=np.uint64)
            for row in signature[band * rows:(band + 1) * rows]:
                key = mix(key * np.uint64(0x9FB21C651E98DF25) + row)
            keys[start:stop, band] = key.view(np.int64)
        start = stop
    return keys


def _sign(bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingles_of(batch.column("text")))
            full = [i for i, s in enumerate(sets) if len(s)]
            keys = dict(zip(full, band_keys([sets[i] for i in full], bands, rows), strict=True))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([digest(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([keys.get(i) for i in range(len(sets))], pa.list_(pa.int64())),
                ],
                ["id", "set_key", "n_shingles", "bands"],
            )

    return run


def sketches(sets: list[np.ndarray]) -> list[bytes]:
    """One bit of each of 512 further coordinates: equal bits estimate similarity."""
    if not sets:
        return []
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    bits = (circulant_minima(np.concatenate(sets), bounds[:-1], SKETCH_BITS) >> np.uint32(9)) & np.uint32(1)
    return [row.tobytes() for row in np.packbits(bits.T.astype(np.uint8), axis=1)]


def _alike(percent: int):
    least = SKETCH_BITS * (1 + percent / 100 - SKETCH_SLACK) / 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs of a block from different components whose sketches are close."""
        for block in consecutive_groups(batches, ["a", "low", "high"]):
            node, part, n, chunk = (block.column(c).to_numpy() for c in ("b", "part", "n", "chunk"))
            bits = np.frombuffer(b"".join(block.column("sketch").to_pylist()), np.uint64).reshape(len(node), -1)
            within = block.column("low")[0] == block.column("high")[0]
            left = np.arange(len(node)) if within else np.flatnonzero(chunk == chunk.min())
            for i in left:
                other = (part != part[i]) & (np.minimum(n, n[i]) * 100 >= np.maximum(n, n[i]) * percent)
                other &= node > node[i] if within else chunk != chunk[i]
                other = np.flatnonzero(other)
                equal = SKETCH_BITS - np.bitwise_count(bits[other] ^ bits[i]).sum(axis=1, dtype=np.int64)
                found = node[other[equal >= least]]
                if len(found):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), node[i])), pa.array(found)], ["hub", "other"]
                    )

    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by hub and salt, the hub's own text before the others'."""
        current, hubs = None, []
        for batch in batches:
            out = []
            columns = [batch.column(c).to_pylist() for c in ("hub", "salt", "other")]
            for hub, salt, other, found in zip(*columns, shingles_of(batch.column("text")), strict=True):
                if (hub, salt) != current:
                    current, hubs = (hub, salt), []
                if other is None:
                    hubs.append(found)
                    continue
                both, known = max(((shared_count(h, found), h) for h in hubs), key=lambda x: x[0])
                linked = both * 100 >= percent * (len(known) + len(found) - both)
                out.append((hub, other, linked, found))
            left, right, linked, sets = zip(*out, strict=True) if out else ((), (), (), ())
            drawn = [s for i in range(0, len(sets), 64) for s in sketches(list(sets[i:i + 64]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip((left, right, linked, drawn), _COMPARED, strict=True)], _NAMES)

    return run


def _compare(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Compare the full shingle sets of pairs (hub, other).

    Returns a, b, ``linked`` and a sketch of b's set. A hub's partners
    are spread over several tasks. Each task reads them one by one and holds
    only the hub's set.
    """
    salted = pairs.withColumn("salt", F.pmod(F.xxhash64("other"), F.lit(SALTS)).cast("int"))
    roles = salted.select(F.col("other").alias("id"), "hub", "salt", "other").union(
        salted.select("hub", "hub", "salt", F.lit(None).cast("long")).distinct()
    )
    rows = texts.join(roles, "id").select("hub", "salt", "other", "text")
    rows = rows.repartition("hub", "salt").sortWithinPartitions("hub", "salt", F.col("other").asc_nulls_first())
    return rows.mapInArrow(_confirm(percent), "a long, b long, linked boolean, sketch binary")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85,
    bands: int = BANDS, rows: int = ROWS_PER_BAND,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent``/100.

    Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (smallest id reachable over links, itself included) and ``kept`` (true for
    that smallest one). Other input columns play no part. A text that is null,
    empty or without words has no shingles and no links. A row without an id
    has no links either; its component is null and it is kept. Rows that repeat
    an id get the same result as their twin.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = cut_lineage(texts.mapInArrow(_sign(bands, rows), _SIGNATURE), "signatures")

    classes = signed.where("set_key IS NOT NULL AND id IS NOT NULL").groupBy("set_key").agg(
        F.min("id").alias("node"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")
    )
    classes = cut_lineage(classes, "classes")
    members = classes.select("node", "n", F.explode("bands").alias("band"))
    crowded = members.groupBy("band").agg(F.count("*").alias("met")).where("met > 1")
    members = cut_lineage(members.join(crowded, "band"), "buckets")

    popular = members.groupBy("node").agg(F.sum("met").alias("rank"))
    ranked = members.join(popular, "node")
    hubs = ranked.groupBy("band").agg(F.max_by("node", F.struct("rank", -F.col("node"))).alias("hub"))
    stars = members.join(hubs, "band").where("hub <> node").select("hub", F.col("node").alias("other")).distinct()
    compared = cut_lineage(_compare(stars, texts, percent), "stars")
    found = connected_components(compared.where("linked").select("a", "b"))

    sizes = classes.select("node", "n").join(found, "node", "left")
    sizes = sizes.select(F.col("node").alias("b"), "n", F.coalesce("component_id", "node").alias("part"))
    around = compared.select("a", "b", "sketch").join(sizes, "b")
    split = around.groupBy("a").agg(F.min("part").alias("first"), F.max("part").alias("last")).where("first < last")
    blocks = in_blocks(around.join(split.select("a"), "a"), "a", F.col("b"), BLOCK)
    blocks = blocks.repartition("a", "low", "high").sortWithinPartitions("a", "low", "high")
    rest = blocks.mapInArrow(_alike(percent), "hub long, other long").distinct()
    rest = cut_lineage(rest, "rest")
    more = _compare(rest, texts, percent).where("linked")

    joined = connected_components(found.select(F.col("node").alias("a"), F.col("component_id").alias("b")).union(more.select("a", "b")))
    groups = classes.join(joined, "node", "left").select("set_key", F.coalesce("component_id", "node").alias("found"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("found", "id"))
    return signed.join(groups, "set_key", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
