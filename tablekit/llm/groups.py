"""Group-wise work over sorted partitions, one bounded group at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def consecutive_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Split batches that are sorted by integer key columns into one table per key."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        first = tuple(values[:, 0])
        if held and first != last:
            yield pa.Table.from_batches(held)
            held = []
        edges = [0, *cuts.tolist(), batch.num_rows]
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            held.append(batch.slice(start, end - start))
            if end < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
        last = tuple(values[:, -1])
    if held:
        yield pa.Table.from_batches(held)


def in_blocks(members: DataFrame, group: str, member: Column, size: int) -> DataFrame:
    """Deal each group's rows into chunks and every pair of chunks into a block.

    A group of any size can then be compared with itself without meeting in
    one task: a block (columns ``low`` <= ``high``) holds two chunks of about
    ``size`` rows. ``chunk`` says which of them a row belongs to.
    """
    counts = members.groupBy(group).agg(F.ceil(F.count("*") / size).cast("int").alias("chunks")).where("chunks > 0")
    dealt = members.join(counts, group).withColumn("chunk", F.pmod(F.xxhash64(member), F.col("chunks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    dealt = dealt.withColumn("other", other).drop("chunks")
    return dealt.withColumns({"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")}).drop("other")
