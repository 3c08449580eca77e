"""Find stretches of a text in which the same few words come round again and again.

A run is a stretch of words that repeats with a period and cannot be made
longer. For every period, words one period apart are compared on a grid of
that step: a run of four periods meets three grid points in a row, so the
comparisons of all periods add up to the harmonic series. How far a run reaches
beyond its grid points is asked of an index of longest common extensions. It
sorts only the suffixes at the positions of a difference cover: from any two
positions some small step leads to two sorted ones, whose common extension is a
range minimum over their neighbours'. Many texts are worked through at once,
with a word of its own between each two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.batches import text_slices
from tablekit.session import ship_package

#: A run has at least so many words, and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Every distance modulo 13 occurs between two of the residues.
MODULUS, COVER = 13, np.array([0, 1, 3, 9])

_PLACE = np.full(MODULUS, -1)
_PLACE[COVER] = np.arange(len(COVER))
#: The least step that leads from two residues to two of the cover.
_STEP = np.array([[min(k for k in range(MODULUS) if _PLACE[(i + k) % MODULUS] >= 0 <= _PLACE[(j + k) % MODULUS]) for j in range(MODULUS)] for i in range(MODULUS)])


def _names(keys: np.ndarray) -> np.ndarray:
    """The rank of each key among the distinct ones."""
    return np.unique(keys, return_inverse=True)[1]


class CommonExtensions:
    """How many words agree from any two positions of a sequence on.

    The sequence's texts each end with a number that occurs only once.
    """

    def __init__(self, words: np.ndarray):
        top = int(words.max(initial=0)) + 1
        padding = top + np.arange(2 * MODULUS - len(words) % MODULUS)
        self.words = np.concatenate([words, padding])
        starts = np.arange(0, len(self.words) - MODULUS, MODULUS)
        self.sampled = (starts[:, None] + COVER).ravel()
        bits = int(self.words.max()).bit_length()
        names, used = self.words[self.sampled], bits
        for t in range(1, MODULUS):
            if used + bits > 62:
                names = _names(names)
                used = int(names.max()).bit_length()
            names, used = names << bits | self.words[self.sampled + t], used + bits
        levels, step = [_names(names)], len(COVER)
        while levels[-1].max() + 1 < len(self.sampled):
            ahead = np.zeros(len(self.sampled), dtype=np.int64)
            ahead[:-step] = levels[-1][step:] + 1
            levels.append(_names(levels[-1] * (len(self.sampled) + 1) + ahead))
            step *= 2
        self.ranks = levels[-1]
        order = np.empty(len(self.ranks), dtype=np.int64)
        order[self.ranks] = np.arange(len(order))
        self.minima = [self._neighbours(levels, order[:-1], order[1:]).astype(np.int32)]
        while (width := 1 << len(self.minima)) <= len(order) - 1:
            last = self.minima[-1]
            self.minima.append(np.minimum(last[:-(width // 2)], last[width // 2:]))

    def _neighbours(self, levels: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Words that neighbours in the sorted order of suffixes share."""
        shared = np.zeros(len(left), dtype=np.int64)
        for level in reversed(range(len(levels))):
            blocks = shared // MODULUS * len(COVER)
            inside = np.maximum(left, right) + blocks < len(self.ranks)
            a, b = (np.minimum(side + blocks, len(self.ranks) - 1) for side in (left, right))
            shared += (inside & (levels[level][a] == levels[level][b])) * (MODULUS << level)
        return self._compare(self.sampled[left], self.sampled[right], shared, np.full(len(left), MODULUS))

    def _compare(self, left: np.ndarray, right: np.ndarray, shared: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Add to ``shared`` the words that agree from there on, ``most`` at most."""
        shared = shared.copy()
        live, steps = np.arange(len(left)), 0
        while len(live := live[most[live] > steps]):
            at = shared[live]
            live = live[self.words[left[live] + at] == self.words[right[live] + at]]
            shared[live] += 1
            steps += 1
        return shared

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The number of words that agree from each pair of different positions on."""
        step = _STEP[left % MODULUS, right % MODULUS]
        shared = self._compare(left, right, np.zeros(len(left), dtype=np.int64), step)
        on = np.flatnonzero(shared == step)
        a, b = left[on] + step[on], right[on] + step[on]
        ranks = [self.ranks[p // MODULUS * len(COVER) + _PLACE[p % MODULUS]] for p in (a, b)]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        for k in np.unique(level):
            own = np.flatnonzero(level == k)
            row = self.minima[k]
            shared[on[own]] += np.minimum(row[low[own]], row[high[own] - (1 << k)])
        return shared


def _grid_hits(words: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grid points from which three steps of a period lead to the same word, and the periods.

    The texts stand in order of falling ``sizes``.
    """
    hits, periods = [], []
    for period in range(1, int(sizes[0]) // LEAST_PERIODS + 1 if len(sizes) else 1):
        texts = np.searchsorted(-sizes, -max(LEAST_WORDS, LEAST_PERIODS * period), side="right")
        grid = words[:ends[texts - 1] if texts else 0:period]
        same = grid[1:] == grid[:-1]
        found = np.flatnonzero(same[2:] & same[1:-1] & same[:-2]) * period
        hits.append(found)
        periods.append(np.full(len(found), period))
    return (np.concatenate(hits), np.concatenate(periods)) if hits else (np.empty(0, np.int64), np.empty(0, np.int64))


def _joined(words: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The chosen texts one after another, each with a number of its own behind it; where they begin; their sizes."""
    sizes = (bounds[1:] - bounds[:-1])[chosen]
    starts = np.cumsum(sizes + 1) - sizes - 1
    out = np.empty(int((sizes + 1).sum()), dtype=np.int64)
    out[starts + sizes] = int(words.max(initial=0)) + 1 + np.arange(len(chosen))
    inside = np.ones(len(out), dtype=bool)
    inside[starts + sizes] = False
    out[inside] = words[np.arange(int(sizes.sum())) + np.repeat(bounds[:-1][chosen] - (starts - np.arange(len(chosen))), sizes)]
    return out, starts, sizes


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows of (text, start, length, period), by text, start and period.

    ``words`` holds the word numbers of all texts, ``bounds`` where each begins
    and the end of the last.
    """
    order = np.argsort(-(bounds[1:] - bounds[:-1]), kind="stable")
    line, starts, sizes = _joined(words, bounds, order)
    hits, periods = _grid_hits(line, starts + sizes, sizes)
    text = np.searchsorted(starts, hits, side="right") - 1
    within = hits + 3 * periods < starts[text] + sizes[text]
    hits, periods, text = hits[within], periods[within], text[within]
    if not len(hits):
        return np.empty((0, 4), dtype=np.int64)
    used, place = np.unique(text, return_inverse=True)
    offset = (hits - starts[text])
    line, starts, sizes = _joined(words, bounds, order[used])
    hits = offset + starts[place]
    ahead = CommonExtensions(line).of(hits, hits + periods)
    # backwards, a text ends where the one before it does, or the line begins
    turned = np.append(line[::-1], line.max() + 1)
    back = CommonExtensions(turned).of(len(line) - hits, len(line) - hits - periods)
    first, length = hits - back, back + ahead + periods
    long_enough = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * periods)
    rows = np.stack([order[used[place]], first - starts[place], length, periods], axis=1)[long_enough]
    # of the periods that a stretch has, the smallest counts
    rows = rows[np.lexsort((rows[:, 3], rows[:, 2], rows[:, 1], rows[:, 0]))]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:, :3] != rows[:-1, :3]).any(axis=1)
    rows = rows[new]
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        split = pc.ascii_split_whitespace(batch.column("text").fill_null(""))
        owner, words = pc.list_parent_indices(split).to_numpy(), split.flatten()
        real = pc.not_equal(words, "")
        words, owner = words.filter(real), owner[real.to_numpy(zero_copy_only=False)]
        bounds = np.searchsorted(owner, np.arange(batch.num_rows + 1))
        rows = find_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), bounds)
        change = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(change, bounds[rows[:, 0]] + rows[:, 1] + rows[:, 3], 1)
        np.add.at(change, bounds[rows[:, 0]] + rows[:, 1] + rows[:, 2], -1)
        kept = np.cumsum(change[:-1]) == 0
        left = pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(kept))[bounds].astype(np.int32)), words.filter(pa.array(kept)),
        )
        found = pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in (1, 2, 3)], ["start", "length", "period"])
        runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(rows[:, 0], np.arange(batch.num_rows + 1)).astype(np.int32)), found)
        yield pa.RecordBatch.from_arrays([batch.column("id"), runs, pc.binary_join(left, " ")], ["id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's runs, and the text with each run cut down to its first period.

    Words are what stands between ASCII white space. ``runs`` holds start (the
    number of the first word, from 0), length in words and smallest period, by
    start and period. ``collapsed`` joins the words left by one space. One row
    per input row; a null text has no words, and columns other than the id are
    left out, whatever their names.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return texts.mapInArrow(_search, schema).withColumnRenamed("id", id_col)
