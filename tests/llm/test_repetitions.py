import re

import numpy as np
import pytest

from tablekit.llm.repetitions import CommonExtensions, find_runs, periodic_runs


def plain_runs(words):
    """All runs by trying every period at every place."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_brute_force(seed):
    random = np.random.default_rng(seed)
    texts = []
    for _ in range(random.integers(1, 12)):
        text = list(random.integers(0, random.integers(1, 5), random.integers(0, 60)))
        for _ in range(random.integers(0, 4)):
            text += list(random.integers(0, 4, random.integers(1, 9))) * random.integers(1, 9) + list(random.integers(0, 4, 3))
        texts.append(text)
    bounds = np.cumsum([0, *map(len, texts)])
    rows = find_runs(np.array([w for t in texts for w in t], dtype=np.int64), bounds)
    assert rows.tolist() == [[i, *run] for i, text in enumerate(texts) for run in plain_runs(text)]


def test_common_extensions_equal_brute_force():
    random = np.random.default_rng(3)
    words = np.append(random.integers(0, 2, 300), [2, *([1] * 60), 3])
    index = CommonExtensions(words)
    pairs = np.array([(i, j) for i in range(len(words)) for j in range(i + 1, len(words), 7)])

    def plain(i, j):
        n = 0
        while j + n < len(words) and words[i + n] == words[j + n]:
            n += 1
        return n

    assert index.of(pairs[:, 0], pairs[:, 1]).tolist() == [plain(i, j) for i, j in pairs]


def test_texts(spark):
    texts = [
        None, "", " \t\n", "one", "a a a a a a", "  x a b a b a b a b  a y ", "é\x1cé " * 6, "w " * 300_000, "stay\x0bas\x0cit is", "a a a a a",
    ]
    docs = spark.createDataFrame([(i, t, "c", 1) for i, t in enumerate([*texts, *texts])], "doc_id int, text string, runs string, id int")
    rows = periodic_runs(docs).collect()
    assert len(rows) == 2 * len(texts) and periodic_runs(docs.limit(0)).count() == 0
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id % len(texts)] or "")
        if len(words) < 1000:
            assert [tuple(r) for r in row.runs] == plain_runs(words)
            dropped = {i for s, n, q in plain_runs(words) for i in range(s + q, s + n)}
            assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        else:
            assert [tuple(r) for r in row.runs] == [(0, 300_000, 1)] and row.collapsed == "w"
