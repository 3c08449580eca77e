import re

import pytest
from pyspark.sql import functions as F

from tablekit.llm.components import connected_components
from tablekit.llm.near_duplicates import near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, percent=85):
    """Smallest reachable id and set size of every row, by comparing all pairs."""
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: (len(s), find(i), find(i) == i) for i, s in sets}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def edited(text, places):
    words = text.split()
    for p in places:
        words[p] = "changed"
    return " ".join(words)


def test_groups_equal_brute_force(spark, prose):
    base = prose(300, 1)
    rows = [(n, edited(base, range(n * 7 % 40, 300, 300 // (n % 9 + 1)))) for n in range(1, 60)]
    rows += [(100 + n, prose(120, n)) for n in range(20)]
    rows += [(200, rows[3][1].upper()), (201, rows[3][1].replace(" ", "\n")), (202, "One two"), (203, "one  TWO "), (204, "a\x00b c"), (205, "É é")]
    rows += [(206, ""), (207, None), (208, " \t\n")]
    assert result(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == brute_force(rows)


def test_chain_without_common_centre(spark, prose):
    """Neighbours in a chain of edits are alike, its ends are not."""
    text, rows = prose(400, 5), []
    for n in range(12):
        text = edited(text, [n * 30, n * 30 + 12])
        rows.append((n, text))
    expected = brute_force(rows)
    assert {c for _, c, _ in expected.values()} == {0}
    assert result(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == expected


def test_given_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert result(near_duplicates(docs)) == brute_force(rows)


def test_odd_rows(spark):
    rows = [(1, "a b c", 5), (1, "a b c", 6), (None, "a b c", 7), (None, None, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id long")
    found = sorted(near_duplicates(docs).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in found] == [(1, 1, True), (1, 1, True), (None, None, True), (None, None, True)]
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("links, expected", [
    ([(1, 2), (3, 2), (4, 3), (9, 8)], {1: 1, 2: 1, 3: 1, 4: 1, 8: 8, 9: 8}),
    ([(n, n + 1) for n in range(40)], dict.fromkeys(range(41), 0)),
    ([(5, 5)], {}),
])
def test_connected_components(spark, links, expected):
    found = connected_components(spark.createDataFrame(links, "a long, b long").select(F.col("a"), F.col("b")))
    assert {r.node: r.component_id for r in found.collect()} == expected
