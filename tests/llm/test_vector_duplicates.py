import numpy as np

from tablekit.llm.vector_duplicates import lattice_cells, near_vectors

SCHEMA = "vec_id long, label int, embedding array<float>"


def test_nearest_lattice_point():
    """Every decoded point is in E8 and no farther than its neighbours are."""
    points = np.random.default_rng(2).normal(0, 2, (500, 8))
    cells = lattice_cells(points) / 2
    assert ((cells * 2).astype(int) % 2 == (cells[:, :, :1] * 2).astype(int) % 2).all()
    assert (cells.sum(axis=2) % 2 == 0).all()
    away = ((points[:, None] - cells) ** 2).sum(axis=2)
    assert (away[:, 0] <= away[:, 1:].min(axis=1) + 1e-9).all() and away[:, 0].max() <= 1 + 1e-9


def test_links_equal_brute_force(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(40, 32))
    vectors = np.repeat(centres, 10, axis=0) + random.normal(size=(400, 32)) * random.uniform(0, 0.25, (400, 1))
    vectors[7] = vectors[8]
    labels = np.arange(400) // 100
    rows = [(i, int(labels[i]), vectors[i].astype(np.float32).tolist()) for i in range(400)]
    units = np.array([r[2] for r in rows], dtype=np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    total = sum(r.n_links for r in found.values())
    assert all(found[i].n_links <= linked[i].sum() for i in range(400))
    assert total >= 0.97 * linked.sum()
    assert found[8].component_id == found[7].component_id <= 7


def test_odd_vectors(spark):
    rows = [
        (1, 1, [1.0, 0.0]), (2, 1, [2.0, 0.0]), (3, 2, [1.0, 0.0]), (4, None, [1.0, 0.0]), (5, 1, [0.0, 0.0]), (6, 1, None),
        (7, 1, [1.0, None]), (8, 1, [float("nan"), 1.0]), (9, 1, [1.0, 0.0, 0.0]), (10, 1, []), (1, 1, [1.0, 0.0]), (None, 1, [1.0, 0.0]),
    ]
    found = near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    by_id = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found}
    assert by_id[1] == (2, 1, True) and by_id[2] == (2, 1, False)
    assert all(by_id[i] == (0, i, True) for i in range(3, 11))
    assert by_id[None] == (0, None, True)
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
