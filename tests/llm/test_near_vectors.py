"""Vector links and components against a comparison of all pairs."""

import numpy as np
import pytest

from hostlens.llm.near_vectors import lattice_points, near_vectors, vector_classes


def brute_force(rows):
    sound = [(i, np.array(e, float), l) for i, e, l in rows if e and l is not None and all(x is not None and np.isfinite(x) for x in e) and any(e)]
    links = {i: set() for i, _, _ in rows}
    for l in {x[2] for x in sound}:
        ids = [x[0] for x in sound if x[2] == l]
        m = np.array([x[1] for x in sound if x[2] == l])
        m /= np.linalg.norm(m, axis=1, keepdims=True)
        for a, b in zip(*np.nonzero(m @ m.T >= 0.98)):
            if a != b:
                links[ids[a]].add(ids[b])
    component = {}
    for i in sorted(links):
        todo = [i]
        while todo:
            if (x := todo.pop()) not in component:
                component[x] = i
                todo += links[x]
    return {i: (len(links[i]), component[i]) for i in links}


def test_lattice_points_are_nearest():
    x = np.random.default_rng(1).normal(size=(200, 8)) * 2
    points = lattice_points(x) / 2
    assert ((points * 2) % 2 == (points[:, :, :1] * 2) % 2).all() and (points.sum(axis=2) % 2 == 0).all()
    near = points[:, 0]
    basis = [v for v in np.array(np.meshgrid(*[[-1, 0, 1]] * 8)).reshape(8, -1).T if (v**2).sum() == 2]
    basis += [v for v in np.array(np.meshgrid(*[[-0.5, 0.5]] * 8)).reshape(8, -1).T if v.sum() % 2 == 0]
    assert len(basis) == 240
    assert all((((x - near - v) ** 2).sum(1) >= ((x - near) ** 2).sum(1) - 1e-9).all() for v in basis)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0, 0.1], 1), (2, [1.0, 0.0, 0.1], 1), (3, [2.0, 0.0, 0.2], 1), (4, [1.0, 0.0, 0.1], 2), (5, [1.0, 0.0, 0.1], None), (6, None, 1), (7, [0.0, 0.0, 0.0], 1)]
    rows += [(8, [nan, 0.0, 1.0], 1), (9, [nan, 0.0, 1.0], 1), (10, [inf, 1.0, 1.0], 1), (11, [], 1), (12, [None, 1.0, 1.0], 1), (13, [-1.0, 0.0, -0.1], 1), (14, [1.0, -0.0, 0.1], 1)]
    rows += [(20, [1.0, 2.0], 5), (21, [2.0, 4.01], 5), (22, [1.0, 2.0, 3.0, 4.0], 6), (23, [1.0, 2.0, 3.0, 4.01], 6)]
    rows += [(100 + i, [0.0, 1.0, 0.0], 3) for i in range(200)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, label int, n_links int")
    assert {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table).collect()} == brute_force(rows)
    assert near_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    want = brute_force(rows)
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_classes(spark, f"{data_root}/{folder}").collect()}
    assert len(got) == len(want) and sum(got[i] == want[i] for i in want) >= 0.99 * len(want)
