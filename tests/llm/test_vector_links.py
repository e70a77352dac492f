"""Vector links against the cosine of every pair."""

import numpy as np
import pytest

from clvkit.llm import vector_links


def _all_pairs(rows, cosine):
    """(id, links, smallest id reachable) with every pair compared."""
    size = max(len(v) for _, v in rows)
    unit = np.array([list(v) + [0.0] * (size - len(v)) for _, v in rows])
    unit /= np.abs(unit).max(axis=1)[:, None]
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= cosine
    np.fill_diagonal(near, False)
    group = np.array([i for i, _ in rows])
    for _ in rows:
        group = np.minimum(group, np.where(near, group, 2**62).min(axis=1))
    return near, group


@pytest.mark.parametrize("together", [2048, 30])  # with 30, large sets are dealt
def test_links_equal_all_pairs(spark, monkeypatch, together):
    monkeypatch.setattr(vector_links, "TOGETHER", together)
    rng = np.random.default_rng(5)
    vectors = list(rng.standard_normal((300, 48)))
    for spread, n in ((0.02, 150), (0.1, 60), (0.17, 60)):  # groups of near copies, tight and loose
        vectors += list(rng.standard_normal(48) + spread * rng.standard_normal((n, 48)))
    vectors += [vectors[0]] * 40 + [vectors[1] * 3, vectors[2][:-1], vectors[3] * 1e200, vectors[4] * 1e-200]
    rows = [(int(i), v.tolist()) for i, v in zip(rng.permutation(len(vectors)) + 2**60, vectors)]
    odd = [(1, None), (2, []), (3, [0.0] * 48), (4, [float("nan")] * 48), (5, [None, 1.0]), (6, [float("inf")])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, node string")
    found = {r["vec_id"]: r for r in vector_links.link_vectors(table.repartition(4)).collect()}
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i and found[i]["kept"] for i, _ in odd)
    near, group = _all_pairs(rows, 0.95)
    links = np.array([found[i]["n_links"] for i, _ in rows])
    assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.99 * near.sum()
    assert [found[i]["component_id"] for i, _ in rows] == group.tolist()
    assert all(found[i]["kept"] == (i == g) for (i, _), g in zip(rows, group))


def test_few_dimensions_ids_and_rows(spark):
    angles = np.linspace(0, 2 * np.pi, 41)[:-1]  # neighbours are 9 degrees apart
    rows = [(i, [float(np.cos(a)), float(np.sin(a))]) for i, a in enumerate(angles)]
    rows += [(None, rows[0][1]), (7, rows[7][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_links.link_vectors(table).collect()
    assert len(found) == len(rows) and {r["component_id"] for r in found} == {0}
    assert vector_links.link_vectors(table.limit(0)).isEmpty()
