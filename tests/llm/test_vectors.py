"""Vector links and graph components against plain Python versions, on made-up rows."""

import numpy as np
import pytest

from tradeflow.llm import vector_dedup
from tradeflow.llm.components import connected_components


@pytest.mark.parametrize("rows,pivots", [(2048, 8192), (16, 20)])
def test_vector_links_match_brute_force(spark, monkeypatch, rows, pivots):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", rows)
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", pivots)
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(12, 8))
    vectors = [(k, [float(x) for x in centers[k % 12] + 0.25 * rng.normal(size=8)], k % 2) for k in range(240)]
    good = {k: np.array(v) / np.linalg.norm(v) for k, v, _ in vectors}
    odd = [(300, None, 1), (301, [0.0] * 8, 1), (302, [None] + [1.0] * 7, 1), (303, [float("nan")] * 8, 1),
           (304, vectors[0][1], None), (305, [1.0], 0), (None, [1.0] * 8, 0), (0, vectors[0][1], 0)]
    linked = {a: {b for b in good if a != b and (a - b) % 2 == 0 and good[a] @ good[b] >= 0.93} for a in good}
    least = {a: a for a in good}
    for _ in good:
        least = {a: min([least[a], *(least[b] for b in linked[a])]) for a in good}
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, label int")
    found = vector_dedup.near_vectors(spark, table).collect()
    assert len(found) == len(vectors) + len(odd)
    assert {(r.vec_id, r.n_links, r.component_id) for r in found if r.vec_id is not None and r.vec_id < 300} == \
        {(a, len(linked[a]), least[a]) for a in good}
    assert all(r.n_links == 0 and r.component_id == r.vec_id for r in found if r.vec_id is None or r.vec_id >= 300)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 160)] + [(7, 7), (8, 7)]
    found = connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect()
    assert {(r.id, r.component) for r in found} == {(k, 0) for k in range(61)} | {(k, 100) for k in range(100, 160)}
