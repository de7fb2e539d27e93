"""Near-duplicate embeddings against all pairs in double precision."""

import numpy as np
import pytest

from strata.llm import similar_vectors as module
from strata.llm.similar_vectors import run_similar_vectors, similar_vectors
from strata.session import source_table


def all_pairs(rows, threshold):
    """vec_id: (n_links, component_id) of (vec_id, vector, label) rows, computed pair by pair."""
    fit = [r for r in rows if r[2] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])]
    found = {r[0]: [0, r[0]] for r in rows}
    for label, width in {(r[2], len(r[1])) for r in fit}:
        own = [r for r in fit if (r[2], len(r[1])) == (label, width)]
        x = np.array([r[1] for r in own], float)
        x = x / np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        linked = x @ x.T >= threshold
        ids, least = np.array([r[0] for r in own]), None
        while least is None or (least != ids).any():
            least, ids = ids, np.where(linked, ids, np.iinfo(np.int64).max).min(axis=1)
        for r, n, component in zip(own, linked.sum(axis=1) - 1, ids, strict=True):
            found[r[0]] = [int(n), int(component)]
    return found


@pytest.mark.parametrize("block_values", [module.BLOCK_VALUES, 600])
def test_links_match_all_pairs(spark, monkeypatch, block_values):
    monkeypatch.setattr(module, "BLOCK_VALUES", block_values)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 6))
    # Noise that leaves many cosines close to the threshold, chains of links, and one very common vector.
    points = centres[rng.integers(0, 40, 700)] + rng.normal(size=(700, 6)) * 0.12
    points[500:] = points[3]
    rows = [(i, x.tolist(), int(i % 3)) for i, x in enumerate(points)]
    rows += [(900, None, 1), (901, [], 1), (902, [0.0] * 6, 1), (903, [float("nan")] + [1.0] * 5, 1), (904, [None] + [1.0] * 5, 1), (905, points[3].tolist(), None)]
    rows += [(906, [1e200, 2e200], 1), (907, [1e-200, 2e-200], 1), (908, [float("inf"), 1.0], 1), (-5, (points[3] * 3).tolist(), 0)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, node string")
    got = {r.vec_id: [r.n_links, r.component_id] for r in similar_vectors(df).collect()}
    assert got == all_pairs(rows, 0.98)
    assert got[906] == [1, 906] and got[907] == [1, 906]


def test_given_embeddings(spark, sf0001, odd):
    for folder in (sf0001, odd):
        rows = [tuple(r) for r in source_table(spark, folder, "embeddings").select("vec_id", "embedding", "label").collect()]
        found = run_similar_vectors(spark, folder).collect()
        assert len(found) == len(rows)
        assert {r.vec_id: [r.n_links, r.component_id] for r in found} == all_pairs(rows, 0.98)
        assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_rows_without_ids_and_empty_tables(spark):
    df = spark.createDataFrame([(None, [1.0, 0.0], 1), (None, [1.0, 0.1], 1), (None, [0.0, 1.0], 2), (4, [0.0, 1.0], 2)], "vec_id long, embedding array<float>, label int")
    assert sorted(map(str, (tuple(r) for r in similar_vectors(df).collect()))) == sorted(map(str, [(None, 1, None, True), (None, 1, None, True), (None, 1, 4, False), (4, 1, 4, True)]))
    assert similar_vectors(df.limit(0)).collect() == []
