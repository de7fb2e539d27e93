"""Vector searches against brute force, and pieces against the reference encoder of the model."""

import os

import numpy as np
import pytest

from strata.llm.cover_trees import best_whole_products, cover_tree, pack_tree, search_pair
from strata.llm.nearest_vectors import nearest_vectors
from strata.llm.pieces import Transducer, default_model, encode


def brute(vectors, queries, k):
    out = {}
    for q, x in queries:
        near = sorted((-float(np.dot(x, y)), i) for i, y in vectors if i != q)
        out[q] = [(i, -s) for s, i in near[:k]]
    return out


@pytest.mark.parametrize("search", [nearest_vectors, best_whole_products])
def test_search_matches_brute_force(spark, search):
    rng = np.random.default_rng(3)
    centres = rng.integers(-200, 200, (5, 6))
    points = centres[rng.integers(0, 5, 1500)] + rng.integers(-9, 9, (1500, 6))
    points[900:] = points[7]  # one very common vector
    good = [(i, x.astype(float)) for i, x in enumerate(points)]
    odd = [(5000, None), (5010, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (5020, [float("nan")] * 6), (5030, [])]
    df = spark.createDataFrame([(i, x.tolist(), "a") for i, x in good] + [(i, x, "b") for i, x in odd], "vec_id long, embedding array<double>, score string")
    want = brute(good, [g for g in good if g[0] % 100 == 0], 4)
    got = {}
    for r in sorted(search(df.where("vec_id % 100 = 0 or vec_id > 4999"), df, 4).collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == want
    assert search(df.where("vec_id < 0"), df, 4).collect() == []


def test_cover_tree_covers():
    points = np.random.default_rng(5).normal(size=(2000, 2))
    places, nodes, radii = cover_tree(points)
    assert sorted(places) == list(range(2000)) and len(nodes) > 1
    for (start, end, centre, _), radius in zip(nodes, radii, strict=True):
        assert np.linalg.norm(points[places[start:end]] - points[places[centre]], axis=1).max() <= radius + 1e-12


def test_cover_tree_has_levels_in_many_dimensions():
    points = np.random.default_rng(6).normal(size=(2000, 64))
    _, nodes, _ = cover_tree(points / np.linalg.norm(points, axis=1)[:, None])
    inner = [i for i, (_, _, _, after) in enumerate(nodes) if after > i + 1]
    assert len(nodes) > 30 and len(inner) > 5


def test_search_skips_far_nodes():
    rng = np.random.default_rng(7)
    centres = rng.integers(-250, 250, (40, 32))
    points = (centres[rng.integers(0, 40, 3000)] + rng.integers(-4, 5, (3000, 32))).astype(float)
    ids = np.arange(3000)
    found, scores, _, compared = search_pair(pack_tree(ids[::10], points[::10]), pack_tree(ids, points), 5)
    products = points[found] @ points.T
    products[np.arange(len(found)), found] = -np.inf
    assert (scores == -np.sort(-products, axis=1)[:, :5]).all()
    assert compared < len(found) * 3000 / 2


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a model file")
def test_pieces_match_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    texts = ["", " ", "Hello  world\n\tthere", "naïve 漢字 🙂 ﷽", "aaaaaaaaaaaaa", "x" * 3000, "internationalisation 1234567 ......", None]
    model = SentencePieceProcessor(model_file=default_model())
    found = encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), default_model()).collect()
    for r in found:
        assert r.pieces == model.encode(texts[r.doc_id] or "") and r.restored
    mine = Transducer.load(default_model())
    assert mine.decode(mine.encode("two  spaces é")) == "two  spaces é"
