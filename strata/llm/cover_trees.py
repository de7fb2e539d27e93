"""Exact top-k search by largest inner product with pairs of cover trees.

Queries and candidates are both indexed by cover trees: a node has a centre and a radius that covers
its points, and its children cover them with a radius smaller by ``STEP``. A pair of nodes is skipped
when the largest inner product that centres, radii and lengths allow is below the worst k-th best
score within the query node. Each block of vectors has a tree of its own, built once; trees meet in
tiles.

The step is small because distances in many dimensions are nearly equal: with half the radius, almost
every point would need a node of its own at once. Children of few points are kept in one leaf.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.blocks import best_matches, ranked, usable
from strata.session import source_table

QUERY_ROWS, CANDIDATE_ROWS = 1024, 4096
#: A child's radius is its parent's, divided by this, or less.
STEP = 1.1
#: A node of at most ``LEAF_ROWS`` is not divided further; children below ``FEW_ROWS`` share a leaf.
LEAF_ROWS, FEW_ROWS = 64, 8


def _split(points: np.ndarray, rows: np.ndarray, centre: int, radius: float) -> list[tuple[np.ndarray, int, float, bool]]:
    """Children of a node: points, centre, radius and whether it stays a leaf. Radii are at most ``radius / STEP``, but for
    the leaf that takes the points of all small children and keeps the node's own centre."""
    own = np.linalg.norm(points[rows] - points[centre], axis=1)
    nearest, owner, centres = own.copy(), np.zeros(len(rows), int), [centre]
    while nearest.max() > radius / STEP:
        following = int(nearest.argmax())
        gap = np.linalg.norm(points[rows] - points[rows[following]], axis=1)
        closer = gap < nearest
        nearest[closer], owner[closer] = gap[closer], len(centres)
        centres.append(int(rows[following]))
    small = np.bincount(owner) < FEW_ROWS
    children = [(rows[owner == i], centres[i], float(nearest[owner == i].max()), False) for i in np.flatnonzero(~small)]
    rest = small[owner]
    return [*children, (rows[rest], centre, float(own[rest].max()), True)] if rest.any() else children


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the points, nodes (start, end, centre's place, next node after the subtree) and radii.

    Nodes stand in depth-first order, and each covers consecutive places of the order.
    """
    order: list[np.ndarray] = []
    nodes, radii = [], []
    placed = 0

    def grow(rows: np.ndarray, centre: int, radius: float, leaf: bool = False) -> None:
        nonlocal placed
        at, start = len(nodes), placed
        nodes.append([start, start + len(rows), centre, 0])
        radii.append(radius)
        if leaf or len(rows) <= LEAF_ROWS or radius == 0:
            order.append(rows)
            placed += len(rows)
        else:
            for child in _split(points, rows, centre, radius):
                grow(*child)
        nodes[at][3] = len(nodes)

    rows = np.arange(len(points))
    # The point nearest to the mean is the root's centre.
    root = int(np.linalg.norm(points - points.mean(axis=0), axis=1).argmin())
    grow(rows, root, float(np.linalg.norm(points - points[root], axis=1).max()))
    places = np.concatenate(order)
    back = np.empty(len(places), np.int64)
    back[places] = np.arange(len(places))
    nodes = np.array(nodes, np.int64)
    nodes[:, 2] = back[nodes[:, 2]]
    return places, nodes, np.array(radii)


def pack_tree(ids: np.ndarray, vectors: np.ndarray) -> bytes:
    """A block of vectors with its tree."""
    places, nodes, radii = cover_tree(vectors)
    head = np.array([*vectors.shape, len(nodes)], np.int64)
    return b"".join(x.tobytes() for x in (head, ids[places].astype(np.int64), nodes, radii, vectors[places]))


def _unpack(block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    n, d, m = np.frombuffer(block, np.int64, 3)
    ids = np.frombuffer(block, np.int64, n, 24)
    nodes = np.frombuffer(block, np.int64, 4 * m, 24 + 8 * n).reshape(m, 4)
    radii = np.frombuffer(block, np.float64, m, 24 + 8 * n + 32 * m)
    return ids, nodes, radii, np.frombuffer(block, np.float64, n * d, 24 + 8 * n + 40 * m).reshape(n, d)


def _children(nodes: np.ndarray) -> list[list[int]]:
    """Each node's children."""
    out: list[list[int]] = []
    for node, after in enumerate(nodes[:, 3].tolist()):
        child, own = node + 1, []
        while child < after:
            own.append(child)
            child = int(nodes[child, 3])
        out.append(own)
    return out


def largest_products(q: np.ndarray, q_nodes: np.ndarray, q_radii: np.ndarray, c: np.ndarray, c_nodes: np.ndarray, c_radii: np.ndarray) -> np.ndarray:
    """For each pair of nodes, a bound that no inner product of their points exceeds.

    It is the smaller of two: one from the centres' product and the radii, one from the least distance
    that the radii leave between two points and the greatest lengths in both nodes.
    """
    q_centres, c_centres = q[q_nodes[:, 2]], c[c_nodes[:, 2]]
    q_norms, c_norms = np.linalg.norm(q_centres, axis=1), np.linalg.norm(c_centres, axis=1)
    products = q_centres @ c_centres.T
    near = products + q_norms[:, None] * c_radii + q_radii[:, None] * (c_norms + c_radii)
    apart = np.sqrt(np.maximum(q_norms[:, None] ** 2 + c_norms**2 - 2 * products, 0)) - q_radii[:, None] - c_radii
    q_most, c_most = (np.array([squares[a:b].max() for a, b in nodes[:, :2]]) for squares, nodes in (((q**2).sum(axis=1), q_nodes), ((c**2).sum(axis=1), c_nodes)))
    sums = q_most[:, None] + c_most
    # The margin exceeds the rounding of all terms.
    return np.minimum(near, (sums - np.maximum(apart, 0) ** 2) / 2) + 1e-7 * (1 + sums)


def search_pair(queries, candidates, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Query ids, each one's best scores and their ids, and how many pairs of vectors were compared."""
    q_ids, q_nodes, q_radii, q = _unpack(queries)
    c_ids, c_nodes, c_radii, c = _unpack(candidates)
    most = largest_products(q, q_nodes, q_radii, c, c_nodes, c_radii)
    # Below the leaves, each query is a node of radius 0.
    at = np.arange(len(q))
    single = largest_products(q, np.stack([at, at + 1, at], axis=1), np.zeros(len(q)), c, c_nodes, c_radii)
    below_q, below_c = _children(q_nodes), _children(c_nodes)
    scores = np.full((len(q_ids), k), -np.inf)
    found = np.full((len(q_ids), k), np.iinfo(np.int64).max)
    compared = 0

    def scan(a: int, b: int) -> None:
        """Hold two leaves against each other and keep each query's best."""
        nonlocal compared
        rows, columns = np.arange(*q_nodes[a, :2]), slice(*c_nodes[b, :2])
        rows = rows[single[rows, b] >= scores[rows, -1]]
        got = q[rows] @ c[columns].T
        compared += got.size
        got[q_ids[rows, None] == c_ids[columns]] = -np.inf
        better = np.flatnonzero((got >= scores[rows, -1:]).any(axis=1))
        for i in better:
            row = rows[i]
            near = np.flatnonzero((got[i] >= scores[row, -1]) & (got[i] > -np.inf))
            every = np.concatenate([scores[row], got[i, near]])
            names = np.concatenate([found[row], c_ids[columns][near]])
            best = np.lexsort((names, -every))[:k]
            scores[row], found[row] = every[best], names[best]

    def meet(a: int, b: int) -> None:
        if most[a, b] < scores[slice(*q_nodes[a, :2]), -1].min():
            return
        if not below_q[a] and not below_c[b]:
            scan(a, b)
        elif below_q[a] and (not below_c[b] or q_radii[a] > c_radii[b]):
            for child in below_q[a]:
                meet(child, b)
        else:
            for child in sorted(below_c[b], key=lambda child: -most[a, child]):
                meet(a, child)

    meet(0, 0)
    return q_ids, scores, found, compared


def _tile(queries, candidates, k: int):
    q_ids, scores, found, _ = search_pair(queries, candidates, k)
    rows, columns = np.nonzero(scores > -np.inf)
    ids, counts, names, best = ranked(q_ids, rows, found[rows, columns], scores[rows, columns], k)
    return ids, counts, names, best.astype(np.int64)


def best_whole_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` rows of ``vectors`` with the largest inner product of whole numbers.

    Both have vec_id and embedding, whose components are whole numbers; products are exact while
    sums stay below 2**53. Other columns are ignored. Returns query_id, rank (from 1), vec_id and
    score, ties to the smaller vec_id. Rows that carry the query's own vec_id are no candidates.
    Rows without vec_id and vectors that are null, empty or hold null or non-finite components take
    no part. A repeated row counts once.
    """
    fit = F.col("vec_id").isNotNull() & usable(F.col("embedding"))
    return best_matches(queries.where(fit), vectors.where(fit), k, pack_tree, _tile, "long", QUERY_ROWS, CANDIDATE_ROWS)


def run_best_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector of ``embeddings``, in 1/256 steps rounded down."""
    steps = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(256 * x).cast("double"))
    fit = source_table(spark, source_dir, "embeddings").where(usable(F.col("embedding")))
    vectors = fit.select("vec_id", steps.alias("embedding"))
    return best_whole_products(vectors.where("vec_id % 50 = 0"), vectors)
