"""Nearest vectors by largest inner product: int8 product tiles with error bounds.

Every vector is also held as int8 codes with a scale. A tile multiplies codes only, which gives
each inner product up to a bound that follows from both vectors' rounding errors. Pairs whose upper
bound reaches the k-th best lower bound survive and are computed again from the original vectors in
double precision, so the result is exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.blocks import best_matches, ranked, usable
from strata.session import source_table

QUERY_ROWS, CANDIDATE_ROWS = 1024, 8192
#: Query rows of a tile that are compared at once, and survivors computed at once.
STRIP_ROWS, PAIRS_AT_ONCE = 128, 100_000
#: Bytes of a block's header: rows and dimension.
_HEAD = 16


def _pack(ids: np.ndarray, vectors: np.ndarray) -> bytes:
    top = np.abs(vectors).max(axis=1)
    scale = np.where(top > 0, top / 127, 1.0)
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    # Norms are taken on scaled values, so that large components don't overflow.
    error = np.linalg.norm(vectors / scale[:, None] - codes, axis=1) * scale
    length = np.linalg.norm(codes.astype(np.float64), axis=1) * scale
    head = np.array(vectors.shape, np.int64)
    return b"".join(x.tobytes() for x in (head, ids.astype(np.int64), scale, error, length, vectors, codes))


def _unpack(block) -> tuple[np.ndarray, ...]:
    n, d = np.frombuffer(block, np.int64, 2)
    at, out = _HEAD, []
    for kind, count in ((np.int64, n), (np.float64, n), (np.float64, n), (np.float64, n), (np.float64, n * d), (np.int8, n * d)):
        out.append(np.frombuffer(block, kind, count, at))
        at += out[-1].nbytes
    return (*out[:4], out[4].reshape(n, d), out[5].reshape(n, d))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row inner products; equal rows give equal sums wherever they stand."""
    terms = a * b
    while terms.shape[1] > 1:
        half = terms.shape[1] // 2
        rest = terms[:, 2 * half :]
        terms = terms[:, :half] + terms[:, half : 2 * half]
        if rest.shape[1]:
            terms[:, :1] += rest
    return terms[:, 0]


def code_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of int8 matrices: float32 holds sums of 1,024 such products exactly."""
    total = 0.0
    for i in range(0, a.shape[1], 1024):
        total = total + (a[:, i : i + 1024].astype(np.float32) @ b[:, i : i + 1024].astype(np.float32).T).astype(np.float64)
    return total


def _tile(queries, candidates, k: int):
    q_ids, q_scale, q_error, q_length, q, q_codes = _unpack(queries)
    c_ids, c_scale, c_error, c_length, c, c_codes = _unpack(candidates)
    rows, found, scores = [], [], []
    for i in range(0, len(q_ids), STRIP_ROWS):
        s = slice(i, i + STRIP_ROWS)
        near = code_products(q_codes[s], c_codes) * q_scale[s, None] * c_scale
        # |xy - x'y'| <= |x - x'| |y| + |x'| |y - y'|, with |y| <= |y'| + |y - y'|; and rounding.
        bound = q_error[s, None] * (c_length + c_error) + q_length[s, None] * c_error
        bound += 1e-12 * (q_length[s, None] + q_error[s, None]) * (c_length + c_error)
        near[q_ids[s, None] == c_ids] = -np.inf
        least = near - bound
        worst = np.partition(least, -k, axis=1)[:, -k] if k < len(c_ids) else np.full(len(near), -np.inf)
        row, column = np.nonzero((near + bound >= worst[:, None]) & (near > -np.inf))
        for j in range(0, len(row), PAIRS_AT_ONCE):
            a, b = row[j : j + PAIRS_AT_ONCE] + i, column[j : j + PAIRS_AT_ONCE]
            _, counts, ids, best = ranked(q_ids, a, c_ids[b], products(q[a], c[b]), k)
            rows.append(np.repeat(np.arange(len(q_ids)), counts))
            found.append(ids)
            scores.append(best)
    none = np.zeros(0)
    return ranked(q_ids, np.concatenate([*rows, none.astype(int)]), np.concatenate([*found, none.astype(int)]), np.concatenate([*scores, none]), k)


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """Each query's ``k`` rows of ``vectors`` with the largest inner product, nearest first.

    Both have vec_id and embedding (an array of numbers); other columns are ignored. Returns
    query_id, rank (from 1), vec_id and score, ties to the smaller vec_id. Rows that carry the
    query's own vec_id are no candidates. Rows without vec_id and vectors that are null, empty, all
    zero or hold null or non-finite components take no part. A repeated row counts once.
    """
    fit = F.col("vec_id").isNotNull() & usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    return best_matches(queries.where(fit), vectors.where(fit), k, _pack, _tile, "double", QUERY_ROWS, CANDIDATE_ROWS)


def run_nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one of the ``embeddings`` table."""
    vectors = source_table(spark, source_dir, "embeddings")
    return nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors)
