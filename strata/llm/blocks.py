"""Best matches of a query set among all vectors, block against block.

Vectors are packed into blocks of bounded size, each query block meets each candidate block in one
tile, and every tile yields each query's best few. Shuffles carry whole blocks, tasks hold one tile
at a time, and a query's lists are merged by heap.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.frames import TEXT_ROWS_PER_BATCH, key_groups, stored, text_tasks

#: Makes a block's payload from its ids and vectors (float64, one row each).
Pack = Callable[[np.ndarray, np.ndarray], bytes]
#: From a query payload, a candidate payload and k: (query ids, counts, candidate ids, scores),
#: where counts says how many of the flat candidates belong to each query, best first.
Tile = Callable[[bytes, bytes, int], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: Column) -> Column:
    """True for vectors without null, NaN or infinite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & F.coalesce(finite, F.lit(False))


def _blocks(vectors: DataFrame, rows: int, pack: Pack, label: str) -> DataFrame:
    """(block, payload) from (vec_id, embedding); vectors of one block have one dimension and a
    row that repeats within a block counts once."""

    def emit(ids: list[np.ndarray], values: list[np.ndarray]) -> pa.RecordBatch:
        key, matrix = np.concatenate(ids), np.concatenate(values)
        order = np.lexsort((*matrix.T[:4], key))
        key, matrix = key[order], matrix[order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (matrix[1:] != matrix[:-1]).any(axis=1)
        return pa.record_batch([pa.array([pack(key[new], matrix[new])], pa.binary()), pa.array([matrix.shape[1]], pa.int32())], ["payload", "size"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {}
        for batch in batches:
            lists = batch.column("embedding")
            sizes, flat = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
            starts = np.concatenate([[0], np.cumsum(sizes)])
            for size in np.unique(sizes):
                chosen = np.flatnonzero(sizes == size)
                ids, values = held.setdefault(int(size), ([], []))
                ids.append(batch.column("vec_id").to_numpy()[chosen])
                values.append(flat[starts[chosen][:, None] + np.arange(size)])
                if sum(map(len, ids)) >= rows:
                    yield emit(*held.pop(int(size)))
        for ids, values in held.values():
            yield emit(ids, values)

    text_tasks(vectors.sparkSession, min(rows, TEXT_ROWS_PER_BATCH))
    packed = vectors.select("vec_id", F.col("embedding").cast("array<double>")).mapInArrow(run, "payload binary, size int")
    return stored(packed.withColumn("block", F.monotonically_increasing_id()), label)


def best_matches(queries: DataFrame, candidates: DataFrame, k: int, pack: Pack, tile: Tile, score: str, query_rows: int, candidate_rows: int) -> DataFrame:
    """Each query's ``k`` best candidates: query_id, rank (from 1), vec_id, score.

    Only vectors of a query's dimension are compared with it. Ties go to the smaller vec_id.
    """
    spark = queries.sparkSession
    left = _blocks(queries, query_rows, pack, "queries").withColumnsRenamed({"payload": "q", "block": "qb"})
    right = _blocks(candidates, candidate_rows, pack, "candidates").withColumnsRenamed({"payload": "c", "block": "cb"})
    # Tile numbers only; the payloads follow by keys, so tiles spread over all tasks.
    grid = stored(left.select("qb", "size").join(right.select("cb", "size"), "size"), "tiles")
    tiles = grid.join(left.select("qb", "q"), "qb").join(right.select("cb", "c"), "cb").repartition("qb", "cb").select("q", "c")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q, c in zip(batch.column("q"), batch.column("c"), strict=True):
                ids, counts, found, scores = tile(q.as_buffer(), c.as_buffer(), k)
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (found, scores)]
                yield pa.record_batch([pa.array(ids), *lists], ["query_id", "ids", "scores"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_groups(batches, ["query_id"]):
            query = table.column("query_id")[0].as_py()
            lists = [zip((-s for s in scores), ids, strict=True) for ids, scores in zip(table.column("ids").to_pylist(), table.column("scores").to_pylist(), strict=True)]
            best: list[tuple] = []
            for pair in heapq.merge(*lists):
                if not best or pair != best[-1]:
                    best.append(pair)
                if len(best) == k:
                    break
            if best:
                kind = pa.int64() if score == "long" else pa.float64()
                yield pa.record_batch(
                    [pa.array([query] * len(best), pa.int64()), pa.array(range(1, len(best) + 1), pa.int32()), pa.array([i for _, i in best], pa.int64()), pa.array([-s for s, _ in best], kind)],
                    ["query_id", "rank", "vec_id", "score"],
                )

    text_tasks(spark, 8)
    found = stored(tiles.mapInArrow(compare, f"query_id long, ids array<long>, scores array<{score}>"), "matches")
    text_tasks(spark)
    return found.repartition("query_id").sortWithinPartitions("query_id").mapInArrow(merge, f"query_id long, rank int, vec_id long, score {score}")


def ranked(ids: np.ndarray, rows: np.ndarray, found: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut flat (query row, candidate id, score) triples to each query's best ``k``."""
    order = np.lexsort((found, -scores, rows))
    rows, found, scores = rows[order], found[order], scores[order]
    first = np.searchsorted(rows, np.arange(len(ids)))
    keep = np.arange(len(rows)) - first[rows] < k
    return ids, np.bincount(rows[keep], minlength=len(ids)), found[keep], scores[keep]
