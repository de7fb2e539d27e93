"""Near-duplicate embeddings: int8 tile products with error bounds, exact where the bounds leave doubt.

Equal vectors of a label count as one with a number of copies. The distinct vectors of each label are
packed into blocks of bounded size, and each two blocks meet in one tile. A tile rounds every vector to
int8 codes with its own scale and multiplies codes only; both vectors' rounding errors bound how far the
product lies from the cosine. Pairs that are certainly above or below the threshold are decided by that,
all others are computed again in double precision. A tile returns no pairs: it counts each vector's
links and joins linked vectors by one link each, so its output grows with its rows only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.blocks import usable
from strata.llm.components import components
from strata.llm.frames import key_groups, stored, text_tasks
from strata.llm.nearest_vectors import code_products, products
from strata.session import source_table

#: Vector components in a block: 16,384 vectors of 64 components, 8 MB in double precision.
BLOCK_VALUES = 1 << 20
#: Rows of a tile that are multiplied at once, and doubtful pairs computed at once.
STRIP_ROWS, PAIRS_AT_ONCE = 256, 100_000
#: Covers the rounding of double precision in the bounds themselves.
_SLACK = 1e-9


class Block:
    """Vectors of one label, scaled to length 1, with their codes and error bounds."""

    def __init__(self, payload) -> None:
        n, self.width = np.frombuffer(payload, np.int64, 2)
        self.nodes, self.copies = np.frombuffer(payload, np.int64, 2 * n, 16).reshape(2, n)
        values = np.frombuffer(payload, np.float64, n * self.width, 16 + 16 * n).reshape(n, self.width)
        # A power of two as scale changes no digit, and keeps squares of large and tiny components in range.
        self.values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1))[1][:, None])
        self.lengths = np.sqrt(products(self.values, self.values))
        unit = self.values / self.lengths[:, None]
        self.scale = np.abs(unit).max(axis=1) / 127
        self.codes = np.rint(unit / self.scale[:, None]).astype(np.int8)
        self.error = np.linalg.norm(unit - self.codes * self.scale[:, None], axis=1) + _SLACK


def pack(nodes: np.ndarray, copies: np.ndarray, values: np.ndarray) -> bytes:
    return b"".join(np.ascontiguousarray(x, t).tobytes() for x, t in ((values.shape, np.int64), (nodes, np.int64), (copies, np.int64), (values, np.float64)))


def linked_pairs(a: Block, b: Block, rows: slice, threshold: float) -> np.ndarray:
    """Which of ``rows`` of ``a`` have a cosine of ``threshold`` or more with which rows of ``b``."""
    near = code_products(a.codes[rows], b.codes) * a.scale[rows, None] * b.scale
    # For x = x' + e and y = y' + f of length 1: |xy - x'y'| <= |e| |y| + |x'| |f| <= |e| + (1 + |e|) |f|.
    bound = a.error[rows, None] + (1 + a.error[rows, None]) * b.error
    linked = near - bound >= threshold
    row, column = np.nonzero(~linked & (near + bound >= threshold))
    for i in range(0, len(row), PAIRS_AT_ONCE):
        r, c = row[i : i + PAIRS_AT_ONCE], column[i : i + PAIRS_AT_ONCE]
        at = r + rows.start
        linked[r, c] = products(a.values[at], b.values[c]) / (a.lengths[at] * b.lengths[c]) >= threshold
    return linked


def _join(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give linked places one number, the smallest of those that they had."""
    while True:
        apart = group[a] != group[b]
        a, b = a[apart], b[apart]
        if not len(a):
            return group
        least = np.minimum(group[a], group[b])
        np.minimum.at(group, group[a], least)
        np.minimum.at(group, group[b], least)
        while (further := group[group]).tolist() != group.tolist():
            group = further


def compare(a: Block, b: Block | None, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes with links in this tile, the copies that each is linked to, and a node to join it with.

    Without ``b`` the rows of ``a`` are held against each other.
    """
    other, shift = (a, 0) if b is None else (b, len(a.nodes))
    nodes = a.nodes if b is None else np.concatenate([a.nodes, b.nodes])
    group, links = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
    for i in range(0, len(a.nodes), STRIP_ROWS):
        rows = slice(i, min(i + STRIP_ROWS, len(a.nodes)))
        linked = linked_pairs(a, other, rows, threshold)
        if b is None:
            linked[np.arange(rows.stop - i), np.arange(i, rows.stop)] = False
        row, column = np.nonzero(linked)
        if len(row):
            links[rows] += np.bincount(row, other.copies[column], rows.stop - i).astype(np.int64)
            if b is not None:
                links[shift:] += np.bincount(column, a.copies[row + i], len(b.nodes)).astype(np.int64)
            group = _join(group, row + i, column + shift)
    some = np.flatnonzero(links)
    return nodes[some], links[some], nodes[group[some]]


def _blocks(texts: DataFrame) -> DataFrame:
    """(label, width, block, blocks, payload): the distinct vectors of each label in blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_groups(batches, ["group", "block"]):
            table = table.combine_chunks()
            values = table.column("embedding").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
            payload = pack(table.column("node").to_numpy(), table.column("copies").to_numpy(), values)
            head = table.slice(0, 1)
            yield pa.record_batch([*(head.column(c).combine_chunks() for c in ("group", "block", "blocks")), pa.array([payload], pa.binary())], ["group", "block", "blocks", "payload"])

    groups = texts.groupBy("label", "width").agg(F.ceil(F.count("*") * F.col("width") / BLOCK_VALUES).alias("blocks"))
    groups = stored(groups.withColumn("group", F.monotonically_increasing_id()), "groups")
    dealt = texts.join(groups, ["label", "width"]).withColumn("block", F.pmod("k1", "blocks"))
    dealt = dealt.select("group", "block", "blocks", "node", "copies", F.col("embedding").cast("array<double>"))
    met = dealt.repartition("group", "block").sortWithinPartitions("group", "block")
    return stored(met.mapInArrow(run, "group long, block long, blocks long, payload binary"), "blocks")


def _tiles(blocks: DataFrame, threshold: float) -> DataFrame:
    """(node, links, joined) of all tiles: each block goes to one tile for every block of its group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_groups(batches, ["group", "low", "high"]):
            met = [Block(p.as_buffer()) for p in table.column("payload")]
            nodes, links, joined = compare(met[0], met[1] if len(met) > 1 else None, threshold)
            yield pa.record_batch([pa.array(nodes), pa.array(links), pa.array(joined)], ["node", "links", "joined"])

    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    pairs = blocks.select("group", "block", "payload", others)
    pairs = pairs.select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "payload")
    text_tasks(blocks.sparkSession, 2)
    met = pairs.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high")
    found = stored(met.mapInArrow(run, "node long, links long, joined long"), "tiles")
    text_tasks(blocks.sparkSession)
    return found


def similar_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id and kept.

    Rows of one label whose cosine is ``threshold`` (above 0) or more are linked. n_links counts the
    other rows that a row is linked with, component_id is the smallest vec_id that links reach, and kept
    marks the rows that carry it. Rows without a label, and vectors that are null, empty, all zero or hold
    null or non-finite components, are linked with nothing, as are vectors of different length. Repeated
    rows count as rows of their own. A row without vec_id is linked as others; where no linked row has
    one, component_id is null and the rows are kept. Other columns are ignored.
    """
    text_tasks(vectors.sparkSession)
    fit = F.col("label").isNotNull() & usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(fit, F.lit(False)).alias("fit"))
    keys = {"k1": F.xxhash64("embedding"), "k2": F.xxhash64(F.lit(1), "embedding"), "width": F.size("embedding")}
    keyed = rows.where("fit").withColumns(keys)
    same = keyed.groupBy("label", "width", "k1", "k2")
    distinct = same.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct")

    tiles = _tiles(_blocks(distinct), threshold)
    links = tiles.groupBy("node").agg(F.sum("links").alias("links"))
    joined = components(tiles, "node", "joined")
    known = distinct.drop("embedding").join(links, "node", "left").join(joined, "node", "left")
    known = known.withColumn("component", F.coalesce("component", "node"))
    least = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    total = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    known = known.join(least, "component").select("label", "width", "k1", "k2", total, "component_id")
    found = keyed.drop("embedding").join(known, ["label", "width", "k1", "k2"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not fit").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def run_similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near duplicates among all ``embeddings`` of one label, from a cosine of 0.98."""
    return similar_vectors(source_table(spark, source_dir, "embeddings"))
