"""Near-duplicate documents by an LSH forest over MinHash signatures, confirmed on whole texts.

A document is the set of its word shingles. Documents whose sets overlap by at least a threshold
(intersection over union) are linked, and linked documents form components.

1. Each distinct text gets a MinHash signature. Several orders of the signature, each starting at
   another position, are the trees of the forest: texts that share the first values of an order lie
   side by side in it and are each other's candidates. A region starts at ``MIN_DEPTH`` shared
   values and goes deeper only where it holds more than ``REGION_ROWS`` texts. Texts of such regions
   get further orders at each depth, so that deeper regions miss no more pairs than others.
2. Within a region, texts are compared by signature with the region's leaders: a text that almost
   equals a leader follows it, any other becomes a leader itself. That gives few links in place of
   all pairs, and joins everything that may be linked, as overlap distance is a metric. A region
   that stays crowded at full depth is cut in parts, whose leaders meet in further passes. Once
   leaders no longer get fewer, every part is held against every other.
3. The joined groups are a coarse cover of the components. Whole texts of each group meet in one
   task, or a large group's in blocks, block against block, and exact overlaps decide the links.

Signatures only propose; every link is confirmed on full sets, and no partner list is capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.frames import key_groups, map_batches, stored, text_tasks
from strata.llm.words import WHITE_SPACE, distinct_runs, words
from strata.session import source_table

HASHES = 96
TREES = 16
STEP = HASHES // TREES
MIN_DEPTH, MAX_DEPTH = 3, 8
#: Orders by depth: two texts that overlap by 80% share no region with a probability of 0.001%.
ORDERS = {3: TREES, 4: 33, 5: 50, 6: 76, 7: 119, 8: 188}
#: Texts of a region that one task compares; crowded regions go deeper or are cut in parts.
REGION_ROWS = 4096
#: Shingles of the texts that meet in one task.
BLOCK_SHINGLES = 4_000_000
#: Estimated overlap from which texts may be linked, as a share of the threshold, and from which a
#: text follows a leader. The estimate's standard deviation is 0.04 at an overlap of 0.8.
MAYBE, FOLLOWS = 0.76, 0.92

_SEEDS = np.random.default_rng(7).integers(1, 1 << 32, (3, HASHES), np.uint64).astype(np.uint32)

#: Positions of each order's values: windows of the signature first, then random choices.
_PLACES = np.array(
    [(tree * STEP + np.arange(MAX_DEPTH)) % HASHES for tree in range(TREES)]
    + [np.random.default_rng(tree).permutation(HASHES)[:MAX_DEPTH] for tree in range(TREES, ORDERS[MAX_DEPTH])]
)


def _signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Low 16 bits of each text's smallest hashes, one row per text that has shingles."""
    starts = first[:-1][np.diff(first) > 0]
    out = np.zeros((len(starts), HASHES), np.uint16)
    if len(starts):
        base = (shingles >> np.uint64(32)).astype(np.uint32)
        for i, (xor, odd, more) in enumerate(_SEEDS.T):
            x = (base ^ xor) * (odd | np.uint32(1))
            x ^= x >> np.uint32(15)
            x *= more | np.uint32(1)
            out[:, i] = np.minimum.reduceat(x, starts) & np.uint32(0xFFFF)
    return out


def _sign(shingle_words: int):
    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, signatures = [], []
        for found in words(batch.column("text"), WHITE_SPACE):
            shingles, first = distinct_runs(found, shingle_words)
            sizes = np.diff(first)
            rows = iter(_signatures(shingles, first))
            signatures += [next(rows).tobytes() if n else None for n in sizes]
            counts.append(sizes)
        columns = [batch.column(c) for c in ("doc_id", "k1", "k2")]
        return pa.record_batch([*columns, pa.array(np.concatenate(counts), pa.int64()), pa.array(signatures, pa.binary())], ["doc_id", "k1", "k2", "n_shingles", "signature"])

    return sign


def _orders(texts: DataFrame, first: int, end: int) -> DataFrame:
    """Each text's place in orders ``first`` to ``end``: the order's first eight values, as two longs."""

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        signatures = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, HASHES)
        values = signatures[:, _PLACES[first:end]].astype(np.uint64).reshape(-1, 2, 4)
        packed = (values << np.array([48, 32, 16, 0], np.uint64)).sum(axis=2, dtype=np.uint64).view(np.int64)
        tree = np.tile(np.arange(first, end, dtype=np.int32), batch.num_rows)
        node = np.repeat(batch.column("node").to_numpy(), end - first)
        return pa.record_batch([pa.array(tree), pa.array(packed[:, 0]), pa.array(packed[:, 1]), pa.array(node)], ["tree", "p1", "p2", "node"])

    return stored(map_batches(texts.select("node", "signature"), place, "tree int, p1 long, p2 long, node long"), "orders")


def _regions(texts: DataFrame, region_rows: int) -> DataFrame:
    """(region, node, texts in the region) of every region that holds two texts or more."""
    live, settled = _orders(texts, 0, TREES), []
    for depth in range(MIN_DEPTH, MAX_DEPTH + 1):
        p1 = F.shiftright("p1", 16 * max(0, 4 - depth))
        p2 = F.shiftright("p2", 16 * (8 - depth)) if depth > 4 else F.lit(0)
        live = live.withColumn("region", F.xxhash64("tree", F.lit(depth), p1, p2))
        sizes = stored(live.groupBy("region").agg(F.count("*").alias("texts")).where("texts > 1"), "regions")
        here = sizes if depth == MAX_DEPTH else sizes.where(F.col("texts") <= region_rows)
        settled.append(live.join(here, "region").select("region", "node", "texts"))
        crowded = sizes.where(F.col("texts") > region_rows)
        if depth == MAX_DEPTH or crowded.isEmpty():
            break
        live = stored(live.join(crowded, "region", "left_semi").drop("region"), "crowded")
        again = texts.join(live.select("node").distinct(), "node", "left_semi")
        live = live.union(_orders(again, ORDERS[depth], ORDERS[depth + 1]))
    return reduce(DataFrame.union, settled)


def _joined(signatures: np.ndarray, maybe: float) -> tuple[list[tuple[int, int]], list[int]]:
    """Row pairs that join whatever may be linked within a region, and the leaders' rows."""
    group, left = np.arange(len(signatures)), np.arange(len(signatures))
    pairs, leaders = [], []
    while len(left):
        leader = left[0]
        leaders.append(int(leader))
        alike = (signatures == signatures[leader]).mean(axis=1)
        others, rows = np.unique(np.where(alike >= maybe, group, group[leader]), return_index=True)
        for other, row in zip(others, rows, strict=True):
            if other != group[leader]:
                pairs.append((int(leader), int(row)))
                group[group == other] = group[leader]
        left = left[alike[left] < FOLLOWS]
        left = left[left != leader]
    return pairs, leaders


def _propose(maybe: float):
    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_groups(batches, ["region", "part"]):
            nodes, parts = table.column("node").to_numpy(), table.column("parts")[0].as_py()
            if len(nodes) == 1 and parts == 1:
                continue
            signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(-1, HASHES)
            pairs, leaders = _joined(signatures, maybe)
            rows = [(int(nodes[i]), int(nodes[j])) for i, j in pairs]
            rows += [(int(nodes[i]), None) for i in leaders] if parts > 1 else []
            if rows:
                a, b = zip(*rows, strict=True)
                region = [table.column("region")[0].as_py()] * len(rows)
                yield pa.record_batch([pa.array(region, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["region", "a", "b"])

    return propose


def _candidates(texts: DataFrame, threshold: float, region_rows: int) -> DataFrame:
    """Links (a, b) between distinct texts that may overlap enough, joined but not all pairs."""
    rows, links, before = _regions(texts, region_rows), [], None

    def compared(rows: DataFrame) -> DataFrame:
        signed = rows.join(texts.select("node", "signature"), "node").repartition("region", "part").sortWithinPartitions("region", "part", "node")
        return stored(signed.mapInArrow(_propose(MAYBE * threshold), "region long, a long, b long"), "candidates")

    while True:
        parts = F.ceil(F.col("texts") / region_rows).cast("long")
        found = compared(rows.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("node", F.lit(len(links))), "parts")))
        links.append(found.where("b is not null").select("a", "b"))
        leaders = found.where("b is null").select("region", F.col("a").alias("node"))
        sizes = stored(leaders.groupBy("region").agg(F.count("*").alias("texts")), "leaders")
        now = sizes.agg(F.sum("texts")).first()[0]
        if not now:
            break
        # Leaders of a crowded region's parts meet in fewer parts, dealt anew each time.
        rows = leaders.join(sizes, "region")
        if now == before:
            # Two parts meet in one task, so each has half of its texts.
            rows = rows.withColumn("parts", F.ceil(2 * F.col("texts") / region_rows).cast("long"))
            own = F.pmod(F.xxhash64("node"), "parts")
            against = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda b: F.least(own, b) * F.col("parts") + F.greatest(own, b))
            links.append(compared(rows.withColumn("part", F.explode(against))).where("b is not null").select("a", "b"))
            break
        before = now
    return reduce(DataFrame.union, links).distinct()


def exact_links(shingles: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of sets that join all sets linked by an overlap of ``percent`` or more.

    One set after another is held against all. A set that a link already covers is held against
    the rest only if, by the triangle inequality, it can still be linked to another group.
    """
    sizes = np.array([len(x) for x in shingles])
    ids = np.unique(np.concatenate(shingles), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    group, pairs = np.arange(len(sizes)), []
    done, covered = np.zeros(len(sizes), bool), np.zeros(len(sizes), bool)
    marked = np.zeros(int(ids.max()) + 1, np.int64)
    close: list[tuple[int, np.ndarray]] = []
    queue = list(range(len(sizes)))
    while queue:
        pivot = queue.pop(0)
        if not done[pivot] and not covered[pivot]:
            close.append((pivot, _hold(pivot, ids, starts, sizes, marked, group, pairs, percent)))
            done[pivot] = True
            covered |= close[-1][1] == 2
    while close:
        pivot, near = close.pop()
        for row in np.flatnonzero((near > 0) & ~done):
            if group[row] != group[pivot] and not done[row]:
                close.append((int(row), _hold(int(row), ids, starts, sizes, marked, group, pairs, percent)))
                done[row] = True
    return pairs


def _hold(pivot, ids, starts, sizes, marked, group, pairs, percent) -> np.ndarray:
    """Link ``pivot`` to every set that overlaps enough. Per set: 2 if it does, 1 if a set linked
    to the pivot could still be linked to it, else 0."""
    own = ids[starts[pivot] : starts[pivot] + sizes[pivot]]
    marked[own] = 1
    shared = np.add.reduceat(marked[ids], starts)
    marked[own] = 0
    union = sizes + sizes[pivot] - shared
    linked = 100 * shared >= percent * union
    for other in np.unique(group[linked]):
        if other != group[pivot]:
            pairs.append((pivot, int(np.flatnonzero(linked & (group == other))[0])))
            group[group == other] = group[pivot]
    return np.where(linked, 2, (100 * shared >= (2 * percent - 100) * union).astype(int))


def _confirm(shingle_words: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_groups(batches, ["component", "pair"]):
            table = table.combine_chunks()
            nodes, rows = np.unique(table.column("node").to_numpy(), return_index=True)
            shingles: list[np.ndarray] = []
            for column in table.column("text").take(pa.array(rows)).chunks:
                for found in words(column, WHITE_SPACE):
                    hashes, first = distinct_runs(found, shingle_words)
                    shingles += [hashes[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
            if len(nodes) > 1 and (pairs := exact_links(shingles, percent)):
                a, b = np.array(pairs).T
                yield pa.record_batch([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])

    return confirm


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, region_rows: int = REGION_ROWS, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): k1, k2 (hashes of the text), n_shingles, component_id, kept.

    Words are what white space separates, A-Z lowered; a text with fewer than ``shingle_words``
    words is one shingle. Null, empty and blank texts have none and are linked with nothing.
    component_id is the smallest doc_id reachable over links, kept marks rows that carry it. Rows
    without doc_id are linked as others; their component_id is null if no linked row has an id, and
    they are then kept. Repeated rows get the same result each. Other columns are ignored.
    """
    text_tasks(docs.sparkSession)
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("k1"), F.xxhash64(F.lit(1), "text").alias("k2"))
    rows = stored(map_batches(keyed, _sign(shingle_words), "doc_id long, k1 long, k2 long, n_shingles long, signature binary"), "signatures")
    same = rows.where("n_shingles > 0").groupBy("k1", "k2")
    texts = same.agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
    texts = stored(texts.withColumn("node", F.monotonically_increasing_id()), "texts")

    coarse = stored(components(_candidates(texts, percent / 100, region_rows)), "coarse")
    members = coarse.join(texts.select("node", "k1", "k2", "first_id", "n_shingles"), "node")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks")
    against = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: F.least(own, b) * F.col("blocks") + F.greatest(own, b))
    members = members.join(blocks, "component").select("component", "node", "k1", "k2", "first_id", F.explode(against).alias("pair"))
    whole = keyed.withColumnRenamed("doc_id", "first_id").join(members.where("first_id is not null"), ["k1", "k2", "first_id"])
    nameless = keyed.where("doc_id is null").drop("doc_id").join(members.where("first_id is null").drop("first_id"), ["k1", "k2"])
    whole = whole.select("component", "pair", "node", "text").union(nameless.select("component", "pair", "node", "text"))
    met = whole.repartition("component", "pair").sortWithinPartitions("component", "pair")
    links = stored(met.mapInArrow(_confirm(shingle_words, percent), "a long, b long"), "confirmed")

    linked = components(links).join(texts.select("node", "k1", "k2", "first_id"), "node")
    least = linked.groupBy("component").agg(F.min("first_id").alias("least_id"))
    labels = linked.join(least, "component").select("k1", "k2", "least_id", F.lit(True).alias("linked"))
    alone = texts.select("k1", "k2", "first_id").join(labels, ["k1", "k2"], "left")
    labels = alone.select("k1", "k2", F.when(F.col("linked"), F.col("least_id")).otherwise(F.col("first_id")).alias("least_id"))
    found = rows.drop("signature").join(labels, ["k1", "k2"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("least_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "k1", "k2", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component; texts without words all stay.

    The row with the component's smallest doc_id stays; of repeated rows, one. Where no linked row
    has a doc_id, one row of each distinct text stays.
    """
    found = near_duplicates(docs, shingle_words, percent)
    kept = found.where("kept").groupBy("doc_id", "k1", "k2", (F.col("n_shingles") == 0).alias("blank")).agg(F.count("*").alias("copies"))
    # Two texts may share the smallest doc_id: the first of them stays.
    keyed = docs.withColumns({"__k1": F.xxhash64("text"), "__k2": F.xxhash64(F.lit(1), "text")}).alias("d")
    first = kept.where("not blank and doc_id is not null").groupBy("doc_id").agg(F.min(F.struct("k1", "k2", "copies")).alias("m"))
    first = first.select("doc_id", "m.*").union(kept.where("blank").select("doc_id", "k1", "k2", F.lit(1).cast("long")))
    first = first.union(kept.where("not blank and doc_id is null").select("doc_id", "k1", "k2", "copies"))
    same = F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")) & (F.col("d.__k1") == F.col("k.k1")) & (F.col("d.__k2") == F.col("k.k2"))
    stay = keyed.join(first.alias("k"), same).select("d.*", F.col("k.copies").alias("__copies"))
    once = stay.where("__copies = 1")
    repeated = stay.where("__copies > 1").dropDuplicates(["doc_id", "__k1", "__k2"])
    return once.union(repeated).select(*(F.col(f"`{c}`") for c in docs.columns))


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of the ``documents`` table over four-word shingles that overlap by 80% or more."""
    found = near_duplicates(source_table(spark, source_dir, "documents"), shingle_words=4)
    return found.select("doc_id", "n_shingles", "component_id", "kept")
