"""Shards of near equal bytes that keep equal texts together.

Groups of equal texts are atomic and ordered by a hash of the text. The smallest capacity with which
consecutive groups fit in the shards is found by binary search, filling shards greedily to check a
capacity, and the order is cut accordingly. The search runs on sums over ranges of the hash: only
ranges in which a cut may fall are divided further, so the driver holds a few thousand sums at any
size of the table, and the result is that of a search over all groups.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import numbered, stored
from strata.session import source_table

#: Bits of the hash that the first ranges and each further division take.
FIRST_BITS, MORE_BITS = 12, 8


@dataclass
class _Ranges:
    """Hash ranges in order: each spans ``2 ** shift`` hashes from ``start``."""

    start: np.ndarray
    shift: np.ndarray
    size: np.ndarray
    groups: np.ndarray
    largest: np.ndarray

    @staticmethod
    def read(groups: DataFrame, shift: int) -> _Ranges:
        sums = groups.groupBy(F.shiftright("key", shift).alias("r")).agg(F.sum("size"), F.count("*"), F.max("size"))
        rows = np.array([tuple(r) for r in sums.collect()], np.int64).reshape(-1, 4)
        return _Ranges(rows[:, 0] << shift, np.full(len(rows), shift), *rows[:, 1:].T)

    def take(self, chosen: np.ndarray) -> _Ranges:
        return _Ranges(*(x[chosen] for x in vars(self).values()))

    def merged(self, other: _Ranges) -> _Ranges:
        both = _Ranges(*(np.concatenate(p) for p in zip(vars(self).values(), vars(other).values(), strict=True)))
        return both.take(np.argsort(both.start, kind="stable"))


def _fill(ends: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Greedy cuts: how many blocks the first 1, 2, ... shards hold."""
    cuts, held = [], 0
    for _ in range(shards):
        held = int(np.searchsorted(ends, (ends[held - 1] if held else 0) + capacity, "right"))
        cuts.append(held)
    return cuts


def _smallest(ends: np.ndarray, least: int, shards: int) -> int:
    """The smallest capacity from ``least`` with which all blocks fit."""
    low, high = least, int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if _fill(ends, middle, shards)[-1] == len(ends):
            high = middle
        else:
            low = middle + 1
    return low


def _open(ranges: _Ranges, ends: np.ndarray, low: int, high: int, shards: int) -> np.ndarray:
    """Ranges of several groups in which a cut may fall, for any capacity from low to high."""
    begins = ends - ranges.size
    first = [ends[held - 1] if held else 0 for held in _fill(ends, low, shards)]
    found = np.zeros(len(ends), bool)
    for j in range(shards - 1):
        found |= (ends > first[j]) & (begins < (j + 1) * high)
    return found & (ranges.groups > 1) & (ranges.shift > 0)


def shard_starts(groups: DataFrame, shards: int) -> tuple[list[int], int]:
    """First keys of the second and later shards, and the capacity, for groups (key, size)."""
    ranges = _Ranges.read(groups, 64 - FIRST_BITS)
    if not len(ranges.start):
        return [], 0
    ranges = ranges.take(np.argsort(ranges.start))
    while True:
        ends = np.cumsum(ranges.size)
        low = max(int(ranges.largest.max()), -(-int(ends[-1]) // shards))
        high = _smallest(ends, low, shards)
        divide = _open(ranges, ends, low, high, shards) if high > low else np.zeros(len(ends), bool)
        if not divide.any():
            break
        finer, kept = [], ranges.take(~divide)
        for shift in np.unique(ranges.shift[divide]):
            inside = [int(x) for x in ranges.start[divide & (ranges.shift == shift)] >> shift]
            finer.append(_Ranges.read(groups.where(F.shiftright("key", int(shift)).isin(inside)), max(0, int(shift) - MORE_BITS)))
        ranges = reduce(_Ranges.merged, finer, kept)
    # Any cuts within this capacity are as good; take those nearest to equal shares.
    back = [len(ends) - held for held in _fill(np.cumsum(ranges.size[::-1]), high, shards)][::-1]
    cuts, held = [], 0
    for j in range(1, shards):
        most = int(np.searchsorted(ends, (ends[held - 1] if held else 0) + high, "right"))
        share = ends[-1] * j / shards
        near = int(np.searchsorted(ends, share))
        near += near < len(ends) and ends[near] - share <= share - (ends[near - 1] if near else 0)
        held = min(max(near, back[j], held), most)
        cuts.append(held)
    starts = [int(ranges.start[held]) for held in cuts if held < len(ends)]
    return starts, high


def shard(docs: DataFrame, key: Column, size: Column, shards: int = 16, order: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).

    ``key`` is a long that decides which rows belong together, and their order; ``size`` is a row's
    weight. The largest shard is as small as groups in that order allow: a group above an equal
    share sets it. An empty table gives an empty result, and shards may be empty if there are fewer
    groups. Rows with a null in ``order`` come first; repeated rows get slots of their own.
    """
    rows = stored(docs.withColumns({"__key": key, "__size": size.cast("long")}), "sizes")
    groups = stored(rows.groupBy(F.col("__key").alias("key")).agg(F.sum("__size").alias("size")), "groups")
    starts, _ = shard_starts(groups, shards)
    number = reduce(lambda n, s: n + (F.col("__key") >= F.lit(s)).cast("int"), starts, F.lit(0))
    dealt = numbered(rows.withColumn("shard", number), ["shard"], [F.col(order)], "__at")
    return dealt.withColumn("slot", F.col("__at") - 1).drop("__key", "__size", "__at")


def run_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ``documents`` in 16 shards of near equal bytes, equal texts together."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = source_table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(1).cast("long")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key")
    )
    dealt = shard(docs, F.col("text_key"), F.col("size"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
