"""Spelling variants: words of a corpus that one inserted, deleted or replaced character turns into a commoner one.

Two words are one edit apart if their common prefix and common suffix together cover all but one character
of the longer word. Words become rows of padded code-point matrices, and a tile finds both lengths for all
pairs of two blocks, column by column.

Only words that can be one edit apart share a block. The longer word's length n decides where a pair meets:
one of both parts is at least half of n - 1 characters long, so the words share either their first or their
last characters of that number. Each word goes to the blocks of its first and of its last characters, as the
longer and as the shorter word, and a pair counts by its first characters if it shares those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.frames import key_groups, stored, text_tasks

WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
#: Words that a bucket holds on average, and those of a tile's block at most on average: a bucket of
#: very common first or last characters is cut into several blocks.
BUCKET_WORDS, BLOCK_WORDS = 1024, 4096
#: Rows of a tile that are compared at once.
STRIP_ROWS = 512
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Fills rows of shorter words; no character has this number.
_PAD = np.uint32(0xFFFFFFFF)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each run of letters stands in all texts, A-Z lowered."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0))).alias("run"))
    runs = runs.groupBy("run").agg(F.count("*").alias("n"))
    return runs.groupBy(F.translate("run", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n"))


class Block:
    """Words of ``size`` or ``size - 1`` characters, commonest first, then by code points."""

    def __init__(self, words: list[str], n: np.ndarray, size: int) -> None:
        order = sorted(range(len(words)), key=lambda i: (-n[i], words[i]))
        self.words, self.n = [words[i] for i in order], n[order]
        self.short = np.array([len(w) < size for w in self.words])
        self.fronts, self.backs = (np.full((len(words), size), _PAD) for _ in range(2))
        for short in (False, True):
            rows = np.flatnonzero(self.short == short)
            if len(rows) and size > short:
                letters = np.frombuffer("".join(self.words[i] for i in rows).encode("utf-32-le"), np.uint32).reshape(len(rows), -1)
                self.fronts[rows, : size - short] = letters
                self.backs[rows, short:] = letters


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many columns from the first on are equal, for each row of ``a`` with each row of ``b``."""
    same, total = np.ones((len(a), len(b)), bool), np.zeros((len(a), len(b)), np.int32)
    for x, y in zip(a.T, b.T, strict=True):
        same &= x[:, None] == y
        if not same.any():
            break
        total += same
    return total


def one_edit(a: Block, b: Block, rows: slice, by_front: bool) -> np.ndarray:
    """Which of ``rows`` of ``a`` are one edit from which words of ``b``, of the pairs that meet by their
    first characters (``by_front``) or by their last ones."""
    size = a.fronts.shape[1]
    front = _common(a.fronts[rows], b.fronts)
    near = front + _common(a.backs[rows, ::-1], b.backs[:, ::-1]) >= size - 1
    near &= (front < size) & ~(a.short[rows, None] & b.short)
    return near & ((front >= size // 2) == by_front)


def compare(a: Block, b: Block | None, by_front: bool) -> Iterator[tuple[list[str], np.ndarray, list[str], np.ndarray]]:
    """Words with near words in a tile: the word, how many, and the commonest one with its count.

    Without ``b`` the words of ``a`` are held against each other.
    """
    other = a if b is None else b
    n_near, first = np.zeros(len(other.words), np.int64), np.full(len(other.words), len(a.words))
    for i in range(0, len(a.words), STRIP_ROWS):
        near = one_edit(a, other, slice(i, i + STRIP_ROWS), by_front)
        rows = np.flatnonzero(near.any(axis=1))
        best = near[rows].argmax(axis=1)
        yield [a.words[i + r] for r in rows], near[rows].sum(axis=1), [other.words[c] for c in best], other.n[best]
        if b is not None:
            found = np.flatnonzero(near.any(axis=0))
            n_near[found] += near[:, found].sum(axis=0)
            first[found] = np.minimum(first[found], near[:, found].argmax(axis=0) + i)
    found = np.flatnonzero(n_near)
    yield [b.words[c] for c in found] if b else [], n_near[found], [a.words[r] for r in first[found]], a.n[first[found]]


def _tiles(words: DataFrame) -> DataFrame:
    """(word, size, front, low, high, ...): each word once for every tile that it takes part in."""
    length = F.length("word")
    # Half of n - 1 characters, rounded up, is half of n, rounded down.
    sizes = words.select("word", "n", F.explode(F.array(length, length + 1)).alias("size"))
    half = F.floor(F.col("size") / 2).cast("int")
    parts = sizes.select("word", "n", "size", F.explode(F.array(F.lit(True), F.lit(False))).alias("front"))
    part = F.when(F.col("front"), F.substring("word", F.lit(1), half)).otherwise(F.substring("word", F.length("word") - half + 1, half))
    parts = parts.withColumn("part", F.xxhash64(part))
    # Two small tables: one row for each length, and one for each bucket that needs several blocks.
    buckets = parts.groupBy("size", "front").agg(F.ceil(F.count("*") / BUCKET_WORDS).alias("buckets"))
    dealt = parts.join(buckets, ["size", "front"]).select("word", "n", "size", "front", F.pmod("part", "buckets").alias("bucket"))
    dealt = stored(dealt, "words")
    crowded = dealt.groupBy("size", "front", "bucket").agg(F.ceil(F.count("*") / BLOCK_WORDS).alias("blocks")).where("blocks > 1")
    dealt = dealt.join(crowded, ["size", "front", "bucket"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("word"), "blocks"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    dealt = dealt.select("word", "n", "size", "front", "bucket", "block", others)
    return dealt.select("word", "n", "size", "front", "bucket", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best_n, best): for each word of ``words`` (word, n; no word twice) that is one edit
    from others, how many those are and the commonest of them, ties to the smaller by code points."""
    keys = ["size", "front", "bucket", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_groups(batches, keys):
            size, front, low = (table.column(c)[0].as_py() for c in ("size", "front", "low"))
            own = table.column("block").to_numpy() == low
            spelt, n = table.column("word").to_pylist(), table.column("n").to_numpy()
            met = [Block([spelt[i] for i in rows], n[rows], size) for rows in (np.flatnonzero(own), np.flatnonzero(~own))]
            if table.column("high")[0].as_py() == low or (met[0].words and met[1].words):
                for found in compare(met[0], met[1] if met[1].words else None, front):
                    yield pa.record_batch([pa.array(found[0], pa.string()), pa.array(found[1], pa.int64()), pa.array(found[2], pa.string()), pa.array(found[3], pa.int64())], ["word", "n_near", "best", "best_n"])

    text_tasks(words.sparkSession)
    met = _tiles(words).repartition(*keys).sortWithinPartitions(*keys)
    found = met.mapInArrow(run, "word string, n_near long, best string, best_n long")
    best = F.min(F.struct((-F.col("best_n")).alias("less"), "best")).alias("b")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", (-F.col("b.less")).alias("best_n"), "b.best")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where following forms ends.

    A form is at least twice as common as its word, so chains are short and never closed; each pass
    doubles the steps that every word has taken.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")), "steps")
    while not (further := steps.join(steps.select(F.col("word").alias("root"), F.col("root").alias("next")), "root")).isEmpty():
        known = further.select("word", "next")
        steps = stored(steps.join(known, "word", "left").select("word", F.coalesce("next", "root").alias("root")), "steps")
    return steps


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """All words of ``docs`` (text) with the commoner word that each is probably a variant of.

    Words are runs of Latin letters, A-Z lowered, of at least ``least_length`` characters that stand at
    least ``least_count`` times in all texts. Returns word; form, the commonest word one edit away (ties to
    the smaller by code points) if it is at least ``times`` (2 or more) as common, else null; root, the last
    word that following forms leads to, or the word itself; n, how often the word stands; n_near, how many
    words are one edit away; and form_n. Null and empty texts have no words. Repeated rows count each; other
    columns are ignored.
    """
    words = stored(word_counts(docs).where((F.length("word") >= least_length) & (F.col("n") >= least_count)), "vocabulary")
    found = words.join(near_words(words), "word", "left")
    is_form = F.col("best_n") >= times * F.col("n")
    found = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(is_form, F.col("best")).alias("form"), F.when(is_form, F.col("best_n")).alias("form_n")), "forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
