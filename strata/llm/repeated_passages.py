"""Passages that repeat across documents, found by sliding spans of sentences.

A passage is a run of consecutive sentences that reaches ``MIN_SENTENCES`` and ``MIN_WORDS``. At every
sentence of every document, the shortest such run that starts there and the shortest that ends there
are hashed: together they cover every longer run to its last word. Hashes are joined over the whole
corpus. The first occurrence of a span (smallest doc_id, then place) stays; sentences covered by any
later one are removed.

A sentence ends at a full stop, question or exclamation mark, or at a line end. Text without such
marks is cut at words chosen by their own hash, so the same wording is cut in the same places
wherever it stands.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import map_batches, stored
from strata.llm.words import WHITE_SPACE, Words, mix, words
from strata.session import source_table

MIN_SENTENCES, MIN_WORDS = 2, 25
#: A sentence of more words than this is cut after words whose hash is divisible by CUT_EVERY.
LONG_SENTENCE, CUT_EVERY = 25, 8

_MARKS = np.isin(np.arange(256), np.frombuffer(b".!?", np.uint8))
_LINE_END = np.isin(np.arange(256), np.frombuffer(b"\n\r", np.uint8))


def sentences(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """First words of all sentences, with the number of words at the end, and each text's first sentence."""
    n = len(found.hashes)
    last = np.zeros(n, bool)
    if n:
        lines = np.concatenate([[0], np.cumsum(_LINE_END[found.data])])
        follows = np.append(found.starts[1:], len(found.data))
        last = _MARKS[found.data[found.ends - 1]] | (lines[follows] > lines[found.ends])
        last[found.first[1:][found.first[1:] > 0] - 1] = True
        sizes = np.diff(np.concatenate([[0], np.flatnonzero(last) + 1]))
        last |= (np.repeat(sizes, sizes) > LONG_SENTENCE) & (found.hashes % np.uint64(CUT_EVERY) == 0)
    starts = np.concatenate([[0], np.flatnonzero(last) + 1])
    return starts, np.searchsorted(starts, found.first)


def spans(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text, first sentence (within its text) and length of the shortest span from each start.

    Then the hashes of longer spans that are the shortest to their ends, and where those of each
    start begin. Each is one sentence longer than the one before it.
    """
    starts, first = sentences(found)
    count = len(starts) - 1
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.arange(count)
    end = np.maximum(np.searchsorted(starts, starts[:-1] + MIN_WORDS), at + MIN_SENTENCES)
    fits = end <= first[text + 1]
    # Up to where the next start has a span of its own, this start is the nearest to an end.
    nearest = np.minimum(np.append(end[1:], count + 1), first[text + 1] + 1)[fits]
    at, end, text = at[fits], end[fits], text[fits]
    more = np.maximum(nearest - end - 1, 0)
    begin = np.concatenate([[0], np.cumsum(more)])
    longer_end = np.repeat(end + 1 - begin[:-1], more) + np.arange(begin[-1])
    # A span's hash is a difference of running sums of words, each weighted by its place.
    n = len(found.hashes)
    odd = np.uint64(0x9E3779B97F4A7C15)
    up = np.full(n + 1, odd, np.uint64)
    up[0] = 1
    up = np.multiply.accumulate(up)
    total = np.concatenate([[np.uint64(0)], np.cumsum(found.hashes * up[:n], dtype=np.uint64)])
    down = np.full(n + 1, np.uint64(pow(int(odd), -1, 1 << 64)), np.uint64)
    down[0] = 1
    down = np.multiply.accumulate(down)

    def hashed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix((total[starts[b]] - total[starts[a]]) * down[starts[a]]).view(np.int64)

    return hashed(at, end), text, at - first[text], end - at, hashed(np.repeat(at, more), longer_end), begin


def _emit_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    out = []
    for found in words(batch.column("text"), WHITE_SPACE):
        hashes, text, at, length, longer, begin = spans(found)
        rows = pa.array(text + found.texts.start)
        places = [batch.column("doc_id").take(rows), batch.column("key").take(rows), pa.array(at.astype(np.int32)), pa.array(length.astype(np.int32))]
        out.append([pa.array(hashes), *places, pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(longer))])
    return pa.record_batch([pa.concat_arrays(c) for c in zip(*out, strict=True)], ["span", "doc_id", "key", "at", "length", "longer"])


def _strip(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Remove the sentences that ``covered`` lists from each text, with the space after them."""
    covered, texts = batch.column("covered").to_pylist(), batch.column("text").to_pylist()
    removed, total, dropped = [0] * len(texts), [0] * len(texts), [0] * len(texts)
    for found in words(batch.column("text"), WHITE_SPACE):
        starts, first = sentences(found)
        begins = np.append(found.starts, len(found.data))
        for i in range(len(first) - 1):
            row = found.texts.start + i
            total[row] = int(first[i + 1] - first[i])
            if not covered[row]:
                continue
            gone = np.zeros(total[row] + 1, np.int64)
            for span in covered[row]:
                gone[span["at"]] += 1
                gone[span["at"] + span["length"]] -= 1
            gone = np.cumsum(gone)[:-1] > 0
            raw, zero = (texts[row] or "").encode(), 0
            zero = int(begins[found.first[i]])
            lead = len(raw) - len(raw.lstrip(b" \t\n\r\x0b\x0c"))
            edges = begins[starts[first[i] : first[i + 1] + 1]] - zero + lead
            edges[-1] = len(raw)
            pieces = [raw[a:b] for a, b, g in zip(edges[:-1], edges[1:], gone, strict=True) if not g]
            texts[row] = (raw[:lead] + b"".join(pieces)).decode()
            removed[row] = int(gone.sum())
            dropped[row] = int(np.diff(starts[first[i] : first[i + 1] + 1])[gone].sum())
    columns = [batch.column(i) for i, name in enumerate(batch.schema.names) if name not in ("text", "covered")]
    names = [name for name in batch.schema.names if name not in ("text", "covered")]
    counts = [pa.array(x, pa.int64()) for x in (total, removed, dropped)]
    return pa.record_batch([*columns, pa.array(texts, pa.string()), *counts], [*names, "text", "n_sentences", "removed_sentences", "removed_words"])


def _repeated(found: DataFrame) -> DataFrame:
    """Rows of ``found`` whose span stands in several places; ``later`` marks all but the first."""
    place = F.struct("doc_id", "key", "at")
    again = found.groupBy("span").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last").select("span", "first")
    return found.join(again, "span").withColumn("later", ~place.eqNullSafe(F.col("first"))).drop("span", "first")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the text without repeated passages, and counts.

    Returns doc_id, text, n_sentences, removed_sentences and removed_words. Words are compared with
    A-Z lowered and white space ignored. A passage that repeats within one document is removed
    there as well. Rows that agree in doc_id and text count as one document and get the same result;
    rows without doc_id come first in order. Null texts stay null, and short ones stay as they are.
    Other columns are ignored.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("key"))
    found = stored(map_batches(keyed, _emit_spans, "span long, doc_id long, key long, at int, length int, longer array<long>"), "spans")
    shortest = stored(_repeated(found), "repeated")
    # A longer span can only repeat where the shortest from the same start does.
    longer = shortest.select("doc_id", "key", "at", "length", F.posexplode("longer").alias("more", "span"))
    longer = _repeated(longer.select("span", "doc_id", "key", "at", (F.col("length") + F.col("more") + 1).alias("length")))
    later = shortest.drop("longer").union(longer).where("later")
    covered = later.groupBy("doc_id", "key").agg(F.collect_set(F.struct("at", "length")).alias("covered"))
    c = stored(covered, "covered").alias("c")
    same = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("d.key") == F.col("c.key"))
    joined = keyed.alias("d").join(c, same, "left").select("d.doc_id", "d.text", "c.covered")
    return map_batches(joined, _strip, "doc_id long, text string, n_sentences long, removed_sentences long, removed_words long")


def run_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ``documents`` without passages that an earlier document, or place, already has."""
    return remove_repeated_passages(source_table(spark, source_dir, "documents"))
