"""Quality scores by support vectors over n-gram indicators scaled by naive Bayes ratios.

A text's features are indicators of hashed n-grams: words and word pairs, word endings, and runs of
up to three word forms (case, digits, punctuation, and whether the word repeats the one before).
Each indicator is scaled by the log ratio of its counts in good and bad texts; a linear model with
hinge loss is then fitted by dual coordinate descent, and its margins become probabilities.

The model is fitted in one task on a bounded sample of labelled texts (``TEXTS_PER_CLASS`` of each
class, chosen by hash). Every text is scored, whole, in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from strata.llm.frames import TEXT_ROWS_PER_BATCH, map_batches, stored, text_tasks
from strata.llm.words import WHITE_SPACE, Words, mix, words
from strata.session import source_table

FEATURES = 1 << 17
TEXTS_PER_CLASS = 3000
#: Count added to each n-gram, passes of the descent, bound of a text's weight, share for calibration.
SMOOTHING, PASSES, COST, CALIBRATION = 1.0, 12, 1.0, 0.25
#: A text is kept from this score on.
KEEP_FROM = 0.3

_CLASS = np.full(256, 5, np.uint64)
_CLASS[128:] = 0
for _code, (_first, _last) in enumerate(((97, 122), (65, 90), (48, 57))):
    _CLASS[_first : _last + 1] = _code
for _code, _marks in ((3, b".,;:"), (4, b"!?*#$%&")):
    _CLASS[np.frombuffer(_marks, np.uint8)] = _code


def text_features(found: Words) -> Iterator[np.ndarray]:
    """Distinct feature numbers of each text, ascending."""
    h, data, n = found.hashes, found.data, len(found.hashes)
    new = np.zeros(n + 1, bool)
    new[found.first] = True
    one, two = (np.concatenate([np.zeros(k, np.uint64), h[:-k]])[:n] for k in (1, 2))
    ending = np.zeros(n, np.uint64)
    for k in (1, 2, 3):
        at = found.ends - k
        ending = ending << np.uint64(8) | np.where(at >= found.starts, data[np.maximum(at, 0)], 0).astype(np.uint64)
    second = np.minimum(found.starts + 1, found.ends - 1)
    form = _CLASS[data[found.starts]] | _CLASS[data[second]] << np.uint64(3) | _CLASS[data[found.ends - 1]] << np.uint64(6) | ((h == one) & ~new[:n]).astype(np.uint64) << np.uint64(9)
    form1, form2 = (np.concatenate([np.full(k, 1023, np.uint64), form[:-k]])[:n] for k in (1, 2))
    grams = (h, h * np.uint64(3) + one, ending, form, form << np.uint64(10) | form1, form << np.uint64(20) | form1 << np.uint64(10) | form2)
    columns = np.stack([mix(g + np.uint64(i << 40)) % np.uint64(FEATURES) for i, g in enumerate(grams)], axis=1).astype(np.int64)
    # Pairs and runs that reach into the text before count as the word alone.
    columns[new[:n], 1] = columns[new[:n], 0]
    columns[new[:n], 4] = columns[new[:n], 3]
    late = new[:n] | np.concatenate([[False], new[: n - 1]])[:n]
    columns[late, 5] = columns[late, 3]
    marked = np.zeros(FEATURES, bool)
    for a, b in zip(found.first[:-1], found.first[1:], strict=True):
        own = columns[a:b].ravel()
        marked[own] = True
        yield np.flatnonzero(marked)
        marked[own] = False


def fit(texts: list[np.ndarray], good: np.ndarray) -> tuple[np.ndarray, float, float]:
    """The model's two rows (see ``_margin``), slope and offset: a text's score is
    sigmoid(slope * margin + offset)."""
    share = float(np.clip(good.mean(), 1e-3, 1 - 1e-3))
    weights, prior = np.zeros(FEATURES), float(np.log(share / (1 - share)))
    if good.all() or not good.any():
        return np.zeros((2, FEATURES)), 0.0, prior
    counts = [np.full(FEATURES, SMOOTHING), np.full(FEATURES, SMOOTHING)]
    for text, label in zip(texts, good, strict=True):
        counts[int(label)][text] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    rows = [ratio[x] / max(1e-9, np.linalg.norm(ratio[x])) if len(x) else np.zeros(0) for x in texts]
    held = np.arange(len(texts)) % round(1 / CALIBRATION) == 0 if len(texts) >= 40 else np.zeros(len(texts), bool)
    signs, dual, random = np.where(good, 1.0, -1.0), np.zeros(len(texts)), np.random.default_rng(1)
    chosen = np.flatnonzero(~held)
    for _ in range(PASSES):
        for i in random.permutation(chosen):
            if len(texts[i]):
                # Rows have length 1, so the coordinate's exact step is the gradient itself.
                step = np.clip(dual[i] + 1 - signs[i] * (weights[texts[i]] @ rows[i]), 0, COST) - dual[i]
                dual[i] += step
                weights[texts[i]] += step * signs[i] * rows[i]
    margins = np.array([weights[x] @ r for x, r in zip(texts, rows, strict=True)])
    use = held if held.any() and 0 < good[held].mean() < 1 else ~held
    slope, offset = _calibrate(margins[use], good[use])
    return np.stack([weights * ratio, ratio**2]), slope, offset


def _calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Logistic curve through the margins, with softened targets."""
    n1, n0 = good.sum(), (~good).sum()
    target = np.where(good, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x, b = np.stack([margins, np.ones(len(margins))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        b += np.clip(np.linalg.solve(hessian, x.T @ (target - p) - 1e-3 * b), -5, 5)
    return float(b[0]), float(b[1])


def _featurise(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = [x.astype(np.int32).tobytes() for found in words(batch.column("text"), WHITE_SPACE, lower=False) for x in text_features(found)]
    return pa.record_batch([batch.column("pick"), batch.column("good"), pa.array(rows, pa.binary())], ["pick", "good", "features"])


def _fit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = sorted((pick, good, x) for b in batches for pick, good, x in zip(b.column("pick").to_pylist(), b.column("good").to_pylist(), b.column("features").to_pylist(), strict=True))
    if rows:
        rows_of_model, slope, offset = fit([np.frombuffer(x, np.int32) for *_, x in rows], np.array([good for _, good, _ in rows]))
        yield pa.record_batch([pa.array([rows_of_model.astype(np.float32).tobytes()], pa.binary()), pa.array([slope]), pa.array([offset])], ["weights", "slope", "offset"])


def train(docs: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS) -> tuple[np.ndarray, float, float] | None:
    """Fit a model to ``docs`` (doc_id, text) and ``labels`` (doc_id, good: boolean).

    Labels that are null or contradict each other are left out. None without any labelled text.
    """
    agreed = labels.where("doc_id is not null and good is not null").groupBy("doc_id").agg(F.min("good").alias("good"), F.max("good").alias("g")).where("good = g").drop("g")
    pick = F.xxhash64("doc_id", "text").alias("pick")
    known = stored(docs.select("doc_id", pick).join(agreed, "doc_id").select("pick", "good").distinct(), "labelled")
    # At most texts_per_class rows of a class: each task keeps its own first ones, and the rest is small
    # enough to send to all tasks.
    first = [known.where(good).orderBy("pick").limit(texts_per_class) for good in (F.col("good"), ~F.col("good"))]
    sample = stored(first[0].union(first[1]), "sample")
    chosen = docs.select("text", pick).join(F.broadcast(sample), "pick")
    rows = map_batches(chosen, _featurise, "pick long, good boolean, features binary").dropDuplicates(["pick"])
    text_tasks(docs.sparkSession, TEXT_ROWS_PER_BATCH)
    model = rows.repartition(1).mapInArrow(_fit_all, "weights binary, slope double, offset double").first()
    return None if model is None else (np.frombuffer(model["weights"], np.float32).reshape(2, -1), model["slope"], model["offset"])


def score(docs: DataFrame, model) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1: the probability that the text is good.

    Null and empty texts get the score of a text without any n-gram; without a model, 0.5.
    """
    name = "__text" if "score" in docs.columns else "score"

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = np.full(batch.num_rows, 0.5)
        if model is not None:
            weights, slope, offset = model
            for found in words(batch.column("text"), WHITE_SPACE, lower=False):
                margins = np.array([_margin(weights, x) for x in text_features(found)])
                out[found.texts] = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
        return pa.record_batch([*batch.columns, pa.array(out)], [*batch.schema.names, name])

    scored = map_batches(docs, run, StructType([*docs.schema.fields, StructField(name, DoubleType())]))
    return scored if name == "score" else scored.drop("score").withColumnRenamed(name, "score")


def _margin(rows: np.ndarray, features: np.ndarray) -> float:
    """Weighted ratios of the text's n-grams, over the length of its vector of ratios."""
    total, square = rows[:, features].sum(axis=1)
    return float(total / np.sqrt(max(square, 1e-18)))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned: one in five by checksum, and those without id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def _model(spark: SparkSession, docs: DataFrame, source_dir: str):
    labels = source_table(spark, source_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    return train(docs.where(~held_out(F.col("doc_id"))), labels)


def drop_poor_texts(docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` whose texts score at least ``KEEP_FROM``, by a model fitted to the ``labels`` table.

    All columns stay as they are, also one named ``score``.
    """
    scored = score(docs.withColumnRenamed("score", "__own_score"), _model(docs.sparkSession, docs, source_dir))
    return scored.where(F.col("score") >= KEEP_FROM).drop("score").withColumnRenamed("__own_score", "score").select(*docs.columns)


def run_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every one of the ``documents``, learned from the ``labels`` table."""
    docs = source_table(spark, source_dir, "documents")
    scored = score(docs.select("doc_id", "text"), _model(spark, docs, source_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
