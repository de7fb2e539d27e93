"""Personal data in texts: exact formats, and a boosted classifier for what formats miss.

Four kinds are found: email, ip, card and phone. Spans that match a kind's exact format always
count. High-recall generators propose further, overlapping candidates: phone numbers without a plus
sign, cards with other separators, addresses written with "at" and "dot". Boosted trees judge them by
their shape and the words around them, and a threshold per kind, calibrated on held-out candidates,
selects which count.

The trees learn from the corpus itself. Exact spans are positive, with the mark that the exact format
tests (such as the plus sign) hidden from the features, and so are exact spans rewritten into looser
forms. Negative are candidates that cannot be what they look like (a failed checksum, a piece of a
longer identifier), and dates, amounts and prose put where an exact span stood. Other candidates may
be either, so they neither train the trees nor count for the thresholds. The trees are fitted in one
task on a bounded sample (``SAMPLE_TEXTS`` texts by hash).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.boosting import BoostedTrees, fit_trees
from strata.llm.frames import map_batches, stored
from strata.llm.words import text_bytes
from strata.session import source_table

KINDS = ("email", "ip", "card", "phone")
SAMPLE_TEXTS = 20_000
#: Least share of true spans among those selected on held-out candidates, and least such candidates.
PRECISION, LEAST_HELD_OUT = 0.98, 20

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A number that fails at its first digit fails at the others too, so only first digits are tried.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Generators: number runs with any separators, and addresses that spell out their signs.
_NUMBER = re.compile(r"[0-9(][0-9()./\x20-]{5,40}[0-9]")
_CODE = re.compile(r"[0-9]{1,3}[ .-]")
_SPELT = re.compile(r"\b[\w.+-]{1,64} ?[\[(]?\b(?:at|AT)\b[\])]? ?[\w-]{1,63}(?: ?[\[(]?\b(?:dot|DOT)\b[\])]? ?[\w-]{1,63})+", re.ASCII)
_CUES = {
    "phone": re.compile(r"phone|tel|call|mobile|fax|dial|cell", re.I),
    "card": re.compile(r"card|visa|credit|payment|master|account", re.I),
    "ip": re.compile(r"\bip\b|server|host|address|port|login", re.I),
    "email": re.compile(r"mail|contact|write|reach", re.I),
}
_NEAR = 32
_ENDINGS = frozenset("com org net edu gov mil int info biz name dev app".split())
_JOINED_BEFORE, _JOINED_AFTER = re.compile(r"[A-Za-z0-9]*$"), re.compile(r"[A-Za-z0-9]*")


def luhn(digits: str) -> bool:
    """Checksum of card numbers: every second digit from the right counts double, less 9 above 9."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) << (i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """The leftmost match at each @: as much before it as may belong to a name, then a domain."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's number, end) of spans in exact formats, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if 14 <= len(digits := _digits(match[0])) <= 19 and luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_digits(match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def _candidates(text: str) -> Iterator[tuple[int, int, int]]:
    """High-recall (start, kind's number, end); one number run can be proposed as several kinds."""
    for match in _NUMBER.finditer(text):
        count = len(_digits(match[0]))
        if match[0].count(".") == 3:
            yield match.start(), 1, match.end()
        if 13 <= count <= 19:
            yield match.start(), 2, match.end()
        if 7 <= count <= 15:
            yield match.start(), 3, match.end()
            # The same number without its country code.
            code = _CODE.match(match[0])
            if code and count - len(_digits(code[0])) >= 7:
                yield match.start() + code.end(), 3, match.end()
    for match in _SPELT.finditer(text) if re.search(r"\b(?:dot|DOT)\b", text) else ():
        yield match.start(), 0, match.end()


def _features(text: str, start: int, kind: int, end: int) -> list[int]:
    """Shape and context; the marks that exact formats test are left out."""
    span, before, after = text[start:end], text[max(0, start - _NEAR) : start], text[end : end + _NEAR]
    before = re.sub(r"\+([0-9]{1,3}[ .-])?$", "", before)
    ending = re.findall(r"[\w-]*", span.lower())[-2] if kind == 0 else ""
    # Names and domains are of any shape; only how an address ends tells it from prose.
    span = span if kind else ""
    groups = [len(x) for x in re.findall(r"[0-9]+", span)]
    digits = _digits(span)
    return [
        kind,
        len(digits),
        len(groups),
        max(groups, default=0),
        groups[-1] if groups else 0,
        span.count("("),
        span.count("-"),
        span.count("."),
        span.count("/"),
        span.count(" "),
        len(set(digits)),
        int(luhn(digits)) if kind == 2 and digits else 2,
        int(before[-1:].isalnum()),
        int(after[:1].isalnum()),
        2 * (ending in _ENDINGS) + (len(ending) == 2),
        *(int(bool(cue.search(before))) for cue in _CUES.values()),
    ]


def _overlaps(start: int, end: int, spans: list[tuple[int, int, int]], kind: int | None = None) -> bool:
    return any(a < end and start < b and kind in (None, k) for a, k, b in spans)


def _ruled_out(text: str, start: int, kind: int, end: int, spans: list[tuple[int, int, int]]) -> bool:
    """Whether a candidate without an exact span of its kind is certainly something else."""
    if kind == 0:
        return False
    if kind == 1 or (kind == 2 and not luhn(_digits(text[start:end]))) or _overlaps(start, end, spans):
        return True
    joined = _JOINED_BEFORE.search(text[max(0, start - _NEAR) : start])[0] + " " + _JOINED_AFTER.match(text[end : end + _NEAR])[0]
    return len(re.findall(r"[0-9]+", joined)) > 1


def _looser(span: str, kind: int) -> list[str]:
    """The same address or number as people write it outside the exact format."""
    if kind == 0:
        name, domain = span.split("@", 1)
        return [f"{name}{at}{domain.replace('.', dot)}" for at, dot in ((" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "(dot)"), (" AT ", " DOT "))]
    if kind == 2:
        digits = _digits(span)
        return [sign.join(digits[i : i + 4] for i in range(0, len(digits), 4)) for sign in "./"]
    return [sign.join(re.findall(r"[0-9]+", span)) for sign in "-. "] if kind == 3 else []


def _look_alikes(span: str, kind: int, before: str, after: str) -> list[str]:
    """Prose, dates and amounts that the generators propose as well."""
    if kind == 0:
        near = re.findall(r"[^\W\d_]+", f"{before} {after}")
        return [f"{a} at {b} dot {c}" for a, b, c in zip(near, near[1:], near[2:], strict=False) if c.lower() not in _ENDINGS][:4]
    if kind == 1:
        return []
    d = _digits(span)[-9:]
    year, month, day = f"20{d[:2]}", f"{int(d[2:4]) % 12 + 1:02}", f"{int(d[4:6]) % 28 + 1:02}"
    dates = [f"{year}-{month}-{day}", f"{day}/{month}/{year}", f"{day}.{month}.{year}", f"{year}{month}{day}", f"{year}-20{d[6:8]}", f"{year}-{month}-{day} {d[6]}"]
    return [*dates, f"1{d[:6]}", f"1 {d[:3]} {d[3:6]}", f"1{d}", f"16{d}{d[:2]}"]


def _made(text: str, start: int, kind: int, end: int) -> Iterator[tuple[bool, list[int]]]:
    """Examples from rewriting one exact span where it stands."""
    before, after = text[max(0, start - 2 * _NEAR) : start], text[end : end + 2 * _NEAR]
    looser = [(True, x) for x in _looser(text[start:end], kind)]
    for true, put in looser + [(False, x) for x in _look_alikes(text[start:end], kind, before, after)]:
        changed = before + put + after
        for a, k, b in _candidates(changed):
            if a >= len(before) and b <= len(before) + len(put):
                yield true and k == kind, _features(changed, a, k, b)


def _with_marks(column: pa.Array) -> list[str | None]:
    """Texts that hold a digit or an @, others as None: nothing else can hold a span."""
    data, offsets = text_bytes(column)
    marks = np.concatenate([[0], np.cumsum((data == 64) | ((data >= 48) & (data <= 57)))])
    some = marks[offsets[1:]] > marks[offsets[:-1]]
    # Addresses with spelt-out signs have neither.
    spelt = [bool(t) and (" dot " in t or "dot)" in t or "dot]" in t or " DOT " in t) for t in column.to_pylist()]
    return [t if s or d else None for t, s, d in zip(column.to_pylist(), some, spelt, strict=True)]


def _examples(batch: pa.RecordBatch) -> pa.RecordBatch | None:
    rows = []
    for pick, text in zip(batch.column("pick").to_pylist(), _with_marks(batch.column("text")), strict=True):
        if text:
            spans = exact_spans(text)
            for a, k, b in _candidates(text):
                true = _overlaps(a, b, spans, k)
                if true or _ruled_out(text, a, k, b, spans):
                    rows.append((pick, true, _features(text, a, k, b)))
            rows += [(pick, *example) for span in spans for example in _made(text, *span)]
    if not rows:
        return None
    pick, true, features = zip(*rows, strict=True)
    return pa.record_batch([pa.array(pick, pa.int64()), pa.array(true), pa.array(features, pa.list_(pa.int32()))], ["pick", "true", "features"])


def fit(rows: np.ndarray, true: np.ndarray) -> tuple[BoostedTrees, list[float]]:
    """Trees, and for each kind the smallest margin that keeps the selected spans true enough.

    Without examples no margin is enough: only exact spans count.
    """
    if not len(rows):
        return fit_trees(rows, true), [float("inf")] * len(KINDS)
    held = np.arange(len(rows)) % 4 == 0
    trees = fit_trees(rows[~held], true[~held])
    margins, limits = trees.margins(rows[held]), []
    for kind in range(len(KINDS)):
        own = rows[held, 0] == kind
        order = np.argsort(-margins[own], kind="stable")
        sorted_margins, hits = margins[own][order], np.cumsum(true[held][own][order])
        last = np.append(sorted_margins[1:] < sorted_margins[:-1], True) if len(order) else np.zeros(0, bool)
        good = np.flatnonzero(last & (hits >= PRECISION * np.arange(1, len(order) + 1)) & (np.arange(1, len(order) + 1) >= LEAST_HELD_OUT))
        limits.append(float(sorted_margins[good[-1]]) if len(good) else float("inf"))
    return trees, limits


def train(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> tuple[BoostedTrees, list[float]]:
    """Fit to candidates of the ``sample_texts`` distinct texts of ``docs`` with the smallest hashes."""
    picks = docs.where("text is not null").select(F.xxhash64("text").alias("pick")).distinct()
    # A bounded number of hashes: small enough to send to all tasks.
    picks = stored(picks.orderBy("pick").limit(sample_texts), "sample")
    chosen = docs.select("text", F.xxhash64("text").alias("pick")).join(F.broadcast(picks), "pick")
    found = map_batches(chosen, _examples, "pick long, true boolean, features array<int>").distinct().groupBy("true", "features").agg(F.min("pick").alias("pick"), F.count("*").alias("n"))
    rows = sorted((r["pick"], r["true"], r["features"], r["n"]) for r in found.collect())
    repeat = np.array([n for *_, n in rows], int)
    features = np.array([x for _, _, x, _ in rows], np.int32).reshape(len(rows), -1 if rows else 0)
    return fit(np.repeat(features, repeat, axis=0), np.repeat(np.array([t for _, t, _, _ in rows], float), repeat))


def all_spans(text: str, model: tuple[BoostedTrees, list[float]]) -> list[tuple[int, int, int, bool]]:
    """(start, kind's number, end, exact) of all spans that count, in order."""
    spans = exact_spans(text)
    further = [c for c in _candidates(text) if not _overlaps(c[0], c[2], spans) and not _ruled_out(text, *c, spans)]
    found = [(*s, True) for s in spans]
    if further:
        trees, limits = model
        margins = trees.margins(np.array([_features(text, a, k, b) for a, k, b in further], np.int32))
        taken: list[tuple[int, int, int]] = []
        for i in np.argsort(-margins, kind="stable"):
            start, kind, end = further[i]
            if margins[i] >= limits[kind] and not _overlaps(start, end, taken):
                taken.append(further[i])
        found += [(*s, False) for s in taken]
    return sorted(found)


def personal_data(docs: DataFrame, model: tuple[BoostedTrees, list[float]] | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and ``spans`` (kind, start, end, exact), in order.

    Places count code points, the end is exclusive. Null and empty texts have no spans; repeated
    rows each get their own result; other columns are ignored.
    """
    model = train(docs) if model is None else model

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [[{"kind": KINDS[k], "start": a, "end": b, "exact": e} for a, k, b, e in all_spans(t, model)] if t else [] for t in _with_marks(batch.column("text"))]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("exact", pa.bool_())]))
        return pa.record_batch([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "spans"])

    return map_batches(docs.select("doc_id", "text"), find, "doc_id long, spans array<struct<kind: string, start: long, end: long, exact: boolean>>")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind, such as ``[EMAIL]``; n_chars follows the text."""
    model = train(docs)

    def replace(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").to_pylist()
        for i, text in enumerate(_with_marks(batch.column("text"))):
            pieces, at = [], 0
            for start, kind, end, _ in all_spans(text, model) if text else ():
                if end > at:
                    pieces += [text[at:start], f"[{KINDS[kind].upper()}]"] if start >= at else []
                    at = end
            if at:
                texts[i] = "".join(pieces) + text[at:]
        return batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    clean = map_batches(docs, replace, StructType(docs.schema.fields))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))


def run_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in all ``documents``: counts, a checksum of the exact spans, and all spans."""
    found = personal_data(source_table(spark, source_dir, "documents"))
    exact = F.filter("spans", lambda s: s["exact"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(exact), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
