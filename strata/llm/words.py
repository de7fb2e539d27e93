"""Words of many texts at once: hashes and places, computed on the UTF-8 bytes of Arrow columns."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Texts are hashed in chunks of about this many bytes; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 21


def _bytes_in(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Separators: white space only, or every ASCII byte but digits and letters.
WHITE_SPACE = _bytes_in((0x20, 0x20), (0x09, 0x0D))
NOT_ALPHANUMERIC = _bytes_in((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


@dataclass
class Words:
    """Words of consecutive texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    texts: slice


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        size = max(n, CHUNK_BYTES)
        for name, base in (("up", _ODD), ("down", _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _POWERS[name] = np.multiply.accumulate(table)
    return _POWERS["up"], _POWERS["down"]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; a null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(column: pa.Array, separators: np.ndarray, lower: bool = True) -> Iterator[Words]:
    """Split whole texts at separator bytes and hash each word to 64 bits, chunk by chunk."""
    data, offsets = text_bytes(column)
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + CHUNK_BYTES, "right")) - 1)
        j = min(j, n)
        yield _split(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], separators, lower, slice(i, j))
        i = j


def _split(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, lower: bool, texts: slice) -> Words:
    folded = _LOWER[data] if lower else data
    inside = ~separators[folded]
    # A word starts where the byte before is a separator or belongs to the text before.
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    up, down = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((folded.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, folded, texts)


def hash_word(word: str) -> int:
    """The hash that ``words`` gives a single word (A-Z lowered)."""
    return int(next(words(pa.array([word]), np.zeros(256, bool))).hashes[0])


def runs(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``length`` consecutive words of each text; the whole sequence of a text
    with fewer words counts as its one run. Returns the hashes and, per text, where they begin.
    """
    counts = np.diff(found.first)
    n_runs = np.where(counts >= length, counts - length + 1, (counts > 0).astype(counts.dtype))
    first = np.concatenate([[0], np.cumsum(n_runs)])
    text = np.repeat(np.arange(len(counts)), n_runs)
    at = np.arange(first[-1]) - first[text] + found.first[text]
    end = found.first[text + 1]
    total = np.zeros(len(at), np.uint64)
    for k in range(length):
        live = at + k < end
        value = found.hashes[np.minimum(at + k, max(0, len(found.hashes) - 1))] if len(found.hashes) else total
        total = np.where(live, total * _ODD + mix(value + np.uint64(k + 1)), total)
    return mix(total), first


def distinct_runs(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``runs``, each text's hashes sorted and without repeats."""
    hashes, first = runs(found, length)
    out = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    return (np.concatenate(out) if out else hashes), np.concatenate([[0], np.cumsum([len(x) for x in out])]).astype(np.int64)
