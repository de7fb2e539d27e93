"""SentencePiece encoding and decoding by weighted finite-state transduction.

The model's normaliser, pieces and byte fallback are compiled into one transducer: states are places
between characters together with the last piece, arcs are pieces, and an input's encoding is its
shortest path in the tropical semiring (weights add along a path, the least total wins). For unigram
models an arc weighs its piece's negative score. For BPE models, merging in order of rank leaves
exactly the path on which no two neighbours would have merged or been torn apart earlier; an arc
weighs nothing if its piece can follow the last one in that sense, and is infinitely long if not.

No piece continues over the start of a word, so texts are composed word by word, and the words seen
last are remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strata.llm.frames import map_batches
from strata.session import source_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Words and piece pairs that a Python worker remembers; the memory starts anew when it is full.
REMEMBERED = 1_000_000
_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
#: Stands for a character that no piece holds, until bytes replace it.
_STRANGE = -1


@dataclass
class Transducer:
    """A compiled model; build it with ``load``."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    unigram: bool
    prefix: bool
    squeeze: bool
    numbers: dict[str, int] = field(default_factory=dict)
    halves: dict[int, tuple[int, int]] = field(default_factory=dict)

    @staticmethod
    def load(path: str) -> Transducer:
        """Read a .model file. Models with a character map or user-defined pieces are refused."""
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        normaliser, trainer = model.normalizer_spec, model.trainer_spec
        kinds = [int(p.type) for p in model.pieces]
        if normaliser.precompiled_charsmap or not normaliser.escape_whitespaces or trainer.model_type not in (1, 2) or not set(kinds) <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}:
            raise ValueError(f"{path}: only unigram and BPE models with the identity character map are supported")
        made = Transducer(
            [p.piece for p in model.pieces], [p.score for p in model.pieces], kinds, trainer.model_type == 1, normaliser.add_dummy_prefix, normaliser.remove_extra_whitespaces
        )
        made._compile()
        return made

    def _compile(self) -> None:
        self.numbers = {p: i for i, (p, kind) in enumerate(zip(self.pieces, self.kinds, strict=True)) if kind == _NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in self.numbers):
            raise ValueError("a piece continues over the start of a word")
        self.longest = max(map(len, self.numbers), default=1)
        self.bytes = {int(p[3:5], 16): i for i, (p, kind) in enumerate(zip(self.pieces, self.kinds, strict=True)) if kind == _BYTE}
        self.unknown = next((i for i, kind in enumerate(self.kinds) if kind == _UNKNOWN), 0)
        self.written = [
            bytes([int(p[3:5], 16)]) if kind == _BYTE else p.replace(SPACE, " ").encode() if kind == _NORMAL else " ⁇ ".encode() if kind == _UNKNOWN else b""
            for p, kind in zip(self.pieces, self.kinds, strict=True)
        ]
        # Merges take place in this order; single characters need none.
        merged = sorted((i for p, i in self.numbers.items() if len(p) > 1), key=lambda i: (-self.scores[i], i))
        self.order = {i: place for place, i in enumerate(merged)}
        self.follows: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        if not self.unigram:
            # Earlier pieces first: a piece's halves are the last two pieces before its own merge.
            for i in merged:
                self.halves[i] = self._halves(self.pieces[i], self.order[i])

    def _halves(self, piece: str, place: int) -> tuple[int, int]:
        for cut in range(1, len(piece)):
            left, right = self.numbers.get(piece[:cut]), self.numbers.get(piece[cut:])
            if left is None or right is None or max(self.order.get(left, -1), self.order.get(right, -1)) > place:
                continue
            if self._can_follow(left, right, place):
                return left, right
        raise ValueError(f"piece {piece!r} cannot be merged from others")

    def _can_follow(self, left: int, right: int, before: int | None = None) -> bool:
        """Whether merging leaves ``left`` and ``right`` side by side, up to the merge ``before``.

        Takes back the merges of both, latest first: at no time may their inner neighbours have
        had an earlier merge with each other than the next one that took place.
        """
        limit = len(self.order) if before is None else before
        while True:
            joined = self.numbers.get(self.pieces[left] + self.pieces[right])
            if joined is not None and self.order[joined] < limit:
                return False
            made_left, made_right = self.order.get(left, -1), self.order.get(right, -1)
            if made_left < 0 and made_right < 0:
                return True
            # Of equal merges the left one comes first.
            if made_left > made_right:
                limit, left = made_left, self.halves[left][1]
            else:
                limit, right = made_right + 1, self.halves[right][0]

    def _follows(self, last: int, piece: int) -> bool:
        pair = (last, piece)
        found = self.follows.get(pair)
        if found is None:
            if len(self.follows) >= REMEMBERED:
                self.follows.clear()
            found = self.follows[pair] = last == _STRANGE or self._can_follow(last, piece)
        return found

    def shortest_path(self, word: str) -> list[int]:
        """Pieces of the word's shortest path; characters in no piece become bytes, or unknown."""
        path, at, out = self._lightest(word) if self.unigram else self._finite(word), 0, []
        for piece, size in path:
            if piece == _STRANGE:
                out += [self.bytes[b] for b in word[at : at + size].encode()] if self.bytes else [self.unknown]
            else:
                out.append(piece)
            at += size
        return out

    def _lightest(self, word: str) -> list[tuple[int, int]]:
        """The path of least total weight, as (piece, characters): place by place, from the front."""
        strange = 10.0 - min(self.scores)
        total, steps = [0.0], [(_STRANGE, 0)]
        for end in range(1, len(word) + 1):
            best = (total[end - 1] + strange, _STRANGE, 1)
            for begin in range(max(0, end - self.longest), end):
                arc = self.numbers.get(word[begin:end])
                if arc is not None and total[begin] - self.scores[arc] < best[0]:
                    best = (total[begin] - self.scores[arc], arc, end - begin)
            total.append(best[0])
            steps.append(best[1:])
        path, end = [], len(word)
        while end:
            path.append(steps[end])
            end -= steps[end][1]
        return path[::-1]

    def _finite(self, word: str) -> list[tuple[int, int]]:
        """The one path without infinite arcs, depth first, longest pieces first. A place is reached by
        one finite path at most, so a place that led nowhere is not entered again."""
        numbers, follows, length = self.numbers, self._follows, len(word)
        path: list[tuple[int, int]] = []
        dead: set[int] = set()
        at, size = 0, min(self.longest, length)
        while at < length:
            while size:
                piece = numbers.get(word[at : at + size])
                if piece is not None and at + size not in dead and (not path or follows(path[-1][0], piece)):
                    break
                size -= 1
            else:
                if word[at] in numbers:
                    dead.add(at)
                    _, size = path.pop()
                    at -= size
                    size -= 1
                    continue
                piece, size = _STRANGE, 1
            path.append((piece, size))
            at += size
            size = min(self.longest, length - at)
        return path

    def normalise(self, text: str) -> str:
        if self.squeeze:
            text = re.sub(" +", " ", text.strip(" "))
        return text

    def encode(self, text: str) -> np.ndarray:
        """Piece numbers of a whole text; an empty text has none."""
        text = self.normalise(text)
        if not text:
            return np.zeros(0, np.int32)
        known, out = self.known, []
        for word in _WORDS.findall((SPACE if self.prefix else "") + text.replace(" ", SPACE)):
            found = known.get(word)
            if found is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                found = known[word] = array("i", self.shortest_path(word)).tobytes()
            out.append(found)
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, numbers: np.ndarray) -> str:
        """The text of piece numbers; bytes that form no character become replacement marks."""
        text = b"".join(map(self.written.__getitem__, numbers.tolist())).decode(errors="replace")
        return text[1:] if self.prefix and text[:1] == " " else text


_LOADED: dict[str, Transducer] = {}


def encode(docs: DataFrame, model: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, ``pieces``, n_pieces and ``restored``.

    ``model`` is the path of a .model file on the driver. restored tells whether decoding gives the
    normalised text back; only texts that hold U+2581 themselves, which becomes a space, do not. Null
    and empty texts have no pieces. Repeated rows each get their own result; other columns are
    ignored.
    """
    compiled, name = Transducer.load(model), os.path.abspath(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        # A worker keeps the words it knows from one task to the next.
        transducer = _LOADED.setdefault(name, compiled)
        texts = [t or "" for t in batch.column("text").to_pylist()]
        found = [transducer.encode(t) for t in texts]
        restored = [transducer.decode(x) == transducer.normalise(t) for x, t in zip(found, texts, strict=True)]
        sizes = np.array([len(x) for x in found])
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(np.concatenate(found)))
        return pa.record_batch([batch.column("doc_id"), lists, pa.array(sizes, pa.int64()), pa.array(restored)], ["doc_id", "pieces", "n_pieces", "restored"])

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, pieces array<int>, n_pieces long, restored boolean")


def default_model() -> str:
    """The model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def run_encode(spark: SparkSession, source_dir: str, model: str | None = None) -> DataFrame:
    """Pieces of all ``documents``."""
    return encode(source_table(spark, source_dir, "documents"), model or default_model())
