"""Alignment of two tokenizers: which tokens of a byte-level BPE cover the bytes of which SentencePiece pieces.

Both encode the same bytes, a space and the text. Where tokens of both end at the same byte the text is
cut, which gives groups; within a group, tokens whose bytes overlap are linked. Counted over a corpus,
links show which piece stands for which token.

Most groups are one token and the piece with the same bytes. An array made beforehand gives each token
that piece, and such groups are counted in vectors as long as the vocabulary. Only the links of all other
groups are counted as pairs, in a shuffle. Links find their counts in the same way: by token in a vector,
frequent pairs in a table of bounded size, and only rare pairs by a join.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import stored, text_tasks
from strata.session import source_table

TOKEN_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How byte-level BPE splits text into words before it merges.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pairs in the table that every task gets (16 bytes each); rarer pairs are joined.
FREQUENT_PAIRS = 1 << 18
#: Links that a task counts at once.
LINKS_AT_ONCE = 2_000_000
#: Rows per Arrow batch: a text's tokens take many times its own memory.
ROWS_PER_BATCH = 100
_PLAIN_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable bytes stand for
    themselves, all others for the code points from 256 on."""
    others = [b for b in range(256) if b not in _PLAIN_BYTES]
    return {chr(b): b for b in _PLAIN_BYTES} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Vocabularies:
    """Bytes of every token (a) and piece (b); ``same`` is each token's piece of equal bytes, or -1."""

    tokens: list[bytes]
    pieces: list[bytes]
    model: bytes
    same: np.ndarray

    @staticmethod
    def load(token_file: str, piece_file: str) -> Vocabularies:
        """Read a byte-level BPE (.json) and a SentencePiece model, both from the driver's disk."""
        from sentencepiece import SentencePieceProcessor

        with open(token_file, encoding="utf-8") as file:
            read = json.load(file)
        bpe, merges = read["model"], [m if isinstance(m, list) else m.split(" ") for m in read["model"]["merges"]]
        first = len(bpe["vocab"]) - len(merges)
        in_order = all(bpe["vocab"].get(left + right) == first + i for i, (left, right) in enumerate(merges))
        if not in_order or bpe["type"] != "BPE" or read["normalizer"] or (read["pre_tokenizer"] or {}).get("type") != "ByteLevel" or read["pre_tokenizer"].get("add_prefix_space"):
            raise ValueError(f"{token_file}: not a byte-level BPE whose tokens are numbered in the order of their merges")
        letters, tokens = byte_letters(), [b""] * len(bpe["vocab"])
        for token, number in bpe["vocab"].items():
            tokens[number] = bytes(letters[c] for c in token)
        with open(piece_file, "rb") as file:
            model = file.read()
        found = SentencePieceProcessor(model_proto=model)
        pieces = []
        for i in range(found.get_piece_size()):
            piece = found.id_to_piece(i)
            # Unknown and control pieces have no bytes, so a text with one never equals its pieces.
            empty = found.is_unknown(i) or found.is_control(i)
            pieces.append(b"" if empty else bytes([int(piece[3:5], 16)]) if found.is_byte(i) else piece.replace("▁", " ").encode())
        # Later entries win: a character's own piece is numbered after the piece of its byte.
        numbers = {p: i for i, p in enumerate(pieces) if p}
        return Vocabularies(tokens, pieces, model, np.array([numbers.get(t, -1) for t in tokens]))

    def encoder(self) -> Callable[[str], tuple[np.ndarray, np.ndarray]]:
        """A function from a text to its tokens and pieces, none if either does not give its bytes back."""
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        tokens = Encoding("tokens", pat_str=WORD_PATTERN, mergeable_ranks={t: i for i, t in enumerate(self.tokens)}, special_tokens={})
        pieces = SentencePieceProcessor(model_proto=self.model)

        def encode(text: str) -> tuple[np.ndarray, np.ndarray]:
            whole = f" {text}"
            a, b = tokens.encode_ordinary(whole), pieces.encode(text)
            data = whole.encode()
            if not text or b"".join(map(self.tokens.__getitem__, a)) != data or b"".join(map(self.pieces.__getitem__, b)) != data:
                a, b = [], []
            return np.array(a, np.int32), np.array(b, np.int32)

        return encode


class Links:
    """Groups and links of consecutive texts, from their tokens and pieces one after another."""

    def __init__(self, a: np.ndarray, b: np.ndarray, a_bytes: np.ndarray, b_bytes: np.ndarray, same: np.ndarray) -> None:
        a_end, b_end = np.cumsum(a_bytes[a]), np.cumsum(b_bytes[b])
        # A token's last piece is the first that ends at its own end or later.
        last = np.searchsorted(b_end, a_end)
        self.a, self.b, self.a_cut = a, b, b_end[last] == a_end if len(a) else np.zeros(0, bool)
        self.b_cut = np.zeros(len(b), bool)
        self.b_cut[last[self.a_cut]] = True
        first = np.zeros(len(a), np.int64)
        first[1:] = last[:-1] + self.a_cut[:-1]
        self.first, self.n_links = first, last - first + 1
        begins = np.ones(len(a), bool)
        begins[1:] = self.a_cut[:-1]
        alone = begins & self.a_cut & (self.n_links == 1)
        #: Tokens that are a group with the piece of the same bytes.
        self.plain = alone & (same[a] == b[first]) if len(a) else alone

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """All links but those of plain tokens: the token's place, and token and piece as one number."""
        rest = np.flatnonzero(~self.plain)
        counts = self.n_links[rest]
        place = np.repeat(rest, counts)
        piece = np.arange(len(place)) - np.repeat(np.cumsum(counts) - counts, counts) + self.first[place]
        return place, (self.a[place].astype(np.int64) << 32) | self.b[piece]

    def stream(self, n_tokens: int) -> tuple[np.ndarray, np.ndarray]:
        """Entries of ``group_words`` for each group's tokens and then its pieces, and each token's place."""
        a_group, b_group = np.cumsum(self.a_cut) - self.a_cut, np.cumsum(self.b_cut) - self.b_cut
        a_size, b_size = np.bincount(a_group), np.bincount(b_group)
        a_place = np.arange(len(self.a)) + (np.cumsum(b_size) - b_size)[a_group]
        out = np.empty(len(self.a) + len(self.b), np.int64)
        out[a_place] = 2 * self.a.astype(np.int64) + self.a_cut
        out[np.arange(len(self.b)) + np.cumsum(a_size)[b_group]] = 2 * (self.b.astype(np.int64) + n_tokens) + self.b_cut
        return out, a_place


def group_words(n_tokens: int, n_pieces: int) -> list[str]:
    """How tokens and pieces are written in a list of groups, within a group and at its end."""
    return [f"{i}{mark}" for n, end in ((n_tokens, "|"), (n_pieces, ";")) for i in range(n) for mark in (",", end)]


def encode_both(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): row (a number), doc_id, and the text's tokens ``a`` and pieces ``b``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabularies.encoder()
        for batch in batches:
            found = [encode(t or "") for t in batch.column("text").to_pylist()]
            columns = []
            for side in zip(*found, strict=True) if found else ([], []):
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in side])])
                columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([*side, np.zeros(0, np.int32)]))))
            yield pa.record_batch([batch.column("row"), batch.column("doc_id"), *columns], ["row", "doc_id", "a", "b"])

    text_tasks(docs.sparkSession, ROWS_PER_BATCH)
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return stored(numbered.mapInArrow(run, "row long, doc_id long, a array<int>, b array<int>"), "tokens")


def _links_of(batch: pa.RecordBatch, sizes: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[Links, np.ndarray, np.ndarray]:
    """The links of a batch, and where each row's tokens and pieces begin."""
    flat, first = [], []
    for name in ("a", "b"):
        column = batch.column(name)
        flat.append(column.flatten().to_numpy())
        first.append(np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())]))
    return Links(*flat, *sizes), *first


def pair_counts(tokens: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """How many links join each token and piece over all rows: pair (token * 2^32 + piece), same, n.

    ``same`` marks the pair of a token and its piece of equal bytes.
    """
    sizes = (*(np.array([len(x) for x in side]) for side in (vocabularies.tokens, vocabularies.pieces)), vocabularies.same)
    same = vocabularies.same

    def counted(pairs: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(pairs), pa.array(same[pairs >> 32] == (pairs & 0xFFFFFFFF)), pa.array(n)], ["pair", "same", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain, held, n_held = np.zeros(len(same), np.int64), [], 0
        for batch in batches:
            links, _, _ = _links_of(batch, sizes)
            plain += np.bincount(links.a[links.plain], minlength=len(same))
            held.append(links.pairs()[1])
            n_held += len(held[-1])
            if n_held > LINKS_AT_ONCE:
                yield counted(*np.unique(np.concatenate(held), return_counts=True))
                held, n_held = [], 0
        if held:
            yield counted(*np.unique(np.concatenate(held), return_counts=True))
        used = np.flatnonzero(plain)
        yield counted((used << 32) | same[used], plain[used])

    found = tokens.select("a", "b").mapInArrow(run, "pair long, same boolean, n long")
    return stored(found.groupBy("pair", "same").agg(F.sum("n").alias("n")), "pairs")


def _frequent(pairs: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``most`` pairs and their counts, sorted by pair: all from some count on."""
    level = F.floor(4 * F.log2("n"))
    levels = sorted((r["level"], r["count"]) for r in pairs.groupBy(level.alias("level")).count().collect())
    least, total = None, 0
    for at, count in reversed(levels):
        total += count
        if total > most:
            break
        least = at
    if least is None:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = pairs.where(level >= least).select("pair", "n").toArrow()
    keys, n = found.column("pair").to_numpy(), found.column("n").to_numpy()
    order = np.argsort(keys)
    return keys[order], n[order]


def align(docs: DataFrame, token_file: str, piece_file: str, describe: Callable[[Column], Column] = lambda groups: groups, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Align both tokenizers on every row of ``docs`` (doc_id, text).

    Returns doc_id, n_a (tokens), n_b (pieces), n_groups, n_links, n_best (links whose pair has the highest
    count of all pairs with that piece), count_sum (the counts of all links' pairs) and groups. ``groups``
    lists the numbers of tokens and pieces as ``a1,a2|b1;a3|b2,b3``; it is longer than the text, and
    ``describe`` can shorten it before it is stored, such as to a hash. Null and empty texts have no tokens,
    nor have texts that one of both does not give back byte by byte, such as those that hold U+2581: all
    their counts are 0 and their groups are empty. Repeated rows each get their own result and count each;
    other columns are ignored.
    """
    vocabularies = Vocabularies.load(token_file, piece_file)
    tokens = encode_both(docs, vocabularies)
    pairs = pair_counts(tokens, vocabularies)
    # One row for each piece or token: bounded by the vocabularies.
    best = np.zeros(len(vocabularies.pieces), np.int64)
    highest = pairs.groupBy(F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b")).agg(F.max("n").alias("most"))
    for r in highest.collect():
        best[r["b"]] = r["most"]
    plain_n = np.zeros(len(vocabularies.tokens), np.int64)
    for r in pairs.where("same").collect():
        plain_n[r["pair"] >> 32] = r["n"]
    keys, counts = _frequent(pairs.where("not same"), frequent_pairs)
    same = vocabularies.same
    sizes = (*(np.array([len(x) for x in side]) for side in (vocabularies.tokens, vocabularies.pieces)), same)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = group_words(len(sizes[0]), len(sizes[1]))
        for batch in batches:
            links, a_first, b_first = _links_of(batch, sizes)
            n, is_best = np.zeros(len(links.a), np.int64), np.zeros(len(links.a), np.int64)
            plain = links.a[links.plain]
            n[links.plain], is_best[links.plain] = plain_n[plain], plain_n[plain] == best[same[plain]]
            place, pair = links.pairs()
            token, piece = pair >> 32, pair & 0xFFFFFFFF
            own = same[token] == piece
            at = np.minimum(np.searchsorted(keys, pair), max(0, len(keys) - 1))
            known = keys[at] == pair if len(keys) else np.zeros(len(pair), bool)
            count = np.where(own, plain_n[token], np.where(known, counts[at] if len(keys) else 0, 0))
            np.add.at(n, place, count)
            np.add.at(is_best, place, (count == best[piece]) & (count > 0))
            rare = ~own & ~known
            rare_first = np.searchsorted(place[rare], a_first)
            stream, a_place = links.stream(len(sizes[0]))
            begin = np.append(a_place, len(stream))[a_first].tolist()
            texts = ["".join(map(written.__getitem__, stream[i:j].tolist()))[:-1] for i, j in zip(begin[:-1], begin[1:], strict=True)]

            def total(values: np.ndarray, first: np.ndarray = a_first) -> pa.Array:
                return pa.array(np.diff(np.concatenate([[0], np.cumsum(values)])[first]).astype(np.int64))

            rest = pa.ListArray.from_arrays(pa.array(rare_first, pa.int32()), pa.array(pair[rare]))
            sums = [total(links.a_cut), total(links.n_links), total(is_best), total(n)]
            yield pa.record_batch(
                [batch.column("row"), batch.column("doc_id"), pa.array(np.diff(a_first)), pa.array(np.diff(b_first)), *sums, pa.array(texts, pa.string()), rest],
                ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "rest"],
            )

    schema = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string, rest array<long>"
    found = tokens.mapInArrow(run, schema)
    found = stored(found.withColumn("groups", describe(F.col("groups"))), "aligned")
    piece = F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b")
    rare = found.select("row", F.explode("rest").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("times"))
    rare = rare.join(pairs.where("not same").select("pair", "n"), "pair").select("row", "times", "n", piece)
    rare = rare.join(highest, "b").groupBy("row").agg(F.sum(F.col("times") * F.col("n")).alias("more"), F.sum(F.when(F.col("n") == F.col("most"), F.col("times")).otherwise(0)).alias("more_best"))
    whole = found.drop("rest").join(rare, "row", "left")
    added = {"n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more", F.lit(0))}
    return whole.withColumns(added).drop("row", "more", "more_best")


def run_alignment(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Both tokenizers aligned on all ``documents``, groups as a checksum ('' for texts without tokens)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = source_table(spark, source_dir, "documents")
    found = align(docs, os.path.join(folder, TOKEN_FILE), os.path.join(folder, PIECE_FILE), lambda groups: F.when(groups != "", F.sha2(groups, 256)).otherwise(""))
    return found.withColumnRenamed("groups", "groups_sha256")
