"""Alignment of two tokenizers against a plain version that uses both libraries token by token."""

import hashlib
import os
from collections import Counter

import pytest

from strata.llm import alignment
from strata.llm.alignment import PIECE_FILE, TOKEN_FILE, align, byte_letters, run_alignment
from strata.session import source_table

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")


def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (TOKEN_FILE, PIECE_FILE)]


def plain(texts):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of each text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    token_file, piece_file = files()
    a_model, b_model = Tokenizer.from_file(token_file), SentencePieceProcessor(model_file=piece_file)
    a_model.encode_special_tokens = True
    letters, found, counts = byte_letters(), [], Counter()
    for text in texts:
        if not text:
            found.append(([], "", 0, 0))
            continue
        encoded = a_model.encode(" " + text, add_special_tokens=False)
        a = [(i, bytes(letters[c] for c in a_model.id_to_token(i))) for i in encoded.ids]
        b = []
        for i in b_model.encode(text):
            piece = b_model.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()))
        whole = (" " + text).encode()
        if b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            found.append(([], "", 0, 0))
            continue
        spans = []
        for side in (a, b):
            at, placed = 0, []
            for i, data in side:
                placed.append((at, at + len(data), i))
                at += len(data)
            spans.append(placed)
        links, j = [], 0
        for start, end, i in spans[0]:
            while spans[1][j][1] <= start:
                j += 1
            k = j
            while k < len(spans[1]) and spans[1][k][0] < end:
                links.append((i, spans[1][k][2]))
                k += 1
        groups, left = [], [iter(side) for side in spans]
        for cut in sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]}):
            sides = []
            for side in left:
                numbers, end = [], -1
                while end < cut:
                    _, end, i = next(side)
                    numbers.append(str(i))
                sides.append(",".join(numbers))
            groups.append("|".join(sides))
        counts.update(links)
        found.append((links, ";".join(groups), len(a), len(b)))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(n_a, n_b, len(g.split(";")) if g else 0, len(x), sum(counts[p] == best[p[1]] for p in x), sum(counts[p] for p in x), g) for x, g, n_a, n_b in found]


TEXTS = ["", None, " ", "Hello world, hello <|endoftext|> again", "naïve café 漢字 \U0001f642 ﷺ", "holds ▁ itself", "aaaa" * 700, "1234567 ......\n\n\tx", "tie tie", "tie tie", "</s> <unk> <0x41>"]


@pytest.mark.parametrize(("frequent", "at_once"), [(alignment.FREQUENT_PAIRS, alignment.LINKS_AT_ONCE), (0, 5), (12, 5)])
def test_align_matches_plain_version(spark, monkeypatch, frequent, at_once):
    monkeypatch.setattr(alignment, "LINKS_AT_ONCE", at_once)
    df = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, row long, groups string")
    got = {r.doc_id: tuple(r)[1:] for r in align(df, *files(), frequent_pairs=frequent).collect()}
    assert got == dict(enumerate(plain(TEXTS)))
    assert align(df.limit(0), *files()).collect() == []


def test_given_documents(spark, odd):
    docs = source_table(spark, odd, "documents").select("doc_id", "text").collect()
    want = [(r.doc_id, *x[:-1], hashlib.sha256(x[-1].encode()).hexdigest() if x[-1] else "") for r, x in zip(docs, plain([r.text for r in docs]), strict=True)]
    got = run_alignment(spark, odd)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
