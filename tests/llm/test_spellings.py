"""Spelling variants against all pairs of words."""

import random
import re
from collections import Counter

import pytest

from strata.llm import spellings
from strata.llm.spellings import spelling_variants


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(texts):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    near = {w: sorted((v for v in n if one_edit(v, w)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: near[w][0] if near[w] and n[near[w][0]] >= 2 * n[w] else None for w in n}
    rows = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return sorted(rows)


@pytest.mark.parametrize(("bucket", "block"), [(spellings.BUCKET_WORDS, spellings.BLOCK_WORDS), (5, 7)])
def test_variants_match_all_pairs(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(spellings, "BUCKET_WORDS", bucket)
    monkeypatch.setattr(spellings, "BLOCK_WORDS", block)
    monkeypatch.setattr(spellings, "STRIP_ROWS", 3 if block == 7 else 512)
    rng = random.Random(2)
    words = ["".join(rng.choice("abÉé") for _ in range(rng.randint(4, 9))) for _ in range(150)]
    words += ["common" + "".join(rng.choice("xyz") for _ in range(3)) for _ in range(60)] + ["z" * 3000, "z" * 3001]
    texts = [" ".join(rng.choices(words, [1 / (i % 30 + 1) for i in range(len(words))], k=200)) for _ in range(30)]
    # Made up for the test: a chain of forms, ties, capitals and words cut by other signs.
    texts += ["Colour " * 40, "colur " * 15, "colr1 colur2 " * 3, "clur÷ " * 4, "colors_colord " * 8, None, "", "\U0001f642 4 ", "x" * 9 + " "]
    df = spark.createDataFrame([(t, "n") for t in texts], "text string, word string")
    assert sorted(map(tuple, spelling_variants(df).collect())) == plain(texts)
    assert spelling_variants(df.limit(0)).collect() == []
