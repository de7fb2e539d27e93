"""Corpus operators on documents that the tests make up, against plain versions."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import licences, mixing, near_duplicates, personal_data, quality, repeated_passages, shards

SCHEMA = "doc_id long, text string, source string, score double, count long"


def sentence(rng, n=9):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def rows():
    """Invented prose with copies, near copies, a shared passage, nulls, blanks and a repeated row."""
    rng = random.Random(4)
    texts = [" ".join(sentence(rng) for _ in range(rng.randint(1, 25))) for _ in range(40)]
    passage = " ".join(sentence(rng) for _ in range(7))
    texts += [texts[3]] * 4 + [texts[5].replace(" ", "  ").upper()]
    texts += [" ".join(w if i % 90 else "changed" for i, w in enumerate(texts[k].split())) for k in (7, 8, 9) for _ in (0, 1)]
    texts += [f"{sentence(rng)} {passage} {sentence(rng)}" for _ in range(3)]
    texts += [None, "", "  \n", "one two", "one two", "x" * 5000, "word " * 3000]
    made = [(i, t, None if i % 11 == 0 else f"s{i % 3}", 0.5, i) for i, t in enumerate(texts)]
    return [*made, made[3], (None, texts[3], "s1", None, None), (None, "only without an id here", "s1", None, None)], passage


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows[0], SCHEMA)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates_match_all_pairs(docs, rows):
    data = [(r[0], lowered(r[1]).split()) for r in rows[0]]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for _, w in data]
    group = list(range(len(data)))
    for i in range(len(data)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    ids = {g: min((data[i][0] for i in range(len(data)) if group[i] == g and data[i][0] is not None), default=None) for g in group}
    want = Counter((data[i][0], len(sets[i]), ids[group[i]]) for i in range(len(data)))
    # Tiny regions and blocks take every path that crowded ones take.
    for limits in ({}, {"region_rows": 2, "block_shingles": 300}):
        got = near_duplicates.near_duplicates(docs, **limits).collect()
        assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    blank = sum(not s for s in sets)
    assert kept.count() == len({group[i] for i in range(len(data)) if sets[i]}) + blank


def proposed(spark, signatures, region_rows):
    """Numbers of the pairs (rows 2i and 2i + 1) that are candidates."""
    texts = spark.createDataFrame([(i, bytearray(s.tobytes())) for i, s in enumerate(signatures)], "node long, signature binary")
    links = near_duplicates._candidates(texts, 0.8, region_rows).collect()
    return {r.a // 2 for r in links if r.a // 2 == r.b // 2}


def test_all_parts_of_a_crowded_region_meet(spark):
    """Texts that agree in one whole order and follow no leader; each pair meets in no other order."""
    rng = np.random.default_rng(5)
    signatures = np.repeat(rng.integers(0, 1 << 16, (30, near_duplicates.HASHES), np.uint16), 2, axis=0)
    signatures[:, : near_duplicates.MAX_DEPTH] = 7
    signatures[1::2, [8, *range(12, near_duplicates.HASHES, near_duplicates.STEP)]] += 1
    assert proposed(spark, signatures, 4) == set(range(30))


def test_crowded_regions_miss_no_pairs(spark):
    """Pairs that agree in 80% of their values, with regions so small that all go to full depth."""
    rng = np.random.default_rng(6)
    signatures = np.repeat(rng.integers(0, 1 << 16, (300, near_duplicates.HASHES), np.uint16), 2, axis=0)
    for other in signatures[1::2]:
        other[rng.permutation(near_duplicates.HASHES)[:19]] += 1
    assert proposed(spark, signatures, 1) == set(range(300))


def test_repeated_passages_stay_once(docs, rows):
    found = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs.where("doc_id is not null")).collect()}
    holders = [r[0] for r in rows[0] if r[1] and rows[1] in r[1]]
    assert [rows[1] in found[i].text for i in holders] == [True, False, False]
    for doc_id, text, *_ in rows[0]:
        if doc_id is not None:
            assert len((found[doc_id].text or "").split()) + found[doc_id].removed_words == len((text or "").split())
    assert found[0].text == rows[0][0][1] and found[0].removed_sentences == 0


def test_repeated_passages_go_to_their_last_word(spark):
    """Uneven sentences: every run of two sentences and 25 words that stood before is removed whole."""
    rng = random.Random(8)
    passages = [[sentence(rng, n) for n in sizes] for sizes in ((15, 20, 10, 8), (3, 24, 1, 2, 20, 4, 4), (12, 12), (24, 1, 1, 1))]
    texts = [[sentence(rng, 6), *p[cut:], sentence(rng, 11)] for p in passages for cut in (0, 0, 1)]
    texts += [passages[0] + passages[1], passages[1][:5], passages[0][1:]]
    seen, want = set(), []
    for text in texts:
        gone = set()
        for i in range(len(text)):
            for j in range(i + 2, len(text) + 1):
                run = " ".join(text[i:j])
                if len(run.split()) >= 25:
                    gone |= set(range(i, j)) if run in seen else set()
                    seen.add(run)
        want.append(" ".join(s for i, s in enumerate(text) if i not in gone))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.text.strip() for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert [found[i] for i in range(len(texts))] == want
    assert want[1] == f"{texts[1][0]} {texts[1][-1]}"


def test_licence_templates(spark):
    texts = [
        "Published. Licensed under the Apache License, Version 2.0. CC-BY applies",
        "Copyright (c) 2021 Example Authors. All rights reserved.",
        "general public licence",
        "Released under the MIT",
        None,
    ]
    found = licences.licence_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    labels = {r.doc_id: sorted({(n.label, n.start, n.words) for n in r.notices}) for r in found}
    assert labels[0] == [("apache-2.0", 1, 8), ("cc-by", 9, 2)]
    assert labels[1] == [("reserved", 0, 8), ("reserved", 5, 3)]
    assert labels[2] == labels[3] == labels[4] == []
    with pytest.raises(ValueError):
        licences.Automaton(["[all optional]"])


def test_personal_data_and_redaction(spark):
    # Made-up addresses and numbers; the card number is a well-known test number.
    text = "é Mail a.b@ex-1.org.uk or +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.0.0.255, not 10.0.0.256."
    docs = spark.createDataFrame([(1, text, 9), (2, None, None), (3, "", 0)], "doc_id long, text string, n_chars long")
    found = {r.doc_id: r.spans for r in personal_data.personal_data(docs).collect()}
    assert [(s.kind, text[s.start : s.end]) for s in found[1]] == [
        ("email", "a.b@ex-1.org.uk"),
        ("phone", "+1 (555) 010-9999"),
        ("card", "4111 1111 1111 1111"),
        ("ip", "10.0.0.255"),
    ]
    assert found[2] == found[3] == []
    clean = {r.doc_id: r for r in personal_data.redact(docs).collect()}
    assert clean[1].text == "é Mail [EMAIL] or [PHONE], card [CARD], host [IP], not 10.0.0.256." and clean[1].n_chars == len(clean[1].text)
    assert clean[2].text is None


def test_personal_data_outside_exact_formats(spark):
    """Loosely written addresses and numbers are found, however many there are; look-alikes are not."""
    # All addresses and numbers are made up for the test.
    rng = random.Random(3)
    texts = []
    for i in range(150):
        name, phone = f"{sentence(rng, 1)[:-1].lower()}.{i}", f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
        texts.append(f"{sentence(rng)} {name}@mail{i % 9}.example.com {sentence(rng)} +1 {phone} {sentence(rng)}")
        texts.append(f"{sentence(rng)} {name} at mail{i % 9} dot example dot com {sentence(rng)} 1 {phone} {sentence(rng)}")
    texts += ["They looked at the dot pattern of 2024-03-17 and sold 1234567 of them.", "Open 1990-1995, order 4111 1111 1111 1112, host 10.0.0.256."]
    texts += ["Write to joe [at] example [dot] org or call 555-010-9999."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.personal_data(docs).collect()}
    assert all(found[i] == ["email", "phone"] for i in range(300))
    assert found[300] == found[301] == []
    assert found[302] == ["email", "phone"]


def test_quality_on_held_out_texts(spark):
    rng = random.Random(1)
    texts = [(i, sentence(rng, 40) if i % 3 else " ".join([sentence(rng, 1)] * 30), i % 3 > 0) for i in range(240)]
    docs = spark.createDataFrame([(i, t, 7.0) for i, t, _ in texts] + [(None, None, None), (999, "", 1.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, g) for i, _, g in texts if i < 160] + [(3, True), (None, True), (4, None)], "doc_id long, good boolean")
    scored = quality.score(docs, quality.train(docs, labels)).collect()
    late = {r.doc_id: r.score for r in scored if r.doc_id and 160 <= r.doc_id < 240}
    assert all((late[i] >= 0.5) == good for i, _, good in texts if i in late)
    assert len(scored) == 242 and all(0 <= r.score <= 1 for r in scored)


def test_quality_filter_keeps_all_columns(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 40) if i % 3 else " ".join([sentence(rng, 1)] * 30), i + 0.5) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(240)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = quality.drop_poor_texts(docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.score) for r in kept.collect()} == {(i, i + 0.5) for i in range(240) if i % 3}


def test_shards_have_the_smallest_capacity(docs, rows):
    from pyspark.sql import functions as F

    size = F.coalesce(F.length("text"), F.lit(0)) + 1
    key = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    found = shards.shard(docs, key, size, shards=5).withColumns({"key": key, "size": size}).collect()
    assert len(found) == len(rows[0])
    groups, held = Counter(), Counter()
    for r in found:
        groups[r.key] += r["size"]
        held[r.shard] += r["size"]
    sizes = [groups[k] for k in sorted(groups)]
    best = {0: 0}
    for shard in range(5):  # smallest largest shard over all cuts
        best = {e: min(max(c, sum(sizes[b:e])) for b, c in best.items() if b <= e) for e in range(len(sizes) + 1)}
    assert max(held.values()) == best[len(sizes)]
    for s in held:
        assert sorted(r.slot for r in found if r.shard == s) == list(range(sum(r.shard == s for r in found)))


def test_mix_reaches_targets(docs, rows):
    mixed = mixing.mix(docs.where("length(text) < 4000"))
    assert mixed.columns == docs.columns
    narrow = docs.select("doc_id", "source", mixing.word_count(docs.text).alias("size"), mixing._random(1).alias("random"))
    found = mixing.copies(narrow).collect()
    again = mixing.copies(narrow.repartition(3)).collect()
    assert Counter(map(str, found)) == Counter(map(str, again))
    assert all(0 <= r.copies <= 2 for r in found)
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        whole = own[0].target // own[0].source_size
        taken, short = sum(r.copies * r["size"] for r in own), min((r["size"] for r in own if r["size"] and r.copies == whole), default=1)
        assert abs(taken - own[0].target) <= short
    total = sum(r["size"] for r in found)
    assert abs(sum({r.source: r.target for r in found}.values()) - 1.5 * total) < 1e-6 * total


def test_mix_passes_over_long_documents(spark):
    sizes = [20_000] + [150] * 300
    rows = spark.createDataFrame([("s", n, i * 7_919_000_000_001) for i, n in enumerate(sizes)] + [("t", 50, i) for i in range(900)], "source string, size long, random long")
    for random in (0, 1, 2):
        found = mixing.copies(rows.withColumn("random", F.xxhash64(F.lit(random), "random"))).collect()
        for source in ("s", "t"):
            own = [r for r in found if r.source == source]
            assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 150
    named = spark.createDataFrame([(1, "a b c", "s", 5, 6)], "doc_id long, text string, source string, copies long, row long")
    assert {tuple(r) for r in mixing.mix(named).collect()} <= {(1, "a b c", "s", 5, 6)}


def test_personal_data_in_plain_prose(spark):
    plain = spark.createDataFrame([(1, "Nothing private stands here.", "s", 0.5, 1), (2, "Nor here.", "s", 0.5, 2)], SCHEMA)
    for docs in (plain, plain.limit(1)):
        assert [r.spans for r in personal_data.personal_data(docs).collect()] == [[]] * docs.count()
        assert sorted(map(str, personal_data.redact(docs).collect())) == sorted(map(str, docs.collect()))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, good boolean")
    assert quality.train(none, labels) is None
    for result in (
        near_duplicates.near_duplicates(none),
        near_duplicates.drop_near_duplicates(none),
        repeated_passages.remove_repeated_passages(none),
        licences.licence_notices(none),
        personal_data.personal_data(none),
        personal_data.redact(none),
        quality.score(none, None),
        shards.shard(none, none.doc_id, none["count"]),
        mixing.mix(none),
    ):
        assert result.collect() == []
