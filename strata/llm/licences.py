"""Licence notices in texts, found by templates with optional and replaceable regions.

A template is wording with markup: words stand for themselves, ``[...]`` encloses an optional region
(regions nest) and ``<2-6>`` stands for two to six words of any kind, such as a name. Templates are
compiled into one token automaton. It starts wherever two words can open a template, and accepts a
text whose mandatory wording matches word for word; each accepted notice is reported once, at its
longest.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowered.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import map_batches
from strata.llm.words import NOT_ALPHANUMERIC, hash_word, words
from strata.session import source_table

#: Short phrases that name a licence wherever their words stand together.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices as they open or close works, with their labels.
NOTICES = {
    "released under the mit license": "mit",
    "licensed under [the] [terms of] [the] mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license [version <1-2>]": "apache-2.0",
    "released under the apache license [version <1-2>]": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "released under the [<1-2> clause] bsd license": "bsd",
    "licensed under the [<1-2> clause] bsd license": "bsd",
    "licensed under the gnu [lesser] general public license [version <1-2>]": "gpl",
    "under the terms of the gnu [lesser] general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license [version <1-2>]": "mpl",
    "creative commons attribution [<1-2> [international]] license": "cc-by",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "released into the public domain": "public-domain",
    "copyright [c] <1-8> all rights reserved": "reserved",
}

_OTHER = 0


def _parse(template: str) -> list:
    """Nested lists of words, (least, most) gaps and lists for optional regions."""
    stack: list[list] = [[]]
    for token in re.findall(r"\[|\]|<\d+-\d+>|[^\s\[\]<>]+", template):
        if token == "[":
            stack.append([])
        elif token == "]":
            region = stack.pop()
            stack[-1].append(region)
        elif token[0] == "<":
            stack[-1].append(tuple(map(int, token[1:-1].split("-"))))
        else:
            stack[-1].append(token.lower())
    if len(stack) != 1:
        raise ValueError(f"unbalanced optional region in {template!r}")
    return stack[0]


@dataclass
class Automaton:
    """Token automaton of several templates; sets of states become one state when first reached."""

    templates: list[str]
    vocabulary: dict[str, int] = field(default_factory=dict)
    steps: list[dict[int | None, set[int]]] = field(default_factory=list)
    skips: list[set[int]] = field(default_factory=list)
    ends: dict[int, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        start = self._state()
        for number, template in enumerate(self.templates):
            first = self._state()
            self.skips[start].add(first)
            self.ends[self._chain(_parse(template), first)] = number
        self.known: dict[frozenset[int], int] = {}
        self.sets: list[frozenset[int]] = []
        self.moves: dict[tuple[int, int], int] = {}
        self.accepts: list[list[int]] = []
        self.start = self._name({start})
        if self.accepts[self.start]:
            raise ValueError("a template without mandatory words accepts every text")
        size = len(self.vocabulary) + 1
        self.opens = np.zeros((size, size), bool)
        for a in range(size):
            one = self.move(self.start, a)
            self.opens[a] = [one >= 0 and (bool(self.accepts[one]) or self.move(one, b) >= 0) for b in range(size)]
        names = sorted(self.vocabulary, key=hash_word)
        self.hashes = np.array([hash_word(w) for w in names], np.uint64)
        self.ids = np.array([self.vocabulary[w] for w in names])

    def _state(self) -> int:
        self.steps.append({})
        self.skips.append(set())
        return len(self.steps) - 1

    def _chain(self, items: list, at: int) -> int:
        for item in items:
            if isinstance(item, list):
                end = self._chain(item, at)
                after = self._state()
                self.skips[at].add(after)
                self.skips[end].add(after)
                at = after
            elif isinstance(item, tuple):
                after = self._state()
                for i in range(item[1]):
                    if i >= item[0]:
                        self.skips[at].add(after)
                    following = self._state()
                    self.steps[at].setdefault(None, set()).add(following)
                    at = following
                self.skips[at].add(after)
                at = after
            else:
                word = self.vocabulary.setdefault(item, len(self.vocabulary) + 1)
                following = self._state()
                self.steps[at].setdefault(word, set()).add(following)
                at = following
        return at

    def _name(self, states: set[int]) -> int:
        """Number of the set of states reachable without a word; -1 for none."""
        todo, seen = list(states), set(states)
        while todo:
            for state in self.skips[todo.pop()] - seen:
                seen.add(state)
                todo.append(state)
        key = frozenset(seen)
        if not key:
            return -1
        if key not in self.known:
            self.known[key] = len(self.sets)
            self.sets.append(key)
            self.accepts.append(sorted({self.ends[s] for s in key if s in self.ends}))
        return self.known[key]

    def move(self, state: int, word: int) -> int:
        if (state, word) not in self.moves:
            after: set[int] = set()
            for s in self.sets[state]:
                after |= self.steps[s].get(None, set()) | (self.steps[s].get(word, set()) if word else set())
            self.moves[state, word] = self._name(after)
        return self.moves[state, word]

    def tokens(self, hashes: np.ndarray) -> np.ndarray:
        """Vocabulary numbers of words; 0 for words in no template."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.ids[at], _OTHER)

    def matches(self, tokens: np.ndarray) -> list[tuple[int, int, int]]:
        """(template, first word, words) of every notice, at its longest from each first word."""
        found = []
        following = np.append(tokens[1:], _OTHER)
        for start in np.flatnonzero(self.opens[tokens, following]).tolist():
            state, at, best = self.start, start, {}
            while at < len(tokens) and (state := self.move(state, int(tokens[at]))) >= 0:
                at += 1
                for template in self.accepts[state]:
                    best[template] = at - start
            found += [(template, start, length) for template, length in best.items()]
        return found


def _scan(templates: dict[str, str], automaton: Automaton):
    names, labels = list(templates), list(templates.values())

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        notices, counts = [], []
        for found in words(batch.column("text"), NOT_ALPHANUMERIC):
            tokens = automaton.tokens(found.hashes)
            counts.append(np.diff(found.first))
            # Only texts with a place where two words can open a template are looked at further.
            opens = np.flatnonzero(automaton.opens[tokens[:-1], tokens[1:]]) if len(tokens) > 1 else np.zeros(0, int)
            some = set(np.searchsorted(found.first, opens, "right") - 1)
            for i in range(len(counts[-1])):
                matches = automaton.matches(tokens[found.first[i] : found.first[i + 1]]) if i in some else []
                notices.append([{"template": names[t], "label": labels[t], "start": s, "words": n} for t, s, n in matches])
        kind = pa.list_(pa.struct([("template", pa.string()), ("label", pa.string()), ("start", pa.int64()), ("words", pa.int64())]))
        return pa.record_batch([batch.column("doc_id"), pa.array(np.concatenate(counts), pa.int64()), pa.array(notices, kind)], ["doc_id", "n_words", "notices"])

    return scan


def licence_notices(docs: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words and ``notices``.

    A notice has the template and label, its first word (from 0) and its number of words. Templates
    need two mandatory words or more. Null and empty texts have no words and no notices; repeated
    rows each get their own result; other columns are ignored.
    """
    templates = PHRASES | NOTICES if templates is None else templates
    kind = "doc_id long, n_words long, notices array<struct<template: string, label: string, start: long, words: long>>"
    return map_batches(docs.select("doc_id", "text"), _scan(templates, Automaton(list(templates))), kind)


def run_licence_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that each of the ``documents`` names: by phrase, and by all templates.

    The score grows with the words of the longest notice: n words give n / (n + 1).
    """
    found = licence_notices(source_table(spark, source_dir, "documents"))
    base = F.filter("notices", lambda n: n["template"].isin(*PHRASES))
    starts, longest = F.transform(base, lambda n: n["start"]), F.array_max(F.transform("notices", lambda n: n["words"]))

    def names(notices):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        names(base).alias("base_labels"),
        names(F.col("notices")).alias("labels"),
        F.coalesce(longest / (longest + 1), F.lit(0.0)).alias("score"),
    )
