"""Licence notices found with templates of fixed, optional and replaceable wording.

A template is written as words with two kinds of markup: ``[...]`` encloses
wording that may be left out, and ``<n>`` stands for one to ``n`` words of any
kind, such as a name or a year. Each template is compiled to an automaton over
words. It accepts a passage only if every mandatory word matches exactly, in
order, with nothing else in between.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.texts import read_documents, with_text_column

# A word is a run of letters a-z, digits and characters beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Short phrases that name a licence on their own, with its label.
PHRASES: tuple[tuple[str, str], ...] = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# Standard notices and grants, with the label of the licence they belong to.
TEMPLATES: tuple[tuple[str, str], ...] = (
    ("mit", "released under the [terms of the] mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"
            " and associated documentation files [the software] to deal in the software without restriction"),
    ("apache-2", "licensed under the apache license version 2 [0] [the license]"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"
            " provided that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"
            " is hereby granted"),
    ("gpl-2", "licensed under the [terms of the] gnu general public license [v] [version] 2 [0] [only]"),
    ("gpl-3", "licensed under the [terms of the] gnu general public license [v] [version] 3 [0] [only]"),
    ("gpl-2", "gnu general public license v2 [0]"),
    ("gpl-3", "gnu general public license v3 [0]"),
    ("gpl-2", "gpl v2 [0]"),
    ("gpl-3", "gpl v3 [0]"),
    ("gpl-2", "is free software you can redistribute it and or modify it under the terms of the gnu general"
              " public license as published by the free software foundation either version 2 of the license"),
    ("gpl-3", "is free software you can redistribute it and or modify it under the terms of the gnu general"
              " public license as published by the free software foundation either version 3 of the license"),
    ("lgpl-3", "licensed under the [terms of the] gnu lesser general public license [v] [version] 3 [0] [only]"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "licensed under [a] [the] creative commons attribution [4] [0] [international] license"),
    ("cc-by-nc", "licensed under cc by nc [4] [0]"),
    ("cc-by-sa", "licensed under cc by sa [4] [0]"),
    ("cc0-1", "to the extent possible under law <12> has waived all copyright and related or neighboring rights"),
)

ANY_WORD = None


@dataclass
class Automaton:
    """States with their moves: a word (or any word) and the states it leads to."""

    label: str
    moves: list[list[tuple[bytes | None, int]]] = field(default_factory=list)
    skips: list[set[int]] = field(default_factory=list)

    def closure(self, states: set[int]) -> set[int]:
        """``states`` and all that optional wording lets the match reach without a word."""
        found, new = set(states), list(states)
        while new:
            for state in self.skips[new.pop()] - found:
                found.add(state)
                new.append(state)
        return found

    def longest(self, words: list[bytes], start: int) -> int:
        """How many words the longest accepted passage from ``start`` has; 0 if none is accepted."""
        states, last, length = self.closure({0}), len(self.moves) - 1, 0
        for at in range(start, len(words)):
            states = self.closure({to for s in states for word, to in self.moves[s] if word in (ANY_WORD, words[at])})
            if not states:
                break
            if last in states:
                length = at + 1 - start
        return length

    def first_words(self) -> set[bytes | None]:
        return {word for s in self.closure({0}) for word, _ in self.moves[s]}


def compile_template(label: str, template: str) -> Automaton:
    """The automaton of a template; raises ``ValueError`` on unbalanced markup."""
    made = Automaton(label, [[]], [set()])

    def state() -> int:
        made.moves.append([])
        made.skips.append(set())
        return len(made.moves) - 1

    at, opened = 0, []
    for part in re.findall(r"\[|\]|<\d+>|[^\s\[\]<>]+", template):
        if part == "[":
            opened.append(at)
        elif part == "]":
            if not opened:
                raise ValueError(f"unbalanced markup in template: {template!r}")
            made.skips[opened.pop()].add(at)
        elif part[0] == "<":
            begun = [at]
            for _ in range(int(part[1:-1])):
                made.moves[at].append((ANY_WORD, to := state()))
                begun.append(at := to)
            for middle in begun[1:-1]:
                made.skips[middle].add(at)
        else:
            made.moves[at].append((part.encode("utf-8"), to := state()))
            at = to
    if opened:
        raise ValueError(f"unbalanced markup in template: {template!r}")
    return made


@dataclass(frozen=True)
class Found:
    """One matched passage: its label, its first and last word, and whether a short phrase matched it."""

    label: str
    first: int
    last: int
    is_phrase: bool


class LicenseMatcher:
    """All phrases and templates, tried only where their rarest mandatory word stands."""

    def __init__(self, phrases=PHRASES, templates=TEMPLATES):
        self.automata = [(compile_template(*p), True) for p in phrases] + [
            (compile_template(*t), False) for t in templates]
        # A text without any of these words cannot hold a passage.
        self.needed = [
            max(re.sub(r"\[[^\]]*\]|<\d+>", " ", text).split(), key=lambda w: (w in ("license", "nc"), len(w)))
            for _, text in (*phrases, *templates)]
        self.any_needed = re.compile(b"|".join(re.escape(w.encode()) for w in sorted(set(self.needed))))

    def __call__(self, text: bytes | None) -> tuple[int, list[Found]]:
        """The number of words in ``text`` and every passage found in it, by position."""
        lowered = (text or b"").lower()
        words = WORD.findall(lowered)
        if not self.any_needed.search(lowered):
            return len(words), []
        places: dict[bytes, list[int]] = {}
        for at, word in enumerate(words):
            places.setdefault(word, []).append(at)
        found = []
        for (automaton, is_phrase), needed in zip(self.automata, self.needed):
            if needed.encode() not in places:
                continue
            firsts = automaton.first_words()
            starts = range(len(words)) if ANY_WORD in firsts else sorted(
                at for word in firsts for at in places.get(word, ()))
            for start in starts:
                if length := automaton.longest(words, start):
                    found.append(Found(automaton.label, start, start + length - 1, is_phrase))
        return len(words), sorted(found, key=lambda f: (f.first, f.last, f.label))


def with_licenses(docs: DataFrame, carry: list[str], name: str = "licenses") -> DataFrame:
    """The columns ``carry`` of ``docs`` and a struct ``name``: ``n_words`` and the ``passages`` found.

    A null or empty text has no words and no passages; every row gives one row.
    """
    passage = pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()),
                         ("is_phrase", pa.bool_())])
    kind = pa.struct([("n_words", pa.int64()), ("passages", pa.list_(passage))])

    def start():
        match = LicenseMatcher()

        def row(text):
            n_words, found = match(text)
            return {"n_words": n_words, "passages": [vars(f) for f in found]}

        return lambda texts: pa.array([row(t) for t in texts], kind)

    ddl = ("struct<n_words: bigint, passages: array<struct<"
           "label: string, first: bigint, last: bigint, is_phrase: boolean>>>")
    return with_text_column(docs, carry, name, ddl, start)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: where licence phrases stand, which licences its wording names, and how much of it is licence text."""
    found = with_licenses(read_documents(spark, tables_dir), ["doc_id"])
    passages = F.col("licenses.passages")
    phrases = F.filter(passages, lambda p: p["is_phrase"])
    covered = F.aggregate(
        passages, F.struct(F.lit(0).cast("long").alias("words"), F.lit(-1).cast("long").alias("last")),
        lambda sum_, p: F.struct(
            (sum_["words"] + F.greatest(F.lit(0), p["last"] - F.greatest(p["first"] - 1, sum_["last"]))).alias("words"),
            F.greatest(p["last"], sum_["last"]).alias("last")))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return found.select(
        "doc_id",
        F.col("licenses.n_words").alias("n_words"),
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda p: p["first"])).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(passages).alias("labels"),
        F.when(F.size(passages) > 0, covered["words"] / F.col("licenses.n_words")).otherwise(0.0).alias("score"))
