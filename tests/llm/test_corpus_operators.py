"""Operators over whole tables against plain Python on small tables made up here."""

import math
import zlib
import random
import re
from collections import Counter

import pytest

from larder.llm import (
    decontamination, near_duplicates, quality_rules,
    )
from larder.operators.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, found string, n_words int"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def shingles(text):
    its = words(text)
    return {tuple(its[i:i + 5]) for i in range(len(its) - 4)} if len(its) > 4 else {tuple(its)} if its else set()


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, edited copies, nulls, repeated rows and a very long text."""
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choices(["ka", "lo", "mi", "ru", "te"], k=3)) for _ in range(n))
    texts = [prose(60) for _ in range(12)]
    for base in texts[:4]:
        for _ in range(6):
            its = base.split()
            for _ in range(rng.randint(0, 3)):
                its[rng.randrange(len(its))] = "new"
            texts.append(" ".join(its))
    texts += ["", None, "  \n", "two words", "Two  WORDS", "a " * 3000, texts[0] + " " + texts[5], texts[7]]
    return [(at, text, "x", "taken", 1) for at, text in enumerate(texts)] + [(3, texts[3], None, None, None), (None, "no id", "x", None, 0)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {row[0]: shingles(row[1]) for row in rows if row[0] is not None}
    group = {at: at for at in sets}
    for _ in sets:
        for a, one in sets.items():
            for b, two in sets.items():
                if one and two and 100 * len(one & two) >= 75 * len(one | two):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        if row["doc_id"] is not None:
            assert (row["n_shingles"], row["component_id"]) == (len(sets[row["doc_id"]]), group[row["doc_id"]])
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert set(ids) == set(group.values()) | {None} and len(ids) == len(set(ids))  # one row of a repeated id


def test_near_duplicates_are_found_among_many_texts_with_a_common_passage(spark):
    rng = random.Random(8)
    some = lambda n: " ".join(str(rng.randrange(10 ** 9)) for _ in range(n))
    passage, texts = some(74), []
    for _ in range(300):
        # Two texts share 76 of 100 shingles, 70 of them with all others.
        ending = some(6)
        texts += [f"{some(12)} {passage} {ending}" for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {at: at - at % 2 for at in range(600)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(at, at + 1) for at in range(40)] + [(90, 80)], "a bigint, b bigint")
    got = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert got == {at: 0 for at in range(1, 41)} | {90: 80}


def test_benchmark_passages_match_all_windows(spark, docs, rows):
    items = [(1, rows[5][1]), (2, " ".join(rows[6][1].split()[10:40])), (3, "few words"), (4, None), (None, "x")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    want = set()
    for doc_id, text, *_ in rows:
        for item_id, wanted in items[:2]:
            its, sought = words(text), words(wanted)
            whole = Counter(tuple(sought[i:i + 5]) for i in range(len(sought) - 4))
            for start in range(max(1, len(its) - len(sought) + 1)):
                part = its[start:start + len(sought)]
                held = Counter(tuple(part[i:i + 5]) for i in range(len(part) - 4))
                both = (held & whole).total()
                if doc_id is not None and both >= 0.75 * (held.total() + whole.total() - both):
                    want.add((doc_id, item_id))
    got = decontamination.benchmark_passages(docs, benchmark).collect()
    assert len(got) == len(want) and {(r["doc_id"], r["item_id"]) for r in got} == want
    assert want


def test_quality_ledger_and_ablation(docs, rows):
    ledger = quality_rules.rule_ledger(docs, ["doc_id"]).cache()
    assert ledger.count() == len(rows)
    report = {r["rule"]: r for r in quality_rules.ablation_report(ledger, quality_rules.PROSE_POLICY).collect()}
    short = sum(len(words(row[1])) < 50 for row in rows)
    assert report["too_few_words"]["n_failed"] == short
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns and all(len(words(r["text"])) >= 50 for r in kept.collect())
