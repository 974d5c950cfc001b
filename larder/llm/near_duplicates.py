"""Near-duplicate documents by circulant MinHash, banding and exact verification.

A signature has 128 coordinates, but only two permutations: the first spreads
the shingles over a ring, the second gives every place of the ring a rank, and
coordinate k is the smallest rank met when the ring is turned by k places.
Documents that agree in all rows of a band become candidates, and each
candidate pair is confirmed on the full shingle sets.

Exact copies are folded into one representative first. Within a bucket of
equal bands, members are first compared with a central member, not with each
other, so large groups are linked by work that grows with their size. A text
starts with its few largest buckets: they join most groups, and the other
buckets then only bring together what is still apart. What is in different
groups after that is compared pair by pair. For that, crowded buckets are split
by the rare shingles that two similar texts must share, so texts that only have
a common passage do not all meet each other.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.components import connected_components
from larder.llm.shingles import Shingler, mixed
from larder.llm.texts import ROWS_PER_CALL, read_documents, with_text_column

RING = 1 << 20
BANDS, ROWS = 32, 4
SIMILAR = 0.75
# Buckets with more members are split by rare shingles before members meet pair by pair.
CROWD = 32
# Each text first meets the central members of this many of its buckets, the largest ones.
FIRST_BUCKETS = 3
# Shingles are counted in this many slots to tell common ones from rare ones.
SLOTS = 1 << 18


@functools.cache
def ring_ranks() -> np.ndarray:
    """Row i holds the ranks met from place i of the ring onwards, one for each coordinate."""
    ranks = np.random.Generator(np.random.PCG64(20)).permutation(RING).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.append(ranks, ranks[:BANDS * ROWS - 1]), BANDS * ROWS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The circulant MinHash signature of a set of shingle numbers."""
    places = np.unique(mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(44)).astype(np.int64)
    lowest = np.full(BANDS * ROWS, RING, np.uint32)
    for at in range(0, len(places), 4096):
        np.minimum(lowest, ring_ranks()[places[at:at + 4096]].min(axis=0), out=lowest)
    return lowest


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One number per band; equal for two sets if the band's rows agree."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in signature(shingles).reshape(BANDS, ROWS).T.astype(np.uint64):
        keys = mixed(keys * np.uint64(RING) + row)
    return keys.view(np.int64)


def with_signatures(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: the size of its shingle set, two numbers that identify the set, and its band keys."""
    kind = pa.struct([("n", pa.int64()), ("x", pa.int64()), ("y", pa.int64()), ("keys", pa.list_(pa.int64()))])

    def start():
        shingler = Shingler()

        def row(shingles: np.ndarray) -> dict:
            if not len(shingles):
                return {"n": 0, "x": None, "y": None, "keys": []}
            both = [shingles.sum(dtype=np.uint64), mixed(shingles).sum(dtype=np.uint64)]
            x, y = np.array(both, np.uint64).view(np.int64).tolist()
            return {"n": len(shingles), "x": x, "y": y, "keys": band_keys(shingles)}

        return lambda texts: pa.array(map(row, shingler(texts)), kind)

    return with_text_column(
        docs, ["doc_id"], "set", "struct<n: bigint, x: bigint, y: bigint, keys: array<bigint>>", start
    ).select("doc_id", "set.*")


def with_shingles(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and its sorted shingle numbers, packed."""
    def start():
        shingler = Shingler()
        return lambda texts: pa.array([s.tobytes() for s in shingler(texts)], pa.binary())

    return with_text_column(docs, ["doc_id"], "shingles", "binary", start)


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of ``pairs`` (``a``, ``b``) whose full shingle sets are similar enough."""
    def confirm(batches):
        for batch in batches:
            a, b = (batch.column(i).to_pylist() for i in (2, 3))
            yield batch.select([0, 1]).filter(pa.array([are_similar(x, y) for x, y in zip(a, b)], pa.bool_()))

    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("s"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("t"))
    # Many pairs share their ``b``; its set then repeats in neighbouring rows, which a shuffle compresses well.
    return pairs.join(two, "b").join(one, "a").select("a", "b", "s", "t").mapInArrow(confirm, "a bigint, b bigint")


def are_similar(a: bytes, b: bytes) -> bool:
    one, two = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    if len(one) > len(two):
        one, two = two, one
    both = int((two[np.minimum(np.searchsorted(two, one), len(two) - 1)] == one).sum())
    return both >= SIMILAR * (len(one) + len(two) - both)


def slots_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(SLOTS - 1)).astype(np.int64)


def slot_counts(sets: DataFrame) -> np.ndarray:
    """How many shingles of all ``sets`` fall into each slot; its size does not depend on the data."""
    def count(batches):
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            shingles = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)
            counts += np.bincount(slots_of(shingles), minlength=SLOTS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["slot", "n"])

    table = sets.select("shingles").mapInArrow(count, "slot int, n bigint").groupBy("slot").agg(
        F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, np.int64)
    counts[table["slot"].to_numpy()] = table["n"].to_numpy()
    return counts


def rare_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Per row of ``members`` (``doc_id``, ``n``, ``group``): a row for each ``key`` by which it meets similar ones.

    All texts put their shingles in the same order, those of the emptiest slots
    first, and ``at`` is a shingle's place. Two similar texts always share one
    among the first quarter of each, whatever the order, so later ones are left
    out. The slots only see to it that common passages come last.
    """
    sets = sets.join(members.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "shingles").checkpoint()
    counts = sets.sparkSession.sparkContext.broadcast(slot_counts(sets))

    def first_quarter(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_CALL):
                part = batch.slice(at, ROWS_PER_CALL)
                keys, places = [], []
                for packed in part.column(1).to_pylist():
                    shingles = np.frombuffer(packed, np.uint64)
                    having = counts.value[slots_of(shingles)]
                    order = np.lexsort((shingles, having))[:len(shingles) - math.ceil(SIMILAR * len(shingles)) + 1]
                    # No other text has a shingle that is alone in its slot.
                    order, place = order[having[order] > 1], np.flatnonzero(having[order] > 1) + 1
                    keys.append(shingles[order].view(np.int64))
                    places.append(place)
                rows = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)), pa.array(np.concatenate(keys)),
                     pa.array(np.concatenate(places).astype(np.int32))], ["doc_id", "key", "at"])

    return (
        sets.mapInArrow(first_quarter, "doc_id bigint, key bigint, at int").join(members, "doc_id")
        .select("key", "doc_id", "n", "group", "at").checkpoint())


def pairs_across_groups(rows: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of different groups that share a ``key`` and can be similar.

    Of two such members at least one is outside the key's largest group, so
    the members of that group do not meet each other. ``at`` is the key's place
    in the member's order: the first key that two members share leaves only
    what follows it to be shared.
    """
    largest = (
        rows.groupBy("key", "group").agg(F.count(F.lit(1)).alias("size"))
        .groupBy("key").agg(F.max(F.struct("size", "group"))["group"].alias("largest"), F.count(F.lit(1)).alias("groups"))
        .where("groups > 1").drop("groups"))
    every = rows.join(largest, "key")
    one, two = every.where("group <> largest").alias("one"), every.alias("two")
    left = F.expr("least(one.n - one.at, two.n - two.at) + 1")
    return (
        one.join(two, (F.col("one.key") == F.col("two.key")) & F.expr(
            "one.group <> two.group and (two.group = two.largest or one.doc_id < two.doc_id)")
            & ((1 + SIMILAR) * left >= SIMILAR * (F.col("one.n") + F.col("two.n"))))
        .select(F.least("one.doc_id", "two.doc_id").alias("a"), F.greatest("one.doc_id", "two.doc_id").alias("b"))
        .distinct())


def remaining_pairs(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of ``rows`` (``key``, ``doc_id``, ``n``, ``group``) that share a key, can be similar and are not linked."""
    sizes = rows.groupBy("key").agg(
        F.count(F.lit(1)).alias("size"), (F.min("group") < F.max("group")).alias("is_open")).where("is_open")
    rows = rows.join(sizes, "key").select("key", "doc_id", "n", "group", F.lit(1).alias("at"), "size").checkpoint()
    crowded = rows.where(F.col("size") > CROWD).select("doc_id", "n", "group").distinct().checkpoint()
    rows = rows.where(F.col("size") <= CROWD).drop("size")
    return pairs_across_groups(rows if crowded.isEmpty() else rows.union(rare_shingles(crowded, sets)))


def buckets_of(texts: DataFrame) -> DataFrame:
    """The buckets that rows of ``texts`` (``doc_id``, ``n``, ``keys``) share with others: a row per text and ``key``.

    ``met`` is how often a text meets others in all its buckets, and ``place``
    orders a text's buckets from the largest down.
    """
    members = texts.select("doc_id", "n", F.explode("keys").alias("key"))
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return (
        members.join(sizes, "key").groupBy("doc_id", "n")
        .agg(F.sort_array(F.collect_set(F.struct("size", "key")), asc=False).alias("own"))
        .select("doc_id", "n", F.expr("aggregate(own.size, 0L, (x, y) -> x + y)").alias("met"),
                F.posexplode("own").alias("place", "bucket"))
        .select("bucket.key", "doc_id", "n", "met", "place"))


def with_groups(rows: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``rows`` with the ``group`` of each ``doc_id``, which is the id itself before it is linked."""
    rows = rows.drop("group")
    if groups is None:
        return rows.withColumn("group", F.col("doc_id"))
    groups = groups.withColumnsRenamed({"id": "doc_id", "component": "group"})
    return rows.join(groups, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))


def merged_groups(groups: DataFrame | None, links: DataFrame) -> DataFrame:
    """``groups`` after adding ``links``.

    Where one ``a`` is linked with several ``b``, these are linked with the
    smallest of them instead, which joins the same texts by far fewer links.
    """
    lowest = links.groupBy("a").agg(F.min("b").alias("m"))
    links = lowest.select("a", F.col("m").alias("b")).union(
        links.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
    if groups is not None:
        links = links.union(groups.select(F.col("id").alias("a"), F.col("component").alias("b")))
    return connected_components(links)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id it is linked to.

    Links join texts whose sets of five-word shingles have a Jaccard similarity
    of at least ``SIMILAR``. Texts that are null or have no words, and rows
    without an id, are linked with nothing. Rows that repeat an id count as
    copies of one document.
    """
    signed = with_signatures(docs).checkpoint()
    usable = signed.where("doc_id is not null and n > 0")
    copies = usable.groupBy("x", "y").agg(F.min("doc_id").alias("first"))
    firsts = copies.select(F.col("first").alias("doc_id")).distinct()
    buckets = buckets_of(usable.join(firsts, "doc_id", "left_semi")).checkpoint()
    sets = with_shingles(docs.join(buckets.select("doc_id").distinct(), "doc_id", "left_semi")).checkpoint()

    groups, tested = None, None
    for n_buckets in (FIRST_BUCKETS, BANDS):
        rows = with_groups(buckets.where(F.col("place") < n_buckets), groups)
        # The most central member of each bucket that still holds different groups.
        hubs = rows.groupBy("key").agg(
            F.max(F.struct("met", "doc_id", "n", "group")).alias("hub"),
            (F.min("group") < F.max("group")).alias("is_open")).where("is_open")
        pairs = (
            rows.join(hubs, "key").where(f"group <> hub.group and least(n, hub.n) >= {SIMILAR} * greatest(n, hub.n)")
            .select(F.col("doc_id").alias("a"), F.col("hub.doc_id").alias("b")).distinct())
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = pairs.checkpoint()
        tested = pairs if tested is None else tested.union(pairs)
        found = similar_pairs(pairs, sets).checkpoint()
        if not found.isEmpty():
            groups = merged_groups(groups, found)

    # Members that are linked with different central ones, or with none, have not all met.
    both_ways = tested.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    pairs = remaining_pairs(with_groups(buckets, groups), sets).join(both_ways, ["a", "b"], "left_anti")
    found = similar_pairs(pairs.checkpoint(), sets).checkpoint()
    if not found.isEmpty():
        groups = merged_groups(groups, found)

    grouped = signed.join(copies, ["x", "y"], "left")
    if groups is not None:
        grouped = grouped.join(groups, grouped["first"] == groups["id"], "left")
    else:
        grouped = grouped.withColumn("component", F.lit(None).cast("long"))
    return grouped.select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.coalesce("component", "first", "doc_id").alias("component_id"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's near-duplicate group; the document with the smallest id of a group is kept."""
    groups = near_duplicate_groups(read_documents(spark, tables_dir))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group; rows that are linked with nothing stay.

    Rows that repeat an id are versions of one document, so one of them stays at most.
    """
    dropped = near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    # Only rows with a repeated id are compared, so other texts stay where they are.
    repeated = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where(
        "doc_id IS NOT NULL AND n > 1").select("doc_id")
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(
        kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))
