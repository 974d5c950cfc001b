"""Benchmark passages in documents, by SimHash fingerprints of item-sized windows.

A window is as long as the benchmark item it may hold. Its fingerprint and the
item's are cut into one block more than the search radius, so any two
fingerprints within the radius agree in at least one block; joining on blocks
finds them all. Each candidate is confirmed by the weighted Jaccard similarity
of the five-word shingles, where a shingle weighs as often as it occurs.

Only windows that can reach that similarity are fingerprinted. An item and a
similar window share three quarters of the item's shingles, so a window that
holds none of any ``n // 4 + 1`` of the item's ``n`` shingles is ruled out.

Everything here is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.texts import read_benchmark, read_documents

SHINGLE_WORDS = 5
SIMILAR = 0.75
# Two texts at the least similarity differ in 11 of 64 bits on average, with a
# deviation of 3; the radius lies four deviations above.
RADIUS = 23
WHITE_SPACE = " \t\n\x0b\f\r"


def with_shingles(texts: DataFrame, id_column: str, text: str = "text") -> DataFrame:
    """``id_column`` and ``shingles``, the numbers of a text's five-word shingles in order of position.

    Letter case is ignored. Null texts and texts under five words have null.
    """
    words = texts.select(
        texts[id_column], F.split(F.btrim(F.lower(texts[text]), F.lit(WHITE_SPACE)), "[ \\t-\\r]+").alias("words"))
    numbers = F.transform(F.sequence(F.lit(0), F.size("words") - SHINGLE_WORDS), lambda i: F.xxhash64(
        *(F.get("words", i + k) for k in range(SHINGLE_WORDS))))
    return words.select(id_column, F.when(F.size("words") >= SHINGLE_WORDS, numbers).alias("shingles"))


def fingerprint(shingles: str) -> Column:
    """The 64-bit SimHash of an array of shingle numbers: each bit as most of the numbers have it."""
    return F.expr(f"""
        aggregate(sequence(0, 63), 0L, (bits, at) -> bits | shiftleft(
            if(2 * size(filter({shingles}, s -> (shiftright(s, at) & 1L) = 1L)) > size({shingles}), 1L, 0L), at))""")


def blocks(bits: str) -> Column:
    """The ``RADIUS + 1`` blocks of a fingerprint, each a number that also tells which block it is."""
    n = RADIUS + 1
    edges = [64 * k // n for k in range(n + 1)]
    return F.array(*(
        F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << high - low) - 1)) + F.lit(16 * k)
        for k, (low, high) in enumerate(zip(edges, edges[1:]))))


def similarity(a: str, b: str) -> Column:
    """Weighted Jaccard similarity of two arrays of shingle numbers."""
    shared = f"""
        aggregate(array_distinct({a}), 0, (sum, s) -> sum + least(
            size(filter({a}, x -> x = s)), size(filter({b}, x -> x = s))))"""
    return F.expr(f"({shared}) / (size({a}) + size({b}) - ({shared}))")


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents hold which benchmark items: one row per ``doc_id`` and ``item_id``.

    ``similarity`` is that of the best window and ``first_word`` where it
    starts, from 0. Items under five words cannot be found. Rows without an id
    or a text are passed over; repeated rows count once.
    """
    items = (
        with_shingles(benchmark.where("item_id is not null"), "item_id").distinct().checkpoint()
        .where("shingles is not null")
        .select("item_id", F.size("shingles").alias("length"), F.col("shingles").alias("wanted"))
        .withColumn("item_bits", fingerprint("wanted")))
    shingled = with_shingles(docs.where("doc_id is not null"), "doc_id")

    marks = (
        items.select("length", F.expr(
            "explode(slice(array_sort(transform(wanted, (s, i) -> struct(s, i))), 1, length div 4 + 1))").alias("mark"))
        .select("length", F.col("mark.s").alias("shingle"), F.col("mark.i").alias("offset")).distinct())
    # The outer form keeps Spark from filtering on the shingles, for which it would compute them twice.
    places = shingled.select("doc_id", F.posexplode_outer("shingles").alias("place", "shingle"))
    starts = (
        places.join(marks, "shingle")
        .select("doc_id", "length", F.greatest(F.col("place") - F.col("offset"), F.lit(0)).alias("start")).distinct()
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("windows")).checkpoint())
    windows = (
        shingled.join(starts, "doc_id").select("doc_id", "shingles", F.explode("windows").alias("w"))
        .select("doc_id", F.col("w.start").alias("start"), F.col("w.length").alias("length"),
                F.expr("slice(shingles, w.start + 1, w.length)").alias("held"))
        .withColumn("bits", fingerprint("held")).checkpoint())

    near = (
        windows.select("length", "bits").distinct().withColumn("block", F.explode(blocks("bits")))
        .join(items.select("length", "item_id", "item_bits", "wanted", F.explode(blocks("item_bits")).alias("block")),
              ["length", "block"])
        .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS)
        .select("length", "bits", "item_id", "wanted").distinct())
    return (
        windows.join(near, ["length", "bits"])
        .select("doc_id", "item_id", "start", similarity("held", "wanted").alias("similarity"))
        .where(F.col("similarity") >= SIMILAR)
        .groupBy("doc_id", "item_id")
        .agg(F.max("similarity").alias("similarity"),
             F.max_by("start", F.struct("similarity", -F.col("start"))).cast("long").alias("first_word")))


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, exactly or nearly."""
    return benchmark_passages(read_documents(spark, tables_dir), read_benchmark(spark, tables_dir))


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without an id stay."""
    leaking = benchmark_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaking, "doc_id", "left_anti").select(*docs.columns)
