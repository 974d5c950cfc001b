"""Drawing documents that resemble a target collection, by importance resampling.

Words and runs of words are counted in hashed buckets, once for all documents
and once for the target. A document's weight says how much more likely its
words are in the target; seeded Gumbel noise on the weights turns taking the
highest scores into a random draw without replacement.
"""

from __future__ import annotations

import math
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from larder.llm.texts import read_benchmark, read_documents, with_text_column
from larder.session import shared_root

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024

# What stands between words once A to Z are lower case: ASCII other than digits and letters.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Texts are split in parts of about this many characters; only memory depends on it.
PART_CHARS = 1 << 20
# Features whose bucket a task remembers; a full table is emptied and filled anew.
TABLE_FEATURES = 1_000_000


class Buckets(dict):
    """The bucket of every feature seen so far: the CRC-32 of its UTF-8 bytes modulo the number of buckets."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, feature: str) -> int:
        if len(self) > TABLE_FEATURES:
            self.clear()
        self[feature] = bucket = zlib.crc32(feature.encode("utf-8")) % self.buckets
        return bucket


class Features:
    """Finds the buckets of all runs of 1 to ``longest`` consecutive words of a text."""

    def __init__(self, buckets: int, longest: int):
        self.split = pre_tokenizers.Split(Regex(GAP), "removed")
        self.gap = re.compile(GAP)
        self.longest = longest
        self.table = Buckets(buckets)
        self.kind = np.min_scalar_type(buckets - 1)

    def __call__(self, text: bytes | None) -> tuple[int, bytes]:
        """The number of words, and the bucket of every feature as packed integers."""
        n_words, found = 0, []
        for part, words, known in self.parts((text or b"").lower().decode("utf-8")):
            n_words += len(words) - known
            found.append(np.fromiter(map(self.table.__getitem__, self.windows(part, words, known)), self.kind))
        return n_words, b"".join(buckets.tobytes() for buckets in found)

    def parts(self, text: str) -> Iterator[tuple[str, list, int]]:
        """Parts of a text, their words with offsets, and how many of these the part before had too.

        Every part but the first repeats the last words before it, so that no run is lost.
        """
        start, known = 0, 0
        while True:
            gap = self.gap.search(text, start + PART_CHARS)
            part = text[start:gap.start() if gap else None]
            words = self.split.pre_tokenize_str(part)
            yield part, words, known
            if not gap:
                return
            known = min(self.longest - 1, len(words))
            start = start + words[-known][1][0] if known else gap.end()

    def windows(self, part: str, words: list, known: int) -> Iterator[str]:
        """The features of a part that reach beyond its known words."""
        yield from (word for word, _ in words[known:])
        for n in range(2, self.longest + 1):
            first = max(0, known - n + 1)
            for (_, (start, _)), (_, (_, end)) in zip(words[first:], words[first + n - 1:]):
                yield self.gap.sub(" ", part[start:end])


def with_features(docs: DataFrame, carry: list[str], buckets: int, longest: int) -> DataFrame:
    """The columns ``carry`` and a struct ``features`` of ``n_words`` and the packed ``buckets`` of each text."""
    def start() -> Callable[[list], pa.Array]:
        features = Features(buckets, longest)

        def compute(texts: list) -> pa.Array:
            sizes, packed = zip(*map(features, texts))
            return pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())], ["n_words", "buckets"])

        return compute

    return with_text_column(docs, carry, "features", "struct<n_words: bigint, buckets: binary>", start)


def histogram(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features each bucket holds. Every task adds up its own rows first."""
    kind = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                total += np.bincount(np.frombuffer(packed.as_buffer(), kind), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    rows = (features.select("features.buckets").mapInArrow(count, "bucket bigint, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())  # at most one row per bucket
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of how much more frequent it is in the target, rounded down.

    Every bucket counts once more than it occurs, so that none is empty.
    """
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))))
        for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def gumbel(hashed: int) -> int:
    """A thousand times the Gumbel noise that belongs to 32 hashed bits, rounded down."""
    return math.floor(-1000 * math.log(-math.log((hashed + 0.5) / 4294967296)))


def with_scores(features: DataFrame, gain: np.ndarray, seed: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every row."""
    kind = np.min_scalar_type(len(gain) - 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, n_words, packed, hashed = batch.columns
            found = [np.frombuffer(one.as_buffer(), kind) for one in packed]
            weights = [int(gain[buckets].sum()) for buckets in found]
            scores = [weight + gumbel(bits) for weight, bits in zip(weights, hashed.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [doc_ids, n_words, pa.array(map(len, found), pa.int64()), pa.array(weights, pa.int64()),
                 pa.array(scores, pa.int64())], ["doc_id", "n_words", "n_features", "weight", "score"])

    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    hashed = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long")
    schema = (features.select("doc_id").schema
              .add("n_words", "long").add("n_features", "long").add("weight", "long").add("score", "long"))
    return (features.select("doc_id", "features.n_words", "features.buckets", hashed.alias("hashed"))
            .mapInArrow(score, schema))


def with_ranks(scored: DataFrame, least_words: int, percent: int) -> DataFrame:
    """Adds ``rank``: 1, 2, 3... for the drawn rows in order of falling score, else null.

    Rows are sorted in ranges. A row's rank is its place in its range and the
    number of rows in the ranges before, so no task sees more than its range.
    """
    long_enough = F.col("n_words") >= least_words
    order = [F.desc(long_enough), F.desc("score"), F.asc_nulls_last("doc_id")]
    # The ranges are drawn by sampling, so the sorted rows are kept before places are counted.
    placed = (scored.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("at", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("at", 33)
    parts = placed.groupBy(part.alias("part")).agg(
        F.count("*").alias("n"), F.count_if(long_enough).alias("n_long"))
    # One row per range.
    before = parts.select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"),
        F.floor(F.sum("n_long").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    rank = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + 1
    return (placed.withColumn("part", part).join(before, "part")
            .withColumn("rank", F.when(long_enough & (rank <= F.col("drawn")), rank))
            .drop("at", "part", "before", "drawn"))


def resample(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN,
             least_words: int = LEAST_WORDS, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words so that they resemble ``target``.

    Both tables need a column ``text``, ``docs`` also ``doc_id``; other columns
    play no part. Returns one row per row of ``docs`` with ``doc_id``,
    ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``, which is
    null for rows that are not drawn. A null or empty text has no features and
    weight 0. Equal scores go to the smaller id, rows without an id last; rows
    that share an id are drawn each on its own. Without documents the result is empty,
    and without a target every word is as likely in it as any other.
    """
    spark = docs.sparkSession
    path = f"{shared_root(spark)}/word-buckets-{uuid.uuid4().hex}"
    with_features(docs, ["doc_id"], buckets, longest).write.parquet(path)  # texts are split only once
    features = spark.read.parquet(path)
    gain = gains(histogram(features, buckets), histogram(with_features(target, [], buckets, longest), buckets))
    return with_ranks(with_scores(features, gain, seed), least_words, percent)


def document_target_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its features, weight and score, and its rank if it is drawn to resemble the benchmark."""
    return resample(read_documents(spark, tables_dir), read_benchmark(spark, tables_dir)).select(
        "doc_id", "n_features", "weight", "score", "rank")
