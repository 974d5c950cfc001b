"""Language identification by rank order of frequent character n-grams.

A language's profile lists the most frequent n-grams of its training texts in
order of frequency. A text is profiled the same way and compared with each
language by the out-of-place distance: the sum, over the text's n-grams, of
how far each stands from its place in the language's profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.llm.texts import ROWS_PER_CALL, read_documents, utf8, with_text_column

ORDERS = (1, 2, 3)
PROFILE_LENGTH = 300
UNKNOWN = "und"

# Bytes that separate words: all of ASCII but the letters. They count as one space.
SPACE = 0x20
FOLDED = np.array([
    SPACE if b < 0x41 or 0x5B <= b <= 0x60 or 0x7B <= b < 0x80 else b | 0x20 if b <= 0x5A else b
    for b in range(256)], np.uint8)


def gram_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of ``text``, as numbers, and how often each occurs.

    N-grams are taken over UTF-8 bytes, lower-cased for A to Z, with every run
    of other ASCII characters as one space, and one space at each end. The
    bytes of an n-gram are the digits of its number to base 256.
    """
    letters = FOLDED[np.frombuffer(b" " + text + b" ", np.uint8)]
    letters = letters[np.append(True, (letters[1:] != SPACE) | (letters[:-1] != SPACE))].astype(np.int32)
    grams, numbers = [], np.zeros(len(letters), np.int32)
    for order in range(1, max(ORDERS) + 1):
        numbers = numbers[:len(letters) - order + 1] * 256 + letters[order - 1:]
        if order in ORDERS:
            grams.append(numbers)
    return np.unique(np.concatenate(grams), return_counts=True)


def added(one: tuple | None, other: tuple) -> tuple[np.ndarray, np.ndarray]:
    """The sum of two sets of n-gram counts."""
    if one is None:
        return other
    grams, place = np.unique(np.concatenate([one[0], other[0]]), return_inverse=True)
    counts = np.bincount(place, np.concatenate([one[1], other[1]]), len(grams))
    return grams, counts.astype(np.int64)


def ranked(grams: np.ndarray, counts: np.ndarray, length: int = PROFILE_LENGTH) -> np.ndarray:
    """The ``length`` most frequent n-grams, most frequent first, ties by number."""
    if len(counts) > 4 * length:
        enough = counts >= np.partition(counts, len(counts) - length)[len(counts) - length]
        grams, counts = grams[enough], counts[enough]
    return grams[np.lexsort((grams, -counts))[:length]]


def language_profiles(docs: DataFrame, lang: str = "lang", text: str = "text") -> DataFrame:
    """Per language of the labelled rows of ``docs``: its n-grams by rank (``lang``, ``gram``, ``rank`` from 0).

    All rows with a language and a text are counted. Each task adds up what it
    read before anything is shuffled, so the shuffle holds n-grams, not texts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_CALL):
                part = batch.slice(at, ROWS_PER_CALL)
                langs, texts = part.column(0).to_pylist(), utf8(part.column(1))
                for name in set(langs):
                    joined = b" ".join(t for t, its in zip(texts, langs) if its == name)
                    totals[name] = added(totals.get(name), gram_counts(joined))
        for name, (grams, counts) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(grams)), pa.array(grams, pa.int32()), pa.array(counts, pa.int64())],
                ["lang", "gram", "n"])

    counted = (
        docs.where(docs[lang].isNotNull() & docs[text].isNotNull())
        .select(docs[lang].alias("lang"), docs[text].alias("text"))
        .mapInArrow(count, "lang string, gram int, n bigint")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (
        counted.withColumn("rank", F.row_number().over(by_count) - 1)
        .where(F.col("rank") < PROFILE_LENGTH).select("lang", "gram", "rank"))


class LanguageGuesser:
    """Ranks languages for a text. ``profiles`` maps each language to its n-grams in order of rank."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.langs = sorted(profiles)
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.int32))
        # The place of every known n-gram in every profile; the length of a profile where it is absent.
        self.places = np.full((len(self.grams) + 1, len(self.langs)), PROFILE_LENGTH, np.int32)
        for at, lang in enumerate(self.langs):
            self.places[np.searchsorted(self.grams, profiles[lang]), at] = np.arange(len(profiles[lang]))

    def __call__(self, text: bytes | None) -> tuple[str, float]:
        """The nearest language and a score: 1 for a text in the profile's own order, 0 with nothing in common."""
        if not text or not self.langs or not any(map(str.isalpha, text.decode("utf-8"))):
            return UNKNOWN, 0.0
        own = ranked(*gram_counts(text))
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        at[self.grams[at] != own] = len(self.grams)
        places = self.places[at]
        apart = np.where(places < PROFILE_LENGTH, np.abs(places - np.arange(len(own))[:, None]), PROFILE_LENGTH)
        distance = apart.sum(axis=0)
        best = int(distance.argmin())
        return self.langs[best], 1 - float(distance[best]) / (PROFILE_LENGTH * len(own))


def with_language(docs: DataFrame, profiles: DataFrame, carry: list[str], name: str = "language") -> DataFrame:
    """The columns ``carry`` of ``docs`` and a struct ``name`` of ``lang`` and ``score``.

    A text that is null or has no letter gets the language ``und`` and score 0;
    of equally near languages the first by name wins. ``profiles`` goes to
    every task: it has at most ``PROFILE_LENGTH`` rows per language.
    """
    learned: dict[str, list[int]] = {}
    for row in profiles.orderBy("lang", "rank").collect():
        learned.setdefault(row["lang"], []).append(row["gram"])
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    def start():
        guess = LanguageGuesser(learned)
        return lambda texts: pa.array([dict(zip(("lang", "score"), guess(t))) for t in texts], kind)

    return with_text_column(docs, carry, name, "struct<lang: string, score: double>", start)


def is_held_out(doc_id: Column) -> Column:
    """One document in five, chosen by its id, that the profiles never learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from the labelled documents that are not held out."""
    docs = read_documents(spark, tables_dir)
    profiles = language_profiles(docs.where(~is_held_out(docs["doc_id"])))
    guessed = with_language(docs, profiles, ["doc_id"])
    return guessed.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
        F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))
