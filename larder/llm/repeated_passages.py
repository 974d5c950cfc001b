"""Removing passages that repeat earlier ones byte for byte, within and across documents.

A passage is repeated where the longest factor that also starts earlier reaches
a given length. Suffixes in sorted order show that: the nearest neighbours that
start earlier, one on each side, hold the longest earlier match.

One sorted order of a whole corpus would need all texts in one place. Every
window of the given length therefore has a key that depends on its bytes alone:
the least hash of the shingles in it. Equal windows have equal keys, so only
windows with a key that occurs twice can repeat. Documents are dealt in blocks.
Each block first finds its own repeats, and only what is new in its block is
compared with other blocks, key by key.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from larder.llm.texts import read_documents, utf8
from larder.session import shared_root

LENGTH = 100
SHINGLE = 24
# A key that more shingles give than this gives way to keys of longer shingles, which more tasks share.
CROWD = 1000
LONG_SHINGLE = 85
# A block is closed after the document that brings it to this many bytes.
BLOCK_BYTES = 1 << 20


# ---------------------------------------------------------------- windows and their keys

def hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes (8 or more) from each place on."""
    found = np.ndarray(len(text) - 7, "<u8", text, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    found ^= found >> np.uint64(32)
    have = 8
    while have < size:
        step = min(have, size - have)
        found = found[:-step] * np.uint64(0xBF58476D1CE4E5B9) + found[step:]
        found ^= found >> np.uint64(29)
        have += step
    return found


def slide(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (least or greatest) of every ``width`` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = best(values[:-step], values[step:])
        have += step
    return values


def window_keys(text: np.ndarray, at: np.ndarray, length: int, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """The least hash of the shingles of each window ``at``, and the hash of each shingle that is the least of some."""
    if not len(at):
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    width = length - shingle + 1
    each = hashes(text, shingle)
    least = slide(np.minimum, each, width)
    known = np.zeros(len(each) + width - 1, np.uint64)
    known[at + width - 1] = least[at]
    return least[at], each[slide(np.maximum, known, width) == each]


def runs(at: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where runs of neighbouring windows with one key start within ``at``, and the end of the last."""
    breaks = (np.diff(at) != 1) | (keys[1:] != keys[:-1])
    return np.concatenate([[0], np.flatnonzero(breaks) + 1, [len(at)]]) if len(at) else np.zeros(1, np.int64)


def whole_windows(ends: np.ndarray, length: int) -> np.ndarray:
    """The places of all windows that lie within one document."""
    starts = np.concatenate([[0], ends[:-1]])
    sizes = np.maximum(ends - starts - length + 1, 0)
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


# ---------------------------------------------------------------- longest previous factors

def dense_ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def earlier_neighbours(places: np.ndarray) -> np.ndarray:
    """For each item, the nearest one before it that is smaller, or -1.

    All items between an item and its candidate are larger. A candidate that is
    larger too is replaced by its own candidate, for all items at once.
    """
    found = np.arange(len(places)) - 1
    open_ = np.flatnonzero(found >= 0)
    while len(open_):
        open_ = open_[places[found[open_]] > places[open_]]
        found[open_] = found[found[open_]]
        open_ = open_[found[open_] >= 0]
    return found


def has_earlier_factor(text: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Which of the windows ``at`` (ascending places) also start at an earlier one of them.

    Suffixes are sorted by their first ``length`` bytes: ranks of 8 bytes give
    those of 16, and so on. The longest previous factor of a suffix is the one
    it shares with the previous or the next smaller place in that order.
    """
    if len(at) < 2:
        return np.zeros(len(at), bool)
    used = np.zeros(len(text) + 1, np.int64)
    np.add.at(used, at, 1)
    np.add.at(used, at + length, -1)
    used = np.cumsum(used[:-1]) > 0
    text, at = text[used], (np.cumsum(used) - 1)[at]  # only the bytes of the windows
    ranks, have = dense_ranks(np.ndarray(len(text) - 7, ">u8", text, strides=(1,)).astype(np.uint64)), 8
    while 2 * have <= length:
        ranks = dense_ranks(ranks[:-have] << 32 | ranks[have:])
        have *= 2
    prefix = ranks[at] << 32 | ranks[at + length - have]
    order = np.argsort(prefix)
    prefix = prefix[order]
    before = earlier_neighbours(order)
    after = len(order) - 1 - earlier_neighbours(order[::-1])[::-1]
    shared = (before >= 0) & (prefix[before] == prefix)
    shared |= (after < len(order)) & (prefix[np.minimum(after, len(order) - 1)] == prefix)
    found = np.empty(len(at), bool)
    found[order] = shared
    return found


# ---------------------------------------------------------------- steps over blocks of documents

def write_blocks(docs: DataFrame, path: str) -> None:
    """Write documents in blocks: their ids in ascending order, where each text ends, and all bytes, compressed."""
    id_type = docs.schema["doc_id"].dataType
    schema = (T.StructType().add("block", "long").add("doc_ids", T.ArrayType(id_type))
              .add("ends", T.ArrayType(T.LongType())).add("packed", "binary"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows, size = TaskContext.get().partitionId() << 32, [], 0

        def block() -> pa.RecordBatch:
            rows.sort(key=lambda row: (row[0] is None, row[0]))
            ids, texts = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([ids], pa.list_(kind)),
                 pa.array([np.cumsum([len(text) for text in texts])]),
                 pa.array([pa.compress(b"".join(texts), "zstd", asbytes=True)])],
                ["block", "doc_ids", "ends", "packed"])

        for batch in batches:
            kind = batch.column(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                rows.append((doc_id, text or b""))
                size += len(rows[-1][1])
                if size >= BLOCK_BYTES:
                    yield block()
                    number, rows, size = number + 1, [], 0
        if rows:
            yield block()

    docs.select("doc_id", "text").mapInArrow(pack, schema).write.parquet(path)


def unpacked(ends: np.ndarray, packed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, int(ends[-1]), "zstd", asbytes=True), np.uint8)


def block_keys(blocks: DataFrame, length: int) -> DataFrame:
    """Every key that a block holds, and how many of its shingles give that key."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.array(row["ends"])
                at = whole_windows(ends, length)
                _, keys = window_keys(unpacked(ends, row["packed"]), at, length, SHINGLE)
                keys, n = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), row["block"])), pa.array(keys.view(np.int64)), pa.array(n)],
                    ["block", "key", "n"])

    return blocks.select("block", "ends", "packed").mapInArrow(find, "block bigint, key bigint, n bigint")


def shared_keys(keys: DataFrame) -> DataFrame:
    """The keys that several blocks hold, per block, and whether they are crowded."""
    same = Window.partitionBy("key")  # one row per block
    return (keys.select("block", "key", F.count("*").over(same).alias("blocks"), F.sum("n").over(same).alias("shingles"))
            .where("blocks > 1").select("block", "key", (F.col("shingles") > CROWD).alias("crowded")))


def new_windows(blocks: DataFrame, shared: DataFrame, length: int) -> DataFrame:
    """Repeats inside each block, and the windows that other blocks must be asked about.

    A row is a run of ``n`` windows from byte ``start`` of its block on. With a
    ``key`` and its ``text``, other blocks may hold it; without, it repeats an
    earlier passage of its own block.
    """
    schema = (T.StructType().add("block", "long").add("doc_id", blocks.schema["doc_ids"].dataType.elementType)
              .add("start", "long").add("n", "long").add("key", "long").add("text", "binary"))

    def find(its: pa.Table, asked: pa.Table) -> pa.Table:
        row = its.to_pylist()[0]
        ends = np.array(row["ends"])
        text, at = unpacked(ends, row["packed"]), whole_windows(ends, length)
        keys, held = window_keys(text, at, length, SHINGLE)
        held, n = np.unique(held, return_counts=True)
        cuts = runs(at, keys)
        sizes, run_keys = np.diff(cuts), keys[cuts[:-1]]
        twice = np.repeat(np.isin(run_keys, held[n > 1]), sizes)
        old = np.zeros(len(at), bool)
        old[twice] = has_earlier_factor(text, at[twice], length)

        asked_keys = asked["key"].to_numpy().view(np.uint64)
        open_ = ~old & np.repeat(np.isin(run_keys, asked_keys), sizes)
        crowded = open_ & np.repeat(np.isin(run_keys, asked_keys[asked["crowded"].to_numpy()]), sizes)
        if crowded.any():
            keys[crowded] = window_keys(text, at[crowded], length, LONG_SHINGLE)[0]
        return pa.concat_tables([
            rows(row, ends, text, at[old], None), rows(row, ends, text, at[open_], keys[open_])])

    def rows(row: dict, ends: np.ndarray, text: np.ndarray, at: np.ndarray, keys: np.ndarray | None) -> pa.Table:
        cuts = runs(at, np.zeros(len(at)) if keys is None else keys)
        starts, n = at[cuts[:-1]], np.diff(cuts)
        columns = {
            "block": np.full(len(starts), row["block"]),
            "doc_id": [row["doc_ids"][i] for i in np.searchsorted(ends, starts, "right").tolist()],
            "start": starts, "n": n}
        if keys is not None:
            columns["key"] = keys[cuts[:-1]].view(np.int64)
            columns["text"] = [text[a:b].tobytes() for a, b in zip(starts.tolist(), (starts + n + length - 1).tolist())]
        kinds = to_arrow_schema(schema)
        return pa.Table.from_arrays(
            [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(len(starts), f.type)
             for f in kinds], schema=kinds)

    return blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(find, schema)


def whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in tables that hold all rows of their keys."""
    waiting, size = [], 0
    for batch in batches:
        keys = batch["key"].to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
        if last and size >= BLOCK_BYTES:
            yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
            waiting, size, batch = [], 0, batch.slice(last)
        waiting.append(batch)
        size += batch.nbytes
    if waiting:
        yield pa.Table.from_batches(waiting)


def repeats_across(windows: DataFrame, length: int) -> DataFrame:
    """The windows of runs with a key that earlier documents hold too, as runs of ``n`` from ``start`` on."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches):
            table = table.sort_by([(name, "ascending") for name in ("doc_id", "block", "start")])
            block, start, n = (table[name].to_numpy() for name in ("block", "start", "n"))
            texts = table["text"].combine_chunks().dictionary_encode()
            first = np.unique(texts.indices.to_numpy(), return_index=True)[1]
            again = np.ones(len(n), bool)
            again[first] = False  # of equal runs, only the first can hold anything new
            yield result(block[again], start[again], n[again])
            # A key whose runs are all equal has nothing left to compare.
            _, kind, n_runs = np.unique(table["key"].to_numpy()[first], return_inverse=True, return_counts=True)
            first = np.sort(first[n_runs[kind] > 1])
            joined = b"".join(text.as_py() for text in table["text"].take(first))
            ends = np.cumsum(n[first] + length - 1)
            at = whole_windows(ends, length)
            at = at[has_earlier_factor(np.frombuffer(joined, np.uint8), at, length)]
            cuts = runs(at, np.zeros(len(at)))
            its = np.searchsorted(ends, at[cuts[:-1]], "right")
            before = ends[its] - n[first][its] - length + 1
            yield result(block[first][its], start[first][its] + at[cuts[:-1]] - before, np.diff(cuts))

    def result(*columns: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["block", "start", "n"])

    return (windows.repartition("key").sortWithinPartitions("key")
            .mapInArrow(find, "block bigint, start bigint, n bigint"))


def without_repeats(blocks: DataFrame, repeats: DataFrame, length: int) -> DataFrame:
    id_type = blocks.schema["doc_ids"].dataType.elementType
    schema = (T.StructType().add("doc_id", id_type).add("n_bytes", "long")
              .add("removed", T.ArrayType(T.StructType().add("start", "long").add("end", "long")))
              .add("kept", "binary"))

    def cut(its: pa.Table, repeated: pa.Table) -> pa.Table:
        row = its.to_pylist()[0]
        ends = np.array(row["ends"])
        text, starts = unpacked(ends, row["packed"]), repeated["start"].to_numpy()
        change = np.zeros(len(text) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + repeated["n"].to_numpy() + length - 1, -1)
        gone, found = np.cumsum(change[:-1]) > 0, []
        for doc_id, start, end in zip(row["doc_ids"], [0, *row["ends"]], row["ends"]):
            edges = np.flatnonzero(np.diff(gone[start:end], prepend=False, append=False)).reshape(-1, 2)
            spans = [{"start": a, "end": b} for a, b in edges.tolist()]
            found.append((doc_id, end - start, spans, text[start:end][~gone[start:end]].tobytes()))
        kinds = to_arrow_schema(schema)
        return pa.Table.from_arrays(
            [pa.array(column, kind.type) for column, kind in zip(zip(*found), kinds)], schema=kinds)

    return blocks.groupBy("block").cogroup(repeats.groupBy("block")).applyInArrow(cut, schema)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller ``doc_id`` or further up in the
    same one. Strings are judged on the texts as they came, may overlap, and
    never cross documents. ``length`` must be more than ``LONG_SHINGLE``.

    Returns per row of ``docs``: ``doc_id``, ``n_bytes``, ``removed`` (start and
    end of each removed run of bytes) and ``kept`` (the other bytes, joined). A
    null text is empty. Rows without an id come last; of rows that share an id,
    any one may come first. Other columns play no part.
    """
    spark = docs.sparkSession
    folder = f"{shared_root(spark)}/repeated-passages-{uuid.uuid4().hex}"
    write_blocks(docs, f"{folder}/blocks")

    def blocks() -> DataFrame:
        return spark.read.parquet(f"{folder}/blocks")

    new_windows(blocks(), shared_keys(block_keys(blocks(), length)), length).write.parquet(
        f"{folder}/windows", compression="zstd")
    windows = spark.read.parquet(f"{folder}/windows")
    inside = windows.where("key IS NULL").select("block", "start", "n")
    across = repeats_across(windows.where("key IS NOT NULL"), length)
    return without_repeats(blocks(), inside.union(across), length)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, how many repeat earlier passages, in how many runs, and a digest of the rest."""
    removed = F.transform("removed", lambda span: span["end"] - span["start"])
    return remove_repeats(read_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", F.aggregate(removed, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
