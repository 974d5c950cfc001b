"""Token ids of a corpus in compact files, in order of document id, and reading them back.

The files are Parquet: each row holds one block of the range coder with the
ids of whole documents, and says which documents these are. Spark commits a
task's file only when it is complete, so a lost executor leaves no half-written
block, and every block is checked against its checksum when it is read.
"""

from __future__ import annotations

import os
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from larder.llm.id_coder import decode_block, encode_block
from larder.llm.texts import ROWS_PER_CALL, read_documents, utf8
from larder.session import shared_root

END_ID = 1
# A block is closed after the document that brings it to this many ids.
BLOCK_IDS = 1 << 20
# Words that one task remembers; a full table is emptied and filled anew.
TABLE_WORDS = 1_000_000
WORDS_PER_CALL = 500
# A control character, which no normalization makes of other characters.
MARK = "\x01"

BLOCKS = "part int, at int, doc_ids array<bigint>, sizes array<bigint>, n_ids bigint, block binary"


class IdTable:
    """Encodes texts with a tokenizer whose tokens never hold white space, each distinct word once."""

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.ids: dict[bytes, bytes] = {}
        # The id between two words, where the mark is a single token.
        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.mark = mark[0] if len(mark) == 1 else None

    def add(self, words: list[str]) -> None:
        """Encode ``words`` in one call as a text with a mark after each word, which shows where its ids end."""
        its = self.tokenizer.encode_batch_fast(
            [f" {MARK} ".join([*words, ""])], add_special_tokens=False)[0].ids
        ids = np.array(its, np.uint32)
        ends = np.flatnonzero(ids == self.mark)
        if len(ends) != len(words):  # a word holds the mark, or the mark is no single token
            each = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
            self.ids.update((word.encode(), array("I", one.ids).tobytes()) for word, one in zip(words, each))
            return
        packed, ends = ids.tobytes(), (4 * ends).tolist()
        for word, start, end in zip(words, [0, *(end + 4 for end in ends)], ends):
            self.ids[word.encode()] = packed[start:end]

    def __call__(self, texts: list[bytes | None]) -> list[bytes]:
        """Each text's ids as packed 32-bit integers."""
        if len(self.ids) > TABLE_WORDS:
            self.ids = {}
        rows = [(text or b"").split() for text in texts]
        missing = list(set(chain.from_iterable(rows)).difference(self.ids))
        for at in range(0, len(missing), WORDS_PER_CALL):
            self.add([word.decode("utf-8") for word in missing[at:at + WORDS_PER_CALL]])
        return [b"".join(map(self.ids.__getitem__, words)) for words in rows]


@cache
def id_table(tokenizer_path: str) -> IdTable:
    """The table of this worker process, which its later tasks go on using."""
    return IdTable(tokenizer_path)


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str) -> None:
    """Write the ids of every row's whole text to ``path``, each text followed by ``END_ID``.

    Rows are ordered by ``doc_id``, those without an id first. A null text has
    only the end id.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part = id_table(tokenizer_path), TaskContext.get().partitionId()
        end, at, doc_ids, waiting, size = np.uint32(END_ID).tobytes(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            sizes = [len(ids) // 4 for ids in waiting]
            coded = encode_block(np.frombuffer(b"".join(waiting), np.uint32))
            values = part, at, doc_ids, sizes, sum(sizes), coded
            kinds = pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary()
            return pa.RecordBatch.from_arrays(
                [pa.array([value], kind) for value, kind in zip(values, kinds)],
                ["part", "at", "doc_ids", "sizes", "n_ids", "block"])

        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_PER_CALL):
                rows = batch.slice(first, ROWS_PER_CALL)
                for doc_id, ids in zip(rows.column(0).to_pylist(), table(utf8(rows.column(1)))):
                    doc_ids.append(doc_id)
                    waiting.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= BLOCK_IDS:
                        yield block()
                        at, doc_ids, waiting, size = at + 1, [], [], 0
        if waiting:
            yield block()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, BLOCKS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of written files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, sizes, start, block = (column[row].as_py() for column in batch.columns)
                ids = decode_block(block).view(np.int32)
                ends = np.cumsum([0, *sizes])
                for first in range(0, len(doc_ids), ROWS_PER_CALL):
                    its = ends[first:first + ROWS_PER_CALL + 1]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(doc_ids[first:first + ROWS_PER_CALL], pa.int64()),
                        pa.array(start + its[:-1], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(its - its[0], pa.int32()), pa.array(ids[its[0]:its[-1]]))],
                        ["doc_id", "start", "ids"])

    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per written part, so this window is as short as the list of files.
    parts = (
        blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
        .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before")))
    earlier = Window.partitionBy("part").orderBy("at")
    starts = (
        blocks.select("part", "at", (F.sum("n_ids").over(earlier) - F.col("n_ids")).alias("inside"))
        .join(parts, "part").select("part", "at", (F.col("before") + F.col("inside")).alias("start")))
    return (
        blocks.join(starts, ["part", "at"]).select("doc_ids", "sizes", "start", "block")
        .mapInArrow(decode, "doc_id bigint, start bigint, ids array<int>"))


def checksum(ids: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of each document's ids as little-endian 32-bit integers."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            packed = lists.values.to_numpy().astype("<i4").tobytes()
            ends = lists.offsets.to_numpy()
            sums = [zlib.crc32(packed[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return ids.mapInArrow(digest, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents' token ids to files in the shared folder; per document what reading them back gives."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = f"{shared_root(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(read_documents(spark, tables_dir), tokenizer_path, path)
    return checksum(read_token_files(spark, path))
