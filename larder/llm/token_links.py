"""Links between the tokens of two tokenizers that stand for the same characters.

Both tokenizers cut a text into tokens; where two tokens end at the same byte,
both sequences are cut, and all tokens between two cuts are linked. Postings
say for every pair of linked ids which documents hold it: one compressed bitmap
per pair and block of documents, and further bitmaps, the multiplicity planes,
for pairs that a document links more than once. Counting bits gives the number
of documents of each pair, and the same postings carry that number back to the
documents.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from larder.llm.texts import ROWS_PER_CALL, read_documents, utf8
from larder.session import shared_root

# A block is closed after the text that brings it to this many words, or to as many documents as 16 bits number.
BLOCK_WORDS = 1 << 20
DOC_BITS = 16
BLOCK_DOCS = 1 << DOC_BITS
# Bits for an id within a pair.
ID_BITS = 24
# Characters of words that one task remembers; a full table is emptied and filled anew after a block.
TABLE_CHARS = 20_000_000

# Neither tokenizer has a token that crosses such a place: a space between a character that
# is no space and one that is no white space.
WORD_START = re.compile(r"(?<=[^ ]) (?=[^\s\u180e])")
NO_START = re.compile(r"[\s\u180e]|\Z")


def byte_of_symbol() -> dict[str, int]:
    """The byte behind each symbol of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + at): byte for at, byte in enumerate(others)}


class ByteTokens:
    """A byte-level tokenizer; special tokens inside a text are plain text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        symbols = byte_of_symbol()
        self.bytes = {
            i: bytes(symbols[c] for c in token) if all(c in symbols for c in token) else token.encode()
            for token, i in self.tokenizer.get_vocab().items()}

    def __call__(self, words: list[str]) -> list[list[int]]:
        found = self.tokenizer.encode_batch_fast([" " + word for word in words], add_special_tokens=False)
        return [one.ids for one in found]


class PieceTokens:
    """A SentencePiece model, which puts a space before each text itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = {i: self.piece_bytes(i) for i in range(self.model.get_piece_size())}

    def piece_bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def __call__(self, words: list[str]) -> list[list[int]]:
        return self.model.encode(words, num_threads=1)


def groups(a_ids: list[int], a_bytes: list[bytes], b_ids: list[int], b_bytes: list[bytes]
           ) -> Iterator[tuple[list[int], list[int]]]:
    """The ids of both sides between two places where tokens of both end; both sides stand for the same bytes."""
    a = b = 0
    while a < len(a_ids):
        first_a, first_b = a, b
        ahead = len(a_bytes[a]) - len(b_bytes[b])
        a, b = a + 1, b + 1
        while ahead:
            if ahead < 0:
                ahead += len(a_bytes[a])
                a += 1
            else:
                ahead -= len(b_bytes[b])
                b += 1
        yield a_ids[first_a:a], b_ids[first_b:b]


class LinkedWords:
    """The groups and links of every distinct word seen so far, as numbered entries."""

    def __init__(self, a: ByteTokens, b: PieceTokens):
        self.a, self.b = a, b
        self.clear()

    def clear(self) -> None:
        self.chars = 0
        self.at: dict[str, int] = {}
        self.groups: list[str] = []  # as text
        # Per word: tokens of both sides, groups, links, whether its tokens stand for other
        # bytes than the word, and whether no word can start like this.
        self.numbers = array("q")
        # The linked pairs of all words, how often each word links them, and where each word's pairs start.
        self.pairs, self.times, self.starts = array("Q"), array("q"), array("q", [0])

    def add(self, words: list[str]) -> None:
        for word, a_ids, b_ids in zip(words, self.a(words), self.b(words)):
            text = b" " + word.encode()
            a_bytes = [self.a.bytes[i] for i in a_ids]
            b_bytes = [self.b.bytes[i] for i in b_ids]
            changed = b"".join(a_bytes) != text or b"".join(b_bytes) != text
            n_links, shown, links = 0, [], {}
            for a, b in () if changed else groups(a_ids, a_bytes, b_ids, b_bytes):
                n_links += len(a) * len(b)
                shown.append(f"{a[0] if len(a) == 1 else ','.join(map(str, a))}|"
                             f"{b[0] if len(b) == 1 else ','.join(map(str, b))}")
                for x in a:
                    for y in b:
                        pair = x << ID_BITS | y
                        links[pair] = links.get(pair, 0) + 1
            self.at[word] = len(self.at)
            self.groups.append(";".join(shown))
            self.numbers.extend((len(a_ids), len(b_ids), len(shown), n_links, changed, NO_START.match(word) is not None))
            self.pairs.extend(links)
            self.times.extend(links.values())
            self.starts.append(len(self.pairs))
            self.chars += len(word)

    def entries(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the entries of some words, and what the entries say."""
        self.add(list({word: None for word in words if word not in self.at}))
        found = np.fromiter(map(self.at.__getitem__, words), np.int64, len(words))
        return found, np.frombuffer(self.numbers, np.int64).reshape(-1, 6)[found]

    def __call__(self, text: str) -> tuple[np.ndarray, list[int]]:
        """The entries of a text's words, and the sums of tokens of both sides, groups and links.

        A text whose tokens stand for other bytes has no entries.
        """
        if text:
            found, numbers = self.entries(text.split(" "))
            if numbers[:, 5].any():  # unusual white space
                first, *others = WORD_START.split(" " + text)
                found, numbers = self.entries([first[1:], *others])
            if not numbers[:, 4].any():
                return found, numbers[:, :4].sum(0).tolist()
        return np.empty(0, np.int64), [0, 0, 0, 0]

    def digest(self, found: np.ndarray) -> str:
        """The SHA-256 of a text's groups; empty without any."""
        if not len(found):
            return ""
        return hashlib.sha256(";".join(map(self.groups.__getitem__, found.tolist())).encode()).hexdigest()

    def postings(self, docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs, documents by place in the block and links between them, in order of pair and document."""
        # Each distinct word of a document is looked up once.
        n = len(self.at)
        doc = np.repeat(np.arange(len(docs)), [len(found) for found in docs])
        words, times = np.unique(doc * n + np.concatenate(docs), return_counts=True)
        doc, word = np.divmod(words, n)
        starts = np.array(self.starts)
        first, sizes = starts[word], np.diff(starts)[word]
        at = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
        pair, links = np.array(self.pairs)[at], np.array(self.times)[at] * np.repeat(times, sizes)
        key = pair << np.uint64(DOC_BITS) | np.repeat(doc, sizes).astype(np.uint64)
        order = np.argsort(key)
        key = key[order]
        new = np.flatnonzero(np.diff(key, prepend=~key[:1]))
        links = np.add.reduceat(links[order], new) if len(new) else links
        key = key[new]
        return key >> np.uint64(DOC_BITS), (key & np.uint64(BLOCK_DOCS - 1)).astype(np.int64), links


def bitmaps(pair: np.ndarray, doc: np.ndarray, n_docs: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Each pair's compressed bitmap of documents, and how many bits are set in it.

    Places of set bits take 16 bits each. Where these would be no shorter than
    the bitmap itself, that is kept, so the length tells the two apart.
    """
    starts = np.flatnonzero(np.diff(pair, prepend=~pair[:1]))
    stops = np.append(starts[1:], len(pair))
    packed, size = doc.astype("<u2").tobytes(), -(-n_docs // 8)
    found = []
    for start, stop in zip(starts.tolist(), stops.tolist()):
        if 2 * (stop - start) < size:
            found.append(packed[2 * start:2 * stop])
        else:
            bits = np.zeros(8 * size, bool)
            bits[doc[start:stop]] = True
            found.append(np.packbits(bits).tobytes())
    return pair[starts].astype(np.int64), stops - starts, found


def add_up(column: pa.Array, weights: np.ndarray, n_docs: int) -> np.ndarray:
    """Per document of a block, the sum of the weights of the bitmaps that hold it, for each row of ``weights``."""
    total, size = np.zeros((len(weights), n_docs), np.int64), -(-n_docs // 8)
    packed = column.to_pylist()
    lengths = np.fromiter(map(len, packed), np.int64, len(packed))
    places = np.frombuffer(b"".join(one for one in packed if len(one) < size), "<u2")
    sparse = lengths < size
    for sums, weight in zip(total, weights):
        # Sums stay far below 2 ** 53, so doubles hold them exactly.
        sums += np.bincount(places, np.repeat(weight[sparse], lengths[sparse] // 2), n_docs).astype(np.int64)
    for at in np.flatnonzero(~sparse).tolist():
        held = np.unpackbits(np.frombuffer(packed[at], np.uint8), count=n_docs).astype(bool)
        total[:, held] += weights[:, at:at + 1]
    return total


def link_blocks(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Documents and postings, one row each, in blocks of documents.

    A row has either ``doc`` or ``posting``. A posting is a pair of ids, a
    plane, and how many documents of the block it holds, with their bitmap.
    Plane 0 holds the documents that link the pair. Plane p holds those whose
    number of further links has bit p - 1 set.
    """
    doc_type = (T.StructType().add("at", "integer").add("doc_id", docs.schema["doc_id"].dataType)
                .add("n_a", "long").add("n_b", "long").add("n_groups", "long").add("n_links", "long")
                .add("groups_sha256", "string"))
    posting_type = T.StructType.fromDDL("a bigint, b bigint, plane int, n bigint, docs binary")
    schema = (T.StructType().add("block", "long").add("n_docs", "integer")
              .add("doc", doc_type).add("posting", posting_type))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = to_arrow_schema(schema)
        linked = LinkedWords(ByteTokens(a_path), PieceTokens(b_path))
        number, rows, entries, size = TaskContext.get().partitionId() << 32, [], [], 0

        def record(name: str, columns: list) -> pa.RecordBatch:
            kind, n = kinds.field(name).type, len(columns[0])
            its = pa.StructArray.from_arrays(
                [pa.array(column, field.type) for column, field in zip(columns, kind)], fields=list(kind))
            other = pa.nulls(n, kinds.field("posting" if name == "doc" else "doc").type)
            block = pa.array(np.full(n, number)), pa.array(np.full(n, len(rows), np.int32))
            return pa.RecordBatch.from_arrays(
                [*block, *((its, other) if name == "doc" else (other, its))], schema=kinds)

        def block() -> Iterator[pa.RecordBatch]:
            yield record("doc", [range(len(rows)), *zip(*rows)])
            pair, doc, links = linked.postings(entries)
            plane, held, further = 0, np.ones(len(pair), bool), links - 1
            while held.any() or further.any():
                its, n, packed = bitmaps(pair[held], doc[held], len(rows))
                yield record("posting", [its >> ID_BITS, its & (1 << ID_BITS) - 1, [plane] * len(its), n, packed])
                plane, held, further = plane + 1, further & 1 == 1, further >> 1

        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_PER_CALL):
                part = batch.slice(first, ROWS_PER_CALL)
                for doc_id, text in zip(part.column(0).to_pylist(), utf8(part.column(1))):
                    found, numbers = linked((text or b"").decode("utf-8"))
                    rows.append((doc_id, *numbers, linked.digest(found)))
                    entries.append(found)
                    size += len(found)
                    if size >= BLOCK_WORDS or len(rows) == BLOCK_DOCS:
                        yield from block()
                        number, rows, entries, size = number + 1, [], [], 0
                        if linked.chars > TABLE_CHARS:
                            linked.clear()
        if rows:
            yield from block()

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pair_counts(postings: DataFrame) -> DataFrame:
    """Per pair of ids, the number of documents that link it and whether no pair of its first id has more."""
    counts = postings.where("plane = 0").groupBy("a", "b").agg(F.sum("n").alias("count"))
    best = F.max("count").over(Window.partitionBy("a"))  # at most as many rows as the second tokenizer has ids
    return counts.select("a", "b", "count", (F.col("count") == best).cast("long").alias("best"))


def align_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Per row of ``docs``, how its tokens of two tokenizers are linked and how common these links are.

    ``a_path`` names a byte-level tokenizer file, which reads a space and the
    text, ``b_path`` a SentencePiece model. Returns ``doc_id``, the tokens of
    both sides ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links
    whose pair no other pair of the same first id beats in documents),
    ``count_sum`` (documents of the pair, over all links) and ``groups_sha256``.

    A text that is null, empty or not what its tokens stand for has zeros and
    an empty digest. Rows that repeat an id count as documents of their own.
    """
    path = f"{shared_root(docs.sparkSession)}/token-links-{uuid.uuid4().hex}"
    link_blocks(docs, a_path, b_path).write.parquet(path)  # texts are encoded only once
    entries, postings = (docs.sparkSession.read.parquet(path) for _ in range(2))
    postings = postings.where("posting IS NOT NULL").select("block", "posting.*")
    scored = postings.join(pair_counts(postings), ["a", "b"]).select("block", "plane", "docs", "count", "best")
    entries = entries.where("doc IS NOT NULL").select("block", "n_docs", "doc.*")
    schema = entries.drop("block", "n_docs", "at", "groups_sha256").schema.add(
        "n_best", "long").add("count_sum", "long").add("groups_sha256", "string")

    def score(its: pa.Table, found: pa.Table) -> pa.Table:
        its = its.sort_by("at")
        # A bitmap of plane 0 stands for one link, one of plane p for 2 ** (p - 1) links.
        links = 1 << np.maximum(found["plane"].to_numpy() - 1, 0).astype(np.int64)
        weights = np.stack([links * found[name].to_numpy() for name in ("best", "count")])
        n_best, count_sum = add_up(found["docs"], weights, its.num_rows)
        columns = {name: its[name] for name in schema.names if name in its.column_names}
        columns |= {"n_best": pa.array(n_best), "count_sum": pa.array(count_sum)}
        return pa.table({name: columns[name] for name in schema.names})

    return entries.groupBy("block").cogroup(scored.groupBy("block")).applyInArrow(score, schema)


def document_token_links(spark: SparkSession, tables_dir: str, a_path: str | None = None,
                         b_path: str | None = None) -> DataFrame:
    """Per document: links between the tokens of a byte-level and of a SentencePiece tokenizer."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    return align_tokens(read_documents(spark, tables_dir), a_path or f"{folder}/byte_bpe_50k.json",
                        b_path or f"{folder}/piece_bpe_32k.model")
