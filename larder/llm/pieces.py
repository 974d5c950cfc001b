"""Encoding and decoding of texts with a SentencePiece model through a table of distinct words.

The model writes every space as a mark, and none of its pieces holds a mark
after another character. Pieces therefore never reach from one marked word
into the next, so each distinct marked word is segmented once and its ids are
joined back by position.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.texts import read_documents, with_text_column

MARK = "▁"
# Words that one task remembers. A full table is emptied and filled anew, which
# costs time but changes no result.
TABLE_WORDS = 1_000_000

# A marked word: its leading spaces, its letters and, at the end of a text, the
# spaces that no word follows.
MARKED_WORD = re.compile(r" +[^ ]+(?: +\Z)?")


class WordTable:
    """Segments texts with one model, remembering the ids of each marked word."""

    def __init__(self, model_path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.splits = not any(MARK in piece.lstrip(MARK) for piece in pieces)
        self.ids: dict[str, bytes] = {}
        # Decoded forms of the few words that do not decode to themselves.
        self.changed: dict[str, str] = {}

    def __call__(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """Per text: its ids as packed 32-bit integers, and what they decode to."""
        if len(self.ids) > TABLE_WORDS:
            self.ids, self.changed = {}, {}
        rows = [self.marked_words(text) for text in texts]
        missing = list(set(chain.from_iterable(rows)).difference(self.ids))
        ids = self.model.encode(missing, num_threads=1)
        self.ids.update(zip(missing, (array("i", i).tobytes() for i in ids)))
        decoded = self.model.decode(ids) if ids else []
        self.changed.update((word, text) for word, text in zip(missing, decoded) if word != text)
        return [(b"".join(map(self.ids.__getitem__, words)), self.join(words)) for words in rows]

    def join(self, words: list[str]) -> str:
        if self.changed:
            words = [self.changed.get(word, word) for word in words]
        return " ".join(words)

    def marked_words(self, text: str) -> list[str]:
        """The marked words of a text, each without its first mark, which the model adds itself."""
        if not text:
            return []
        text = text.replace(MARK, " ")
        if not self.splits or text.isspace():
            return [text]
        if "  " in text or text[0] == " " or text[-1] == " ":
            return [word[1:] for word in MARKED_WORD.findall(" " + text)]
        return text.split(" ")


def with_token_ids(docs: DataFrame, carry: list[str], model_path: str, name: str = "tokens") -> DataFrame:
    """The columns ``carry`` of ``docs`` and a struct ``name`` of ``ids`` and ``decoded``.

    ``ids`` are those that the model gives the whole text, without begin or end
    ids; ``decoded`` is the text that these ids decode to. A null or empty text
    has no ids. Every row of ``docs`` gives one row.
    """
    def start() -> Callable[[list], pa.Array]:
        table = WordTable(model_path)

        def compute(texts: list) -> pa.Array:
            rows = table([(t or b"").decode("utf-8") for t in texts])
            values = pa.array(np.frombuffer(b"".join(ids for ids, _ in rows), np.int32))
            ends = np.cumsum([0, *(len(ids) // 4 for ids, _ in rows)], dtype=np.int32)
            return pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(ends), values), pa.array([d for _, d in rows], pa.string())],
                ["ids", "decoded"])

        return compute

    return with_text_column(docs, carry, name, "struct<ids: array<int>, decoded: string>", start)


def document_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Per document: the number of its ids, and digests of the ids and of the text they decode to."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokens = with_token_ids(read_documents(spark, tables_dir), ["doc_id"], model_path)
    ids = F.col("tokens.ids")
    return tokens.select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("tokens.decoded"), 256).alias("decoded_sha256"))
