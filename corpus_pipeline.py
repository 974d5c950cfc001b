"""The corpus pipeline: raw documents in, clean, distinct and encoded documents out.

``STAGES`` lists the steps in order. Each takes the session, the documents kept
so far and the folder of tables, and returns a DataFrame. ``run`` writes every
step's result as Parquet to the shared checkpoint folder and reads it back, so
a lost executor costs at most the running step.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from larder.llm import decontamination, near_duplicates, personal_data, pieces, quality_rules
from larder.llm.texts import read_benchmark
from larder.session import shared_root


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return quality_rules.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_leaking_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove the documents that hold passages of the benchmark."""
    return decontamination.drop_leaking_documents(docs, read_benchmark(spark, tables_dir))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by placeholders."""
    return personal_data.mask_personal_data(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of every text and the text that they decode to."""
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.with_token_ids(docs, docs.columns, model_path)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_leaking_documents),
    ("personal data", mask_personal_data),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns what the last one wrote."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    folder = f"{shared_root(spark)}/corpus-pipeline-{uuid.uuid4().hex}"
    for at, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{at}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
