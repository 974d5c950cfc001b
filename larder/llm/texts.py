"""Shared plumbing of the text operators: reading tables and running a function over whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Rows handed to a text function at once; only memory depends on it, never the result.
ROWS_PER_CALL = 1000


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet")


def read_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")


def with_text_column(docs: DataFrame, carry: list[str], name: str, ddl: str,
                     start: Callable[[], Callable[[list], pa.Array]],
                     text: str = "text") -> DataFrame:
    """``docs`` with the columns ``carry`` and a new column ``name`` computed from whole texts.

    ``start()`` runs once per task and returns the function that turns a list
    of texts (UTF-8 bytes, or None) into an Arrow array of type ``ddl``. A
    column of ``docs`` that is also called ``name`` is replaced.
    """
    carry = [c for c in carry if c != name]
    read = list(dict.fromkeys([*carry, text]))
    schema = T.StructType([docs.schema[c] for c in carry]).add(name, ddl_type(ddl))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_CALL):
                part = batch.slice(at, ROWS_PER_CALL)
                column = compute(utf8(part.column(read.index(text))))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(i) for i in range(len(carry))), column], [*carry, name])

    return docs.select(*(docs[c] for c in read)).mapInArrow(run, schema)


def utf8(column: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow string column as UTF-8 bytes."""
    wide = pa.types.is_large_string(column.type)
    return column.cast(pa.large_binary() if wide else pa.binary()).to_pylist()


def ddl_type(ddl: str) -> T.DataType:
    return T.StructType.fromDDL(f"x {ddl}")[0].dataType


def free_name(docs: DataFrame, name: str = "found") -> str:
    """A column name that ``docs`` does not use yet."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name
