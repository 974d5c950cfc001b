"""Tables that jobs own, written so that a failed or repeated run is harmless.

Parquet has no MERGE, so every write goes to a fresh folder under
``_incoming`` and is then renamed into place. A folder that exists is
complete, and a folder is written once:

* :func:`publish_once` - the rename step shared by all sinks below.
* :class:`VersionedTable` - whole-table versions ``v=<n>``; readers take the
  newest. Used for upserts and merges, which rewrite the table.
* :class:`BucketedTable` - merges that rewrite only the buckets they change.
* :class:`DayHistory` - one folder per ``day``; the first write of a day wins.
* :class:`DayLog` - micro-batch outputs in folders by day, then batch; readers
  of a few days list and read only these.
* :class:`TableSet` - several tables that readers see change together.
* :class:`BatchLog` - one folder per streaming micro-batch; a replayed batch
  finds its folder and writes nothing.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.sources import fs


def publish_once(df: DataFrame, final_path: str, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` as Parquet to ``final_path`` unless that folder already exists.

    Returns True when this call wrote the folder.
    """
    spark = df.sparkSession
    if fs.exists(spark, final_path):
        return False
    parent, name = final_path.rstrip("/").rsplit("/", 1)
    staging = f"{parent}/_incoming/{name}-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    if fs.exists(spark, final_path):
        return False
    fs.write_text(spark, f"{parent}/_incoming/{name}.schema", df.schema.json())
    fsys, src = fs._fs_and_path(spark, staging)
    _, dst = fs._fs_and_path(spark, final_path)
    if not fsys.rename(src, dst):
        raise RuntimeError(f"could not publish {final_path}")
    return True


def _read(spark: SparkSession, path: str, schema: StructType | str | None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


class VersionedTable:
    """A table kept as numbered whole versions under ``root/v=<n>``.

    An object can remove what it wrote itself, and nothing else.
    """

    _pattern = re.compile(r"^v=(\d+)$")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._own: list[int] = []

    def versions(self) -> list[int]:
        found = []
        for name in fs.list_names(self.spark, self.root):
            m = self._pattern.match(name)
            if m and fs.exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                found.append(int(m.group(1)))
        return sorted(found)

    def latest_path(self) -> str | None:
        v = self.versions()
        return f"{self.root}/v={v[-1]}" if v else None

    def read(self, schema: StructType | str | None = None) -> DataFrame | None:
        path = self.latest_path()
        return None if path is None else _read(self.spark, path, schema)

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write a new version and return its path; earlier versions stay readable."""
        taken = [int(m.group(1)) for m in
                 (self._pattern.match(n) for n in fs.list_names(self.spark, self.root)) if m]
        n = (max(taken) + 1) if taken else 1
        path = f"{self.root}/v={n}"
        self._own.append(n)
        if not publish_once(df, path, partition_by):
            self._own.remove(n)
            raise RuntimeError(f"version folder {path} appeared during the write")
        return path

    def drop_superseded(self, keep: int = 3) -> list[int]:
        """Remove the versions this object wrote, except the newest ``keep`` of the table; returns those removed.

        Oldest versions go first, so a clean-up that stops leaves the newest
        ones whole and can be repeated.
        """
        if keep < 1:
            raise ValueError("at least the newest version must stay")
        gone = sorted(set(self.versions()[:-keep]).intersection(self._own))
        for n in gone:
            fs.delete(self.spark, f"{self.root}/v={n}")
            self._own.remove(n)
        return gone


class DayHistory:
    """A history table partitioned by ``day``; the first write of a day wins."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def day_path(self, day) -> str:
        return f"{self.root}/day={day}"

    def has_day(self, day) -> bool:
        return fs.exists(self.spark, self.day_path(day))

    def append_day(self, day, rows: DataFrame) -> bool:
        """Store the rows of one day unless the day is stored already.

        ``rows`` holds the history columns without ``day``. Returns True when
        this call stored the day.
        """
        return publish_once(rows, self.day_path(day))

    def read(self) -> DataFrame:
        if not fs.exists(self.spark, self.root) or not any(
                n.startswith("day=") for n in fs.list_names(self.spark, self.root)):
            return self.spark.createDataFrame([], self.schema)
        df = _read(self.spark, self.root, self.schema)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])

    def read_day(self, day) -> DataFrame:
        return self.read().where(F.col("day") == F.lit(day).cast("date"))


class BucketedTable:
    """A table dealt into buckets by ``key``; a merge writes only the buckets that it changes.

    A manifest names the run that wrote each bucket and is replaced in one step,
    so readers see a merge as a whole or not at all.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: list[str], buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.manifest = f"{self.root}/_buckets.json"
        # The number of buckets is part of the stored layout.
        self.bucket = F.pmod(F.xxhash64(*key), F.lit(buckets))

    def _runs(self) -> dict[str, str]:
        text = fs.read_text(self.spark, self.manifest)
        return json.loads(text) if text else {}

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The rows of some buckets, or of all."""
        paths = [f"{self.root}/run={run}/bucket={bucket}" for bucket, run in self._runs().items()
                 if buckets is None or int(bucket) in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def merge(self, incoming: DataFrame, merged: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
        """Replace the buckets of ``incoming`` by ``merged(stored rows, incoming)``; returns these buckets.

        ``merged`` must keep the key of every row.
        """
        touched = [row[0] for row in incoming.select(self.bucket).distinct().collect()]
        if touched:
            run = uuid.uuid4().hex
            rows = merged(self.read(touched), incoming).select(*self.schema.fieldNames(), self.bucket.alias("bucket"))
            rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{self.root}/run={run}")
            written = {name.removeprefix("bucket=") for name in fs.list_names(self.spark, f"{self.root}/run={run}")}
            runs = {bucket: old for bucket, old in self._runs().items() if int(bucket) not in touched}
            runs |= {str(bucket): run for bucket in touched if str(bucket) in written}
            fs.write_text(self.spark, self.manifest, json.dumps(runs))
        return sorted(touched)


class TableSet:
    """Several tables that are replaced together, so that readers never see tables of two runs.

    Each run writes its tables below a folder of its own. A manifest names the
    run to read and is replaced in one step once all tables are complete. A run
    that stops earlier changes nothing for readers, and the next run starts
    with an empty folder, so it repeats no row.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest = f"{self.root}/_current.json"

    def new_run(self) -> TableRun:
        return TableRun(self, uuid.uuid4().hex)

    def names(self) -> list[str]:
        """The tables of the latest complete run; none before the first."""
        return sorted(self._current()["tables"])

    def read(self, name: str) -> DataFrame:
        """A table of the latest complete run."""
        current = self._current()
        schema = StructType.fromJson(current["tables"][name])
        return _read(self.spark, f"{self.root}/run={current['run']}/{name}", schema)

    def _current(self) -> dict:
        text = fs.read_text(self.spark, self.manifest)
        return json.loads(text) if text else {"run": None, "tables": {}}


class TableRun:
    """The tables that one run writes into a :class:`TableSet`."""

    def __init__(self, tables: TableSet, run: str):
        self.tables = tables
        self.run = run
        self.written: dict[str, StructType] = {}

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Store one table and return it as stored, for the tables that build on it."""
        path = f"{self.tables.root}/run={self.run}/{name}"
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(path)
        self.written[name] = df.schema
        return _read(self.tables.spark, path, df.schema).select(*df.columns)

    def publish(self) -> None:
        """Let readers see this run's tables in place of the last run's."""
        schemas = {name: schema.jsonValue() for name, schema in self.written.items()}
        fs.write_text(self.tables.spark, self.tables.manifest, json.dumps({"run": self.run, "tables": schemas}))


class BatchLog:
    """Append-only log of micro-batch outputs under ``root/batch=<id>``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> bool:
        return publish_once(df, f"{self.root}/batch={batch_id:012d}")

    def read(self) -> DataFrame:
        """All logged rows, with the batch number in column ``batch``."""
        names = [n for n in fs.list_names(self.spark, self.root) if n.startswith("batch=")]
        full = StructType(list(self.schema.fields)).add("batch", "long")
        if not names:
            return self.spark.createDataFrame([], full)
        return _read(self.spark, self.root, full).select(*full.fieldNames())


class DayLog:
    """Append-only log of micro-batch outputs under ``root/<day column>=<day>/batch=<id>``.

    The rows of a batch are written once and moved into place day by day. A
    replayed batch moves only the days that are still missing, so it has to
    give the same rows again. Readers name the days they need.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, day: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.day = day

    def write(self, df: DataFrame, batch_id: int) -> None:
        staging = f"{self.root}/_incoming/{batch_id:012d}-{uuid.uuid4().hex}"
        df.hint("rebalance", self.day).write.partitionBy(self.day).parquet(staging)
        for name in fs.list_names(self.spark, staging):
            final = f"{self.root}/{name}/batch={batch_id:012d}"
            if name.startswith(f"{self.day}=") and not fs.exists(self.spark, final):
                fsys, src = fs._fs_and_path(self.spark, f"{staging}/{name}")
                _, dst = fs._fs_and_path(self.spark, final)
                fsys.mkdirs(dst.getParent())
                if not fsys.rename(src, dst):
                    raise RuntimeError(f"could not publish {final}")

    def read(self, days: list | None = None) -> DataFrame:
        """The rows of some days, or of all, with the batch number in column ``batch``; None is a day of its own."""
        full = StructType(list(self.schema.fields)).add("batch", "long")
        names = [name for name in fs.list_names(self.spark, self.root) if name.startswith(f"{self.day}=")]
        if days is not None:
            wanted = {f"{self.day}={'__HIVE_DEFAULT_PARTITION__' if day is None else day}" for day in days}
            names = [name for name in names if name in wanted]
        if not names:
            return self.spark.createDataFrame([], full)
        return (self.spark.read.schema(full).option("basePath", self.root)
                .parquet(*(f"{self.root}/{name}" for name in names)).select(*full.fieldNames()))
