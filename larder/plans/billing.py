"""Billing plan history: versions by update time, current plan, and daily plan changes.

The history is a slowly changing dimension keyed by (billable_type,
billable_id): each distinct ``updated_at`` of a key starts a version that
lasts until the key's next one. Merging recomputes the versions of the keys
from the union of stored and incoming versions. The stored tables are dealt
into buckets by key, and a merge writes only the buckets with something new.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.functions.dates import utc_date
from larder.session import dataset_root
from larder.sources.sinks import BucketedTable, VersionedTable
from larder.sources.tables import flat_schema, read_table

KEY = ["billable_type", "billable_id"]
HISTORY = flat_schema(
    "billable_type string, billable_id long, plan string, valid_from timestamp, valid_to timestamp")
CURRENT = flat_schema(
    "billable_type string, billable_id long, plan string, updated_at timestamp")


def _usable(billing: DataFrame) -> DataFrame:
    return billing.where(F.col("updated_at").isNotNull() & F.col("billable_type").isNotNull())


def version_starts(billing: DataFrame) -> DataFrame:
    """One row per (key, updated_at); when rows disagree the smallest plan wins, NULLs last."""
    return (_usable(billing).groupBy(*KEY, F.col("updated_at").alias("valid_from"))
            .agg(F.min("plan").alias("plan")))


def close_versions(starts: DataFrame) -> DataFrame:
    """Each version lasts until the key's next start; the latest stays open."""
    w = Window.partitionBy(*KEY).orderBy("valid_from")
    return starts.select(*KEY, "plan", "valid_from", F.lead("valid_from").over(w).alias("valid_to"))


def plan_history(billing: DataFrame) -> DataFrame:
    return close_versions(version_starts(billing))


def merge_plan_history(stored: DataFrame | None, billing: DataFrame) -> DataFrame:
    """Stored versions merged with new billing rows: new starts are added, open versions closed."""
    starts = version_starts(billing)
    if stored is not None:
        starts = (stored.select(*KEY, "valid_from", "plan").unionByName(starts)
                  .groupBy(*KEY, "valid_from").agg(F.min("plan").alias("plan")))
    return close_versions(starts)


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Per key, the row with the latest updated_at; ties go to the smallest plan, NULLs last."""
    w = Window.partitionBy(*KEY).orderBy(F.desc("updated_at"), F.asc_nulls_last("plan"))
    return (rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select(*KEY, "plan", "updated_at"))


def current_plan(billing: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Upsert of the latest billing row per key into the stored current-plan rows."""
    rows = _usable(billing).select(*KEY, "plan", "updated_at")
    if stored is not None:
        rows = stored.select(*KEY, "plan", "updated_at").unionByName(rows)
    return latest_per_key(rows)


def plan_changes(history: DataFrame, billable_type: str = "Database") -> DataFrame:
    """The versions whose plan differs from the key's previous version, with both plans."""
    w = Window.partitionBy(*KEY).orderBy("valid_from")
    h = (history.where(F.col("billable_type") == billable_type)
         .select("billable_id", "plan", "valid_from", F.lag("plan").over(w).alias("from_plan"),
                 F.row_number().over(w).alias("_n")))
    changes = h.where((F.col("_n") > 1) & ~F.col("plan").eqNullSafe(F.col("from_plan")))
    return changes.select("billable_id", utc_date("valid_from").alias("day"), "from_plan",
                          F.col("plan").alias("to_plan"))


def plan_changes_daily(history: DataFrame, billable_type: str = "Database") -> DataFrame:
    """Per (day, from_plan, to_plan): the number of plan changes."""
    return (plan_changes(history, billable_type).groupBy("day", "from_plan", "to_plan")
            .agg(F.count("*").alias("num_changes")))


def plan_upgrades_monthly(history: DataFrame, billable_type: str = "Database") -> DataFrame:
    """Per (month, from_plan, to_plan): how many different databases made that change."""
    month = F.trunc("day", "month").alias("month")
    return (plan_changes(history, billable_type).groupBy(month, "from_plan", "to_plan")
            .agg(F.count_distinct("billable_id").alias("num_databases")))


def update_plan_history(table: BucketedTable, billing: DataFrame) -> list[int]:
    """Merge billing rows into the stored history; returns the buckets that new versions or plans changed."""
    known = table.read().select(*KEY, "valid_from", F.struct("plan").alias("known"))
    before = F.col("known.plan")
    differs = F.col("known").isNull() | (F.col("plan") < before) | (before.isNull() & F.col("plan").isNotNull())
    new = (version_starts(billing).join(known, [*KEY, "valid_from"], "left").where(differs)
           .select(*KEY, "plan", F.col("valid_from").alias("updated_at")))
    return table.merge(new, merge_plan_history)


def update_current_plan(table: BucketedTable, billing: DataFrame) -> list[int]:
    """Upsert billing rows into the stored current plans; returns the buckets that later rows changed."""
    latest = current_plan(billing)
    known = table.read().select(*KEY, F.col("plan").alias("_plan"), F.col("updated_at").alias("_updated_at"))
    later = F.col("_updated_at").isNull() | (F.col("updated_at") > F.col("_updated_at")) | (
        (F.col("updated_at") == F.col("_updated_at")) & ~F.col("plan").eqNullSafe(F.col("_plan")))
    new = latest.join(known, KEY, "left").where(later).select(*CURRENT.fieldNames())
    return table.merge(new, lambda stored, rows: current_plan(rows, stored))


def store_monthly_copies(table: VersionedTable, billing: DataFrame) -> None:
    """One version of the current plans per month with billing rows, as they stood at its end.

    Each copy is the one before it and the month's own rows, so every row is merged once.
    """
    month = F.trunc(utc_date("updated_at"), "month")
    rows, stored = _usable(billing), None
    for (start,) in rows.select(month.alias("month")).distinct().orderBy("month").collect():
        table.write(current_plan(rows.where(month == F.lit(start)), stored))
        stored = table.read(CURRENT)


def copies_report(table: VersionedTable) -> DataFrame:
    """Per readable copy: its month, rows and greatest update time. Every copy holds an update of its month."""
    copies = [table.spark.read.schema(CURRENT).parquet(f"{table.root}/v={n}").agg(
        F.trunc(utc_date(F.max("updated_at")), "month").alias("month"), F.count("*").alias("num_billables"),
        F.max("updated_at").alias("latest_update")) for n in table.versions()]
    empty = table.spark.createDataFrame([], flat_schema("month date, num_billables long, latest_update timestamp"))
    return functools.reduce(DataFrame.unionByName, copies, empty)


# ---------------------------------------------------------------- jobs

def billing_plan_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the billing rows into the stored plan history and return it."""
    table = BucketedTable(spark, f"{dataset_root(spark, tables_dir)}/billing_plan_history", HISTORY, KEY)
    update_plan_history(table, read_table(spark, tables_dir, "billing"))
    return table.read()


def billing_current_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the latest billing row per key into the current-plan table and return it."""
    table = BucketedTable(spark, f"{dataset_root(spark, tables_dir)}/billing_current_plan", CURRENT, KEY)
    update_current_plan(table, read_table(spark, tables_dir, "billing"))
    return table.read()


def stored_version_cleanup_job(spark: SparkSession, tables_dir: str, keep: int = 3) -> DataFrame:
    """Store a copy of the current plans per month, drop all but the newest ``keep``, and report these.

    Each run keeps its copies in a folder of its own.
    """
    table = VersionedTable(spark, f"{dataset_root(spark, tables_dir)}/billing_monthly_copies/{uuid.uuid4().hex}")
    store_monthly_copies(table, read_table(spark, tables_dir, "billing"))
    table.drop_superseded(keep)
    return copies_report(table)


def billing_plan_changes_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_changes_daily(plan_history(read_table(spark, tables_dir, "billing")))


def database_plan_upgrades_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_upgrades_monthly(plan_history(read_table(spark, tables_dir, "billing")))
