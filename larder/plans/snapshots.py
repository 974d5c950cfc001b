"""Daily metric snapshots of the hosted-database service, kept as day-partitioned histories.

Each snapshot reads the current state of the service tables and labels its
rows with the run date ``as_of``. A history stores one folder per day; the
first write of a day wins, so a rerun or a restart for a stored day returns
the stored rows and writes nothing. Staff accounts are excluded with SQL
``NOT IN`` semantics (:func:`larder.operators.joins.exclude_not_in`).

The backfills rebuild past days from creation, confirmation and deletion
times. Each object contributes +1/-1 changes on the days its state begins
and ends; the changes are summed per day and accumulated, so the cost grows
with the number of objects plus the number of days, never their product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.functions.dates import utc_date
from larder.operators.joins import exclude_not_in
from larder.session import dataset_root
from larder.sources.sinks import DayHistory, VersionedTable, publish_once
from larder.sources import fs
from larder.sources.tables import flat_schema, read_table

ACTIVE_DB_STATES = flat_schema(
    "day date, plan string, state string, total_active_databases long")
DATABASES = flat_schema(
    "day date, plan string, total_active_databases long, total_non_deleted_databases long, "
    "total_databases long")
USERS = flat_schema(
    "day date, total_confirmed_users long, total_non_deleted_users long, total_users long")
STAFF = flat_schema("user_id long")


def run_date(as_of=None) -> dt.date:
    """The run date: ``as_of`` if given, else today's UTC date."""
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of


def staff_users(app_users: DataFrame) -> DataFrame:
    """Ids of staff accounts; NULL and false are not staff, deleted staff stay."""
    return app_users.where(F.col("is_staff")).select(F.col("id").alias("user_id")).distinct()


def _billed_databases(databases: DataFrame, billing: DataFrame, staff: DataFrame) -> DataFrame:
    kept = exclude_not_in(databases, "actor_id", staff, "user_id")
    bills = billing.where(F.col("billable_type") == "Database").select(
        F.col("billable_id").alias("id"), "plan")
    return kept.select("id", "state", "deleted_at").join(bills, "id")


def _is_active() -> Column:
    return F.col("deleted_at").isNull() & (F.col("state") == "ready")


def active_db_states(databases: DataFrame, billing: DataFrame, staff: DataFrame, day) -> DataFrame:
    """Per (plan, state): distinct active databases (0 when none), labelled with ``day``.

    Rows are first reduced to distinct (plan, state, id) - repeated billing
    rows collapse - so the distinct count is a plain count.
    """
    rows = _billed_databases(databases, billing, staff).select(
        "plan", "state", "id", _is_active().alias("_active")).distinct()
    return (rows.groupBy("plan", "state").agg(F.count_if("_active").alias("total_active_databases"))
            .select(F.lit(day).cast("date").alias("day"), "plan", "state", "total_active_databases"))


def databases_by_plan(databases: DataFrame, billing: DataFrame, staff: DataFrame, day) -> DataFrame:
    """Per plan: distinct active, non-deleted and all databases, labelled with ``day``.

    One flag row per distinct (plan, id) replaces three distinct aggregates,
    which Spark would otherwise expand into three copies of every row.
    """
    rows = _billed_databases(databases, billing, staff).select(
        "plan", "id", _is_active().alias("_active"),
        F.col("deleted_at").isNull().alias("_live")).distinct()
    return (rows.groupBy("plan")
            .agg(F.count_if("_active").alias("total_active_databases"),
                 F.count_if("_live").alias("total_non_deleted_databases"),
                 F.count("*").alias("total_databases"))
            .select(F.lit(day).cast("date").alias("day"), "plan", "total_active_databases",
                    "total_non_deleted_databases", "total_databases"))


def user_totals(app_users: DataFrame, staff: DataFrame, day) -> DataFrame:
    """Confirmed, non-deleted and all users outside the staff list; no row when none remain."""
    kept = exclude_not_in(app_users, "id", staff, "user_id")
    live = F.col("deleted_at").isNull()
    rows = kept.select("id", (live & F.col("confirmed_at").isNotNull()).alias("_confirmed"),
                       live.alias("_live")).distinct()
    return (rows.groupBy(F.lit(day).cast("date").alias("day"))
            .agg(F.count_if("_confirmed").alias("total_confirmed_users"),
                 F.count_if("_live").alias("total_non_deleted_users"),
                 F.count("*").alias("total_users")))


# ---------------------------------------------------------------- histories

def history(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DayHistory:
    return DayHistory(spark, f"{dataset_root(spark, tables_dir)}/snapshots/{name}", schema)


def take_snapshot(hist: DayHistory, day: dt.date, rows: DataFrame) -> tuple[DataFrame, int]:
    """Store one day's rows unless the day is stored; return the stored rows and rows written."""
    written = 0
    if not hist.has_day(day):
        if hist.append_day(day, rows.drop("day")):
            written = hist.read_day(day).count()
    return hist.read_day(day), written


def write_staff_list(spark: SparkSession, tables_dir: str, app_users: DataFrame) -> DataFrame:
    """Write the staff list the snapshot jobs read, and return it read back."""
    table = VersionedTable(spark, f"{dataset_root(spark, tables_dir)}/staff_users_staging")
    table.write(staff_users(app_users))
    return table.read(STAFF)


def _service_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, tables_dir, "db_instances"), read_table(spark, tables_dir, "billing"),
            read_table(spark, tables_dir, "app_users"))


def staff_users_staging_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_staff_list(spark, tables_dir, read_table(spark, tables_dir, "app_users"))


def daily_active_db_states_snapshot_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    day = run_date(as_of)
    dbs, bills, users = _service_tables(spark, tables_dir)
    hist = history(spark, tables_dir, "daily_active_db_states", ACTIVE_DB_STATES)
    return take_snapshot(hist, day, active_db_states(dbs, bills, staff_users(users), day))[0]


def daily_databases_snapshot_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    day = run_date(as_of)
    dbs, bills, users = _service_tables(spark, tables_dir)
    hist = history(spark, tables_dir, "daily_databases", DATABASES)
    return take_snapshot(hist, day, databases_by_plan(dbs, bills, staff_users(users), day))[0]


def daily_users_snapshot_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    day = run_date(as_of)
    users = read_table(spark, tables_dir, "app_users")
    hist = history(spark, tables_dir, "daily_users", USERS)
    return take_snapshot(hist, day, user_totals(users, staff_users(users), day))[0]


def daily_metrics_snapshot_run_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The daily run: staff list once, then the three snapshots, each into its own history.

    Restart-safe: a history that already holds the day is left alone and
    reports 0 rows written, so a run stopped between histories finishes the
    missing ones when started again.
    """
    day = run_date(as_of)
    dbs, bills, users = _service_tables(spark, tables_dir)
    staff = write_staff_list(spark, tables_dir, users)
    plan = [
        ("daily_active_db_states", ACTIVE_DB_STATES, lambda: active_db_states(dbs, bills, staff, day)),
        ("daily_databases", DATABASES, lambda: databases_by_plan(dbs, bills, staff, day)),
        ("daily_users", USERS, lambda: user_totals(users, staff, day)),
    ]
    report = []
    for name, schema, rows in plan:
        hist = history(spark, tables_dir, name, schema)
        written = 0 if hist.has_day(day) else take_snapshot(hist, day, rows())[1]
        report.append((name, day, written))
    return spark.createDataFrame(report, "table_name string, day date, rows_written long")


# ---------------------------------------------------------------- backfills

def _range_bounds(df: DataFrame, ts_col: str, start_day, end_day) -> tuple[Column, Column]:
    def as_date(v):
        if isinstance(v, Column):
            return v
        return F.lit(dt.date.fromisoformat(v) if isinstance(v, str) else v).cast("date")
    lo = df.select(F.min(utc_date(ts_col))).scalar() if start_day is None else as_date(start_day)
    hi = df.select(F.max(utc_date(ts_col))).scalar() if end_day is None else as_date(end_day)
    return lo, hi


def _accumulate(changes: DataFrame, keys: list[str], measures: list[str], start: Column,
                end: Column) -> DataFrame:
    """Turn (keys, day, +/- changes) into one row per (keys, day) from ``start`` to ``end``.

    Changes before ``start`` count from ``start``; later ones are dropped.
    Each change day's running totals hold until the next change day.
    Changes are summed per (keys, day) first, so the running window sees one
    row per key and day; with no keys it is a single window over the days of
    the range, never over the entities.
    """
    c = (changes.where(F.col("day").isNotNull())
         .withColumn("day", F.greatest(F.col("day"), start))
         .where(F.col("day") <= end)
         .groupBy(*keys, "day").agg(*[F.sum(m).alias(m) for m in measures]))
    w = Window.partitionBy(*keys).orderBy("day")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = c.select(*keys, "day", *[F.sum(m).over(running).alias(m) for m in measures],
                 F.lead("day").over(w).alias("_next"))
    last = F.coalesce(F.date_sub("_next", 1), end)
    return c.select(*keys, F.explode(F.sequence("day", last)).alias("day"), *measures)


def daily_user_counts(app_users: DataFrame, staff: DataFrame, start_day=None, end_day=None) -> DataFrame:
    """Per day of the range, judged at the end of the day: confirmed, non-deleted and all users."""
    start, end = _range_bounds(app_users, "created_at", start_day, end_day)
    u = exclude_not_in(app_users, "id", staff, "user_id").select(
        utc_date("created_at").alias("c"), utc_date("deleted_at").alias("dl"),
        utc_date("confirmed_at").alias("cf"))
    confirmed_from = F.greatest("c", "cf")
    change = F.struct
    changes = u.select(F.explode(F.array(
        change(F.col("c").alias("day"), F.lit(1).alias("t"), F.lit(1).alias("n"), F.lit(0).alias("k")),
        change(F.when(F.col("dl").isNotNull(), F.greatest("c", "dl")).alias("day"),
               F.lit(0).alias("t"), F.lit(-1).alias("n"), F.lit(0).alias("k")),
        change(F.when(F.col("cf").isNotNull(), confirmed_from).alias("day"),
               F.lit(0).alias("t"), F.lit(0).alias("n"), F.lit(1).alias("k")),
        change(F.when(F.col("cf").isNotNull() & F.col("dl").isNotNull(),
                      F.greatest(confirmed_from, F.col("dl"))).alias("day"),
               F.lit(0).alias("t"), F.lit(0).alias("n"), F.lit(-1).alias("k")),
    )).alias("x")).select("x.day", F.col("x.t").alias("total_users"),
                          F.col("x.n").alias("total_non_deleted_users"),
                          F.col("x.k").alias("total_confirmed_users"))
    measures = ["total_confirmed_users", "total_non_deleted_users", "total_users"]
    # a calendar row of zeros per day, so days before the first change still appear
    calendar = (app_users.agg(F.count("*").alias("_n"))
                .select(F.explode(F.sequence(start, end)).alias("day"))
                .select("day", *[F.lit(0).alias(m) for m in measures]))
    counted = _accumulate(changes.unionByName(calendar), [], measures, start, end)
    return counted.select("day", *[F.col(m).cast("long").alias(m) for m in measures])


def daily_database_counts(databases: DataFrame, billing: DataFrame, staff: DataFrame,
                          start_day=None, end_day=None) -> DataFrame:
    """Per (day, plan in force that day): non-deleted and all existing databases.

    The plan of a database on day d is the plan of its latest 'Database'
    billing row updated before the end of d (ties: smallest plan, NULLs last);
    a database without one is left out of that day.
    """
    start, end = _range_bounds(databases, "created_at", start_day, end_day)
    dbs = exclude_not_in(databases, "actor_id", staff, "user_id").select(
        "id", utc_date("created_at").alias("c"), utc_date("deleted_at").alias("dl"))
    bills = (billing.where((F.col("billable_type") == "Database") & F.col("updated_at").isNotNull())
             .select(F.col("billable_id").alias("id"), "plan", "updated_at",
                     utc_date("updated_at").alias("vf")))
    last_of_day = Window.partitionBy("id", "vf").orderBy(F.desc("updated_at"), F.asc_nulls_last("plan"))
    versions = (bills.withColumn("_r", F.row_number().over(last_of_day)).where(F.col("_r") == 1)
                .select("id", "plan", "vf"))
    versions = versions.withColumn("vt", F.lead("vf").over(Window.partitionBy("id").orderBy("vf")))
    spans = versions.join(dbs, "id").select(
        "plan", F.greatest("c", "vf").alias("s"), F.col("vt").alias("e_total"),
        F.when(F.col("dl").isNotNull(),
               F.when(F.col("vt").isNotNull(), F.least("vt", "dl")).otherwise(F.col("dl")))
        .otherwise(F.col("vt")).alias("e_live"))
    spans = spans.where(F.col("e_total").isNull() | (F.col("s") < F.col("e_total")))
    change = F.struct
    changes = spans.select("plan", F.explode(F.array(
        change(F.col("s").alias("day"), F.lit(1).alias("t"), F.lit(0).alias("n")),
        change(F.col("e_total").alias("day"), F.lit(-1).alias("t"), F.lit(0).alias("n")),
        change(F.col("s").alias("day"), F.lit(0).alias("t"),
               F.when(F.col("e_live").isNull() | (F.col("e_live") > F.col("s")), 1).otherwise(0).alias("n")),
        change(F.when(F.col("e_live") > F.col("s"), F.col("e_live")).alias("day"),
               F.lit(0).alias("t"), F.lit(-1).alias("n")),
    )).alias("x")).select("plan", "x.day", F.col("x.t").alias("total_databases"),
                          F.col("x.n").alias("total_non_deleted_databases"))
    measures = ["total_non_deleted_databases", "total_databases"]
    counted = _accumulate(changes, ["plan"], measures, start, end)
    return (counted.where(F.col("total_databases") > 0)
            .select("day", "plan", *[F.col(m).cast("long").alias(m) for m in measures]))


def daily_users_backfill_job(spark: SparkSession, tables_dir: str, start_day=None,
                             end_day=None) -> DataFrame:
    """Rebuild the user metrics of past days and store the days the user history lacks."""
    users = read_table(spark, tables_dir, "app_users")
    counts = daily_user_counts(users, staff_users(users), start_day, end_day)
    hist = history(spark, tables_dir, "daily_users", USERS)
    store_missing_days(hist, counts)
    return counts


def daily_databases_backfill_job(spark: SparkSession, tables_dir: str, start_day=None,
                                 end_day=None) -> DataFrame:
    dbs, bills, users = _service_tables(spark, tables_dir)
    return daily_database_counts(dbs, bills, staff_users(users), start_day, end_day)


def store_missing_days(hist: DayHistory, rows: DataFrame) -> list[str]:
    """Write the days of ``rows`` that ``hist`` lacks in one job, then move each day into place.

    Days already stored are left unchanged. Returns the days stored.
    """
    spark = hist.spark
    stored = [n.split("=", 1)[1] for n in fs.list_names(spark, hist.root) if n.startswith("day=")]
    todo = rows.where(~F.col("day").cast("string").isin(stored)) if stored else rows
    # one folder per day: spread the days over all cores so the files are written in parallel
    todo = todo.repartition(spark.sparkContext.defaultParallelism, "day")
    staging = f"{hist.root}/_incoming/backfill-{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}"
    publish_once(todo, staging, partition_by=["day"])
    moved = []
    fsys, root = fs._fs_and_path(spark, hist.root)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for name in fs.list_names(spark, staging):
        if not name.startswith("day="):
            continue
        dst = path(root, name)
        if not fsys.exists(dst) and fsys.rename(path(f"{staging}/{name}"), dst):
            moved.append(name.split("=", 1)[1])
    return moved
