"""Weekly signup-cohort retention and daily activity of the hosted-database service.

Weeks start on Sunday. ``as_of`` may be a date or a Column; when it is left
out, it is the latest ``event_date`` in the activity rollup, computed inside
the plan as a scalar subquery rather than collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.dates import utc_date, week_start_sunday, whole_weeks_between
from larder.functions.numeric import ratio_rounded_half_up
from larder.session import dataset_root
from larder.sources.sinks import VersionedTable
from larder.sources.tables import read_table

LOOKBACK_DAYS = 90
WEEKS = 12
HISTORY_STEP_DAYS = 7


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def latest_activity_day(activity: DataFrame) -> Column:
    """The latest event_date of the rollup, as a scalar subquery."""
    return activity.select(F.max("event_date")).scalar()


def cohort_start(as_of: Column, lookback_days: int = LOOKBACK_DAYS) -> Column:
    """The Sunday on or before ``as_of`` minus the lookback."""
    return week_start_sunday(F.date_sub(as_of, lookback_days))


def _signups(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("user_id"), utc_date("created_at").alias("_signup_day"))


def _loads(activity: DataFrame) -> DataFrame:
    return activity.select("user_id", utc_date("created_at").alias("_load_day"),
                           week_start_sunday("event_date").alias("event_week"))


def cohort_activity(users: DataFrame, activity: DataFrame, as_of=None) -> DataFrame:
    """Distinct (user, signup week, active week, week number), users never active included.

    Activity is reduced to distinct (user, week) before the join, so a user
    active every day brings one row per week.
    """
    as_of = latest_activity_day(activity) if as_of is None else _date(as_of)
    start = cohort_start(as_of)
    u = (_signups(users).where(F.col("_signup_day") >= start)
         .select("user_id", week_start_sunday("_signup_day").alias("signup_week")))
    e = (_loads(activity).where(F.col("_load_day") >= start)
         .select("user_id", "event_week").distinct())
    return (u.join(e, "user_id", "left")
            .select("user_id", "signup_week", "event_week",
                    whole_weeks_between("event_week", "signup_week").alias("event_week_num"))
            .distinct())


def retention_matrix(cohorts: DataFrame, keys: list[str] | None = None, weeks: int = WEEKS) -> DataFrame:
    """Cohort size and the percentage of the cohort active in weeks 0..weeks.

    100 x (rows with that week number) / cohort size, rounded half up to 2
    places from the exact fraction; weeks not reached give 0.
    """
    keys = (keys or []) + ["signup_week"]
    counts = [F.count_if(F.col("event_week_num") == n).alias(f"_w{n}") for n in range(weeks + 1)]
    agg = cohorts.groupBy(*keys).agg(F.count_distinct("user_id").alias("cohort_size"), *counts)
    return agg.select(*keys, "cohort_size", *[
        ratio_rounded_half_up(F.col(f"_w{n}") * 100, F.col("cohort_size")).alias(f"active_week_{n}")
        for n in range(weeks + 1)])


def weekly_retention(users: DataFrame, activity: DataFrame, as_of=None) -> DataFrame:
    return retention_matrix(cohort_activity(users, activity, as_of))


def weekly_retention_history(users: DataFrame, activity: DataFrame, first_as_of=None,
                             last_as_of=None) -> DataFrame:
    """The retention table as of ``first_as_of`` and every 7th day after, up to ``last_as_of``.

    By default the dates end at the latest activity day and go back, week by
    week, as far as there is activity. Each user's week of activity is reduced
    to its latest load day before it is repeated per date. One plan for all dates: each signup and each load is tagged with the
    as-of dates whose window it falls in (at most one tag per date), then the
    usual join and aggregation run keyed by ``as_of``.
    """
    last = latest_activity_day(activity) if last_as_of is None else _date(last_as_of)
    if first_as_of is None:
        earliest = activity.select(F.min("event_date")).scalar()
        days = F.greatest(F.datediff(last, earliest), F.lit(0))
        first = F.date_sub(last, days - days % HISTORY_STEP_DAYS)
    else:
        first = _date(first_as_of)
    dates = F.sequence(first, last, F.expr(f"interval {HISTORY_STEP_DAYS} days"))

    def tag(df: DataFrame, day_col: str) -> DataFrame:
        # the date list is projected first: a subquery cannot sit inside a lambda
        covering = F.filter("_dates", lambda a: cohort_start(a) <= F.col(day_col))
        return df.withColumn("_dates", dates).withColumn("as_of", F.explode(covering)).drop("_dates")

    u = tag(_signups(users), "_signup_day").select(
        "as_of", "user_id", week_start_sunday("_signup_day").alias("signup_week"))
    loads = _loads(activity).groupBy("user_id", "event_week").agg(F.max("_load_day").alias("_load_day"))
    e = tag(loads, "_load_day").select("as_of", "user_id", "event_week")
    cohorts = (u.join(e, ["as_of", "user_id"], "left")
               .select("as_of", "user_id", "signup_week", "event_week",
                       whole_weeks_between("event_week", "signup_week").alias("event_week_num"))
               .distinct())
    return retention_matrix(cohorts, ["as_of"])


def daily_active_users(activity: DataFrame) -> DataFrame:
    """Distinct users per activity day; every row counts."""
    return (activity.where(F.col("event_date").isNotNull())
            .groupBy("event_date").agg(F.count_distinct("user_id").alias("active_users")))


def rolling_weekly_active_users(activity: DataFrame, days: int = 7) -> DataFrame:
    """For every day from the first to the last activity day: distinct users of the 7 days ending it.

    Each distinct (user, day) is spread over the 7 days it counts for and
    deduplicated again, a fixed factor of 7 rows; days without activity come
    from a calendar built from the rollup's own date range.
    """
    active = activity.where(F.col("event_date").isNotNull()).select("user_id", "event_date").distinct()
    spread = (active.select("user_id", F.explode(F.sequence(
        F.col("event_date"), F.date_add("event_date", days - 1))).alias("day")).distinct())
    counts = spread.groupBy("day").agg(F.count("*").alias("weekly_active_users"))
    calendar = active.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day"))
    return (calendar.join(counts, "day", "left")
            .select("day", F.coalesce("weekly_active_users", F.lit(0)).alias("weekly_active_users")))


def weekly_user_growth(activity: DataFrame) -> DataFrame:
    """Per Sunday week, active users split into new, kept and returned ones, and users lost since the week before.

    Weeks without activity between the first and the last are included. The
    last window runs over one row per week.
    """
    weeks = (activity.where(F.col("event_date").isNotNull() & F.col("user_id").isNotNull())
             .select("user_id", week_start_sunday("event_date").alias("week_start")).distinct())
    before = F.lag("week_start").over(Window.partitionBy("user_id").orderBy("week_start"))
    gap = F.datediff("week_start", "_before")
    counts = weeks.withColumn("_before", before).groupBy("week_start").agg(
        F.count("*").alias("active_users"), F.count_if(F.col("_before").isNull()).alias("new_users"),
        F.count_if(gap == 7).alias("kept_users"), F.count_if(gap > 7).alias("returned_users"))
    calendar = counts.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 7 days"))).alias("week_start"))
    last_week = F.lag("active_users", 1, 0).over(Window.orderBy("week_start"))
    return (calendar.join(counts, "week_start", "left").na.fill(0)
            .withColumn("lost_users", last_week - F.col("kept_users")))


def activity_rollup_problems(activity: DataFrame, users: DataFrame) -> DataFrame:
    """Rollup rows that cannot count correctly in retention, with the first reason that applies."""
    signups = users.select(F.col("id").alias("_uid"), utc_date("created_at").alias("_signup_day"))
    joined = activity.join(signups, activity["user_id"] == signups["_uid"], "left")
    reason = (F.when(F.col("event_date").isNull(), F.lit("missing_date"))
              .when(F.col("created_at").isNull(), F.lit("missing_load_time"))
              .when(F.col("_uid").isNull(), F.lit("unknown_user"))
              .when(F.col("event_date") < F.col("_signup_day"), F.lit("before_signup")))
    return (joined.select("user_id", "event_date", "created_at", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


# ---------------------------------------------------------------- jobs

def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "app_users"), read_table(spark, tables_dir, "activity_rollup")


def weekly_retention_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return weekly_retention(*_inputs(spark, tables_dir), as_of)


def cohort_activity_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return cohort_activity(*_inputs(spark, tables_dir), as_of)


def weekly_retention_history_job(spark: SparkSession, tables_dir: str, first_as_of=None,
                                 last_as_of=None) -> DataFrame:
    return weekly_retention_history(*_inputs(spark, tables_dir), first_as_of, last_as_of)


def daily_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_active_users(read_table(spark, tables_dir, "activity_rollup"))


def rolling_weekly_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_weekly_active_users(read_table(spark, tables_dir, "activity_rollup"))


def weekly_user_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_user_growth(read_table(spark, tables_dir, "activity_rollup"))


def activity_rollup_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the flagged rollup rows to a quarantine table, and return them."""
    users, activity = _inputs(spark, tables_dir)
    bad = activity_rollup_problems(activity, users)
    table = VersionedTable(spark, f"{dataset_root(spark, tables_dir)}/activity_rollup_quarantine")
    table.write(bad)
    return table.read(bad.schema)
