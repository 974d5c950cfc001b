"""Cheap estimates for dashboards: distinct counts, leader boards and session-length quantiles.

Distinct counts read the raw rows - repeats cannot change a distinct count -
so they skip the deduplication shuffle that exact rollups need, and use
fixed-size sketches per group (:mod:`larder.operators.approx`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import utc_date
from larder.operators.approx import approx_distinct_by_group
from larder.operators.ranking import top_k_per_group
from larder.plans.events import clean_events, extract_event_fields, recipe_event_counts, session_metrics
from larder.sources.tables import read_table

QUANTILES = [0.5, 0.9, 0.99]
# Rank accuracy of the quantile sketch: rank error at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_daily_unique_sessions(activity: DataFrame) -> DataFrame:
    rows = (activity.where(F.col("event_timestamp").isNotNull() & F.col("session_id").isNotNull())
            .select(utc_date("event_timestamp").alias("event_day"), "session_id"))
    return approx_distinct_by_group(rows, ["event_day"], "session_id", "est_sessions")


def approx_recipe_reach(activity: DataFrame) -> DataFrame:
    """Estimated distinct signed-in users who viewed each recipe, over the whole table."""
    views = (extract_event_fields(activity)
             .where((F.col("event") == "view_recipe") & F.col("recipe_id").isNotNull()
                    & F.col("user_id").isNotNull())
             .select("recipe_id", "user_id"))
    return approx_distinct_by_group(views, ["recipe_id"], "user_id", "est_users")


def approx_daily_active_users(activity_rollup: DataFrame) -> DataFrame:
    rows = activity_rollup.where(F.col("event_date").isNotNull()).select("event_date", "user_id")
    return approx_distinct_by_group(rows, ["event_date"], "user_id", "est_active_users")


def approx_daily_top_recipes(events: DataFrame, k: int = 10) -> DataFrame:
    """Up to k recipes per day with the most events, and their counts.

    Counts are exact per (day, recipe) - a partial aggregate whose size is
    days x recipes, not events - which keeps every estimate inside any error
    budget; the ranking is a group-limited top-k.
    """
    counts = recipe_event_counts(events)
    top = top_k_per_group(counts, ["event_day"], [F.desc("num_views"), F.asc("recipe_id")], k)
    return top.select("event_day", "recipe_id", F.col("num_views").cast("double").alias("est_events"))


def approx_session_length_quantiles(sessions: DataFrame) -> DataFrame:
    """Per day, the 50th, 90th and 99th percentile session length, each a length of the day."""
    q = F.percentile_approx("session_length_in_seconds", QUANTILES, QUANTILE_ACCURACY)
    return (sessions.groupBy("event_day").agg(q.alias("_q"))
            .select("event_day", *[F.col("_q")[i].cast("double").alias(name) for i, name in
                                   enumerate(["p50_seconds", "p90_seconds", "p99_seconds"])]))


# ---------------------------------------------------------------- jobs

def approx_daily_unique_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_unique_sessions(read_table(spark, tables_dir, "website_activity"))


def approx_recipe_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_recipe_reach(read_table(spark, tables_dir, "website_activity"))


def approx_daily_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_active_users(read_table(spark, tables_dir, "activity_rollup"))


def approx_daily_top_recipes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_top_recipes(clean_events(read_table(spark, tables_dir, "website_activity")))


def approx_session_length_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = clean_events(read_table(spark, tables_dir, "website_activity"))
    return approx_session_length_quantiles(session_metrics(events))
