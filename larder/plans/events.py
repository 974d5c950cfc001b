"""Website click stream: cleaning, validation, session and daily rollups.

Raw ``website_activity`` rows are delivered at least once and in arrival
order. :func:`clean_events` reads the event name and recipe id out of the
JSON details and removes redeliveries; every rollup here starts from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import seconds_between, utc_date, whole_seconds_between
from larder.functions.json import (
    json_object_problem, object_field_as_text, object_fields_as_text, parse_json_lenient)
from larder.functions.numeric import mean_rounded_half_up
from larder.operators.ranking import arg_max_count
from larder.session import dataset_root
from larder.sources.sinks import VersionedTable
from larder.sources.tables import read_table

EVENT_COLUMNS = ["event_id", "session_id", "user_id", "event_timestamp", "event", "recipe_id"]


# ---------------------------------------------------------------- cleaning

def extract_event_fields(activity: DataFrame, *others: str) -> DataFrame:
    """Raw rows with ``event`` and ``recipe_id`` read from the JSON details, and the columns ``others``.

    Details that are not a JSON object without repeated keys give NULL for both.
    Both fields come from the same VARIANT.
    """
    parsed = activity.withColumn("_details", parse_json_lenient("event_details"))
    return parsed.select(
        "event_id", "session_id", "user_id", "event_timestamp",
        object_fields_as_text("_details", ["event", "recipe_id"], "event_details"),
        *others,
    )


def checked_activity(activity: DataFrame) -> DataFrame:
    """Raw rows with ``event``, ``recipe_id`` and the ``reason`` why their details cannot be read, from one parse.

    Only rows with a reason keep their details.
    """
    parsed = activity.withColumn("_details", parse_json_lenient("event_details"))
    reason = json_object_problem("event_details", "_details")
    return parsed.select(
        "event_id", "session_id", "user_id", "event_timestamp", "received_at",
        object_field_as_text("_details", "event", "event_details").alias("event"),
        object_field_as_text("_details", "recipe_id", "event_details").alias("recipe_id"),
        F.when(reason.isNotNull(), F.col("event_details")).alias("event_details"), reason.alias("reason"))


def clean_events(activity: DataFrame) -> DataFrame:
    """One row per distinct (event_id, session_id, user_id, event_timestamp, event, recipe_id).

    ``received_at`` and the raw text play no part, so redeliveries and copies
    with another key order collapse; a retry with another timestamp stays.
    The distinct is a hash aggregate with a map-side partial step.
    """
    return extract_event_fields(activity).distinct()


def timed_events(events: DataFrame) -> DataFrame:
    """Clean events that have a timestamp, with their UTC ``event_day``."""
    return (events.where(F.col("event_timestamp").isNotNull())
            .withColumn("event_day", utc_date("event_timestamp")))


def activity_problems(activity: DataFrame) -> DataFrame:
    """Raw rows whose details are not a readable JSON object, with the reason."""
    return (activity
            .select("event_id", "received_at", "event_details",
                    json_object_problem("event_details").alias("reason"))
            .where(F.col("reason").isNotNull()))


# ---------------------------------------------------------------- rollups

def session_metrics(events: DataFrame) -> DataFrame:
    """Per (event_day, session_id): start, end, whole seconds, search and view counts.

    NULL session ids form one group per day. A count of zero is NULL, so a
    session without views leaves the search-to-view mean.
    """
    return (timed_events(events)
            .groupBy("event_day", "session_id")
            .agg(F.min("event_timestamp").alias("session_start"),
                 F.max("event_timestamp").alias("session_end"),
                 F.count_if(F.col("event") == "search").alias("_searches"),
                 F.count_if(F.col("event") == "view_recipe").alias("_views"))
            .select("event_day", "session_id", "session_start", "session_end",
                    whole_seconds_between("session_start", "session_end")
                    .alias("session_length_in_seconds"),
                    F.nullif(F.col("_searches"), F.lit(0)).alias("num_search_events"),
                    F.nullif(F.col("_views"), F.lit(0)).alias("num_recipe_views")))


def recipe_event_counts(events: DataFrame) -> DataFrame:
    """Per (event_day, recipe_id): events of any type naming the recipe."""
    return (timed_events(events).where(F.col("recipe_id").isNotNull())
            .groupBy("event_day", "recipe_id").agg(F.count("*").alias("num_views")))


def daily_top_recipe(events: DataFrame) -> DataFrame:
    """Per day, the recipe named by the most events; ties go to the smallest id as text.

    Counts run over all timed events, with ``count(recipe_id)`` giving the
    group of events without a recipe a count of 0 so it never wins; a day
    whose best count is 0 names no recipe and is dropped after the ranking.
    Filtering recipe-less events first would be the same result, but the
    filter would be pushed below the deduplication and make this branch's
    scan differ from the session metrics' - with no filter, the daily rollup
    reads, parses and deduplicates the raw events once for both.
    """
    counts = (timed_events(events).groupBy("event_day", "recipe_id")
              .agg(F.count("recipe_id").alias("num_views")))
    top = arg_max_count(counts, ["event_day"], "recipe_id", "num_views")
    return top.where(F.col("num_views") > 0)


def daily_rollup_from_parts(sessions: DataFrame, top_recipe: DataFrame) -> DataFrame:
    """The daily rollup from session metrics and the daily top recipe.

    Sessions are reduced to one row per day before the join, so the join is
    day to day. Days without any recipe event drop out (inner join).
    """
    per_day = (sessions.groupBy("event_day")
               .agg(F.count("session_id").alias("num_unique_sessions"),
                    F.sum("session_length_in_seconds").alias("_len_sum"),
                    F.count("*").alias("_groups"),
                    F.avg(F.col("num_search_events") / F.col("num_recipe_views"))
                    .alias("avg_search_to_recipe")))
    return (per_day.join(top_recipe.select("event_day", F.col("recipe_id").alias("top_recipe_id")),
                         "event_day")
            .select("event_day", "num_unique_sessions",
                    mean_rounded_half_up("_len_sum", "_groups").alias("avg_session_length"),
                    "avg_search_to_recipe", "top_recipe_id"))


def daily_events_rollup(events: DataFrame) -> DataFrame:
    """Per day: unique sessions, mean session length, mean search-to-view ratio, top recipe."""
    return daily_rollup_from_parts(session_metrics(events), daily_top_recipe(events))


def with_recipe_name(rollup: DataFrame, recipe: DataFrame) -> DataFrame:
    """Adds the top recipe's name; a day whose recipe is not in the catalog drops out."""
    names = recipe.select(F.col("recipe_id").alias("top_recipe_id"), "recipe_name")
    return rollup.join(names, "top_recipe_id").select(
        "event_day", "num_unique_sessions", "avg_session_length", "avg_search_to_recipe",
        "top_recipe_id", "recipe_name")


def daily_recipe_views(events: DataFrame) -> DataFrame:
    """Per (day, recipe): events naming it, recipe views, and distinct sessions."""
    return (timed_events(events).where(F.col("recipe_id").isNotNull())
            .groupBy("event_day", "recipe_id")
            .agg(F.count("*").alias("num_events"),
                 F.count_if(F.col("event") == "view_recipe").alias("num_view_events"),
                 F.count_distinct("session_id").alias("num_sessions")))


def daily_event_type_counts(events: DataFrame) -> DataFrame:
    """Per (day, event name): events, distinct sessions and distinct users."""
    return (timed_events(events)
            .groupBy("event_day", "event")
            .agg(F.count("*").alias("num_events"),
                 F.count_distinct("session_id").alias("num_sessions"),
                 F.count_distinct("user_id").alias("num_users")))


def search_to_view_funnel(sessions: DataFrame) -> DataFrame:
    """Per day: sessions, those with a search, with a view, with both, and both / search."""
    s = sessions.where(F.col("session_id").isNotNull())
    has_search = F.col("num_search_events").isNotNull()
    has_view = F.col("num_recipe_views").isNotNull()
    return (s.groupBy("event_day")
            .agg(F.count("*").alias("sessions"),
                 F.count_if(has_search).alias("sessions_with_search"),
                 F.count_if(has_view).alias("sessions_with_view"),
                 F.count_if(has_search & has_view).alias("sessions_with_both"))
            .withColumn("search_view_rate",
                        F.when(F.col("sessions_with_search") > 0,
                               F.col("sessions_with_both") / F.col("sessions_with_search"))))


def user_daily_activity(events: DataFrame) -> DataFrame:
    """Per (signed-in user, day): events, distinct sessions, first and last event time."""
    return (timed_events(events).where(F.col("user_id").isNotNull())
            .groupBy("user_id", "event_day")
            .agg(F.count("*").alias("num_events"),
                 F.count_distinct("session_id").alias("num_sessions"),
                 F.min("event_timestamp").alias("first_event_at"),
                 F.max("event_timestamp").alias("last_event_at")))


def late_arrival_report(activity: DataFrame) -> DataFrame:
    """Per event day over raw rows: rows, rows over an hour late, rows stored early, largest delay."""
    delay = seconds_between("event_timestamp", "received_at")
    return (activity.where(F.col("event_timestamp").isNotNull())
            .select(utc_date("event_timestamp").alias("event_day"), delay.alias("_delay"))
            .groupBy("event_day")
            .agg(F.count("*").alias("num_rows"),
                 F.count_if(F.col("_delay") > 3600).alias("num_late"),
                 F.count_if(F.col("_delay") < 0).alias("num_early"),
                 F.max("_delay").alias("max_delay_seconds"))
            .withColumn("share_late", F.col("num_late") / F.col("num_rows")))


# ---------------------------------------------------------------- jobs

def _activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "website_activity")


def website_events_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the deduplicated event table, partitioned by UTC event day, and return it."""
    events = clean_events(_activity(spark, tables_dir)).withColumn(
        "event_day", utc_date("event_timestamp"))
    table = VersionedTable(spark, f"{dataset_root(spark, tables_dir)}/website_events_clean")
    table.write(events.hint("rebalance", "event_day"), partition_by=["event_day"])
    return table.read(events.schema).select(*EVENT_COLUMNS)


def website_activity_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write raw rows whose details are not a readable JSON object to their own table."""
    bad = activity_problems(_activity(spark, tables_dir))
    table = VersionedTable(spark, f"{dataset_root(spark, tables_dir)}/website_activity_quarantine")
    table.write(bad)
    return table.read(bad.schema)


def daily_session_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_metrics(clean_events(_activity(spark, tables_dir)))


def daily_top_recipe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_top_recipe(clean_events(_activity(spark, tables_dir)))


def daily_events_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_events_rollup(clean_events(_activity(spark, tables_dir)))


def daily_events_rollup_named_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rollup = daily_events_rollup(clean_events(_activity(spark, tables_dir)))
    return with_recipe_name(rollup, read_table(spark, tables_dir, "recipe"))


def daily_recipe_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_recipe_views(clean_events(_activity(spark, tables_dir)))


def daily_event_type_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_event_type_counts(clean_events(_activity(spark, tables_dir)))


def search_to_view_funnel_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_to_view_funnel(session_metrics(clean_events(_activity(spark, tables_dir))))


def user_daily_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the per-user daily activity rollup partitioned by event_day, and return it."""
    rollup = user_daily_activity(clean_events(_activity(spark, tables_dir)))
    table = VersionedTable(spark, f"{dataset_root(spark, tables_dir)}/user_daily_activity")
    table.write(rollup.hint("rebalance", "event_day"), partition_by=["event_day"])
    return table.read(rollup.schema).select("user_id", "event_day", "num_events", "num_sessions",
                               "first_event_at", "last_event_at")


def late_arrival_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrival_report(_activity(spark, tables_dir))
