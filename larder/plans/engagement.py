"""Engagement reports: what visitors do with recipes, how often a session ends at
its first event, and how far each week's sign-ups get into the database service.

All three are grouped counts over whole tables. Rows are reduced to one per
(group, member) with partial aggregates before anything is joined, so a hot
session, recipe or database owner costs one row after the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import utc_date, week_start_sunday
from larder.functions.numeric import ratio_rounded_half_up
from larder.plans.events import clean_events, timed_events
from larder.sources.tables import read_table

# Event names counted per recipe, and the column each count goes to.
RECIPE_ACTIONS = {
    "view_recipe": "num_views",
    "save_recipe": "num_saves",
    "print_recipe": "num_prints",
    "rate_recipe": "num_ratings",
    "share_recipe": "num_shares",
}


def recipe_engagement_daily(events: DataFrame) -> DataFrame:
    """Per (day, recipe): views, saves, prints, ratings and shares, and saves per view.

    Event names are matched exactly. ``save_rate`` is saves / views rounded
    half up to 4 places, NULL on a day without views of the recipe.
    """
    counts = [F.count_if(F.col("event") == name).alias(col) for name, col in RECIPE_ACTIONS.items()]
    return (timed_events(events).where(F.col("recipe_id").isNotNull())
            .groupBy("event_day", "recipe_id").agg(*counts)
            .withColumn("save_rate", ratio_rounded_half_up("num_saves", "num_views", 4)))


def session_bounce_rate_daily(events: DataFrame) -> DataFrame:
    """Per day: sessions, sessions with a single event that day, and their share.

    A session is a non-NULL session id on one UTC day, as in the daily rollup;
    ``bounce_rate`` is rounded half up to 4 places.
    """
    per_session = (timed_events(events).where(F.col("session_id").isNotNull())
                   .groupBy("event_day", "session_id").agg(F.count("*").alias("_events")))
    return (per_session.groupBy("event_day")
            .agg(F.count("*").alias("num_sessions"),
                 F.count_if(F.col("_events") == 1).alias("bounced_sessions"))
            .withColumn("bounce_rate", ratio_rounded_half_up("bounced_sessions", "num_sessions", 4)))


def signup_activation_weekly(app_users: DataFrame, databases: DataFrame,
                             activity: DataFrame) -> DataFrame:
    """Per Sunday-start UTC sign-up week of non-staff users: sign-ups, confirmed users,
    users owning at least one database, users with any activity day, and the
    active share (rounded half up to 4 places).

    Staff are users with ``is_staff`` true; NULL counts as not staff. Owners and
    active users are reduced to distinct ids before joining, so an owner of a
    tenth of all databases is a single row.
    """
    users = app_users.where(~F.coalesce(F.col("is_staff"), F.lit(False))).select(
        "id", week_start_sunday(utc_date("created_at")).alias("signup_week"),
        F.col("confirmed_at").isNotNull().alias("_confirmed"))
    owners = (databases.where(F.col("actor_id").isNotNull())
              .select(F.col("actor_id").alias("id")).distinct()
              .withColumn("_owner", F.lit(True)))
    active = (activity.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())
              .select(F.col("user_id").alias("id")).distinct()
              .withColumn("_active", F.lit(True)))
    flagged = users.join(owners, "id", "left").join(active, "id", "left")
    return (flagged.groupBy("signup_week")
            .agg(F.count("*").alias("signups"),
                 F.count_if("_confirmed").alias("confirmed_users"),
                 F.count_if(F.coalesce("_owner", F.lit(False))).alias("users_with_database"),
                 F.count_if(F.coalesce("_active", F.lit(False))).alias("active_users"))
            .withColumn("activation_rate", ratio_rounded_half_up("active_users", "signups", 4)))


def entry_page_report(views: DataFrame) -> DataFrame:
    """Per day, entry page and referring site: visits, one-page visits and visits that reached a recipe.

    A visit is one session's timed views, also across midnight; its entry is
    the earliest one, ties going to the smallest view id. Visits are a plain
    aggregation, so a session with very many views is reduced before the shuffle.
    """
    visits = (
        views.where(F.col("session_id").isNotNull() & F.col("viewed_at").isNotNull())
        .groupBy("session_id").agg(
            F.min(F.struct("viewed_at", "view_id", "page", "referrer")).alias("entry"),
            F.count("*").alias("_pages"), F.count("recipe_id").alias("_recipes")))
    path = F.regexp_replace(F.regexp_extract(F.lower("entry.page"), r"^[^?#]*", 0), r"/+\z", "")
    site = F.regexp_extract(F.lower("entry.referrer"), r"^https?://(?:www\.)?([^/:?#]*)", 1)
    return (
        visits.groupBy(
            utc_date("entry.viewed_at").alias("entry_day"),
            F.when(path == "", "/").otherwise(path).alias("entry_page"),
            F.nullif(site, F.lit("")).alias("referring_site"))
        .agg(F.count("*").alias("num_visits"), F.count_if(F.col("_pages") == 1).alias("num_single_page"),
             F.count_if(F.col("_recipes") > 0).alias("num_with_recipe")))


# ---------------------------------------------------------------- jobs

def entry_page_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entry_page_report(read_table(spark, tables_dir, "page_views"))


def recipe_engagement_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recipe_engagement_daily(clean_events(read_table(spark, tables_dir, "website_activity")))


def session_bounce_rate_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_bounce_rate_daily(clean_events(read_table(spark, tables_dir, "website_activity")))


def signup_activation_weekly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signup_activation_weekly(read_table(spark, tables_dir, "app_users"),
                                    read_table(spark, tables_dir, "db_instances"),
                                    read_table(spark, tables_dir, "activity_rollup"))
