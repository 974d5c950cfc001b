"""Recipes, tags and food preferences: tag index, catalog checks, preferences, recommendations.

Recipe tag lists are JSON text. Customer preferences come from survey answers
joined to the tag dictionary; the first three, in raw tag order, become
columns, and the first one picks a suggested recipe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.dates import utc_date, week_start_sunday
from larder.functions.json import json_array_elements, json_string_array_problem, string_elements
from larder.functions.text import normalize_key
from larder.operators.ranking import top_k_per_group
from larder.plans.events import clean_events, timed_events
from larder.plans.places import gazetteer, place_rows
from larder.session import dataset_root
from larder.sources.sinks import VersionedTable
from larder.sources.tables import read_table

PREFERENCES = 3


def recipe_tag_index(recipe: DataFrame) -> DataFrame:
    """One row per string element of each readable tag list.

    The element loses every double quote and the spaces at both ends; case is
    kept. Unreadable lists and non-string elements give no row.
    """
    tags = string_elements(json_array_elements("tag_list"))
    return (recipe.select("recipe_id", "recipe_name", F.explode(tags).alias("_tag"))
            .select("recipe_id", "recipe_name",
                    F.trim(F.replace(F.col("_tag"), F.lit('"'), F.lit(""))).alias("recipe_tag")))


def recipe_catalog_problems(recipe: DataFrame) -> DataFrame:
    """Recipes whose tag list is not a readable JSON array of strings, with the reason."""
    return (recipe.select("recipe_id", "tag_list", json_string_array_problem("tag_list").alias("reason"))
            .where(F.col("reason").isNotNull()))


def tag_representative_recipe(tag_index: DataFrame) -> DataFrame:
    """Per exact recipe tag, the greatest recipe name carrying it (NULL if all are NULL)."""
    return tag_index.groupBy("recipe_tag").agg(F.max("recipe_name").alias("recipe_name"))


def customer_top_preferences(customers: DataFrame, addresses: DataFrame, survey: DataFrame,
                             us_cities: DataFrame, recipe_tags: DataFrame,
                             k: int = PREFERENCES) -> DataFrame:
    """The first k preferences of every placeable surveyed customer, as columns.

    A customer's tag rows are its placed address rows times its active survey
    rows, so each (customer, tag) repeats (place rows x answers) times. The
    product is never built: answers are counted per (customer, tag), the
    repeat count is attached, and a running sum over the raw tag order finds
    which tag fills positions 1..k. A customer's window holds at most one row
    per dictionary tag, however many answers and places it has.
    """
    placed = (place_rows(customers.select("customer_id").join(addresses, "customer_id"),
                         "customer_city", "customer_state", gazetteer(us_cities))
              .groupBy("customer_id").agg(F.count("*").alias("_places")))
    answers = (survey.where(F.col("is_active"))
               .groupBy("customer_id", "tag_id").agg(F.count("*").alias("_answers")))
    rows = (answers.join(recipe_tags.select("tag_id", "tag_property"), "tag_id")
            .join(placed, "customer_id")
            .withColumn("_repeats", F.col("_answers") * F.col("_places")))
    order = Window.partitionBy("customer_id").orderBy(
        F.asc_nulls_last("tag_property"), F.asc("tag_id")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = (rows.withColumn("_last", F.sum("_repeats").over(order))
            .withColumn("_first", F.col("_last") - F.col("_repeats") + 1)
            .where(F.col("_first") <= k))
    tag = normalize_key("tag_property")
    prefs = [F.max(F.when((F.col("_first") <= n) & (F.col("_last") >= n), tag)).alias(f"food_pref_{n}")
             for n in range(1, k + 1)]
    return rows.groupBy("customer_id").agg(*prefs)


def preference_recommendations(customers: DataFrame, addresses: DataFrame, survey: DataFrame,
                               us_cities: DataFrame, recipe_tags: DataFrame,
                               recipe: DataFrame) -> DataFrame:
    """Top preferences plus the representative recipe of the first one.

    Customers whose first preference is no recipe tag drop out.
    """
    prefs = customer_top_preferences(customers, addresses, survey, us_cities, recipe_tags)
    reps = tag_representative_recipe(recipe_tag_index(recipe)).select(
        F.col("recipe_tag").alias("food_pref_1"), F.col("recipe_name").alias("suggested_recipe"))
    contact = customers.select("customer_id", "email", "first_name")
    return (prefs.join(reps, "food_pref_1").join(contact, "customer_id")
            .select("customer_id", "email", "first_name", "food_pref_1", "food_pref_2",
                    "food_pref_3", "suggested_recipe"))


def tag_preference_counts(survey: DataFrame, recipe_tags: DataFrame) -> DataFrame:
    """Per normalized tag: distinct customers with an active answer, and active answers."""
    return (survey.where(F.col("is_active"))
            .join(recipe_tags, "tag_id")
            .groupBy(normalize_key("tag_property").alias("tag"))
            .agg(F.count_distinct("customer_id").alias("num_customers"),
                 F.count("*").alias("num_answers")))


def _recipe_views(events: DataFrame) -> DataFrame:
    return (timed_events(events)
            .where((F.col("event") == "view_recipe") & F.col("recipe_id").isNotNull()))


def recipe_tag_daily_views(events: DataFrame, recipe: DataFrame) -> DataFrame:
    """Per (day, normalized tag): views of recipes carrying the tag, and distinct recipes viewed.

    Views are counted per (day, recipe) before the join, so a popular recipe
    is one row per day on the join's probe side.
    """
    views = _recipe_views(events).groupBy("event_day", "recipe_id").agg(F.count("*").alias("_views"))
    tags = (recipe_tag_index(recipe)
            .select("recipe_id", normalize_key("recipe_tag").alias("tag")).distinct())
    return (views.join(tags, "recipe_id")
            .groupBy("event_day", "tag")
            .agg(F.sum("_views").alias("num_views"), F.count("*").alias("num_recipes")))


def weekly_top_recipes(events: DataFrame, k: int = 5) -> DataFrame:
    """The k most viewed recipes of each Sunday week; ties go to the smaller id as text."""
    views = (_recipe_views(events)
             .groupBy(week_start_sunday("event_day").alias("week_start"), "recipe_id")
             .agg(F.count("*").alias("num_views")))
    return top_k_per_group(views, ["week_start"], [F.desc("num_views"), F.asc("recipe_id")], k).select(
        "week_start", "rank", "recipe_id", "num_views")


# ---------------------------------------------------------------- jobs

def recipe_tag_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recipe_tag_index(read_table(spark, tables_dir, "recipe"))


def recipe_catalog_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write recipes with an unreadable tag list to their own table, and return them."""
    bad = recipe_catalog_problems(read_table(spark, tables_dir, "recipe"))
    table = VersionedTable(spark, f"{dataset_root(spark, tables_dir)}/recipe_catalog_quarantine")
    table.write(bad)
    return table.read(bad.schema)


def tag_representative_recipe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_representative_recipe(recipe_tag_index(read_table(spark, tables_dir, "recipe")))


def _preference_inputs(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in
            ("customer_data", "customer_address", "customer_survey", "us_cities", "recipe_tags")]


def customer_top_preferences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_top_preferences(*_preference_inputs(spark, tables_dir))


def preference_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preference_recommendations(*_preference_inputs(spark, tables_dir),
                                      read_table(spark, tables_dir, "recipe"))


def tag_preference_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_preference_counts(read_table(spark, tables_dir, "customer_survey"),
                                 read_table(spark, tables_dir, "recipe_tags"))


def recipe_tag_daily_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = clean_events(read_table(spark, tables_dir, "website_activity"))
    return recipe_tag_daily_views(events, read_table(spark, tables_dir, "recipe"))


def weekly_top_recipes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_top_recipes(clean_events(read_table(spark, tables_dir, "website_activity")))
