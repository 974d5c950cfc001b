"""What visitors search for, and whether a search leads them to a recipe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.dates import utc_date
from larder.functions.json import object_fields_as_text, parse_json_lenient
from larder.functions.text import normalize_key
from larder.operators.ranking import arg_max_count
from larder.plans.events import EVENT_COLUMNS
from larder.plans.recipes import recipe_tag_index
from larder.sources.tables import read_table


def searches_and_views(activity: DataFrame) -> DataFrame:
    """The distinct searches and recipe views that have a session and a time, with the search ``term``.

    Copies of one event can spell the term differently; the smallest that is
    not empty counts.
    """
    timed = activity.where("session_id IS NOT NULL AND event_timestamp IS NOT NULL")
    read = timed.withColumn("_details", parse_json_lenient("event_details")).select(
        "event_id", "session_id", "user_id", "event_timestamp",
        object_fields_as_text("_details", ["event", "recipe_id", "search_term"], "event_details"))
    term = F.nullif(normalize_key("search_term"), F.lit(""))
    return (read.where(F.col("event").isin("search", "view_recipe"))
            .groupBy(*EVENT_COLUMNS).agg(F.min(term).alias("term")))


def views_by_search(events: DataFrame) -> DataFrame:
    """Distinct (session_id, searched_at, recipe_id): the recipes seen between a search and the session's next.

    A view at the very time of a search follows neither. The last search is
    looked up within each session and day, and the last one of earlier days is
    added to each day first, so a session that never ends is spread over its days.
    """
    events = events.select("session_id", utc_date("event_timestamp").alias("day"), "event_timestamp", "recipe_id",
                           F.when(F.col("event") == "search", F.col("event_timestamp")).alias("searched_at"))
    earlier = Window.partitionBy("session_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy("session_id", "day").agg(F.max("searched_at").alias("_last"))
               .select("session_id", "day", F.max("_last").over(earlier).alias("searched_at"))
               .where("searched_at IS NOT NULL"))
    rows = events.unionByName(carried.withColumn("event_timestamp", F.col("searched_at"))
                              .withColumn("recipe_id", F.lit(None).cast("string")))
    so_far = (Window.partitionBy("session_id", "day").orderBy("event_timestamp")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("last", F.max("searched_at").over(so_far))
            .where("searched_at IS NULL AND last < event_timestamp")
            .select("session_id", F.col("last").alias("searched_at"), "recipe_id").distinct())


def counted_searches(events: DataFrame) -> DataFrame:
    """Searches with a term; those of one session, time and term, which lead to the same views, are one row."""
    return (events.where("event = 'search' AND term IS NOT NULL")
            .groupBy("term", "session_id", F.col("event_timestamp").alias("searched_at")).agg(F.count("*").alias("n")))


def search_term_outcomes(activity: DataFrame) -> DataFrame:
    """Per search term: searches, those that led to a recipe view, and the recipe most of them led to."""
    events = searches_and_views(activity)
    searches = counted_searches(events)
    views = views_by_search(events)
    seen = views.select("session_id", "searched_at").distinct().withColumn("seen", F.lit(True))
    totals = searches.join(seen, ["session_id", "searched_at"], "left").groupBy("term").agg(
        F.sum("n").alias("num_searches"), F.sum(F.when(F.col("seen"), F.col("n")).otherwise(0)).alias("num_with_view"))
    recipes = (searches.join(views.where("recipe_id IS NOT NULL"), ["session_id", "searched_at"])
               .groupBy("term", "recipe_id").agg(F.sum("n").alias("n")))
    top = arg_max_count(recipes, ["term"], "recipe_id", "n").select("term", F.col("recipe_id").alias("top_recipe_id"))
    return totals.join(top, "term", "left").select("term", "num_searches", "num_with_view", "top_recipe_id")


def words_of(text: Column) -> Column:
    """The distinct words of a text: runs of letters, combining marks and digits, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)))


def search_catalog_gaps(activity: DataFrame, recipe: DataFrame) -> DataFrame:
    """Search terms whose words no single recipe has in its name and tags, with the words that none has.

    A term is compared only with the recipes that have its rarest word.
    """
    terms = (counted_searches(searches_and_views(activity)).groupBy("term").agg(F.sum("n").alias("num_searches"))
             .withColumn("words", words_of(F.col("term"))).where(F.size("words") > 0))
    texts = recipe.select("recipe_id", F.col("recipe_name").alias("text")).union(
        recipe_tag_index(recipe).select("recipe_id", "recipe_tag"))
    recipes = (texts.select("recipe_id", F.explode(words_of(F.col("text"))).alias("word"))
               .groupBy("recipe_id").agg(F.collect_set("word").alias("has")))
    by_word = recipes.select(F.explode("has").alias("word"), "has")
    spread = by_word.groupBy("word").agg(F.count("*").alias("n"))

    known = (terms.select("term", F.explode("words").alias("word")).join(spread, "word", "left").groupBy("term").agg(
        F.sort_array(F.collect_set(F.when(F.col("n").isNull(), F.col("word")))).alias("missing_words"),
        F.min(F.struct("n", "word"))["word"].alias("rarest")))
    asked = terms.join(known, "term")
    answers = (F.col("asked.rarest") == F.col("r.word")) & (
        F.size(F.array_except(F.col("asked.words"), F.col("r.has"))) == 0)
    return (asked.alias("asked").join(by_word.alias("r"), answers, "left_anti")
            .select("term", "num_searches", "missing_words"))


def search_catalog_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_catalog_gaps(*(read_table(spark, tables_dir, name) for name in ("website_activity", "recipe")))


def search_term_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_term_outcomes(read_table(spark, tables_dir, "website_activity"))
