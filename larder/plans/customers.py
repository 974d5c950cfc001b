"""Customer records: which of them belong to one person, and one wide row per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import normalize_key
from larder.operators.components import connected_components
from larder.plans.events import clean_events
from larder.plans.places import gazetteer, nearest_at_places
from larder.sources.tables import read_table


def links_by_key(records: DataFrame, keys: list[str]) -> DataFrame:
    """Links ``a`` - ``b`` that connect all ``customer_id`` with equal, non-empty ``keys``.

    Each record is linked to the smallest one with its key, not to all others,
    so a key shared by n records gives n - 1 links.
    """
    filled = records.where(" AND ".join(f"{key} <> ''" for key in keys))
    smallest = (filled.groupBy(*keys).agg(F.min("customer_id").alias("a"), F.max("customer_id").alias("_last"))
                .where("a <> _last").drop("_last"))
    return filled.join(smallest, keys).select("a", F.col("customer_id").alias("b")).where("a <> b")


def customer_duplicate_groups(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Per customer, the smallest id among the records of the same person, and their number.

    Records with equal e-mail belong together, and so do records with equal
    names and an address in the same place, however long the chain of such links.
    """
    people = customers.select("customer_id", *(
        normalize_key(name).alias(name) for name in ("first_name", "last_name", "email")))
    places = addresses.select("customer_id", normalize_key("customer_city").alias("city"),
                              normalize_key("customer_state").alias("state"))
    links = links_by_key(people, ["email"]).union(
        links_by_key(people.join(places, "customer_id"), ["first_name", "last_name", "city", "state"]))
    persons = connected_components(links).select(F.col("id").alias("customer_id"), "component")
    found = customers.select("customer_id").join(persons, "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("person_id"))
    sizes = found.groupBy("person_id").agg(F.count("*").alias("num_records"))
    return found.join(sizes, "person_id").select("customer_id", "person_id", "num_records")


def place_miles(suppliers: DataFrame, us_cities: DataFrame) -> DataFrame:
    """Each gazetteer place once, with the miles from it to the nearest supplier; NULL if no position is known."""
    places = gazetteer(us_cities).where("city <> '' AND state <> ''")
    nearest = nearest_at_places(gazetteer(us_cities), suppliers).select("lat", "lon", "miles").distinct()
    return places.join(nearest, ["lat", "lon"], "left").groupBy("city", "state").agg(F.min("miles").alias("miles"))


def event_summary(events: DataFrame) -> DataFrame:
    """Per signed-in user: events, the latest event time, and the recipe viewed most, ties to the smallest id.

    Events are counted per user and recipe first, so a user with a large share of them is spread over many tasks.
    """
    viewed = F.count_if((F.col("event") == "view_recipe") & F.col("recipe_id").isNotNull())
    counts = events.where("user_id IS NOT NULL").groupBy("user_id", "recipe_id").agg(
        F.count("*").alias("n"), F.max("event_timestamp").alias("last"), viewed.alias("views"))
    top = F.min(F.when(F.col("views") > 0, F.struct(-F.col("views"), "recipe_id")))
    return counts.groupBy("user_id").agg(
        F.sum("n").alias("num_events"), F.max("last").alias("last_event_at"),
        top["recipe_id"].alias("top_recipe_id"))


def customer_profile(customers: DataFrame, addresses: DataFrame, survey: DataFrame, recipe_tags: DataFrame,
                     us_cities: DataFrame, suppliers: DataFrame, activity: DataFrame) -> DataFrame:
    """Per customer: contact, places, food preferences, miles to the nearest supplier and recipe activity.

    Every other table is reduced to one row per customer before it is joined.
    """
    homes = (addresses.withColumn("city", normalize_key("customer_city"))
             .withColumn("state", normalize_key("customer_state"))
             .join(place_miles(suppliers, us_cities).withColumn("placed", F.lit(True)), ["city", "state"], "left")
             .groupBy("customer_id").agg(
                 F.count("*").alias("num_addresses"), F.count("placed").alias("num_placed_addresses"),
                 F.min("miles").alias("supplier_miles")))
    tags = recipe_tags.select("tag_id", normalize_key("tag_property").alias("tag"))
    preferences = (survey.where("is_active").join(tags, "tag_id").groupBy("customer_id")
                   .agg(F.sort_array(F.collect_set("tag")).alias("preferences")))
    events = event_summary(clean_events(activity))
    return (customers.select("customer_id", F.nullif(normalize_key("email"), F.lit("")).alias("email"),
                             F.col("customer_id").cast("string").alias("user_id"))
            .join(homes, "customer_id", "left").join(preferences, "customer_id", "left")
            .join(events, "user_id", "left")
            .select("customer_id", "email", F.coalesce("num_addresses", F.lit(0)).alias("num_addresses"),
                    F.coalesce("num_placed_addresses", F.lit(0)).alias("num_placed_addresses"),
                    F.coalesce("preferences", F.array().cast("array<string>")).alias("preferences"),
                    "supplier_miles", F.coalesce("num_events", F.lit(0)).alias("num_events"),
                    "last_event_at", "top_recipe_id"))


def customer_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_profile(*(read_table(spark, tables_dir, name) for name in (
        "customer_data", "customer_address", "customer_survey", "recipe_tags", "us_cities", "supplier_info",
        "website_activity")))


def customer_duplicate_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_duplicate_groups(*(
        read_table(spark, tables_dir, name) for name in ("customer_data", "customer_address")))
