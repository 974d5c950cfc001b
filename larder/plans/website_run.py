"""The website's daily batch run: events are cleaned and stored once, and the daily tables are built from them.

Every report that starts from raw events parses and deduplicates them again.
This run does it once. Its five tables change together, so a daily table never
stands beside events it was not built from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import utc_date
from larder.plans.events import (
    activity_problems, clean_events, daily_recipe_views, daily_rollup_from_parts, daily_top_recipe, session_metrics)
from larder.session import dataset_root
from larder.sources.sinks import TableSet
from larder.sources.tables import read_table

# The stored tables and the column that gives a row's day.
DAY_COLUMNS = {
    "website_events_clean": "event_day",
    "website_activity_quarantine": "received_day",
    "daily_session_metrics": "event_day",
    "daily_recipe_views": "event_day",
    "daily_events_rollup": "event_day",
}


def store_website_tables(activity: DataFrame, tables: TableSet) -> None:
    """Store the clean events, the unreadable rows and the three daily tables of raw ``activity``.

    The larger tables are partitioned by day, so that a reader of a few days lists and reads only these.
    """
    run = tables.new_run()

    def store(name: str, df: DataFrame) -> DataFrame:
        day = DAY_COLUMNS[name]
        return run.write(name, df.hint("rebalance", day), [day])

    events = store("website_events_clean", clean_events(activity).withColumn(
        "event_day", utc_date("event_timestamp")))
    store("website_activity_quarantine", activity_problems(activity).withColumn(
        "received_day", utc_date("received_at")))
    sessions = store("daily_session_metrics", session_metrics(events))
    store("daily_recipe_views", daily_recipe_views(events))
    run.write("daily_events_rollup", daily_rollup_from_parts(sessions, daily_top_recipe(events)))
    run.publish()


def rows_per_day(tables: TableSet) -> DataFrame:
    """Per stored table and day, the number of rows; events without a timestamp count under a null day."""
    counts = [
        tables.read(name).groupBy(F.col(day).alias("day")).agg(F.count("*").alias("num_rows"))
        .select(F.lit(name).alias("table_name"), "day", "num_rows")
        for name, day in DAY_COLUMNS.items()]
    result = counts[0]
    for one in counts[1:]:
        result = result.unionByName(one)
    return result


def website_tables(spark: SparkSession, tables_dir: str) -> TableSet:
    """The tables that the runs over one input folder keep."""
    return TableSet(spark, f"{dataset_root(spark, tables_dir)}/website_run")


def website_events_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily batch and report the rows of every stored table and day."""
    tables = website_tables(spark, tables_dir)
    store_website_tables(read_table(spark, tables_dir, "website_activity"), tables)
    return rows_per_day(tables)
