"""Streaming loads and rollups of raw website events.

A redelivered event is recognised by looking it up among the stored events of
its day, however late it arrives. No watermark is involved: event times come
from clients' clocks, and one clock that runs ahead must not push out the
events of all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.dates import utc_date, whole_seconds_between
from larder.plans.events import (EVENT_COLUMNS, checked_activity, daily_rollup_from_parts,
                                 extract_event_fields, timed_events)
from larder.operators.ranking import arg_max_count
from larder.sources.sinks import BatchLog, DayLog
from larder.sources.tables import SCHEMAS, flat_schema

EVENTS = flat_schema(
    "event_id string, session_id string, user_id string, event_timestamp timestamp, "
    "event string, recipe_id string, event_day date")
SESSION_PARTS = flat_schema(
    "event_day date, session_id string, first_at timestamp, last_at timestamp, "
    "searches long, views long")
RECIPE_PARTS = flat_schema("event_day date, recipe_id string, events long")
HOUR_PARTS = flat_schema(
    "event_day date, window_start timestamp, event string, session_id string, events long")
SESSIONS = flat_schema(
    "event_day date, session_id string, session_start timestamp, session_end timestamp, "
    "session_length_in_seconds long, num_search_events long, num_recipe_views long")
ROLLUP = flat_schema(
    "event_day date, num_unique_sessions long, avg_session_length double, "
    "avg_search_to_recipe double, top_recipe_id string")
TOP = flat_schema("event_day date, recipe_id string, num_views long")
QUARANTINE = flat_schema("event_id string, received_at timestamp, event_details string, reason string")


def activity_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Raw website_activity files as a stream, read with the declared schema."""
    return (spark.readStream.schema(SCHEMAS["website_activity"])
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))


def not_stored(rows: DataFrame, stored: DataFrame, columns: list[str]) -> DataFrame:
    """The rows that ``stored`` does not hold yet; NULLs in ``columns`` equal each other."""
    same = [rows[c].eqNullSafe(stored[c]) for c in columns]
    return rows.join(stored, same, "left_anti")


def new_events(rows: DataFrame, stored: DataFrame, *kept: Column) -> DataFrame:
    """The distinct events of ``rows`` that ``stored`` does not hold, with the aggregates ``kept``.

    Repeats within the rows and among the stored events are found in one grouping.
    """
    both = rows.withColumn("_stored", F.lit(False)).unionByName(
        stored.select(*rows.columns, F.lit(True).alias("_stored")))
    return (both.groupBy(*EVENT_COLUMNS, "event_day").agg(F.bool_or("_stored").alias("_stored"), *kept)
            .where(~F.col("_stored")).drop("_stored"))


def days_of(batch: DataFrame) -> list:
    """The UTC days of a batch's events, None included."""
    return [row.day for row in batch.select(utc_date("event_timestamp").alias("day")).distinct().collect()]


# ---------------------------------------------------------------- partial aggregates

def session_parts(events: DataFrame) -> DataFrame:
    return (events.groupBy("event_day", "session_id")
            .agg(F.min("event_timestamp").alias("first_at"), F.max("event_timestamp").alias("last_at"),
                 F.count_if(F.col("event") == "search").alias("searches"),
                 F.count_if(F.col("event") == "view_recipe").alias("views")))


def merged_sessions(parts: DataFrame, wanted: Column | None = None) -> DataFrame:
    """Session metrics from any number of partial rows per (day, session), for the groups that are ``wanted``."""
    m = (parts.groupBy("event_day", "session_id")
         .agg(F.min("first_at").alias("session_start"), F.max("last_at").alias("session_end"),
              F.sum("searches").alias("_s"), F.sum("views").alias("_v"),
              (F.lit(True) if wanted is None else wanted).alias("_wanted")).where("_wanted"))
    return m.select("event_day", "session_id", "session_start", "session_end",
                    whole_seconds_between("session_start", "session_end").alias("session_length_in_seconds"),
                    F.nullif(F.col("_s"), F.lit(0)).alias("num_search_events"),
                    F.nullif(F.col("_v"), F.lit(0)).alias("num_recipe_views"))


def recipe_parts(events: DataFrame) -> DataFrame:
    return (events.where(F.col("recipe_id").isNotNull())
            .groupBy("event_day", "recipe_id").agg(F.count("*").alias("events")))


def merged_top_recipe(parts: DataFrame) -> DataFrame:
    counts = parts.groupBy("event_day", "recipe_id").agg(F.sum("events").alias("num_views"))
    return arg_max_count(counts, ["event_day"], "recipe_id", "num_views")


def hour_start(ts) -> F.Column:
    """The UTC hour a timestamp falls in."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)


def hour_parts(events: DataFrame) -> DataFrame:
    return (events.groupBy("event_day", hour_start("event_timestamp").alias("window_start"),
                           "event", "session_id")
            .agg(F.count("*").alias("events")))


def merged_hour_counts(parts: DataFrame) -> DataFrame:
    return (parts.groupBy("window_start", "event")
            .agg(F.sum("events").alias("num_events"), F.count_distinct("session_id").alias("num_sessions"))
            .select("window_start", (F.col("window_start") + F.expr("interval 1 hour")).alias("window_end"),
                    "event", "num_events", "num_sessions"))


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """Upserted rows: for each key, the row written by the latest batch."""
    w = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch")


def latest_batch_per_day(log: DataFrame) -> DataFrame:
    """Rows of each day as written by the last batch that rewrote that day."""
    last = log.groupBy("event_day").agg(F.max("batch").alias("_last"))
    return log.join(last, "event_day").where(F.col("batch") == F.col("_last")).drop("_last", "batch")


# ---------------------------------------------------------------- the website stream

class WebsiteStream:
    """One streaming query over raw events and the tables it keeps under ``root``.

    ``outputs`` picks what each micro-batch maintains: ``events`` (the
    deduplicated event table), ``sessions``, ``rollup``, ``top_recipe``,
    ``hourly`` and ``quarantine``.
    """

    def __init__(self, spark: SparkSession, root: str, outputs: set[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.outputs = set(outputs)
        by_day = lambda name, schema: DayLog(spark, f"{self.root}/{name}", schema, "event_day")
        self.events = by_day("events", EVENTS)
        self.session_parts = by_day("session_parts", SESSION_PARTS)
        self.recipe_parts = by_day("recipe_parts", RECIPE_PARTS)
        self.hour_parts = by_day("hour_parts", HOUR_PARTS)
        log = lambda name, schema: BatchLog(spark, f"{self.root}/{name}", schema)
        self.sessions = log("sessions", SESSIONS)
        self.rollup = log("rollup", ROLLUP)
        self.top = log("top_recipe", TOP)
        self.quarantine = log("quarantine", QUARANTINE)

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def _needs_events(self) -> bool:
        return bool(self.outputs - {"quarantine"})

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Quarantine a batch's unreadable rows, if asked to, and load the events of all others."""
        if "quarantine" not in self.outputs:
            self._load(extract_event_fields(batch), days_of(batch), batch_id)
            return
        rows = checked_activity(batch).persist()
        try:
            self.quarantine.write(rows.where("reason IS NOT NULL").select(*QUARANTINE.fieldNames()), batch_id)
            if self._needs_events():
                self._load(rows.where("reason IS NULL").select(*EVENT_COLUMNS), days_of(rows), batch_id)
        finally:
            rows.unpersist()

    def _load(self, rows: DataFrame, days: list, batch_id: int) -> None:
        """Store the events of ``rows`` that are new. Only the days that they fall on are read."""
        days = [day for day in days if day is not None]
        stored = self.events.read(days).where(F.col("batch") != batch_id)
        self.events.write(new_events(timed_events(rows), stored), batch_id)
        if self.outputs - {"quarantine", "events"}:
            self.handle_events(self.events.read(days).where(F.col("batch") == batch_id), batch_id)

    def handle_events(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if self.outputs & {"sessions", "rollup"}:
                self.session_parts.write(session_parts(batch), batch_id)
            if self.outputs & {"top_recipe", "rollup"}:
                self.recipe_parts.write(recipe_parts(batch), batch_id)
            if "hourly" in self.outputs:
                self.hour_parts.write(hour_parts(batch), batch_id)
            days = [r.event_day for r in batch.select("event_day").distinct().collect()]
            if days:
                self._upsert(batch_id, days)
        finally:
            batch.unpersist()

    def _upsert(self, batch_id: int, days: list) -> None:
        if self.outputs & {"sessions", "rollup"}:
            parts = self.session_parts.read(days)
            sessions = merged_sessions(parts)
        if "sessions" in self.outputs:
            # Sessions that the batch added to have one of its parts.
            changed = merged_sessions(parts, F.max("batch") == batch_id)
            self.sessions.write(changed, batch_id)
        if self.outputs & {"top_recipe", "rollup"}:
            top = merged_top_recipe(self.recipe_parts.read(days))
        if "top_recipe" in self.outputs:
            self.top.write(top, batch_id)
        if "rollup" in self.outputs:
            self.rollup.write(daily_rollup_from_parts(sessions, top), batch_id)

    def start(self, raw: DataFrame, available_now: bool = True):
        writer = raw.writeStream.foreachBatch(self.handle).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    # readers of the kept tables
    def event_table(self) -> DataFrame:
        return self.events.read().select(*EVENT_COLUMNS)

    def session_table(self) -> DataFrame:
        return latest_per_key(self.sessions.read(), ["event_day", "session_id"]).select(*SESSIONS.fieldNames())

    def rollup_table(self) -> DataFrame:
        return latest_batch_per_day(self.rollup.read()).select(*ROLLUP.fieldNames())

    def top_recipe_table(self) -> DataFrame:
        return latest_batch_per_day(self.top.read()).select(*TOP.fieldNames())

    def hourly_table(self) -> DataFrame:
        return merged_hour_counts(self.hour_parts.read())

    def quarantine_table(self) -> DataFrame:
        return self.quarantine.read().select(*QUARANTINE.fieldNames())


def run_website_stream(spark: SparkSession, landing_dir: str, root: str, outputs: set[str],
                       files_per_batch: int = 1) -> WebsiteStream:
    """Process every file landed so far (``availableNow``) and return the stream's tables."""
    stream = WebsiteStream(spark, root, outputs)
    query = stream.start(activity_stream(spark, landing_dir, files_per_batch))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return stream
