"""Streaming intake of raw website events, with daily counts that add up to what is stored.

Each row ends in one of two tables: unreadable ones in quarantine, readable ones
in the event table, which holds every distinct event once. An event is credited
to the day on which its first readable row arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import utc_date
from larder.plans.events import EVENT_COLUMNS, checked_activity
from larder.sources.sinks import BatchLog, DayLog
from larder.sources.tables import flat_schema
from larder.streaming.website import QUARANTINE, activity_stream, days_of, new_events

EVENTS = flat_schema(
    "event_id string, session_id string, user_id string, event_timestamp timestamp, "
    "event string, recipe_id string, received_at timestamp, event_day date")
RECEIVED = flat_schema("received_day date, rows_received long, rows_quarantined long")


class EventIntake:
    """The event table, the quarantine table and the daily counts of one stream, below ``root``.

    Rows arrive in the order of ``received_at``. A batch that is replayed after
    a stop finds what it stored before and adds the rest.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.events = DayLog(spark, f"{self.root}/events", EVENTS, "event_day")
        self.quarantine = BatchLog(spark, f"{self.root}/quarantine", QUARANTINE)
        self.received = BatchLog(spark, f"{self.root}/received", RECEIVED)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        rows = checked_activity(batch).persist()
        try:
            self.quarantine.write(rows.where("reason IS NOT NULL").select(*QUARANTINE.fieldNames()), batch_id)
            stored = self.events.read(days_of(rows)).where(F.col("batch") != batch_id)
            readable = rows.where("reason IS NULL").select(*EVENT_COLUMNS, "received_at").withColumn(
                "event_day", utc_date("event_timestamp"))
            self.events.write(new_events(readable, stored, F.min("received_at").alias("received_at")), batch_id)
            self.received.write(
                rows.groupBy(utc_date("received_at").alias("received_day")).agg(
                    F.count("*").alias("rows_received"), F.count("reason").alias("rows_quarantined")), batch_id)
        finally:
            rows.unpersist()

    def start(self, raw: DataFrame, available_now: bool = True):
        writer = raw.writeStream.foreachBatch(self.handle).option("checkpointLocation", f"{self.root}/_checkpoint")
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def event_table(self) -> DataFrame:
        return self.events.read().select(*EVENT_COLUMNS)

    def quarantine_table(self) -> DataFrame:
        return self.quarantine.read().select(*QUARANTINE.fieldNames())

    def daily_counts(self) -> DataFrame:
        """Per day of arrival: raw rows, quarantined rows, and events that were new that day."""
        rows = self.received.read().groupBy("received_day").agg(
            F.sum("rows_received").alias("rows_received"), F.sum("rows_quarantined").alias("rows_quarantined"))
        new = (self.events.read().groupBy(utc_date("received_at").alias("received_day"))
               .agg(F.count("*").alias("new_events")))
        return rows.join(new, "received_day", "left").select(
            "received_day", "rows_received", "rows_quarantined",
            F.coalesce("new_events", F.lit(0)).alias("new_events"))


def run_event_intake(spark: SparkSession, landing_dir: str, root: str, files_per_batch: int = 1) -> EventIntake:
    """Take in every file landed so far and return the stream's tables."""
    intake = EventIntake(spark, root)
    query = intake.start(activity_stream(spark, landing_dir, files_per_batch))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return intake
