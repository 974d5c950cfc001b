"""Streaming daily active users of the database service, fed by the daily activity loads.

A (user, day) pair counts once however often and however late it is loaded: it
is looked up among the stored pairs of its day, so a row with a date in the
future cannot push out other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.sinks import BatchLog, DayLog
from larder.sources.tables import SCHEMAS, flat_schema
from larder.streaming.website import latest_per_key, not_stored

PAIRS = flat_schema("user_id long, event_date date")
RESULT = flat_schema("event_date date, active_users long")


def activity_rollup_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(SCHEMAS["activity_rollup"])
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))


def loaded_pairs(raw: DataFrame) -> DataFrame:
    """The distinct (user, day) pairs of a batch."""
    return (raw.where(F.col("created_at").isNotNull() & F.col("event_date").isNotNull())
            .select("user_id", "event_date").distinct())


class ActiveUsersStream:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.pairs = DayLog(spark, f"{self.root}/pairs", PAIRS, "event_date")
        self.result = BatchLog(spark, f"{self.root}/result", RESULT)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        pairs = loaded_pairs(batch)
        days = [r.event_date for r in pairs.select("event_date").distinct().collect()]
        earlier = self.pairs.read(days).where(F.col("batch") != batch_id).select(*PAIRS.fieldNames())
        self.pairs.write(not_stored(pairs, earlier, PAIRS.fieldNames()), batch_id)
        totals = (self.pairs.read(days).groupBy("event_date").agg(F.count("*").alias("active_users")))
        self.result.write(totals, batch_id)

    def start(self, raw: DataFrame, available_now: bool = True):
        writer = (raw.writeStream.foreachBatch(self.handle)
                  .option("checkpointLocation", f"{self.root}/_checkpoint"))
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def table(self) -> DataFrame:
        return latest_per_key(self.result.read(), ["event_date"]).select("event_date", "active_users")


def run_active_users_stream(spark: SparkSession, landing_dir: str, root: str,
                            files_per_batch: int = 1) -> ActiveUsersStream:
    stream = ActiveUsersStream(spark, root)
    query = stream.start(activity_rollup_stream(spark, landing_dir, files_per_batch))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return stream
