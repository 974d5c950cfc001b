"""Incremental daily events rollup: each run recomputes only the days its new rows touch.

A run sees the raw rows received up to its cut-off. Rows received since the
previous cut-off are cleaned and appended to an event log partitioned by
event day; the days they touch are recomputed from the log (reading only
those day partitions) and upserted into the result table.

A progress file names a run's cut-off before the run writes anything, and its
result version after it. The next run first finishes one that stopped part
way, with the cut-off that run had: the log append skips the days it has
stored, and the recomputation is a pure function of the log.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import utc_date
from larder.plans.events import EVENT_COLUMNS, clean_events, daily_events_rollup
from larder.session import dataset_root
from larder.sources import fs
from larder.sources.sinks import DayLog, VersionedTable
from larder.sources.tables import flat_schema, read_table

ROLLUP = flat_schema(
    "event_day date, num_unique_sessions long, avg_session_length double, "
    "avg_search_to_recipe double, top_recipe_id string")
EVENTS = flat_schema(
    "event_id string, session_id string, user_id string, event_timestamp timestamp, "
    "event string, recipe_id string, event_day date")


class IncrementalRollup:
    """State of the incremental rollup under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.events = DayLog(spark, f"{self.root}/events", EVENTS, "event_day")
        self.result = VersionedTable(spark, f"{self.root}/result")
        self.progress_path = f"{self.root}/_progress.json"

    def progress(self) -> dict:
        text = fs.read_text(self.spark, self.progress_path)
        return json.loads(text) if text else {"cutoff": None, "runs": 0, "version": None}

    def current(self) -> DataFrame:
        p = self.progress()
        if p["version"] is None:
            return self.spark.createDataFrame([], ROLLUP)
        return self.spark.read.schema(ROLLUP).parquet(f"{self.result.root}/v={p['version']}")

    def run(self, activity: DataFrame, cutoff: dt.datetime) -> list[dt.date]:
        """Process the rows received after the last cut-off and up to ``cutoff``; return touched days."""
        days = set(self._finish(activity)) if self.progress().get("pending") else set()
        p = self.progress()
        if p["cutoff"] is None or cutoff > dt.datetime.fromisoformat(p["cutoff"]):
            self._record(p | {"pending": cutoff.isoformat()})
            days.update(self._finish(activity))
        return sorted(days)

    def _record(self, progress: dict) -> None:
        fs.write_text(self.spark, self.progress_path, json.dumps(progress))

    def _finish(self, activity: DataFrame) -> list[dt.date]:
        """Carry out the run that the progress file names as pending."""
        p = self.progress()
        cutoff = dt.datetime.fromisoformat(p["pending"])
        prev = dt.datetime.fromisoformat(p["cutoff"]) if p["cutoff"] else None
        cut = F.lit(cutoff).cast("timestamp")
        new = activity.where(F.col("received_at") <= cut)
        if prev is not None:
            new = new.where(F.col("received_at") > F.lit(prev).cast("timestamp"))
        run_id = p["runs"] + 1
        fresh = clean_events(new).withColumn("event_day", utc_date("event_timestamp")).persist()
        try:
            touched = sorted(r.event_day for r in fresh.where(F.col("event_day").isNotNull())
                             .select("event_day").distinct().collect())
            self.events.write(fresh, run_id)
        finally:
            fresh.unpersist()
        version = p["version"]
        if touched:
            recomputed = daily_events_rollup(self.events.read(touched).select(*EVENT_COLUMNS).distinct())
            kept = self.current().where(~F.col("event_day").isin(touched))
            path = self.result.write(kept.unionByName(recomputed))
            version = int(path.rsplit("=", 1)[1])
        self._record({"cutoff": cutoff.isoformat(), "runs": run_id, "version": version})
        return touched


def even_cutoffs(activity: DataFrame, runs: int) -> list[dt.datetime]:
    """``runs`` cut-offs spaced evenly over the received_at range; the last one is the latest row."""
    lo, hi = activity.agg(F.min("received_at"), F.max("received_at")).first()
    if lo is None:
        return []
    step = (hi - lo) / runs
    return [lo + step * (i + 1) for i in range(runs - 1)] + [hi]


def incremental_daily_events_rollup_job(spark: SparkSession, tables_dir: str,
                                        cutoffs: list[dt.datetime] | None = None,
                                        runs: int = 4) -> DataFrame:
    """Run the incremental rollup for each cut-off in order and return the result table.

    Without ``cutoffs`` the received range is cut into ``runs`` even steps.
    """
    activity = read_table(spark, tables_dir, "website_activity")
    state = IncrementalRollup(spark, f"{dataset_root(spark, tables_dir)}/incremental_daily_events_rollup")
    for cutoff in (cutoffs if cutoffs is not None else even_cutoffs(activity, runs)):
        state.run(activity, cutoff)
    return state.current()



