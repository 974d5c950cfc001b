from collections import Counter

import pytest
from pyspark.sql import functions as F

from larder.functions.json import json_object_problem
from larder.plans.events import activity_problems, clean_events
from larder.plans.reference_sql import reference_sql
from larder.sources.sinks import BatchLog, DayLog
from larder.sources.tables import read_table
from larder.streaming.intake import EventIntake, run_event_intake
from tests.oracle import assert_same_rows, data_dir

# Ends of the received_at ranges that arrive as one file each.
ARRIVALS = ["2026-09-20 06:00", "2026-10-15", "2026-11-11 13:00", "2100-01-01"]


def land(activity, landing, parts):
    for part in parts:
        since = F.lit(ARRIVALS[part - 1] if part else "1970-01-01").cast("timestamp")
        arrived = activity.where((F.col("received_at") >= since) & (F.col("received_at") < ARRIVALS[part]))
        arrived.coalesce(1).write.mode("append").parquet(landing)


def rows(df):
    return Counter(map(tuple, df.collect()))


def check(intake, activity, tables):
    """Both tables hold what the batch reports give, and the daily counts add up to them."""
    readable = activity.where(json_object_problem("event_details").isNull())
    events, bad = rows(intake.event_table()), rows(intake.quarantine_table())
    assert events == rows(clean_events(readable)) and bad == rows(activity_problems(activity))
    assert_same_rows(intake.daily_counts(), tables, reference_sql("stream_event_intake"))
    totals = intake.daily_counts().agg(F.sum("rows_received"), F.sum("rows_quarantined"), F.sum("new_events")).first()
    assert tuple(totals) == (activity.count(), bad.total(), events.total())


@pytest.mark.parametrize("stops_before", ["events", "received"])
def test_stopped_intake_goes_on_without_loss_or_repeat(spark, tmp_path, monkeypatch, stops_before):
    tables = data_dir("odd")
    activity = read_table(spark, tables, "website_activity")
    landing, root = f"{tmp_path}/landing", f"{tmp_path}/out"
    land(activity, landing, [0, 1])
    run_event_intake(spark, landing, root)
    land(activity, landing, [2, 3])

    kind = DayLog if stops_before == "events" else BatchLog
    write = kind.write

    def stop(log, df, batch_id, *args):
        if log.root.endswith(stops_before):
            raise InterruptedError
        return write(log, df, batch_id, *args)

    monkeypatch.setattr(kind, "write", stop)
    with pytest.raises(Exception, match="InterruptedError"):
        run_event_intake(spark, landing, root)
    monkeypatch.setattr(kind, "write", write)
    check(run_event_intake(spark, landing, root), activity, tables)


def test_only_the_days_asked_for_are_read(spark, tmp_path):
    log = EventIntake(spark, str(tmp_path)).events
    for batch_id in range(2):
        log.write(spark.sql(f"""
            SELECT '{batch_id}' AS event_id, 's' AS session_id, 'u' AS user_id, timestamp'2026-10-01 10:00' AS event_timestamp,
                'x' AS event, 'r' AS recipe_id, timestamp'2026-10-02' AS received_at, day AS event_day
            FROM VALUES (date'2026-10-01'), (date'2026-10-02'), (NULL) AS days(day)"""), batch_id)
    one = log.read(["2026-10-02", None])
    assert sorted(map(str, one.select("event_day", "batch").collect())) == sorted(
        f"Row(event_day={day}, batch={batch})" for day in ("datetime.date(2026, 10, 2)", None) for batch in range(2))
    assert len(one.inputFiles()) == 4 and not any("2026-10-01" in path for path in one.inputFiles())
    assert log.read(["2026-12-24"]).count() == 0


def test_day_log_completes_a_batch_that_stopped_half_way(spark, tmp_path):
    log = EventIntake(spark, str(tmp_path)).events
    both = spark.createDataFrame(
        [("a", None, None, None, None, None, None), ("b", None, None, None, None, None, None)],
        "event_id string, session_id string, user_id string, event_timestamp timestamp, event string, "
        "recipe_id string, received_at timestamp").withColumn(
        "event_day", F.when(F.col("event_id") == "a", F.lit("2026-10-01").cast("date")))
    log.write(both.where("event_id = 'a'"), 7)  # only the first day was moved
    log.write(both, 7)
    assert sorted(row.event_id for row in log.read().collect()) == ["a", "b"]
