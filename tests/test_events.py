import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.plans import events
from tests.oracle import data_dir

JOBS = {
    "website_events_clean": events.website_events_clean_job,
    "website_activity_quarantine": events.website_activity_quarantine_job,
    "daily_session_metrics": events.daily_session_metrics_job,
    "daily_top_recipe": events.daily_top_recipe_job,
    "daily_events_rollup": events.daily_events_rollup_job,
    "daily_events_rollup_named": events.daily_events_rollup_named_job,
    "daily_recipe_views": events.daily_recipe_views_job,
    "daily_event_type_counts": events.daily_event_type_counts_job,
    "search_to_view_funnel_daily": events.search_to_view_funnel_daily_job,
    "user_daily_activity": events.user_daily_activity_job,
    "late_arrival_report": events.late_arrival_report_job,
}


def _activity(spark, rows):
    schema = ("event_id string, session_id string, user_id string, event_timestamp timestamp, "
              "event_details string, received_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_session_rules_by_hand(spark):
    t = dt.datetime
    rows = [
        ("e1", "s1", "u1", t(2024, 1, 1, 10, 0, 0, 900000), '{"event": "search"}', t(2024, 1, 1, 11)),
        # the same event delivered twice, with another key order and spacing
        ("e1", "s1", "u1", t(2024, 1, 1, 10, 0, 0, 900000), '{ "event":"search" }', t(2024, 1, 1, 12)),
        ("e2", "s1", "u1", t(2024, 1, 1, 10, 0, 1, 100000),
         '{"recipe_id": 2, "event": "view_recipe"}', t(2024, 1, 1, 11)),
        ("e3", "s2", None, t(2024, 1, 1, 23, 59), '{"event":"view_recipe","recipe_id":"1"}', t(2024, 1, 2)),
        ("e4", "s2", None, t(2024, 1, 2, 0, 1), '{"event":"search"}', t(2024, 1, 2)),
        ("e5", None, None, None, '{"event":"search"}', t(2024, 1, 2)),
        ("e6", "s3", None, t(2024, 1, 1, 9), '{"event":"search","event":"view_recipe"}', t(2024, 1, 2)),
    ]
    rollup = events.daily_events_rollup(events.clean_events(_activity(spark, rows))).collect()
    assert len(rollup) == 1
    r = rollup[0]
    assert r.event_day == dt.date(2024, 1, 1)
    assert r.num_unique_sessions == 3
    # s1 lasts 1 s (10:00:00.9 to 10:00:01.1), s2 and s3 0 s on this day
    assert r.avg_session_length == 0.33
    assert r.avg_search_to_recipe == 1.0
    assert r.top_recipe_id == "1"
    problems = events.activity_problems(_activity(spark, rows)).collect()
    assert [p.reason for p in problems] == ["invalid_json"]


def _stable(df):
    # a mean of doubles depends on summation order in its last bits
    return df.withColumn("avg_search_to_recipe", F.round("avg_search_to_recipe", 9))


def test_repartitioning_changes_nothing(spark):
    tables = data_dir("sf0.01")
    activity = events._activity(spark, tables)
    a = _stable(events.daily_events_rollup(events.clean_events(activity)))
    b = _stable(events.daily_events_rollup(events.clean_events(activity.repartition(13, "received_at"))))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_redelivered_rows_leave_the_rollup_unchanged(spark):
    tables = data_dir("sf0.01")
    activity = events._activity(spark, tables)
    doubled = activity.unionByName(activity.withColumn("received_at", F.col("received_at") + F.expr("interval 1 hour")))
    a = _stable(events.daily_events_rollup(events.clean_events(activity)))
    b = _stable(events.daily_events_rollup(events.clean_events(doubled)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
