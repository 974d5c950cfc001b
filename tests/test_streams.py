"""The event and activity streams on rows made up for the tests, file by file."""

import datetime as dt

from larder.plans.events import EVENT_COLUMNS, activity_problems, clean_events
from larder.sources.tables import SCHEMAS
from larder.streaming.activity import run_active_users_stream
from larder.streaming.website import EVENTS, new_events, run_website_stream

NOON = dt.datetime(2026, 9, 10, 12)


def event(event_id, at, details='{"event": "search"}', after=dt.timedelta(0)):
    return event_id, "s", None, at, details, NOON + after


def land(spark, folder, rows, table="website_activity"):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def rows_of(df, columns):
    return sorted(map(str, df.select(*columns).collect()))


def test_a_clock_ahead_pushes_no_event_out(spark, tmp_path):
    landing, root = f"{tmp_path}/landing", f"{tmp_path}/out"
    batches = [
        [event("a", NOON), event("ahead", NOON + dt.timedelta(days=40))],
        [event("b", NOON - dt.timedelta(hours=2)), event("a", NOON, after=dt.timedelta(hours=1))],
        [event("c", NOON - dt.timedelta(days=3)), event("b", NOON - dt.timedelta(hours=2)), event("n", None)],
    ]
    for rows in batches:  # each run is a restart
        land(spark, landing, rows)
        stream = run_website_stream(spark, landing, root, {"events", "rollup"})
    raw = spark.createDataFrame([row for rows in batches for row in rows if row[3]], SCHEMAS["website_activity"])
    assert rows_of(stream.event_table(), EVENT_COLUMNS) == rows_of(clean_events(raw), EVENT_COLUMNS)


def test_quarantine_feeds_the_event_load(spark, tmp_path):
    rows = [event("a", NOON), event("a", NOON, '{"event": "search"'), event("b", NOON, '{"event": "x"} more')]
    land(spark, f"{tmp_path}/landing", rows)
    stream = run_website_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/out", {"quarantine", "events"})
    raw = spark.createDataFrame(rows, SCHEMAS["website_activity"])
    bad = activity_problems(raw)
    assert rows_of(stream.quarantine_table(), bad.columns) == rows_of(bad, bad.columns) and bad.count() == 2
    assert [r["event_id"] for r in stream.event_table().collect()] == ["a"]


def test_repeats_are_found_without_a_join(spark):
    """Made-up events, one of them stored and one delivered twice."""
    day = NOON.date()
    rows = spark.createDataFrame([(name, None, None, NOON, "search", None, day) for name in "abb"], EVENTS)
    fresh = new_events(rows, rows.where("event_id = 'a'"))
    assert [tuple(row) for row in fresh.collect()] == [("b", None, None, NOON, "search", None, day)]
    assert "Join" not in fresh._jdf.queryExecution().optimizedPlan().toString()


def test_active_users_count_late_loads_once(spark, tmp_path):
    day = NOON.date()
    batches = [[(1, day, NOON), (2, day + dt.timedelta(days=90), NOON)], [(1, day, NOON), (3, day, NOON)], [(4, None, NOON)]]
    for rows in batches:
        land(spark, f"{tmp_path}/landing", rows, "activity_rollup")
        stream = run_active_users_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/out")
    assert {r["event_date"]: r["active_users"] for r in stream.table().collect()} == {
        day: 2, day + dt.timedelta(days=90): 1}
