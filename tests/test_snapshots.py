import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.plans import billing, snapshots
from tests.oracle import data_dir

TODAY = snapshots.run_date()

JOBS = {
    "staff_users_staging": snapshots.staff_users_staging_job,
    "daily_active_db_states_snapshot": snapshots.daily_active_db_states_snapshot_job,
    "daily_databases_snapshot": snapshots.daily_databases_snapshot_job,
    "daily_users_snapshot": snapshots.daily_users_snapshot_job,
    "daily_users_backfill": snapshots.daily_users_backfill_job,
    "daily_databases_backfill": snapshots.daily_databases_backfill_job,
    "billing_plan_history": billing.billing_plan_history_job,
    "billing_current_plan": billing.billing_current_plan_job,
    "database_plan_upgrades_monthly": billing.database_plan_upgrades_monthly_job,
    "billing_plan_changes_daily": billing.billing_plan_changes_daily_job,
}


def _service(spark, staff_ids):
    t = dt.datetime(2024, 1, 1)
    users = spark.createDataFrame(
        [(10, "a", t, t, None, False), (11, "b", t, None, None, False), (12, "c", t, t, t, None),
         (99, "d", t, t, None, True)],
        "id long, email string, created_at timestamp, confirmed_at timestamp, deleted_at timestamp, "
        "is_staff boolean")
    dbs = spark.createDataFrame(
        [(1, 10, "x", "ready", t, t, None), (2, 10, "x", "ready", t, t, t), (3, 10, "x", "pending", t, t, None),
         (4, 99, "x", "ready", t, t, None)],
        "id long, actor_id long, name string, state string, created_at timestamp, updated_at timestamp, "
        "deleted_at timestamp")
    bills = spark.createDataFrame(
        [(i, "Database", "free", t) for i in (1, 1, 2, 3, 4)] + [(1, "Organization", "team", t)],
        "billable_id long, billable_type string, plan string, updated_at timestamp")
    staff = spark.createDataFrame([(s,) for s in staff_ids], "user_id long")
    return users, dbs, bills, staff


def test_snapshots_by_hand(spark):
    users, dbs, bills, staff = _service(spark, [99])
    day = dt.date(2024, 1, 2)
    p7 = sorted((r.plan, r.state, r.total_active_databases)
                for r in snapshots.active_db_states(dbs, bills, staff, day).collect())
    assert p7 == [("free", "pending", 0), ("free", "ready", 1)]
    p8 = [(r.plan, r.total_active_databases, r.total_non_deleted_databases, r.total_databases)
          for r in snapshots.databases_by_plan(dbs, bills, staff, day).collect()]
    assert p8 == [("free", 1, 2, 3)]
    p9 = [(r.total_confirmed_users, r.total_non_deleted_users, r.total_users)
          for r in snapshots.user_totals(users, staff, day).collect()]
    assert p9 == [(1, 2, 3)]


def test_null_in_staff_list_rejects_everything(spark):
    users, dbs, bills, staff = _service(spark, [99, None])
    day = dt.date(2024, 1, 2)
    assert snapshots.active_db_states(dbs, bills, staff, day).count() == 0
    assert snapshots.databases_by_plan(dbs, bills, staff, day).count() == 0
    assert snapshots.user_totals(users, staff, day).count() == 0


def test_empty_staff_list_keeps_null_owners(spark):
    users, dbs, bills, _ = _service(spark, [])
    t = dt.datetime(2024, 1, 1)
    dbs = dbs.unionByName(spark.createDataFrame([(5, None, "x", "ready", t, t, None)], dbs.schema))
    bills = bills.unionByName(spark.createDataFrame([(5, "Database", "free", t)], bills.schema))
    empty = spark.createDataFrame([], "user_id long")
    r = snapshots.databases_by_plan(dbs, bills, empty, dt.date(2024, 1, 2)).collect()[0]
    assert r.total_databases == 5


def test_day_history_first_write_wins(spark, tmp_path):
    from larder.sources.sinks import DayHistory
    from larder.sources.tables import flat_schema
    schema = flat_schema("day date, k string, v long")
    hist = DayHistory(spark, str(tmp_path / "h"), schema)
    rows = lambda vals: spark.createDataFrame(vals, "k string, v long")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert hist.append_day(d1, rows([("a", 1), ("b", 2)]))
    assert not hist.append_day(d1, rows([("a", 100)]))
    assert hist.append_day(d2, rows([("a", 3), ("b", 4)]))
    got = sorted((r.day, r.k, r.v) for r in hist.read().collect())
    assert got == [(d1, "a", 1), (d1, "b", 2), (d2, "a", 3), (d2, "b", 4)]


def test_snapshot_run_twice_writes_nothing_the_second_time(spark):
    tables = data_dir("sf0.001")
    day = dt.date(2030, 1, 1)
    first = {r.table_name: r.rows_written for r in snapshots.daily_metrics_snapshot_run_job(spark, tables, day).collect()}
    again = {r.table_name: r.rows_written for r in snapshots.daily_metrics_snapshot_run_job(spark, tables, day).collect()}
    assert all(v > 0 for v in first.values()) and set(first) == {
        "daily_active_db_states", "daily_databases", "daily_users"}
    assert all(v == 0 for v in again.values())
    stored = snapshots.daily_users_snapshot_job(spark, tables, day)
    assert stored.count() == 1


def test_snapshot_counts_are_ordered(spark):
    df = snapshots.daily_databases_snapshot_job(spark, data_dir("odd"), dt.date(2031, 1, 1))
    assert df.where("total_active_databases > total_non_deleted_databases or "
                    "total_non_deleted_databases > total_databases").count() == 0


def test_plan_history_merge_is_idempotent_and_closes_versions(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    schema = "billable_id long, billable_type string, plan string, updated_at timestamp"
    run1 = spark.createDataFrame([(1, "Database", "free", t1)], schema)
    run2 = spark.createDataFrame([(1, "Database", "free", t1)], schema)
    run3 = spark.createDataFrame([(1, "Database", "team", t2)], schema)
    h = billing.merge_plan_history(None, run1)
    h = billing.merge_plan_history(h, run2)
    h = billing.merge_plan_history(h, run3)
    rows = sorted((r.plan, r.valid_from, r.valid_to) for r in h.collect())
    assert rows == [("free", t1, t2), ("team", t2, None)]
    cur = billing.current_plan(run3, billing.current_plan(run1)).collect()
    assert [(r.plan, r.updated_at) for r in cur] == [("team", t2)]
