import datetime as dt

import pytest

from larder.plans import retention
from tests.oracle import data_dir

JOBS = {
    "weekly_retention": retention.weekly_retention_job,
    "cohort_activity": retention.cohort_activity_job,
    "weekly_retention_history": retention.weekly_retention_history_job,
    "daily_active_users": retention.daily_active_users_job,
    "rolling_weekly_active_users": retention.rolling_weekly_active_users_job,
    "weekly_user_growth": retention.weekly_user_growth_job,
    "activity_rollup_quarantine": retention.activity_rollup_quarantine_job,
}


def test_retention_by_hand(spark):
    t = dt.datetime
    users = spark.createDataFrame([(i, "x", t(2024, 1, 6, 12), None, None, False) for i in (1, 2, 3)],
                                  "id long, email string, created_at timestamp, confirmed_at timestamp, "
                                  "deleted_at timestamp, is_staff boolean")
    activity = spark.createDataFrame(
        [(1, dt.date(2024, 1, 6), t(2024, 1, 7)), (1, dt.date(2024, 1, 7), t(2024, 1, 8)),
         (1, dt.date(2024, 1, 8), t(2024, 1, 9)), (2, dt.date(2024, 1, 7), t(2024, 1, 8)),
         (2, dt.date(2024, 1, 7), t(2024, 1, 8))],
        "user_id long, event_date date, created_at timestamp")
    rows = retention.weekly_retention(users, activity, dt.date(2024, 1, 31)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.signup_week == dt.date(2023, 12, 31) and r.cohort_size == 3
    assert (r.active_week_0, r.active_week_1) == (33.33, 66.67)
    assert all(getattr(r, f"active_week_{n}") == 0.0 for n in range(2, 13))


def test_history_goes_back_to_the_first_activity(spark):
    """By default each date repeats the plain table, for every seventh day since activity began."""
    t, d = dt.datetime, dt.date
    users = spark.createDataFrame([(1, t(2024, 1, 3)), (2, t(2024, 5, 1))], "id long, created_at timestamp")
    activity = spark.createDataFrame(
        [(1, d(2024, 1, 4), t(2024, 1, 5)), (1, d(2024, 1, 4), t(2024, 5, 5)),
         (2, d(2024, 5, 2), t(2024, 5, 3)), (2, None, None)],
        "user_id long, event_date date, created_at timestamp")
    rows = retention.weekly_retention_history(users, activity).collect()
    dates = [d(2024, 5, 2) - dt.timedelta(7 * n) for n in range(18)]
    assert {r.as_of for r in rows} == set(dates) and dates[-1] == d(2024, 1, 4)
    for as_of in (dates[0], dates[5], dates[-1]):
        plain = retention.weekly_retention(users, activity, as_of).collect()
        assert sorted(tuple(r)[1:] for r in rows if r.as_of == as_of) == sorted(map(tuple, plain))


def test_retention_stays_within_bounds(spark):
    from pyspark.sql import functions as F
    df = retention.weekly_retention_job(spark, data_dir("odd"))
    cols = [f"active_week_{n}" for n in range(13)]
    bad = df.where(F.greatest(*cols) > 100).count() + df.where(F.least(*cols) < 0).count()
    assert bad == 0


def test_weekly_active_at_least_daily(spark):
    tables = data_dir("odd")
    daily = retention.daily_active_users_job(spark, tables).withColumnRenamed("event_date", "day")
    weekly = retention.rolling_weekly_active_users_job(spark, tables)
    assert daily.join(weekly, "day").where("active_users > weekly_active_users").count() == 0


def test_weekly_growth_by_hand(spark):
    """User 1 stays away for a week, user 2 never returns, and one week has no activity at all."""
    days = [(1, "2024-01-07"), (1, "2024-01-13"), (2, "2024-01-07"), (1, "2024-01-14"), (1, "2024-01-28"),
            (3, "2024-01-28"), (3, None)]
    activity = spark.createDataFrame(
        [(user, day and dt.date.fromisoformat(day), None) for user, day in days],
        "user_id long, event_date date, created_at timestamp")
    rows = sorted(map(tuple, retention.weekly_user_growth(activity).collect()))
    assert rows == [(dt.date(2024, 1, 7), 2, 2, 0, 0, 0), (dt.date(2024, 1, 14), 1, 0, 1, 0, 1),
                    (dt.date(2024, 1, 21), 0, 0, 0, 0, 1), (dt.date(2024, 1, 28), 2, 1, 0, 1, 0)]
