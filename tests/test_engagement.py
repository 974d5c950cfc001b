import datetime as dt

import pytest

from larder.plans import engagement, events
from larder.plans.reference_sql import reference_sql
from tests.oracle import assert_same_rows, data_dir

JOBS = {
    "recipe_engagement_daily": engagement.recipe_engagement_daily_job,
    "entry_page_report": engagement.entry_page_report_job,
    "session_bounce_rate_daily": engagement.session_bounce_rate_daily_job,
    "signup_activation_weekly": engagement.signup_activation_weekly_job,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, name, folder):
    tables = data_dir(folder)
    n = assert_same_rows(JOBS[name](spark, tables), tables, reference_sql(name))
    assert n > 0


def _events(spark, rows):
    schema = ("event_id string, session_id string, user_id string, event_timestamp timestamp, "
              "event_details string, received_at timestamp")
    return events.clean_events(spark.createDataFrame(rows, schema))


def test_recipe_engagement_by_hand(spark):
    t = dt.datetime
    day = t(2024, 3, 3, 12)
    rows = [
        ("a", "s1", None, day, '{"event": "view_recipe", "recipe_id": "7"}', day),
        # redelivery of the same event with other spacing: counted once
        ("a", "s1", None, day, '{"event":"view_recipe","recipe_id":"7"}', day),
        ("b", "s1", None, day, '{"event": "view_recipe", "recipe_id": 7}', day),
        ("c", "s1", None, day, '{"event": "view_recipe", "recipe_id": "7"}', day),
        ("d", "s2", None, day, '{"event": "save_recipe", "recipe_id": "7"}', day),
        # odd-cased name is not a save
        ("e", "s2", None, day, '{"event": "Save_recipe", "recipe_id": "7"}', day),
        ("f", "s2", None, day, '{"event": "save_recipe", "recipe_id": "8"}', day),
        ("g", "s2", None, None, '{"event": "save_recipe", "recipe_id": "7"}', day),
    ]
    out = {(r.recipe_id): r for r in engagement.recipe_engagement_daily(_events(spark, rows)).collect()}
    assert out["7"].num_views == 3 and out["7"].num_saves == 1
    assert out["7"].save_rate == 0.3333
    assert out["8"].num_views == 0 and out["8"].save_rate is None


def test_bounce_rate_by_hand(spark):
    t = dt.datetime
    rows = [
        ("a", "s1", None, t(2024, 3, 3, 23, 59), '{"event": "search"}', t(2024, 3, 4)),
        ("b", "s1", None, t(2024, 3, 4, 0, 1), '{"event": "search"}', t(2024, 3, 4)),
        ("c", "s2", None, t(2024, 3, 3, 10), '{"event": "search"}', t(2024, 3, 4)),
        ("d", "s2", None, t(2024, 3, 3, 10, 1), '{"event": "login"}', t(2024, 3, 4)),
        ("e", None, None, t(2024, 3, 3, 10), '{"event": "search"}', t(2024, 3, 4)),
        ("f", "s3", None, t(2024, 3, 3, 11), "not json", t(2024, 3, 4)),
    ]
    out = {r.event_day: r for r in engagement.session_bounce_rate_daily(_events(spark, rows)).collect()}
    # 3 March: s1 (one event that day), s2 (two), s3 (one, unreadable details still an event)
    assert (out[dt.date(2024, 3, 3)].num_sessions, out[dt.date(2024, 3, 3)].bounced_sessions) == (3, 2)
    assert out[dt.date(2024, 3, 3)].bounce_rate == 0.6667
    assert out[dt.date(2024, 3, 4)].bounce_rate == 1.0


def test_signup_activation_by_hand(spark):
    t = dt.datetime
    users = spark.createDataFrame(
        [(1, t(2024, 3, 3, 1), t(2024, 3, 3, 2), False),   # Sunday
         (2, t(2024, 3, 9, 23), None, None),               # Saturday of the same week
         (3, t(2024, 3, 10, 0), None, True),               # staff: left out
         (4, t(2024, 3, 10, 5), t(2024, 3, 11), False)],
        "id long, created_at timestamp, confirmed_at timestamp, is_staff boolean")
    dbs = spark.createDataFrame([(1,), (1,), (4,), (None,)], "actor_id long")
    activity = spark.createDataFrame(
        [(2, dt.date(2024, 3, 9)), (2, dt.date(2024, 3, 10)), (4, None), (None, dt.date(2024, 3, 9))],
        "user_id long, event_date date")
    out = {r.signup_week: r for r in engagement.signup_activation_weekly(users, dbs, activity).collect()}
    first = out[dt.date(2024, 3, 3)]
    assert (first.signups, first.confirmed_users, first.users_with_database, first.active_users) == (2, 1, 1, 1)
    assert first.activation_rate == 0.5
    second = out[dt.date(2024, 3, 10)]
    assert (second.signups, second.users_with_database, second.active_users) == (1, 1, 0)


def test_entry_pages_by_hand(spark):
    t = dt.datetime
    rows = [
        (2, 1, t(2024, 3, 3, 23, 59), "/Recipes/7/?q=a#b", "HTTPS://WWW.Search.example:80/x", "7"),
        (1, 1, t(2024, 3, 4, 0, 1), "/account", "https://own.example/", None),
        # two views in the same second: the smaller id is the entry
        (4, 2, t(2024, 3, 3, 9), "/late", None, None),
        (3, 2, t(2024, 3, 3, 9), "//?x", "search", None),
        (5, 3, t(2024, 3, 3, 9), None, "http://www.", None),
        (6, None, t(2024, 3, 3, 9), "/", None, None),
        (7, 4, None, "/", None, None),
    ]
    views = spark.createDataFrame(
        rows, "view_id long, session_id long, viewed_at timestamp, page string, referrer string, recipe_id string")
    day = dt.date(2024, 3, 3)
    assert set(map(tuple, engagement.entry_page_report(views).collect())) == {
        (day, "/recipes/7", "search.example", 1, 0, 1), (day, "/", None, 1, 0, 0), (day, None, None, 1, 1, 0)}
