import pytest
from pyspark.sql import functions as F

from larder.plans import estimates, events, retention
from larder.operators.approx import approx_distinct_by_group
from tests.oracle import data_dir


def _check_distinct(est, exact, keys, est_col, exact_col, tolerance):
    joined = est.join(exact, keys, "full").collect()
    assert joined
    for r in joined:
        e, x = r[est_col], r[exact_col]
        assert e is not None and x is not None, r
        if x < 100:
            assert e == x, r
        else:
            assert abs(e - x) <= tolerance * x, r


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_sessions_within_budget(spark, folder):
    act = events._activity(spark, data_dir(folder))
    exact = (act.where("event_timestamp is not null and session_id is not null")
             .groupBy(events.utc_date("event_timestamp").alias("event_day"))
             .agg(F.count_distinct("session_id").alias("x")))
    _check_distinct(estimates.approx_daily_unique_sessions(act), exact, ["event_day"], "est_sessions", "x", 0.02)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recipe_reach_within_budget(spark, folder):
    act = events._activity(spark, data_dir(folder))
    exact = (events.clean_events(act)
             .where("event = 'view_recipe' and recipe_id is not null and user_id is not null")
             .groupBy("recipe_id").agg(F.count_distinct("user_id").alias("x")))
    _check_distinct(estimates.approx_recipe_reach(act), exact, ["recipe_id"], "est_users", "x", 0.03)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_active_users_within_budget(spark, folder):
    ar = retention.read_table(spark, data_dir(folder), "activity_rollup")
    exact = retention.daily_active_users(ar)
    _check_distinct(estimates.approx_daily_active_users(ar), exact, ["event_date"],
                    "est_active_users", "active_users", 0.02)


def test_large_groups_are_estimated_within_budget(spark):
    df = spark.range(0, 200000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 150001).alias("v"))
    exact = df.groupBy("g").agg(F.count_distinct("v").alias("x"))
    _check_distinct(approx_distinct_by_group(df, ["g"], "v", "e"), exact, ["g"], "e", "x", 0.02)


def test_top_recipes_within_budget(spark):
    ev = events.clean_events(events._activity(spark, data_dir("sf0.01")))
    counts = events.recipe_event_counts(ev).collect()
    by_day = {}
    for r in counts:
        by_day.setdefault(r.event_day, {})[r.recipe_id] = r.num_views
    got = {}
    for r in estimates.approx_daily_top_recipes(ev).collect():
        got.setdefault(r.event_day, {})[r.recipe_id] = r.est_events
    assert set(got) == set(by_day)
    for day, c in by_day.items():
        n = sum(c.values())
        ranked = sorted(c.values(), reverse=True)
        t = ranked[9] if len(ranked) >= 10 else 0
        listed = got[day]
        assert len(listed) <= 10
        for rid, e in listed.items():
            assert abs(e - c[rid]) <= 0.005 * n and c[rid] >= t - 0.01 * n
        for rid, x in c.items():
            if x > t + 0.01 * n:
                assert rid in listed


def test_session_length_quantiles_are_observed_lengths_of_the_right_rank(spark):
    ev = events.clean_events(events._activity(spark, data_dir("odd")))
    sessions = events.session_metrics(ev)
    lengths = {}
    for r in sessions.collect():
        lengths.setdefault(r.event_day, []).append(r.session_length_in_seconds)
    for r in estimates.approx_session_length_quantiles(sessions).collect():
        ls = lengths[r.event_day]
        for q, v in zip([0.5, 0.9, 0.99], [r.p50_seconds, r.p90_seconds, r.p99_seconds]):
            assert v in ls
            below = sum(1 for x in ls if x < v) / len(ls)
            at_most = sum(1 for x in ls if x <= v) / len(ls)
            assert below <= q + 0.01 and at_most >= q - 0.01
