import datetime as dt

from pyspark.sql import functions as F

from larder.plans import events, incremental
from tests.oracle import data_dir


def _rounded(df):
    return df.withColumn("avg_search_to_recipe", F.round("avg_search_to_recipe", 9))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_runs_equal_full_recomputation(spark, tmp_path):
    activity = events._activity(spark, data_dir("odd"))
    state = incremental.IncrementalRollup(spark, str(tmp_path / "inc"))
    cutoffs = incremental.even_cutoffs(activity, 5)
    for i, cutoff in enumerate(cutoffs):
        state.run(activity, cutoff)
        if i == 1:
            seen = activity.where(F.col("received_at") <= F.lit(cutoff).cast("timestamp"))
            assert _same(_rounded(state.current()),
                         _rounded(events.daily_events_rollup(events.clean_events(seen))))
    full = events.daily_events_rollup(events.clean_events(activity))
    assert _same(_rounded(state.current()), _rounded(full))
    # a run with an old cut-off changes nothing
    before = state.progress()
    assert state.run(activity, cutoffs[0]) == []
    assert state.progress() == before


def test_restart_after_a_stop_between_log_and_progress(spark, tmp_path):
    activity = events._activity(spark, data_dir("odd"))
    root = str(tmp_path / "inc2")
    cutoffs = incremental.even_cutoffs(activity, 3)
    state = incremental.IncrementalRollup(spark, root)
    state.run(activity, cutoffs[0])
    # a second run that stopped after appending its events but before recording progress
    p = state.progress()
    prev = dt.datetime.fromisoformat(p["cutoff"])
    new = activity.where((F.col("received_at") > F.lit(prev).cast("timestamp"))
                         & (F.col("received_at") <= F.lit(cutoffs[1]).cast("timestamp")))
    state.events.write(events.clean_events(new).withColumn("event_day", events.utc_date("event_timestamp")),
                       p["runs"] + 1)
    restarted = incremental.IncrementalRollup(spark, root)
    for c in cutoffs[1:]:
        restarted.run(activity, c)
    full = events.daily_events_rollup(events.clean_events(activity))
    assert _same(_rounded(restarted.current()), _rounded(full))


def test_a_stopped_run_is_finished_before_a_later_cut_off(spark, tmp_path, monkeypatch):
    activity = events._activity(spark, data_dir("odd"))
    cutoffs = incremental.even_cutoffs(activity, 3)
    full = events.daily_events_rollup(events.clean_events(activity))
    for step in ("log", "result"):
        state = incremental.IncrementalRollup(spark, str(tmp_path / step))
        state.run(activity, cutoffs[0])
        stopped = state.events if step == "log" else state.result
        write = stopped.write

        def write_and_stop(*args, **kwargs):
            write(*args, **kwargs)
            raise RuntimeError("stopped")

        monkeypatch.setattr(stopped, "write", write_and_stop)
        try:
            state.run(activity, cutoffs[1])
        except RuntimeError:
            pass
        again = incremental.IncrementalRollup(spark, str(tmp_path / step))
        again.run(activity, cutoffs[2])
        assert _same(_rounded(again.current()), _rounded(full))
