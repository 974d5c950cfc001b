from collections import Counter

import pytest

from larder.plans import website_run
from larder.sources.sinks import TableRun, TableSet
from larder.sources.tables import read_table
from tests.oracle import data_dir

DAYS = website_run.DAY_COLUMNS | {
    "website_events_clean": "cast(event_timestamp as date)", "website_activity_quarantine": "cast(received_at as date)"}


def test_stop_after_any_write_leaves_the_last_run_readable(spark, tmp_path, monkeypatch):
    activity = read_table(spark, data_dir("odd"), "website_activity").where("received_at < '2026-09-09'").cache()
    tables = TableSet(spark, str(tmp_path))
    assert tables.names() == []
    website_run.store_website_tables(activity.where("hash(event_id) % 3 = 0"), tables)
    before = Counter(map(tuple, website_run.rows_per_day(tables).collect()))
    write, publish = TableRun.write, TableRun.publish
    for last in range(6):
        def stop_after(run, *args):
            found = write(run, *args)
            if len(run.written) == last:
                raise InterruptedError
            return found

        def stop(run):
            raise InterruptedError

        monkeypatch.setattr(TableRun, "write", stop_after)
        monkeypatch.setattr(TableRun, "publish", stop)
        with pytest.raises(InterruptedError):
            website_run.store_website_tables(activity, tables)
        assert Counter(map(tuple, website_run.rows_per_day(tables).collect())) == before
    monkeypatch.setattr(TableRun, "write", write)
    monkeypatch.setattr(TableRun, "publish", publish)
    website_run.store_website_tables(activity, tables)  # the restart sees the rows that came since
    after = Counter(map(tuple, website_run.rows_per_day(tables).collect()))
    fresh = TableSet(spark, str(tmp_path / "fresh"))
    website_run.store_website_tables(activity, fresh)
    assert after == Counter(map(tuple, website_run.rows_per_day(fresh).collect())) != before


def test_no_rows(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    website_run.store_website_tables(read_table(spark, data_dir("odd"), "website_activity").where("false"), tables)
    assert website_run.rows_per_day(tables).count() == 0
