"""Merges by bucket and the clean-up of stored copies, also when they stop half way."""

import datetime as dt

import pytest

from larder.plans import billing
from larder.plans.reference_sql import reference_sql
from larder.sources import fs
from larder.sources.sinks import BucketedTable, VersionedTable
from larder.sources.tables import read_table
from tests.oracle import assert_same_rows, data_dir

ROWS = "billable_id long, billable_type string, plan string, updated_at timestamp"


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("update, schema, whole", [
    (billing.update_plan_history, billing.HISTORY, billing.plan_history),
    (billing.update_current_plan, billing.CURRENT, billing.current_plan)])
def test_merge_writes_only_what_changes(spark, tmp_path, monkeypatch, update, schema, whole):
    table = BucketedTable(spark, str(tmp_path), schema, billing.KEY)
    first, later = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    old = spark.createDataFrame([(i, "Database", "team" if i % 3 else None, first) for i in range(500)], ROWS)
    assert len(update(table, old)) == 64 and rows(table.read()) == rows(whole(old))
    assert update(table, old.where("billable_id > 100")) == []

    new = spark.createDataFrame([(7, "Database", "free", first), (8, "Database", None, later),
                                 (9, "Organization", "x", None), (9, None, "x", later)], ROWS)
    write = fs.write_text
    monkeypatch.setattr(fs, "write_text", lambda *args: 1 / 0)  # stops once all files are written
    with pytest.raises(ZeroDivisionError):
        update(table, new)
    assert rows(table.read()) == rows(whole(old))
    monkeypatch.setattr(fs, "write_text", write)

    untouched = set(table.read().inputFiles())
    assert 1 <= len(update(table, new)) <= 2
    assert len(untouched - set(table.read().inputFiles())) <= 2
    assert rows(table.read()) == rows(whole(old.union(new)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_newest_copies_match_reference_sql(spark, folder):
    tables = data_dir(folder)
    assert_same_rows(billing.stored_version_cleanup_job(spark, tables), tables, reference_sql("stored_version_cleanup"))


def test_stopped_clean_up_can_be_repeated(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path))
    for n in range(5):
        table.write(spark.range(n + 1))
    other = VersionedTable(spark, str(tmp_path))
    assert other.drop_superseded(1) == []  # removes nothing that another object wrote
    delete, done = fs.delete, []

    def stop_at_second(*args):
        if done:
            raise InterruptedError
        done.append(delete(*args))

    monkeypatch.setattr(fs, "delete", stop_at_second)
    with pytest.raises(InterruptedError):
        table.drop_superseded(2)
    assert table.versions() == [2, 3, 4, 5] and table.read().count() == 5
    monkeypatch.setattr(fs, "delete", delete)
    assert table.drop_superseded(2) == [2, 3] and table.drop_superseded(2) == []
    assert table.versions() == [4, 5] and table.read().count() == 5
    assert table.drop_superseded(9) == []
    with pytest.raises(ValueError):
        table.drop_superseded(0)


def test_copies_hold_the_plans_at_each_month_end(spark, tmp_path):
    bills = read_table(spark, data_dir("odd"), "billing")
    table = VersionedTable(spark, str(tmp_path))
    billing.store_monthly_copies(table, bills)
    months = [row.month for row in billing.copies_report(table).orderBy("month").collect()]
    assert len(months) == len(table.versions()) > 3
    for n, month in list(zip(table.versions(), months))[::4]:
        end = (month + dt.timedelta(days=32)).replace(day=1)
        copy = spark.read.parquet(f"{tmp_path}/v={n}")
        assert rows(copy) == rows(billing.current_plan(bills.where(f"updated_at < '{end}'")))
