import pytest

from larder.plans import broken_references
from larder.plans.reference_sql import reference_sql
from larder.session import dataset_root
from larder.sources.sinks import TableSet
from tests.oracle import assert_same_rows, data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql_and_stores_the_rows(spark, folder):
    tables = data_dir(folder)
    counts = broken_references.broken_references_job(spark, tables)
    assert assert_same_rows(counts, tables, reference_sql("broken_references")) == 9
    stored = TableSet(spark, f"{dataset_root(spark, tables)}/broken_references")
    assert {name: stored.read(name).count() for name in stored.names()} == {
        f"{row.table_name}.{row.column_name}": row.num_broken for row in counts.collect()}


def test_only_plain_digits_name_a_customer(spark):
    views = spark.createDataFrame([(1, "7"), (2, "07"), (3, " 7"), (4, "7.0"), (5, None), (6, "8"), (6, "8")],
                                  "view_id long, user_id string")
    customers = spark.createDataFrame([(7,), (7,)], "customer_id long")
    found = broken_references.broken_rows(views, "user_id", customers, "customer_id")
    assert sorted(map(tuple, found.collect())) == [(2, "07"), (3, " 7"), (4, "7.0"), (6, "8"), (6, "8")]
    assert found.columns == views.columns
