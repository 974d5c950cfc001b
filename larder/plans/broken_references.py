"""Rows that joins silently drop, because the customer, user, tag, recipe or database they name does not exist."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import dataset_root
from larder.sources.sinks import TableSet
from larder.sources.tables import read_table


class Reference(NamedTuple):
    """A column that names rows of another table; only rows that meet ``where`` count."""

    table: str
    column: str
    target: str
    key: str
    where: str = "true"


REFERENCES = [
    Reference("customer_address", "customer_id", "customer_data", "customer_id"),
    Reference("customer_survey", "customer_id", "customer_data", "customer_id"),
    Reference("customer_survey", "tag_id", "recipe_tags", "tag_id"),
    Reference("page_views", "user_id", "customer_data", "customer_id"),
    Reference("page_views", "recipe_id", "recipe", "recipe_id"),
    Reference("website_activity", "user_id", "customer_data", "customer_id"),
    Reference("db_instances", "actor_id", "app_users", "id"),
    Reference("activity_rollup", "user_id", "app_users", "id"),
    Reference("billing", "billable_id", "db_instances", "id", "billable_type = 'Database'"),
]


def broken_rows(rows: DataFrame, column: str, target: DataFrame, key: str) -> DataFrame:
    """The rows whose ``column`` is filled but not among the values of ``key``.

    A number written as text is only that number in plain decimal digits, so
    keys are compared in the type of ``column``.
    """
    known = target.select(F.col(key).cast(rows.schema[column].dataType).alias(column)).distinct()
    return rows.where(F.col(column).isNotNull()).join(known, column, "left_anti").select(*rows.columns)


def broken_references_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the broken rows of each reference in a table of their own, and count them.

    The tables are named ``<table>.<column>`` and change together.
    """
    stored = TableSet(spark, f"{dataset_root(spark, tables_dir)}/broken_references")
    run, counts = stored.new_run(), []
    for its in REFERENCES:
        rows = read_table(spark, tables_dir, its.table).where(its.where)
        broken = run.write(f"{its.table}.{its.column}", broken_rows(
            rows, its.column, read_table(spark, tables_dir, its.target), its.key))
        filled = rows.agg(F.count(its.column).alias("num_rows"))
        missing = broken.agg(F.count("*").alias("num_broken"), F.count_distinct(its.column).alias("num_missing_keys"))
        counts.append(filled.crossJoin(missing).select(  # one row each
            F.lit(its.table).alias("table_name"), F.lit(its.column).alias("column_name"),
            "num_rows", "num_broken", "num_missing_keys"))
    run.publish()
    return reduce(DataFrame.unionByName, counts)
