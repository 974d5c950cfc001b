"""Declared schemas of the raw tables and a reader that applies them.

Reading with a declared schema skips inference, fails fast on a changed
file, and lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schema of every raw table, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "website_activity": (
        "event_id string, session_id string, user_id string, event_timestamp timestamp, "
        "event_details string, received_at timestamp"),
    "page_views": (
        "view_id long, session_id long, user_id string, viewed_at timestamp, page string, "
        "referrer string, recipe_id string"),
    "customer_data": "customer_id long, first_name string, last_name string, email string",
    "customer_address": (
        "address_id long, customer_id long, customer_city string, customer_state string"),
    "customer_survey": "customer_id long, tag_id long, is_active boolean",
    "us_cities": "city_name string, state_abbr string, geo_location struct<lat: double, lon: double>",
    "supplier_info": (
        "supplier_id long, supplier_name string, supplier_city string, supplier_state string"),
    "recipe_tags": "tag_id long, tag_property string",
    "recipe": "recipe_id string, recipe_name string, tag_list string, minutes int",
    "app_users": (
        "id long, email string, created_at timestamp, confirmed_at timestamp, "
        "deleted_at timestamp, is_staff boolean"),
    "db_instances": (
        "id long, actor_id long, name string, state string, created_at timestamp, "
        "updated_at timestamp, deleted_at timestamp"),
    "billing": "billable_id long, billable_type string, plan string, updated_at timestamp",
    "activity_rollup": "user_id long, event_date date, created_at timestamp",
    "customer": (
        "c_custkey long, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"),
    "orders": (
        "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"),
    "lineitem": (
        "l_orderkey long, l_partkey long, l_suppkey long, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
        "l_linestatus string, l_shipdate timestamp_ntz"),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


_SIMPLE_TYPES = {
    "string": "StringType", "long": "LongType", "int": "IntegerType", "double": "DoubleType",
    "date": "DateType", "timestamp": "TimestampType", "boolean": "BooleanType",
}


def flat_schema(ddl: str):
    """A StructType from ``"name type, ..."`` with simple types, built without a session."""
    from pyspark.sql import types as T
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, getattr(T, _SIMPLE_TYPES[typ])(), True))
    return T.StructType(fields)
