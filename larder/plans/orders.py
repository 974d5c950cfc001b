"""Urgent order report over the TPC-H style customer, orders and lineitem tables.

For every automobile-segment customer: a summary of its three dearest urgent
orders and its three dearest urgent line items as columns, then the 100
customers with the latest order date. Money and quantities are decimal(18,2).

Both top-3 selections are ``row_number <= 3`` filters, which Spark plans with
a group limit on both sides of the shuffle, so a customer with very many
orders or lines costs no more than three rows per map task. The two summaries
are aggregated to one row per customer before they are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.ranking import top_k_per_group
from larder.operators.reshape import pivot_ranks
from larder.sources.tables import read_table

MONEY = "decimal(18,2)"


def _norm(c: str) -> Column:
    return F.trim(F.lower(F.col(c)))


def urgent_orders(customer: DataFrame, orders: DataFrame, segment: str = "automobile",
                  priority: str = "1-urgent") -> DataFrame:
    """Orders of the chosen priority placed by customers of the chosen segment."""
    customers = (customer.where(_norm("c_mktsegment") == segment)
                 .select(F.col("c_custkey").alias("customer_key")).distinct())
    picked = orders.where(_norm("o_orderpriority") == priority).select(
        F.col("o_custkey").alias("customer_key"), F.col("o_orderkey").alias("order_key"),
        F.to_date("o_orderdate").alias("order_date"),
        F.col("o_totalprice").cast(MONEY).alias("total_price"))
    return picked.join(customers, "customer_key")


def order_ranking(style: str) -> list[Column]:
    """Order in which a customer's orders compete for the three places.

    ``"dearest"``: price descending, NULLs last, then the smaller order key.
    ``"as_written"``: the price written as two-decimal text, ascending in
    code-point order, NULLs last, then the smaller order key.
    """
    if style == "dearest":
        return [F.desc_nulls_last("total_price"), F.asc("order_key")]
    if style == "as_written":
        return [F.asc_nulls_last(F.col("total_price").cast("string")), F.asc("order_key")]
    raise ValueError(f"unknown order ranking {style!r}")


def top_order_summary(urgent: DataFrame, k: int = 3, style: str = "dearest") -> DataFrame:
    """Per customer: total, keys (in rank order) and latest date of its top k urgent orders."""
    top = top_k_per_group(urgent, ["customer_key"], order_ranking(style), k, "rn")
    keys = [F.max(F.when(F.col("rn") == n, F.col("order_key").cast("string"))) for n in range(1, k + 1)]
    return top.groupBy("customer_key").agg(
        F.sum("total_price").cast(MONEY).alias("total_spent"),
        F.concat_ws(",", *keys).alias("order_numbers"),
        F.max("order_date").alias("last_order_date"))

def top_line_items(urgent: DataFrame, lineitem: DataFrame, k: int = 3) -> DataFrame:
    """Per customer, the k dearest lines over all its urgent orders, one row per rank.

    Lines rank by extended price descending (NULLs last), then part key and
    quantity ascending; repeated lines stay and nothing is summed by part.
    """
    lines = lineitem.select(
        F.col("l_orderkey").alias("order_key"), F.col("l_partkey").alias("part_key"),
        F.col("l_quantity").cast(MONEY).alias("quantity"),
        F.col("l_extendedprice").cast(MONEY).alias("extended_price"))
    joined = lines.join(urgent.select("order_key", "customer_key"), "order_key")
    order = [F.desc_nulls_last("extended_price"), F.asc_nulls_last("part_key"),
             F.asc_nulls_last("quantity")]
    return top_k_per_group(joined, ["customer_key"], order, k, "rank").select(
        "customer_key", "rank", "part_key", "quantity", "extended_price")


def urgent_order_report(customer: DataFrame, orders: DataFrame, lineitem: DataFrame,
                        k: int = 3, limit: int = 100, style: str = "dearest") -> DataFrame:
    """The urgent order report; ``style`` chooses how the k orders are picked."""
    urgent = urgent_orders(customer, orders)
    summary = top_order_summary(urgent, k, style)
    parts = pivot_ranks(top_line_items(urgent, lineitem, k), ["customer_key"], "rank",
                        {"part_{n}_key": "part_key", "part_{n}_quantity": "quantity",
                         "part_{n}_total_spent": "extended_price"}, k)
    part_cols = [f"part_{n}_{m}" for n in range(1, k + 1) for m in ("key", "quantity", "total_spent")]
    report = summary.join(parts, "customer_key").select(
        "customer_key", "last_order_date", "total_spent", "order_numbers", *part_cols)
    return report.orderBy(F.desc_nulls_last("last_order_date"), F.asc("customer_key")).limit(limit)


# Lower edges of the spend tiers, in order-price units; the last tier is open.
SPEND_TIERS = [0, 500_000, 1_000_000, 2_000_000, 4_000_000]


def customer_spend_tiers(customer: DataFrame, orders: DataFrame) -> DataFrame:
    """Per normalized market segment and spend tier: customers and their total spend.

    A customer's spend is the sum of its order prices (NULL prices ignored);
    customers without orders spend 0. Orders are summed per customer key
    before the join, so a customer with very many orders is one row.
    """
    spend = (orders.where(F.col("o_custkey").isNotNull())
             .groupBy(F.col("o_custkey").alias("customer_key"))
             .agg(F.sum(F.col("o_totalprice").cast(MONEY)).alias("_spend")))
    customers = customer.select(F.col("c_custkey").alias("customer_key"),
                                _norm("c_mktsegment").alias("segment")).distinct()
    total = F.coalesce(F.col("_spend"), F.lit(0).cast(MONEY))
    tier = F.lit(SPEND_TIERS[0])
    for start in SPEND_TIERS[1:]:
        tier = F.when(total >= start, F.lit(start)).otherwise(tier)
    return (customers.join(spend, "customer_key", "left")
            .groupBy("segment", tier.cast("long").alias("tier_start"))
            .agg(F.count("*").alias("num_customers"), F.sum(total).alias("total_spend")))


# ---------------------------------------------------------------- jobs

def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def urgent_order_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return urgent_order_report(*_tables(spark, tables_dir, "customer", "orders", "lineitem"))


def urgent_order_report_as_written_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return urgent_order_report(*_tables(spark, tables_dir, "customer", "orders", "lineitem"),
                               style="as_written")


def customer_urgent_top_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    customer, orders = _tables(spark, tables_dir, "customer", "orders")
    urgent = urgent_orders(customer, orders)
    counts = urgent.groupBy("customer_key").agg(F.count("*").alias("num_urgent_orders"))
    return top_order_summary(urgent).join(counts, "customer_key").select(
        "customer_key", "num_urgent_orders", "total_spent", "order_numbers", "last_order_date")


def customer_top_line_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    customer, orders, lineitem = _tables(spark, tables_dir, "customer", "orders", "lineitem")
    return top_line_items(urgent_orders(customer, orders), lineitem)


def customer_order_spend_tiers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_spend_tiers(*_tables(spark, tables_dir, "customer", "orders"))
