import datetime as dt

import pytest

from larder.plans import orders
from tests.oracle import data_dir

JOBS = {
    "urgent_order_report": orders.urgent_order_report_job,
    "urgent_order_report_as_written": orders.urgent_order_report_as_written_job,
    "customer_urgent_top_orders": orders.customer_urgent_top_orders_job,
    "customer_top_line_items": orders.customer_top_line_items_job,
    "customer_order_spend_tiers": orders.customer_order_spend_tiers_job,
}


def _inputs(spark, extra_customer=False):
    customer = spark.createDataFrame(
        [(1, "c1", 0, 1.0, " AUTOMOBILE "), (2, "c2", 0, 1.0, "automobile"), (3, "c3", 0, 1.0, "building")],
        "c_custkey long, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string")
    d = dt.datetime
    rows = [(1, 1, "O", 900.0, d(2024, 1, 1), "1-URGENT"), (2, 1, "O", 1000.0, d(2024, 1, 2), "1-URGENT"),
            (3, 1, "O", 20000.0, d(2024, 1, 3), "1-urgent "), (4, 1, "O", 30.0, d(2024, 1, 4), "1-URGENT"),
            (5, 1, "O", 99999.0, d(2024, 1, 5), "2-HIGH")]
    if extra_customer:
        rows += [(6, 2, "O", 5.0, d(2024, 2, 1), "1-URGENT")]
    o = spark.createDataFrame(rows, "o_orderkey long, o_custkey long, o_orderstatus string, "
                              "o_totalprice double, o_orderdate timestamp_ntz, o_orderpriority string")
    lines = [(1, 8, 1, 1, 2.0, 900.0), (4, 7, 1, 1, 1.0, 30.0), (5, 9, 1, 1, 1.0, 5000.0)]
    if extra_customer:
        lines += [(6, 3, 1, 1, 1.0, 5.0)]
    li = spark.createDataFrame([(a, b, c, e, q, p, 0.0, 0.0, "N", "O", d(2024, 1, 1)) for a, b, c, e, q, p in lines],
                               "l_orderkey long, l_partkey long, l_suppkey long, l_linenumber int, "
                               "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
                               "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz")
    return customer, o, li


@pytest.mark.parametrize("extra", [False, True])
def test_report_by_hand(spark, extra):
    rows = {r.customer_key: r for r in orders.urgent_order_report(*_inputs(spark, extra)).collect()}
    r = rows[1]
    assert float(r.total_spent) == 21900.0 and r.order_numbers == "3,2,1"
    assert r.last_order_date == dt.date(2024, 1, 3)
    assert (r.part_1_key, r.part_2_key, r.part_3_key) == (8, 7, None)
    w = {x.customer_key: x for x in
         orders.urgent_order_report(*_inputs(spark, extra), style="as_written").collect()}[1]
    assert float(w.total_spent) == 21030.0 and w.order_numbers == "2,3,4"
    assert w.last_order_date == dt.date(2024, 1, 4)
    assert len(rows) == (2 if extra else 1)


def test_top_k_plans_with_group_limit(spark):
    tables = data_dir("sf0.01")
    plan = orders.urgent_order_report_job(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_spend_tiers_by_hand(spark):
    customer = spark.createDataFrame(
        [(1, " Automobile"), (1, "AUTOMOBILE "), (2, "automobile"), (3, None), (4, "building")],
        "c_custkey long, c_mktsegment string")
    d = dt.datetime(2024, 1, 1)
    order_rows = [(10, 1, 400000.0), (11, 1, 100000.0), (12, 2, None), (13, 3, 5000000.0),
                  (14, None, 9.0), (15, 99, 7.0)]
    orders_df = spark.createDataFrame(
        [(k, c, "O", p, d, "5-LOW") for k, c, p in order_rows],
        "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp, o_orderpriority string")
    out = {(r.segment, r.tier_start): (r.num_customers, float(r.total_spend))
           for r in orders.customer_spend_tiers(customer, orders_df).collect()}
    # customer 1 spends exactly 500000 (tier edge), customer 2 only a NULL price
    assert out == {("automobile", 500000): (1, 500000.0), ("automobile", 0): (1, 0.0),
                   (None, 4000000): (1, 5000000.0), ("building", 0): (1, 0.0)}
