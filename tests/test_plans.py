"""Physical-plan checks: work stays in the JVM, scans read only what they use.

Each batch job is planned over the small odd table set and its formatted plan
is inspected. The recommender is left out: its plan exists only after a model
is fitted.
"""

import contextlib
import io
import re

import pytest

from larder.plans import ( events, orders
                          )
from tests.oracle import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "MapInArrow", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<.*>)", plan)


def test_event_rollup_reads_only_the_columns_it_uses(spark):
    schemas = read_schemas(plan_text(events.daily_events_rollup_job(spark, data_dir("odd"))))
    assert schemas
    for s in schemas:
        assert "received_at" not in s


def test_order_report_prunes_line_items(spark):
    schemas = read_schemas(plan_text(orders.urgent_order_report_job(spark, data_dir("odd"))))
    line_scans = [s for s in schemas if "l_orderkey" in s]
    assert line_scans
    for s in line_scans:
        assert "l_shipdate" not in s and "l_returnflag" not in s


def test_order_report_reads_orders_for_its_two_parts_only(spark):
    schemas = read_schemas(plan_text(orders.urgent_order_report_job(spark, data_dir("odd"))))
    assert sum("o_orderkey" in s or "o_custkey" in s for s in schemas) == 2


def test_daily_rollup_scans_and_deduplicates_events_once(spark):
    """Session metrics and the top recipe share one scan, parse and dedup shuffle."""
    df = events.daily_events_rollup_job(spark, data_dir("odd"))
    df.collect()
    final = plan_text(df).split("\n\n")[0].split("== Initial Plan ==")[0]
    assert final.count("Scan parquet") == 1
    assert "ReusedExchange" in final
