"""Operators checked against plain-Python brute force on generated inputs.

Inputs draw a few hot keys often, so one group can hold most of the rows,
and include NULLs where the operator defines what they mean.
"""

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.operators.joins import exclude_not_in
from larder.operators.ranking import arg_max_count, best_with_ties, top_k_per_group
from larder.operators.reshape import pivot_ranks

FEW = settings(max_examples=6, deadline=None)
keys = st.sampled_from(["hot", "hot", "hot", "a", "b", "c"])


def _not_in(x, excluded):
    if not excluded:
        return True
    if None in excluded or x is None:
        return False
    return x not in excluded


@FEW
@given(st.lists(st.one_of(st.none(), st.integers(0, 20)), max_size=60),
       st.lists(st.one_of(st.none(), st.integers(0, 20)), max_size=8))
def test_exclude_not_in_matches_sql_not_in(spark, values, excluded):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v long")
    other = spark.createDataFrame([(v,) for v in excluded], "w long")
    got = sorted(r.i for r in exclude_not_in(df, "v", other, "w").collect())
    assert got == [i for i, v in enumerate(values) if _not_in(v, excluded)]


@FEW
@given(st.lists(st.tuples(keys, st.sampled_from(["x", "y", "z", "w"]), st.integers(1, 5)),
                min_size=1, max_size=80))
def test_arg_max_count_picks_largest_then_smallest_item(spark, rows):
    counts = defaultdict(int)
    for k, item, n in rows:
        counts[(k, item)] += n
    df = spark.createDataFrame([(k, i, n) for (k, i), n in counts.items()], "k string, item string, n long")
    got = {r.k: (r.item, r.n) for r in arg_max_count(df, ["k"], "item", "n").collect()}
    want = {}
    for (k, item), n in counts.items():
        best = want.get(k)
        if best is None or n > best[1] or (n == best[1] and item < best[0]):
            want[k] = (item, n)
    assert got == want


@FEW
@given(st.lists(st.tuples(keys, st.integers(0, 9)), min_size=1, max_size=120), st.integers(1, 4))
def test_top_k_per_group_keeps_the_first_k(spark, rows, k):
    data = [(key, v, i) for i, (key, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, v long, i long")
    top = top_k_per_group(df, ["k"], [F.desc("v"), F.asc("i")], k)
    got = sorted((r.k, r["rank"], r.i) for r in top.collect())
    by_key = defaultdict(list)
    for key, v, i in data:
        by_key[key].append((-v, i))
    want = sorted((key, n + 1, i) for key, items in by_key.items()
                  for n, (_, i) in enumerate(sorted(items)[:k]))
    assert got == want


@FEW
@given(st.lists(st.tuples(keys, st.integers(0, 3)), min_size=1, max_size=120))
def test_best_with_ties_keeps_every_first_row(spark, rows):
    data = [(key, v, i) for i, (key, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, v long, i long")
    got = sorted(r.i for r in best_with_ties(df, ["k"], [F.asc("v")]).collect())
    best = {}
    for key, v, _ in data:
        best[key] = min(best.get(key, v), v)
    assert got == [i for key, v, i in data if v == best[key]]


def test_pivot_ranks_fills_missing_ranks_with_null(spark):
    df = spark.createDataFrame(
        [("a", 1, "p", 10), ("a", 3, "r", 30), ("b", 2, "q", 20), ("b", 2, "s", 25)],
        "k string, rank int, name string, qty int")
    out = pivot_ranks(df, ["k"], "rank", {"name_{n}": "name", "qty_{n}": "qty"}, 3)
    assert out.columns == ["k", "name_1", "qty_1", "name_2", "qty_2", "name_3", "qty_3"]
    rows = {r.k: tuple(r)[1:] for r in out.collect()}
    assert rows["a"] == ("p", 10, None, None, "r", 30)
    # two rows share rank 2: the aggregate (max) decides
    assert rows["b"] == (None, None, "s", 25, None, None)
