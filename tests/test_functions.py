"""Column helpers checked against plain-Python brute force on generated inputs.

Each property draws a whole batch of inputs and evaluates them in one Spark
job, so the number of Spark jobs stays small.
"""

import datetime as dt
import math
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from larder.functions.dates import utc_date, week_start_sunday, whole_seconds_between
from larder.functions.geo import EARTH_RADIUS_M, METRES_PER_MILE, miles_between
from larder.functions.json import (
    json_object_problem, json_string_array_problem, object_field_as_text, parse_json_lenient)
from larder.functions.numeric import ratio_rounded_half_up
from larder.functions.text import normalize_key

FEW = settings(max_examples=5, deadline=None)


def _half_up(a: int, b: int, places: int):
    """a / b rounded half up to ``places``, from the exact fraction."""
    if b == 0:
        return None
    return math.floor(Fraction(a, b) * 10 ** places + Fraction(1, 2)) / 10 ** places


@FEW
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(0, 10**6)), min_size=1, max_size=200),
       st.sampled_from([0, 2, 4]))
def test_ratio_rounded_half_up_is_exact(spark, pairs, places):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r.q for r in df.select(ratio_rounded_half_up("a", "b", places).alias("q")).collect()]
    assert got == [_half_up(a, b, places) for a, b in pairs]


def test_ratio_rounded_half_up_rounds_halves_up(spark):
    # 1.005 as a double would round down; the exact fraction 201/200 rounds up
    df = spark.createDataFrame([(201, 200), (1, 8), (3, 8), (0, 5), (7, 0)], "a long, b long")
    got = [r.q for r in df.select(ratio_rounded_half_up("a", "b").alias("q")).collect()]
    assert got == [1.01, 0.13, 0.38, 0.0, None]


@FEW
@given(st.lists(st.dates(dt.date(1990, 1, 1), dt.date(2100, 12, 31)), min_size=1, max_size=200))
def test_week_start_is_the_sunday_on_or_before(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.w for r in df.select(week_start_sunday("d").alias("w")).collect()]
    assert got == [d - dt.timedelta(days=(d.weekday() + 1) % 7) for d in days]
    assert all(w.weekday() == 6 for w in got)


@FEW
@given(st.lists(st.tuples(st.datetimes(dt.datetime(2020, 1, 1), dt.datetime(2030, 1, 1)),
                          st.integers(0, 10**10)), min_size=1, max_size=200))
def test_whole_seconds_count_second_boundaries(spark, rows):
    pairs = [(s, s + dt.timedelta(microseconds=us)) for s, us in rows]
    df = spark.createDataFrame(pairs, "s timestamp, e timestamp")
    got = [r.n for r in df.select(whole_seconds_between("s", "e").alias("n")).collect()]
    want = [int((e.replace(microsecond=0) - s.replace(microsecond=0)).total_seconds()) for s, e in pairs]
    assert got == want


def _miles(lat1, lon1, lat2, lon2):
    if None in (lat1, lon1, lat2, lon2):
        return None
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin((math.radians(lon2) - math.radians(lon1)) / 2) ** 2)
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(h, 1.0))) / METRES_PER_MILE


coordinate = st.one_of(st.none(), st.floats(-90, 90))
longitude = st.one_of(st.none(), st.floats(-180, 180))


@FEW
@given(st.lists(st.tuples(coordinate, longitude, coordinate, longitude), min_size=1, max_size=200))
def test_miles_match_the_haversine_formula(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r.m for r in df.select(miles_between("a", "b", "c", "d").alias("m")).collect()]
    for g, row in zip(got, rows):
        want = _miles(*row)
        assert (g is None) == (want is None)
        if want is not None:
            assert not math.isnan(g)
            assert math.isclose(g, want, rel_tol=1e-9, abs_tol=1e-6)


def test_antipodes_do_not_give_nan(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 180.0), (90.0, 0.0, -90.0, 0.0)],
                               "a double, b double, c double, d double")
    got = [r.m for r in df.select(miles_between("a", "b", "c", "d").alias("m")).collect()]
    half_circle = math.pi * EARTH_RADIUS_M / METRES_PER_MILE
    assert all(math.isclose(g, half_circle, rel_tol=1e-9) for g in got)


def test_utc_date_ignores_the_session_time_zone(spark):
    ts = dt.datetime(2024, 3, 3, 23, 30)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = df.select(utc_date("t").alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    utc = df.select(utc_date("t").alias("d")).first().d
    assert tokyo == utc == dt.date(2024, 3, 3)


def test_normalize_key_strips_only_spaces(spark):
    df = spark.createDataFrame([("  New YORK ",), ("\tChicago",), (None,), ("",)], "s string")
    got = [r.k for r in df.select(normalize_key("s").alias("k")).collect()]
    assert got == ["new york", "\tchicago", None, ""]


def test_object_fields_as_text(spark):
    texts = [
        '{"event": "view_recipe", "recipe_id": 1016}',
        '{"recipe_id": "07", "event": null}',
        '{"event": "a", "event": "b"}',  # repeated key: not readable
        '["event"]',
        '"view_recipe"',
        '{"nested": {"event": "x"}}',
        '{"event": "Search", "recipe_id": 10.50}',
        '{"event": ',
        '',
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    v = parse_json_lenient("t")
    got = [(r.e, r.r) for r in df.select(object_field_as_text(v, "event").alias("e"),
                                         object_field_as_text(v, "recipe_id").alias("r")).collect()]
    assert got[:6] == [("view_recipe", "1016"), (None, "07"), (None, None), (None, None),
                       (None, None), (None, None)]
    assert got[6][0] == "Search" and float(got[6][1]) == 10.5
    assert got[7:] == [(None, None)] * 3


def test_json_with_text_after_the_value_is_invalid(spark):
    texts = ['{"event": "a"} more', '{"event": "a"}{"event": "b"}', '{"event": "a"}, 1', '1],[2', '1},{"v":2',
             '{"event": 1016.0}', ' {"event": "a"} ']
    df = spark.createDataFrame([(at, t) for at, t in enumerate(texts)], "at int, t string")
    rows = df.select(object_field_as_text(parse_json_lenient("t"), "event", "t").alias("e"),
                     json_object_problem("t").alias("p"), json_string_array_problem("t").alias("q"))
    got = [tuple(r) for r in rows.orderBy("at").collect()]
    assert got[:5] == [(None, "invalid_json", "invalid_json")] * 5
    assert got[5:] == [("1016.0", None, "not_array"), ("a", None, "not_array")]
    tags = spark.createDataFrame([('["x"] junk',), ('["x"]',)], "t string")
    assert [r.q for r in tags.select(json_string_array_problem("t").alias("q")).collect()] == ["invalid_json", None]


def test_numbers_keep_their_spelling(spark):
    numbers = ["1.50", "1e3", "-0", "0", "-0.0", "1E+2", "1016", "0.10000000000000000000001",
               "123456789012345678901234567890", "1e400"]
    long_term = r'9 \" 8.50 ' * 3000  # a made-up search term with escaped quotes and numbers
    texts = [f'{{"q": "{long_term}", "x": {{"id": 7.70}}, "n": [1.0, -2], "id": {n} , "z": 3}}' for n in numbers]
    df = spark.createDataFrame(list(enumerate(texts)), "at int, t string")
    rows = df.select("at", object_field_as_text(parse_json_lenient("t"), "id", "t").alias("id"),
                     object_field_as_text(parse_json_lenient("t"), "q", "t").alias("q")).orderBy("at").collect()
    assert [r.id for r in rows] == numbers
    assert rows[0].q == long_term.replace("\\", "")
