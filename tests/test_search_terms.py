import datetime as dt
import json

import pytest

from larder.plans import search_terms
from larder.sources.tables import read_table
from tests.oracle import data_dir


JOBS = {
    "search_term_outcomes": search_terms.search_term_outcomes_job,
    "search_catalog_gaps": search_terms.search_catalog_gaps_job,
}


def test_a_term_needs_all_its_words_in_one_recipe(spark):
    """Made-up searches against a catalog of three recipes."""
    terms = ["One-Pot soup", "soup soup!", "pot pie", "crème", "creme", "pots", "??", "vegan pie xyz abc"]
    now = dt.datetime(2026, 10, 1)
    activity = spark.createDataFrame(
        [(f"e{at}", "s", None, now, json.dumps({"event": "search", "search_term": term}), now)
         for at, term in enumerate([*terms, "pots"])],
        "event_id string, session_id string, user_id string, event_timestamp timestamp, "
        "event_details string, received_at timestamp")
    recipe = spark.createDataFrame(
        [("1", "Soup in one pot", '["quick"]', 1), ("2", "Pie", '["VEGAN", " Crème"]', 1), ("3", None, "[cut", 1)],
        "recipe_id string, recipe_name string, tag_list string, minutes int")
    got = sorted(map(tuple, search_terms.search_catalog_gaps(activity, recipe).collect()))
    assert got == [("creme", 1, ["creme"]), ("pot pie", 1, []), ("pots", 2, ["pots"]),
                   ("vegan pie xyz abc", 1, ["abc", "xyz"])]


def test_views_belong_to_the_search_before_them(spark):
    """Made-up visits that cross midnight, search twice at once or view a recipe at the time of a search."""
    start = dt.datetime(2026, 10, 1, 23, 59, 0)
    rows = []

    def add(session, seconds, event, value=None, event_id=None):
        details = {"event": event, "search_term" if event == "search" else "recipe_id": value}
        rows.append((event_id or f"e{len(rows)}", session, None, start + dt.timedelta(seconds=seconds),
                     json.dumps(details), start))

    add("a", 0, "search", " Lemon ")
    add("a", 120, "view_recipe", "2")     # after midnight
    add("a", 3 * 86400, "view_recipe", "10")  # days later, still before the next search
    add("a", 4 * 86400, "search", "soup")
    add("a", 4 * 86400, "view_recipe", "3")   # at the time of a search: follows none
    add("b", 5, "search", "lemon")
    add("b", 5, "search", "LEMON")        # two searches at once lead to the same views
    add("b", 6, "view_recipe", "10")
    add("b", 6, "view_recipe", None)
    add("b", 7, "search", "")             # ends the search before it, without a term
    add("b", 8, "view_recipe", "99")
    add("c", 1, "search", "pie", "same")
    add("c", 1, "search", "Apple", "same")    # a copy with another term: the smaller counts
    add("c", 2, "Search", "cake")
    add(None, 1, "search", "lost")
    activity = spark.createDataFrame(
        rows, "event_id string, session_id string, user_id string, event_timestamp timestamp, "
              "event_details string, received_at timestamp")
    got = sorted(map(tuple, search_terms.search_term_outcomes(activity).collect()))
    assert got == [("apple", 1, 0, None), ("lemon", 3, 3, "10"), ("soup", 1, 0, None)]


def test_picking_searches_does_not_parse_the_details_again(spark):
    activity = read_table(spark, data_dir("odd"), "website_activity")
    plan = search_terms.searches_and_views(activity)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("variant" in line.lower() for line in filters)
