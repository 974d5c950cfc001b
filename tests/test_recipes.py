import pytest

from larder.plans import recipes

JOBS = {
    "recipe_tag_index": recipes.recipe_tag_index_job,
    "recipe_catalog_quarantine": recipes.recipe_catalog_quarantine_job,
    "tag_representative_recipe": recipes.tag_representative_recipe_job,
    "customer_top_preferences": recipes.customer_top_preferences_job,
    "preference_recommendations": recipes.preference_recommendations_job,
    "tag_preference_counts": recipes.tag_preference_counts_job,
    "recipe_tag_daily_views": recipes.recipe_tag_daily_views_job,
    "weekly_top_recipes": recipes.weekly_top_recipes_job,
}


def test_preferences_by_hand(spark):
    cities = spark.createDataFrame([("A", "S", (0.0, 0.0))],
                                   "city_name string, state_abbr string, geo_location struct<lat: double, lon: double>")
    customers = spark.createDataFrame([(1, "f", "l", "e")],
                                      "customer_id long, first_name string, last_name string, email string")
    addresses = spark.createDataFrame([(10, 1, "a", "s")],
                                      "address_id long, customer_id long, customer_city string, customer_state string")
    tags = spark.createDataFrame([(1, " Zest"), (2, "apple"), (3, "basil"), (4, "corn")],
                                 "tag_id long, tag_property string")
    survey = spark.createDataFrame([(1, t, True) for t in (1, 2, 3, 4)] + [(1, 4, None)],
                                   "customer_id long, tag_id long, is_active boolean")
    recipe = spark.createDataFrame(
        [("1", "Pie", '["zest"]', 1), ("2", "Tart", '[" zest"]', 1), ("3", "Zabaione", '["Zest"]', 1),
         ("4", None, "[1, \"zest\"]", 1), ("5", "Broken", '["zest"', 1)],
        "recipe_id string, recipe_name string, tag_list string, minutes int")
    rows = recipes.preference_recommendations(customers, addresses, survey, cities, tags, recipe).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.food_pref_1, r.food_pref_2, r.food_pref_3) == ("zest", "apple", "basil")
    assert r.suggested_recipe == "Tart"
    reasons = {x.recipe_id: x.reason for x in recipes.recipe_catalog_problems(recipe).collect()}
    assert reasons == {"4": "bad_element", "5": "invalid_json"}


def test_repeated_place_rows_fill_several_positions(spark):
    cities = spark.createDataFrame([("A", "S", (0.0, 0.0)), ("A", "S", (0.5, 0.0))],
                                   "city_name string, state_abbr string, geo_location struct<lat: double, lon: double>")
    customers = spark.createDataFrame([(1, "f", "l", "e")],
                                      "customer_id long, first_name string, last_name string, email string")
    addresses = spark.createDataFrame([(10, 1, "a", "s")],
                                      "address_id long, customer_id long, customer_city string, customer_state string")
    tags = spark.createDataFrame([(1, "b"), (2, "a"), (3, None)], "tag_id long, tag_property string")
    survey = spark.createDataFrame([(1, 1, True), (1, 2, True), (1, 3, True)],
                                   "customer_id long, tag_id long, is_active boolean")
    r = recipes.customer_top_preferences(customers, addresses, survey, cities, tags).collect()[0]
    assert (r.food_pref_1, r.food_pref_2, r.food_pref_3) == ("a", "a", "b")
