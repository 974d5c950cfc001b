import pytest

from larder.plans import supplier_sites
from larder.plans.reference_sql import reference_sql
from tests.oracle import assert_same_rows, data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder):
    tables = data_dir(folder)
    assert_same_rows(supplier_sites.new_supplier_sites_job(spark, tables), tables,
                     reference_sql("new_supplier_sites"), places=4)


def test_grid_finds_all_sites_in_reach(spark):
    """Near the poles, across the date line and half way round the globe."""
    spots = [(0.0, 0.0), (89.9, 10.0), (89.9, -170.0), (-89.0, 0.0), (10.0, 179.9), (10.0, -179.9), (40.0, -90.0),
             (40.0, -90.0001), (-40.0, 90.0)]
    places = spark.createDataFrame([(*spot, reach) for spot in spots for reach in (0.1, 30.0, 900.0, 12500.0)],
                                   "lat double, lon double, reach double")
    sites = spark.createDataFrame([(f"c{i}", "s", *spot) for i, spot in enumerate(spots)],
                                  "city string, state string, s_lat double, s_lon double")
    got = supplier_sites.sites_within(places, sites)
    want = places.crossJoin(sites).withColumn(
        "miles", supplier_sites.miles_between("lat", "lon", "s_lat", "s_lon")).where("miles < reach")
    assert sorted(map(tuple, got.collect())) == sorted(
        map(tuple, want.select("lat", "lon", "city", "state", "miles").collect()))
