"""Where a new supplier would help: customers with a nearer supplier per possible site, and the miles saved.

Customers at the same places gain the same, so they are compared once and
counted. A site only matters to a place if it is nearer than the place's
nearest supplier. Both are put on a grid, and a place meets only the sites in
the cells within that distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.geo import EARTH_RADIUS_M, METRES_PER_MILE, miles_between
from larder.plans.places import gazetteer, nearest_at_places, place_rows
from larder.sources.tables import read_table

# Savings up to this many miles do not count.
LEAST_SAVING = 0.001
# Edge of a grid cell in Earth radii, about 200 miles; it changes no result.
CELL = 0.05


def on_globe(lat: str, lon: str) -> list[Column]:
    """A position as x, y and z on a globe of radius 1, where no pole or date line needs care."""
    p, q = F.radians(F.col(lat)), F.radians(F.col(lon))
    return [F.cos(p) * F.cos(q), F.cos(p) * F.sin(q), F.sin(p)]


def chord(miles: Column) -> Column:
    """The straight line through the globe between points at this distance, with some room for rounding."""
    angle = F.least(miles * METRES_PER_MILE / EARTH_RADIUS_M, F.pi())
    return 2 * F.sin(angle / 2) + 1e-6


def sites_within(places: DataFrame, sites: DataFrame) -> DataFrame:
    """Each place (``lat``, ``lon``) with every site nearer than its ``reach`` in miles, and the ``miles``.

    ``sites`` has ``city``, ``state``, ``s_lat`` and ``s_lon``.
    """
    names = ["cx", "cy", "cz"]
    cells = places.select("*", *(
        F.sequence(F.floor((at - chord(F.col("reach"))) / CELL), F.floor((at + chord(F.col("reach"))) / CELL))
        .alias(name) for name, at in zip(names, on_globe("lat", "lon"))))
    for name in names:
        cells = cells.withColumn(name, F.explode(name))
    held = sites.select("*", *(
        F.floor(at / CELL).alias(name) for name, at in zip(names, on_globe("s_lat", "s_lon"))))
    return (cells.join(held, names).withColumn("miles", miles_between("lat", "lon", "s_lat", "s_lon"))
            .where("miles < reach").select("lat", "lon", "city", "state", "miles"))


def new_supplier_sites(customers: DataFrame, addresses: DataFrame, suppliers: DataFrame,
                       us_cities: DataFrame) -> DataFrame:
    """Per gazetteer place with a position: customers it is nearer to than any supplier, and the miles saved.

    A customer or a site with several positions counts with the nearest of them.
    """
    places = gazetteer(us_cities).where("lat IS NOT NULL AND lon IS NOT NULL").distinct()
    sites = places.select("city", "state", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"))

    known = addresses.join(customers.select("customer_id"), "customer_id", "left_semi")
    groups = (place_rows(known, "customer_city", "customer_state", places)
              .groupBy("customer_id").agg(F.sort_array(F.collect_set(F.struct("lat", "lon"))).alias("at"))
              .groupBy("at").agg(F.count("*").alias("customers")))
    spots = groups.select("at", "customers", F.explode("at").alias("spot")).select("at", "customers", "spot.*")

    reach = nearest_at_places(places, suppliers).select("lat", "lon", F.col("miles").alias("reach")).distinct()

    present = spots.join(reach, ["lat", "lon"]).groupBy("at", "customers").agg(F.min("reach").alias("present"))
    nearest = (spots.join(sites_within(reach, sites), ["lat", "lon"])
               .groupBy("at", "city", "state").agg(F.min("miles").alias("miles")))
    saved = F.col("present") - F.col("miles")
    gains = (nearest.join(present, "at").where(saved > LEAST_SAVING)
             .groupBy("city", "state").agg(F.sum("customers").alias("num_customers"),
                                           F.sum(saved * F.col("customers")).alias("miles_saved")))
    every = sites.select("city", "state").distinct()
    return every.join(gains, ["city", "state"], "left").select(
        "city", "state", F.coalesce("num_customers", F.lit(0)).alias("num_customers"),
        F.coalesce("miles_saved", F.lit(0.0)).alias("miles_saved"))


def new_supplier_sites_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_supplier_sites(*(read_table(spark, tables_dir, name) for name in (
        "customer_data", "customer_address", "supplier_info", "us_cities")))
