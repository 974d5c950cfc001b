"""larder: customer and product analytics as Spark DataFrame jobs.

Recipe-website click streams, customers and their places, food preferences,
order reports, cohort retention and daily metric snapshots of a hosted
database service. Every capability is a function from DataFrames to a
DataFrame built from native Spark expressions, plus thin ``*_job`` functions
that read the raw Parquet tables from a folder and write the tables a job
owns.
"""

__version__ = "0.1.0"
