"""pagetide: page-view analytics on Spark.

Hourly page-view dumps are ingested into a Parquet store that keeps each
domain's most viewed pages per hour; analysis jobs read that store to report
swings, spikes, subject trends, time series and category rankings.

Every job is a function from DataFrames to a DataFrame, built from Spark's
built-in operators so that Catalyst plans it and the work scales with the
cluster.
"""

__version__ = "0.1.0"
