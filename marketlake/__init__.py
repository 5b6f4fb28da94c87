"""marketlake: batch analytics for an online marketplace's order data on Spark.

Raw exports (customers, orders, items, payments, reviews) land as files, are
converted to Parquet, cleaned, joined into one wide order facts table, reported
on with SQL and turned into customer-by-price-band ratings for an ALS
recommender.  Every step is a DataFrame -> DataFrame function; the jobs in
``marketlake.plans`` wire them to storage zones and the session catalog.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
