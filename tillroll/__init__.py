"""tillroll: sales metrics for a multi-seller marketplace, built on Spark.

Raw landing tables (orders, order lines, buyers, sellers, products, payments,
reviews) are staged, enriched and rolled up into daily and monthly marts with
moving averages, month-over-month and capped year-over-year growth, anomaly
flags and data-quality checks.  Every transformation is a DataFrame-in,
DataFrame-out function built from Spark's own expressions, so one code path
runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
