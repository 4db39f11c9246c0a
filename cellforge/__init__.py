"""cellforge: battery cycling analytics on Spark.

Raw tester samples are landed as a curated sample table, cleaned and
profiled, reduced to one feature row per charge/discharge cycle, and used to
train, tune and evaluate regressors for state of health (SOH) and remaining
useful life (RUL). Every step is a DataFrame transformation or a Spark ML
pipeline, so the same code runs on one laptop core or a large cluster.
"""

__version__ = "0.1.0"
