"""churnlens: point-in-time customer features, churn labels and churn models on Spark.

The library turns raw subscription, order, clickstream, review, credit and
service tables into one row per member and cutoff date, labels churn from
consecutive snapshots, and fits, scores, evaluates and explains Spark ML
models on the result.  Every function takes and returns DataFrames; the
cutoff date is always a column, so one call covers any number of cutoffs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
