"""billtide: billing, payment-behaviour and churn analytics on Apache Spark.

Start with `billtide.plans.jobs`, which has one entry point per job taking a
SparkSession and the folder of a billing load.
"""

__version__ = "0.1.0"
