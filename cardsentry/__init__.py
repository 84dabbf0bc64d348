"""A card-fraud data warehouse on Spark: nightly loads, fraud reports and related analytics."""

__version__ = "0.1.0"
