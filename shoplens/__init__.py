"""shoplens: customer analytics for marketplace order data on Apache Spark.

The package turns raw marketplace exports (accounts, orders, order lines,
payments, reviews and a product catalog) into the figures a retail analytics
team works with: data profiles and business KPIs, RFM scores and segments,
a churn feature table and model, and the revenue at risk with the return on
retention campaigns.  Every job is a function from DataFrames to DataFrames
and runs as ordinary Spark SQL plans, so it scales with the cluster.

Layout:

- ``sources``   reading and writing tables (Parquet, CSV, JDBC, catalog loads)
- ``functions`` column expressions shared by all jobs (days, money, rounding)
- ``operators`` reusable table operators (order facts, global ranks, quantiles)
- ``plans``     the analytics jobs themselves
- ``streaming`` incremental versions of the ingest and monitoring jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
