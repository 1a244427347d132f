"""Order analytics on Spark.

Builds a star schema and four business marts (revenue and pricing, customer
value, supplier performance, order fulfilment) from eight raw order-management
tables, with reports, data-quality checks, a layered refresh job, incremental
and streaming variants, and approximate sketches.

Every model is a function from DataFrames to a DataFrame; only sinks and the
refresh job trigger Spark actions.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
