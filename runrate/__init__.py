"""Spark jobs that compute revenue and product metrics for a subscription business.

``functions`` builds column expressions, ``operators`` and ``models`` transform DataFrames,
``sources`` reads and publishes tables, ``streaming`` keeps tables up to date, and ``plans``
combines them into runnable jobs that take a SparkSession and an input directory.
"""

__version__ = "0.1.0"
