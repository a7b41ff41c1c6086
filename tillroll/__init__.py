"""tillroll: a Spark-native warehouse for invoice-line retail sales.

The package turns landed invoice lines (and incoming workbooks and CSV
exports) into a star schema of sales facts with customer, product,
invoice and calendar dimensions, daily/product/customer KPIs, dashboard
measures, data-quality checks and a set of sales analytics.  Every job is
a composition of DataFrame operations that Catalyst plans and Spark
executes in parallel; nothing routes data through the driver.

Layout:

* ``functions``  – Column builders (cleaning rules, calendar, ratios).
* ``sources``    – readers for the landed tables, workbooks and CSV exports.
* ``operators``  – reusable DataFrame operators (latest-per-key, change
  versioning, distributed running totals, heavy hitters, components).
* ``plans``      – the warehouse models, KPIs, measures, checks and
  analytics, each a function from DataFrames to a DataFrame.
* ``streaming``  – the landed-line stream (batches, watermark, late lines)
  and the restartable incremental jobs.
* ``jobs``       – entry points taking ``(spark, data_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
