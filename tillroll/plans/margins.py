"""Gross margin: sales costed at the price in force on the day of the sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import year_month
from tillroll.functions.ratios import safe_ratio
from tillroll.operators.asof import asof_latest
from tillroll.plans.models import valid_sales


def category_margin_monthly(star: DataFrame, costs: DataFrame) -> DataFrame:
    """Revenue, cost and gross margin per product category and month of valid sales.

    ``costs`` holds ``stock_code``, ``valid_from``, ``category`` and ``unit_cost``; a row applies until
    the product's next one.  Sales without a cost row in force, or whose cost row names no
    category, form the NULL category.  Lines without an amount count in ``units`` only.

    Sales collapse to one row per product and day before they meet the costs, so a
    best-seller brings at most one row per day to the as-of join.
    """
    has_amount = F.col("line_amount").isNotNull()
    daily = valid_sales(star).groupBy("stock_code", "sales_date").agg(
        F.sum("quantity").alias("units"),
        F.sum("line_amount").alias("revenue"),
        F.sum(F.when(has_amount, F.col("quantity"))).alias("costed_units"),
    )
    in_force = costs.select("stock_code", F.col("valid_from").alias("sales_date"), "valid_from", "category", "unit_cost")
    costed = asof_latest(
        daily, in_force, ["stock_code"], "sales_date", "unit_cost", ["valid_from", "category", "unit_cost"]
    )
    cost = F.col("costed_units").cast("decimal(20,0)") * F.col("match_unit_cost")
    totals = costed.groupBy(F.col("match_category").alias("category"), year_month(F.col("sales_date")).alias("year_month")).agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(38,8)").alias("revenue"),
        F.sum(F.when(F.col("match_valid_from").isNotNull(), F.col("revenue"))).cast("decimal(38,8)").alias("costed_revenue"),
        F.sum(cost).cast("decimal(38,8)").alias("cost"),
    )
    # One digit less on each side leaves room for the difference at full scale.
    margin = F.col("costed_revenue").cast("decimal(37,8)") - F.col("cost").cast("decimal(37,8)")
    return totals.withColumn("margin", margin).withColumn(
        "margin_rate", safe_ratio(F.col("margin"), F.col("costed_revenue"))
    )
