"""What the books said at each month-end closing, from loads that replace one another.

A load counts from the first closing after it until the first closing after its file's next
load.  So every load adds its figures once and takes them back at most once; no closing is
computed from all lines again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import year_month
from tillroll.plans.models import build_fact_sales_star, stage_lines, valid_sales

LOAD = ("source_file", "loaded_at")
USED = ("invoice_no", "stock_code", "quantity", "invoice_date", "unit_price", "customer_id")


def next_closing(moment: Column) -> Column:
    """The first instant of the month after a time."""
    return F.add_months(F.trunc(moment, "month"), 1).cast("timestamp_ntz")


def closings_of_loads(landed: DataFrame) -> DataFrame:
    """Each load with the closing that it first counts at (``opens``) and the one that it no longer does (``ends``, or NULL)."""
    loads = landed.select(*LOAD).distinct()
    later = F.lead("loaded_at").over(Window.partitionBy("source_file").orderBy("loaded_at"))
    spans = loads.select(*LOAD, next_closing(F.col("loaded_at")).alias("opens"), next_closing(later).alias("ends"))
    return spans.where("ends IS NULL OR ends > opens")


def month_close_restatements(landed: DataFrame) -> DataFrame:
    """One row for each sales month and closing at which its orders, units or revenue changed."""
    # Columns that don't count in sales are left unread.
    rows = landed.select(*LOAD, "sheet_name", "row_no", *USED).distinct()
    rows = rows.withColumns({name: F.lit(None).cast("string") for name in ("product_description", "country")})
    sales = valid_sales(build_fact_sales_star(stage_lines(rows, keep=LOAD), keep=LOAD))
    per_load = sales.groupBy(year_month(F.col("sales_date")).alias("year_month"), "invoice_no", *LOAD).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.count("line_amount").alias("amounts"), F.sum("line_amount").alias("revenue")
    )
    figures = ["lines", "units", "amounts", "revenue"]
    spans = per_load.join(closings_of_loads(landed), [*LOAD])
    signed = spans.select("year_month", "invoice_no", *figures, F.inline(F.array(
        F.struct(F.col("opens").alias("closed_at"), F.lit(1).alias("sign")), F.struct(F.col("ends").alias("closed_at"), F.lit(-1).alias("sign"))
    ))).where("closed_at IS NOT NULL")
    per_invoice = signed.groupBy("year_month", "invoice_no", "closed_at").agg(*[F.sum(F.col("sign") * F.col(c)).alias(c) for c in figures])
    # An order is there while any load has a line of it.
    so_far = F.sum("lines").over(Window.partitionBy("year_month", "invoice_no").orderBy("closed_at"))
    orders = (so_far > 0).cast("long") - (so_far - F.col("lines") > 0).cast("long")
    changes = per_invoice.withColumn("orders", orders).groupBy("year_month", "closed_at").agg(
        *[F.sum(c).alias(c) for c in ("orders", "units", "amounts")], F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue")
    )
    in_month = Window.partitionBy("year_month").orderBy("closed_at")
    known = changes.select("year_month", "closed_at", *[F.sum(c).over(in_month).alias(c) for c in ("orders", "units", "amounts", "revenue")])
    known = known.select(
        "year_month",
        "closed_at",
        "orders",
        F.when(F.col("orders") > 0, F.col("units")).cast("bigint").alias("units"),
        F.when(F.col("amounts") > 0, F.col("revenue")).cast("decimal(38,8)").alias("revenue"),
    )
    before = {c: F.lag(c).over(in_month) for c in ("orders", "units", "revenue")}
    same = (F.col("orders") == F.coalesce(before["orders"], F.lit(0))) & F.col("units").eqNullSafe(before["units"]) & F.col("revenue").eqNullSafe(before["revenue"])
    change = F.coalesce("revenue", F.lit(0)) - F.coalesce(before["revenue"], F.lit(0))
    return known.withColumns({"revenue_change": change.cast("decimal(38,8)"), "_same": same}).where("NOT _same").drop("_same")
