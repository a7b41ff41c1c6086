"""Dashboard measures over the star fact, cancellations netted in.

A measure is an aggregate Column evaluated under any grouping.  Distinct
counts and ratios are recomputed at each grain, never summed from a finer
one.  Previous-month figures come from a calendar shift of the monthly
aggregate joined back on the shifted month, never from ``lag``, so a slice
that skips a month compares with an empty month rather than an older one.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import safe_ratio, year_month

BASE_MEASURES = [
    "revenue",
    "orders",
    "customers",
    "units",
    "products",
    "aov",
    "asp",
    "revenue_per_customer",
    "units_per_order",
    "cancellation_rate",
]


def order_rows(star: DataFrame, *by: str) -> DataFrame:
    """One row for each ``by`` group, invoice and customer: its revenue, units and whether a line is cancelled.

    Orders and customers can be counted here just as well as in the lines, of which an
    invoice has many.
    """
    return star.groupBy(*by, "invoice_no", "customer_id").agg(
        F.sum("line_amount").alias("revenue"), F.sum("quantity").alias("units"), F.bool_or("is_cancelled").alias("is_cancelled")
    )


def _measures_of(orders: DataFrame, codes: DataFrame, by: Sequence[str]) -> DataFrame:
    """The base measures per group, from ``order_rows`` and any rows that hold the groups' stock codes.

    Counting all four keys in one aggregate over the lines would copy every line for each of
    them.  Here the lines are only grouped, and the two results are stacked and folded.
    """
    figures = orders.groupBy(*by).agg(
        F.sum("revenue").alias("revenue"),
        F.count_distinct("invoice_no").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("units").cast("bigint").alias("units"),
        F.count_distinct(F.when(F.col("is_cancelled"), F.col("invoice_no"))).alias("cancelled_orders"),
    )
    products = codes.select(*by, "stock_code").distinct().groupBy(*by).agg(F.count("stock_code").alias("products"))
    stacked = figures.unionByName(products, allowMissingColumns=True)
    parts = ["revenue", "orders", "customers", "units", "products", "cancelled_orders"]
    return with_ratios(stacked.groupBy(*by).agg(*[F.max(c).alias(c) for c in parts])).select(*by, *BASE_MEASURES)


def with_ratios(df: DataFrame) -> DataFrame:
    """Add the five ratio measures and drop the helper count.

    Ratios are doubles and NULL on a zero or NULL divisor; the cancellation
    rate is NULL (blank) when no line is cancelled.
    """
    return df.select(
        *[c for c in df.columns if c not in ("cancelled_orders",)],
        safe_ratio(F.col("revenue"), F.col("orders")).alias("aov"),
        safe_ratio(F.col("revenue"), F.col("units")).alias("asp"),
        safe_ratio(F.col("revenue"), F.col("customers")).alias("revenue_per_customer"),
        safe_ratio(F.col("units"), F.col("orders")).alias("units_per_order"),
        safe_ratio(F.nullif(F.col("cancelled_orders"), F.lit(0)), F.col("orders")).alias("cancellation_rate"),
    )


def measures_over(star: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The ten base measures per ``by`` group (grand total when ``by`` is empty)."""
    return _measures_of(order_rows(star, *by), star, by)


def measures_total(star: DataFrame) -> DataFrame:
    """Grand totals of the base measures: one row."""
    return measures_over(star)


def _with_month(star: DataFrame) -> DataFrame:
    return star.withColumn("year_month", year_month(F.col("sales_date")))


def _next_month_label(label: Column) -> Column:
    first = F.to_date(F.concat(label, F.lit("-01")))
    return year_month(F.add_months(first, 1))


def calendar_months(dim_date: DataFrame) -> DataFrame:
    """Distinct 'YYYY-MM' labels of the calendar (a few rows per year)."""
    return dim_date.select("year_month").distinct()


def month_over_month(
    monthly: DataFrame,
    keys: Sequence[str],
    months: DataFrame,
    value: str = "revenue",
) -> DataFrame:
    """Join each (keys, month) with the value of the calendar month before.

    ``monthly`` has one row per (keys, year_month) with lines.  The result
    has a row for every (keys, month) with lines in the month or in the month
    before, restricted to ``months``; key columns compare null-safely so that
    a NULL key is its own group.  ``revenue_mom`` treats a missing current
    value as 0 (so an empty month after a selling month gives -1).
    """
    shifted = monthly.select(
        *[F.col(k).alias(f"_prev_{k}") for k in keys],
        _next_month_label(F.col("year_month")).alias("_prev_year_month"),
        F.col(value).alias(f"{value}_prev_month"),
    )
    cond = F.col("year_month") == F.col("_prev_year_month")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_prev_{k}"))
    joined = monthly.join(shifted, cond, "full_outer")
    merged = joined.select(
        *[F.coalesce(F.col(k), F.col(f"_prev_{k}")).alias(k) for k in keys],
        F.coalesce(F.col("year_month"), F.col("_prev_year_month")).alias("year_month"),
        *[F.col(c) for c in monthly.columns if c not in (*keys, "year_month")],
        F.col(f"{value}_prev_month"),
    )
    in_calendar = merged.join(months, "year_month", "left_semi")
    prev = F.col(f"{value}_prev_month")
    change = F.try_divide(
        (F.coalesce(F.col(value), F.lit(0)) - prev).cast("double"), F.nullif(prev, F.lit(0)).cast("double")
    )
    return in_calendar.withColumn(f"{value}_mom", change)


def measures_by_month(star: DataFrame, dim_date: DataFrame) -> DataFrame:
    """All twelve measures per calendar month of the date dimension."""
    months = calendar_months(dim_date)
    monthly = measures_over(_with_month(star), ["year_month"])
    per_month = months.join(monthly, "year_month", "left")
    prev = monthly.select(
        _next_month_label(F.col("year_month")).alias("year_month"),
        F.col("revenue").alias("revenue_prev_month"),
    )
    out = per_month.join(prev, "year_month", "left")
    change = F.try_divide(
        (F.coalesce(F.col("revenue"), F.lit(0)) - F.col("revenue_prev_month")).cast("double"),
        F.nullif(F.col("revenue_prev_month"), F.lit(0)).cast("double"),
    )
    return out.select("year_month", *BASE_MEASURES, "revenue_prev_month", change.alias("revenue_mom"))


def with_invoice_country(star: DataFrame, dim_invoice: DataFrame) -> DataFrame:
    """Give each row its invoice's country, in place of its own if it has one (NULL when none)."""
    invoices = dim_invoice.select("invoice_no", F.col("country").alias("invoice_country"))
    return (
        star.join(invoices, "invoice_no", "left")
        .drop("country")
        .withColumnRenamed("invoice_country", "country")
    )


def measures_by_country_month(star: DataFrame, dim_invoice: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Measures per (invoice country, month) with previous-month revenue and change.

    The country is looked up for orders and for their distinct products, not for lines.
    """
    lines = _with_month(star)
    orders = with_invoice_country(order_rows(lines, "year_month"), dim_invoice)
    codes = with_invoice_country(lines.select("year_month", "invoice_no", "stock_code").distinct(), dim_invoice)
    monthly = _measures_of(orders, codes, ["country", "year_month"])
    out = month_over_month(monthly, ["country"], calendar_months(dim_date))
    return out.select("country", "year_month", *BASE_MEASURES, "revenue_prev_month", "revenue_mom")


def revenue_mom_by_customer(star: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly net revenue per customer against the calendar month before."""
    monthly = _with_month(star).groupBy("customer_id", "year_month").agg(F.sum("line_amount").alias("revenue"))
    out = month_over_month(monthly, ["customer_id"], calendar_months(dim_date))
    return out.select("customer_id", "year_month", "revenue", "revenue_prev_month", "revenue_mom")


def measures_sliced(
    star: DataFrame,
    dim_products: DataFrame,
    dim_invoice: DataFrame,
    dim_customers: DataFrame,
    is_product: bool | None = True,
    invoice_countries: Iterable[str] | None = None,
    years: Iterable[int] | None = (2022,),
    customer_countries: Iterable[str] | None = None,
) -> DataFrame:
    """Base measures over the lines whose dimension rows pass every filter.

    Filters flow from a dimension to the fact through semi joins and never
    from one dimension to another.  A line without a matching dimension row
    fails any filter on that dimension.  The year filter is applied to the
    sales date directly: the calendar's year is a function of the date and
    the calendar covers every fact date.
    """
    kept = star
    if is_product is not None:
        products = dim_products.where(F.col("is_product") == F.lit(is_product)).select("stock_code")
        kept = kept.join(products, "stock_code", "left_semi")
    if invoice_countries is not None:
        invoices = dim_invoice.where(F.col("country").isin(list(invoice_countries))).select("invoice_no")
        kept = kept.join(invoices, "invoice_no", "left_semi")
    if years is not None:
        kept = kept.where(F.year("sales_date").isin(list(years)))
    if customer_countries is not None:
        customers = dim_customers.where(F.col("country").isin(list(customer_countries))).select("customer_id")
        kept = kept.join(customers, "customer_id", "left_semi")
    return measures_total(kept)


def cancellation_rate_by_country(star: DataFrame, dim_invoice: DataFrame) -> DataFrame:
    """Share of invoices with at least one cancelled line, per invoice country.

    The fact is first reduced to one row per invoice (a partially aggregated
    group-by), so the country lookup joins invoice-grain data on both sides
    and both are already partitioned by invoice number.
    """
    per_invoice = star.groupBy("invoice_no").agg(F.bool_or("is_cancelled").alias("any_cancelled"))
    countries = dim_invoice.select("invoice_no", "country")
    joined = per_invoice.join(countries, "invoice_no", "left")
    counts = joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.coalesce(F.col("any_cancelled"), F.lit(False))).alias("cancelled_orders"),
    )
    return counts.select(
        "country",
        "orders",
        "cancelled_orders",
        safe_ratio(F.nullif(F.col("cancelled_orders"), F.lit(0)), F.col("orders")).alias("cancellation_rate"),
    )


__all__ = [
    "BASE_MEASURES",
    "cancellation_rate_by_country",
    "measures_by_country_month",
    "measures_by_month",
    "measures_sliced",
    "measures_total",
    "month_over_month",
    "revenue_mom_by_customer",
]
