"""Sales analytics over the warehouse models.

Every report is a DataFrame function over the star fact, the staged lines
or the KPI tables.  Aggregations run partially before each shuffle, so a
hot customer, product or country is reduced map-side; order statistics
over whole tables use ``operators.ranking`` instead of single-partition
windows.  Windows without ``partitionBy`` appear only over the calendar
(one row per day), whose size is fixed by the date span, not by volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import (
    description_class,
    money_ratio,
    is_c_prefixed,
    iso_weekday,
    month_start,
    normalize_description,
    safe_ratio,
    year_month,
)
from tillroll.operators.asof import asof_latest
from tillroll.operators.ranking import rows_before, rows_before_each, running_total
from tillroll.operators.versioning import change_versions
from tillroll.plans.measures import calendar_months, with_invoice_country
from tillroll.plans.models import valid_sales
from tillroll.session import ensure_checkpoint_dir


def _lower_median(c: str) -> Column:
    """The ceil(n/2)-th smallest value (exact; ties counted)."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})")


def _not_c(invoice_no: Column) -> Column:
    return ~F.coalesce(is_c_prefixed(invoice_no), F.lit(False))


def _day_number(d: Column) -> Column:
    return F.datediff(d, F.lit("1970-01-01").cast("date"))


# ------------------------------------------------------------------ products


def product_description_variants(stg: DataFrame) -> DataFrame:
    """Every staged description variant per stock code, normalised and classified."""
    norm = normalize_description(F.col("raw_description"))
    return (
        stg.where(F.col("stock_code") != "")
        .groupBy("stock_code", F.col("product_description").alias("raw_description"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("invoice_ts").alias("first_seen"),
            F.max("invoice_ts").alias("last_seen"),
        )
        .select(
            "stock_code",
            "raw_description",
            norm.alias("norm"),
            description_class(norm).alias("class"),
            "lines",
            "first_seen",
            "last_seen",
        )
    )


def top_products_by_country(star: DataFrame, dim_invoice: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by valid-sales revenue in each invoice country.

    Lines are aggregated to (country, product) first; the ranking window
    then sees at most one row per product per country, and Spark pushes a
    per-partition top-``top`` limit below its shuffle.
    """
    lines = with_invoice_country(valid_sales(star), dim_invoice)
    per_product = lines.groupBy("country", "stock_code").agg(
        F.sum("line_amount").alias("revenue"), F.sum("quantity").cast("bigint").alias("units")
    )
    w = Window.partitionBy("country").orderBy(F.col("revenue").desc_nulls_last(), F.col("stock_code"))
    ranked = per_product.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select(
        "country", F.col("rank").cast("int"), "stock_code", "revenue", "units"
    )


def product_abc_classes(star: DataFrame) -> DataFrame:
    """Pareto class of each product by cumulative share of positive valid-sales revenue."""
    ensure_checkpoint_dir(star.sparkSession)
    revenue = (
        valid_sales(star).groupBy("stock_code").agg(F.sum("line_amount").alias("revenue")).checkpoint(eager=True)
    )
    positive = revenue.where(F.col("revenue") > 0)
    total = positive.agg(F.sum("revenue")).scalar()
    ordered = running_total(positive, [F.col("revenue").desc(), F.col("stock_code")], "revenue", "_cum")
    share = safe_ratio(F.col("revenue"), total)
    cum_share = safe_ratio(F.col("_cum"), total)
    ranked = ordered.select(
        "stock_code",
        "revenue",
        share.alias("share"),
        cum_share.alias("cum_share"),
        F.when(cum_share <= 0.8, "A").when(cum_share <= 0.95, "B").otherwise("C").alias("class"),
    )
    rest = revenue.where(~(F.col("revenue") > 0) | F.col("revenue").isNull()).select(
        "stock_code",
        "revenue",
        F.lit(None).cast("double").alias("share"),
        F.lit(None).cast("double").alias("cum_share"),
        F.lit("C").alias("class"),
    )
    return ranked.unionByName(rest)


def product_return_rates(star: DataFrame) -> DataFrame:
    """Units sold, units returned on cancellation invoices, and their ratio per product."""
    sold = F.when((F.col("quantity") > 0) & _not_c(F.col("invoice_no")), F.col("quantity"))
    returned = F.when((F.col("quantity") < 0) & is_c_prefixed(F.col("invoice_no")), -F.col("quantity"))
    per_code = star.groupBy("stock_code").agg(
        F.coalesce(F.sum(sold), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(F.sum(returned), F.lit(0)).cast("bigint").alias("units_returned"),
    )
    return per_code.where((F.col("units_sold") > 0) | (F.col("units_returned") > 0)).select(
        "stock_code",
        "units_sold",
        "units_returned",
        safe_ratio(F.col("units_returned"), F.nullif(F.col("units_sold"), F.lit(0))).alias("return_rate"),
    )


def product_price_history(star: DataFrame) -> DataFrame:
    """Monthly price range and effective average price per product over valid, priced sales."""
    priced = valid_sales(star).where(F.col("unit_price") > 0)
    return (
        priced.groupBy("stock_code", year_month(F.col("sales_date")).alias("year_month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("unit_price").alias("min_price"),
            F.max("unit_price").alias("max_price"),
            safe_ratio(F.sum("line_amount"), F.sum("quantity")).alias("avg_price"),
        )
    )


def price_outliers(star: DataFrame, factor: float = 2.0) -> DataFrame:
    """Valid sales lines priced above ``factor`` x or below 1/``factor`` x their product's lower median."""
    priced = valid_sales(star).where(F.col("unit_price") > 0)
    medians = priced.groupBy("stock_code").agg(_lower_median("unit_price").cast("decimal(18,4)").alias("median_price"))
    joined = priced.join(medians, "stock_code")
    high = F.col("unit_price") > F.col("median_price") * F.lit(factor)
    low = F.col("unit_price") < F.col("median_price") * F.lit(1.0 / factor)
    return joined.where(high | low).select(
        "invoice_no",
        "sales_date",
        "customer_id",
        "stock_code",
        "quantity",
        "unit_price",
        "median_price",
        safe_ratio(F.col("unit_price"), F.col("median_price")).alias("ratio"),
    )


def product_lifecycle(star: DataFrame, discontinued_days: int = 180, new_days: int = 90) -> DataFrame:
    """First and last sale, months on sale and a new/active/discontinued status per product."""
    as_of = star.agg(F.max("sales_date")).scalar()
    per_code = valid_sales(star).groupBy("stock_code").agg(
        F.min("sales_date").alias("first_sale_date"),
        F.max("sales_date").alias("last_sale_date"),
        F.count_distinct(month_start(F.col("sales_date"))).alias("active_months"),
    )
    status = (
        F.when(F.datediff(as_of, F.col("last_sale_date")) > discontinued_days, "discontinued")
        .when(F.datediff(as_of, F.col("first_sale_date")) <= new_days, "new")
        .otherwise("active")
    )
    return per_code.select("stock_code", "first_sale_date", "last_sale_date", "active_months", status.alias("status"))


def product_description_history(stg: DataFrame) -> DataFrame:
    """Versions of each product's description over time (case and spacing ignored)."""
    key_desc = F.trim(F.regexp_replace(F.upper(F.col("product_description")), r"\s+", " "))
    lines = stg.where(
        (F.col("stock_code") != "")
        & F.col("invoice_ts").isNotNull()
        & F.col("product_description").isNotNull()
        & (F.col("quantity") > 0)
        & _not_c(F.col("invoice_no"))
    ).select("stock_code", "invoice_ts", key_desc.alias("description"))
    versions = change_versions(lines, "stock_code", "invoice_ts", "description")
    return versions.select("stock_code", "version", "description", "valid_from", "valid_to", "lines")


# ------------------------------------------------------------------ invoices


def invoice_summary(stg: DataFrame) -> DataFrame:
    """Lines, products, units and net amount per invoice with customer and time."""
    return stg.groupBy("invoice_no").agg(
        F.max("customer_id").alias("customer_id"),
        F.min("invoice_ts").alias("invoice_ts"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("stock_code").alias("products"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_amount").alias("amount"),
        F.coalesce(is_c_prefixed(F.col("invoice_no")), F.lit(False)).alias("is_cancelled"),
        F.coalesce(F.bool_or(F.col("quantity") < 0), F.lit(False)).alias("has_negative_line"),
    )


def basket_size_distribution(star: DataFrame) -> DataFrame:
    """Monthly distribution of valid order sizes in line-count buckets."""
    per_invoice = valid_sales(star).groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("size"),
        F.sum("quantity").alias("units"),
        F.sum("line_amount").alias("amount"),
        F.min("sales_date").alias("first_date"),
    )
    size = F.col("size")
    bucket = (
        F.when(size == 1, "1")
        .when(size <= 4, "2-4")
        .when(size <= 9, "5-9")
        .when(size <= 19, "10-19")
        .when(size <= 49, "20-49")
        .otherwise("50+")
    )
    return per_invoice.groupBy(year_month(F.col("first_date")).alias("year_month"), bucket.alias("size_bucket")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.avg(F.col("units").cast("double")).alias("avg_units"),
        F.avg(F.col("amount").cast("double")).alias("avg_amount"),
    )


def sales_heatmap_dow_hour(stg: DataFrame) -> DataFrame:
    """Orders, lines and revenue by ISO weekday and hour over valid staged lines (anonymous included)."""
    lines = stg.where(F.col("invoice_ts").isNotNull() & (F.col("quantity") > 0) & _not_c(F.col("invoice_no")))
    return lines.groupBy(
        iso_weekday(F.to_date("invoice_ts")).cast("int").alias("dow"), F.hour("invoice_ts").cast("int").alias("hour")
    ).agg(
        F.count_distinct("invoice_no").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("line_amount").alias("revenue"),
    )


def return_matching(stg: DataFrame) -> DataFrame:
    """Match each return line to the customer's latest earlier purchase of the same product."""
    known = stg.where(F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull())
    returns = known.where(F.col("quantity") < 0).select(
        "invoice_no", "customer_id", "stock_code", "invoice_ts", "quantity"
    )
    purchases = known.where((F.col("quantity") > 0) & _not_c(F.col("invoice_no"))).select(
        "customer_id", "stock_code", "invoice_ts", "invoice_no"
    )
    matched = asof_latest(
        returns,
        purchases,
        keys=["customer_id", "stock_code"],
        ts="invoice_ts",
        tie="invoice_no",
        payload=["invoice_no", "invoice_ts"],
    )
    return matched.select(
        "invoice_no",
        "customer_id",
        "stock_code",
        "invoice_ts",
        (-F.col("quantity")).cast("int").alias("returned_units"),
        F.col("match_invoice_no").alias("matched_invoice_no"),
        F.col("match_invoice_ts").alias("matched_ts"),
        F.datediff(F.to_date("invoice_ts"), F.to_date("match_invoice_ts")).cast("int").alias("days_since_purchase"),
    )


# ------------------------------------------------------------------ customers


def customer_rfm_scores(star: DataFrame, kpi_customer: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per customer (ties share a score)."""
    as_of = star.agg(F.date_add(F.max("sales_date"), 1)).scalar()
    # The per-customer table is read by every rank count below: store it once in the shared
    # checkpoint folder instead of recomputing the KPIs from the lines for each of them.
    ensure_checkpoint_dir(star.sparkSession)
    base = kpi_customer.select(
        "customer_id",
        F.datediff(as_of, F.col("last_purchase_date")).cast("int").alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("revenue").alias("monetary"),
    ).checkpoint(eager=True)
    n = base.agg(F.count(F.lit(1))).scalar()
    ranked = rows_before_each(
        base,
        [("frequency", "_f_before", False), ("monetary", "_m_before", False), ("recency_days", "_r_before", True)],
    )

    def score(c: str) -> Column:
        return (F.lit(1) + F.floor(F.lit(5) * F.col(c) / n)).cast("int")

    return ranked.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score("_r_before").alias("r_score"),
        score("_f_before").alias("f_score"),
        score("_m_before").alias("m_score"),
    ).withColumn("rfm", F.concat_ws("", "r_score", "f_score", "m_score"))


def customer_revenue_concentration(kpi_customer: DataFrame) -> DataFrame:
    """Revenue carried by each customer decile (decile 1 = largest accounts)."""
    ensure_checkpoint_dir(kpi_customer.sparkSession)
    priced = kpi_customer.where(F.col("revenue").isNotNull()).select("customer_id", "revenue").checkpoint(eager=True)
    n = priced.agg(F.count(F.lit(1))).scalar()
    total = priced.agg(F.sum("revenue")).scalar()
    ranked = rows_before(priced, "revenue", "_greater", descending=True)
    decile = (F.lit(1) + F.floor(F.lit(10) * F.col("_greater") / n)).cast("int")
    top_key = F.struct((-F.col("revenue")).alias("neg_revenue"), F.col("customer_id").alias("customer_id"))
    return (
        ranked.groupBy(decile.alias("decile"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("revenue").alias("revenue"),
            F.min(top_key).alias("_top"),
        )
        .select(
            "decile",
            "customers",
            "revenue",
            safe_ratio(F.col("revenue"), F.nullif(total, F.lit(0))).alias("share"),
            F.col("_top.customer_id").alias("top_customer_id"),
        )
    )


def customer_cohort_retention(star: DataFrame) -> DataFrame:
    """Share of each first-purchase month's customers buying again k months later."""
    valid = valid_sales(star)
    first = valid.groupBy("customer_id").agg(month_start(F.min("sales_date")).alias("cohort_start"))
    active = valid.select("customer_id", month_start(F.col("sales_date")).alias("month")).distinct()
    joined = active.join(first, "customer_id")
    offset = F.months_between(F.col("month"), F.col("cohort_start")).cast("int")
    per_offset = joined.groupBy("cohort_start", offset.alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = first.groupBy("cohort_start").agg(F.count(F.lit(1)).alias("cohort_size"))
    return per_offset.join(sizes, "cohort_start").select(
        year_month(F.col("cohort_start")).alias("cohort_month"),
        "month_offset",
        "cohort_size",
        "active_customers",
        safe_ratio(F.col("active_customers"), F.col("cohort_size")).alias("retention"),
    )


def new_vs_returning_monthly(star: DataFrame) -> DataFrame:
    """Active customers per month split into new and returning, with each group's revenue."""
    valid = valid_sales(star).withColumn("year_month", year_month(F.col("sales_date")))
    per_customer_month = valid.groupBy("customer_id", "year_month").agg(F.sum("line_amount").alias("revenue"))
    first = valid.groupBy("customer_id").agg(F.min("year_month").alias("first_month"))
    joined = per_customer_month.join(first, "customer_id")
    is_new = F.col("year_month") == F.col("first_month")
    return joined.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(is_new).alias("new_customers"),
        F.count_if(~is_new).alias("returning_customers"),
        F.sum(F.when(is_new, F.col("revenue"))).alias("revenue_new"),
        F.sum(F.when(~is_new, F.col("revenue"))).alias("revenue_returning"),
    )


def customer_country_conflicts(stg: DataFrame) -> DataFrame:
    """Customers recorded under two or more countries, with the country the dimension keeps.

    The per-customer set holds distinct countries only, so its size is
    bounded by the number of countries however many lines a customer has.
    """
    lines = stg.where(F.col("customer_id").isNotNull() & F.col("country").isNotNull())
    per_customer = lines.groupBy("customer_id").agg(
        F.array_sort(F.collect_set("country")).alias("countries"),
        F.max("country").alias("kept_country"),
        F.count(F.lit(1)).alias("lines"),
    )
    return per_customer.where(F.size("countries") >= 2).select(
        "customer_id",
        F.size("countries").cast("int").alias("country_count"),
        "countries",
        "kept_country",
        "lines",
    )


def customer_country_history(stg: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Versions of each customer's country over time (slowly changing dimension).

    ``customers`` (customer_id) limits the result to some customers.
    """
    lines = stg.where(
        F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull() & F.col("country").isNotNull()
    ).select("customer_id", "invoice_ts", "country")
    versions = change_versions(lines, "customer_id", "invoice_ts", "country", only=customers)
    return versions.select(
        "customer_id",
        "version",
        "country",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "lines",
    )


def merge_country_history(stored: DataFrame, stg: DataFrame, changed_lines: DataFrame) -> DataFrame:
    """Bring a stored customer country history up to date after a load.

    ``stg`` holds all staged lines after the load; ``changed_lines`` the
    staged lines the load added or removed (a reload replaces its file's
    earlier rows).  Only customers on a changed line are rebuilt, from all of
    their lines, so a line arriving late -- before the customer's current
    version -- still closes and opens the right versions.  Every other
    customer keeps its stored rows untouched.
    """
    touched = changed_lines.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    rebuilt = customer_country_history(stg, touched)
    kept = stored.join(touched, "customer_id", "left_anti")
    return kept.unionByName(rebuilt)


def customer_interpurchase_gaps(star: DataFrame) -> DataFrame:
    """Typical number of days between a customer's purchase days.

    Lines collapse to distinct (customer, day) pairs first, so the gap
    window holds at most one row per calendar day per customer.
    """
    days = valid_sales(star).select("customer_id", "sales_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("sales_date")
    gaps = days.withColumn("gap", F.datediff(F.col("sales_date"), F.lag("sales_date").over(w)))
    per_customer = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.min("sales_date").alias("first_day"),
        F.max("sales_date").alias("last_day"),
        _lower_median("gap").alias("median_gap_days"),
        F.max("gap").alias("max_gap_days"),
    )
    return per_customer.where(F.col("purchase_days") >= 2).select(
        "customer_id",
        F.col("purchase_days").cast("bigint"),
        (F.datediff("last_day", "first_day") / (F.col("purchase_days") - 1)).cast("double").alias("mean_gap_days"),
        F.col("median_gap_days").cast("int"),
        F.col("max_gap_days").cast("int"),
    )


def monthly_active_customers(star: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """Per month: customers with valid sales, customers with any line, anonymous orders.

    The three distinct counts are computed from one tagged union that is
    de-duplicated once, instead of three distinct aggregates.
    """
    active = valid_sales(star).select(
        year_month(F.col("sales_date")).alias("year_month"), F.lit("active").alias("tag"),
        F.col("customer_id").cast("string").alias("member"),
    )
    any_line = star.select(
        year_month(F.col("sales_date")).alias("year_month"), F.lit("any").alias("tag"),
        F.col("customer_id").cast("string").alias("member"),
    )
    anonymous = fact_sales.where(F.col("customer_id").isNull() & F.col("invoice_day").isNotNull()).select(
        year_month(F.col("invoice_day")).alias("year_month"), F.lit("anonymous").alias("tag"),
        F.col("invoice_no").alias("member"),
    )
    members = active.unionByName(any_line).unionByName(anonymous).distinct()
    return members.groupBy("year_month").agg(
        F.count_if(F.col("tag") == "active").alias("active_customers"),
        F.count_if(F.col("tag") == "any").alias("customers_any_line"),
        F.count_if(F.col("tag") == "anonymous").alias("anonymous_orders"),
    )


# ------------------------------------------------------------------ calendar series


def revenue_rolling_28d(star: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Daily net revenue with trailing 28-day revenue and exact distinct order count.

    The distinct order count in a sliding window is computed without
    expanding invoices into days: each invoice covers the union of
    [day, day + 27] over its sales days; each covered interval adds +1 at
    its start and -1 after its end, and a running sum of those deltas over
    the calendar gives the number of distinct invoices covering each day.
    """
    calendar = dim_date.select("date_day")
    daily = star.groupBy(F.col("sales_date").alias("date_day")).agg(F.sum("line_amount").alias("revenue"))

    inv_days = star.select("invoice_no", "sales_date").distinct()
    per_invoice = Window.partitionBy("invoice_no").orderBy("sales_date")
    gap = F.datediff(F.col("sales_date"), F.lag("sales_date").over(per_invoice))
    islands = inv_days.withColumn("_new", F.when(gap.isNull() | (gap > 28), 1).otherwise(0)).withColumn(
        "_island", F.sum("_new").over(per_invoice.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    intervals = islands.groupBy("invoice_no", "_island").agg(
        F.min("sales_date").alias("start"), F.date_add(F.max("sales_date"), 28).alias("stop")
    )
    deltas = (
        intervals.select(F.col("start").alias("date_day"), F.lit(1).alias("delta"))
        .unionByName(intervals.select(F.col("stop").alias("date_day"), F.lit(-1).alias("delta")))
        .groupBy("date_day")
        .agg(F.sum("delta").alias("delta"))
    )
    series = calendar.join(daily, "date_day", "left").join(deltas, "date_day", "left")
    day_no = _day_number(F.col("date_day"))
    trailing = Window.orderBy(day_no).rangeBetween(-27, 0)
    running = Window.orderBy("date_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return series.select(
        "date_day",
        "revenue",
        F.sum("revenue").over(trailing).alias("revenue_28d"),
        F.coalesce(F.sum("delta").over(running), F.lit(0)).cast("bigint").alias("orders_28d"),
    )


def revenue_yoy_by_month(star: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Net monthly revenue against the same month one year earlier."""
    months = calendar_months(dim_date)
    monthly = star.groupBy(year_month(F.col("sales_date")).alias("year_month")).agg(
        F.sum("line_amount").alias("revenue")
    )
    shifted = monthly.select(
        year_month(F.add_months(F.to_date(F.concat("year_month", F.lit("-01"))), 12)).alias("year_month"),
        F.col("revenue").alias("revenue_prev_year"),
    )
    out = months.join(monthly, "year_month", "left").join(shifted, "year_month", "left")
    prev = F.col("revenue_prev_year")
    yoy = F.try_divide(
        (F.coalesce(F.col("revenue"), F.lit(0)) - prev).cast("double"), F.nullif(prev, F.lit(0)).cast("double")
    )
    return out.select("year_month", "revenue", "revenue_prev_year", yoy.alias("revenue_yoy"))


def daily_revenue_anomalies(kpi_daily: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Days whose revenue is more than ``threshold`` standard deviations from the prior four weeks."""
    days = kpi_daily.where(F.col("revenue").isNotNull()).select(
        "sales_date", F.col("revenue").cast("double").alias("revenue")
    )
    baseline = Window.orderBy(_day_number(F.col("sales_date"))).rangeBetween(-28, -1)
    stats = days.select(
        "sales_date",
        "revenue",
        F.count("revenue").over(baseline).alias("_n"),
        F.avg("revenue").over(baseline).alias("baseline_mean"),
        F.stddev_pop("revenue").over(baseline).alias("baseline_std"),
    ).where(F.col("_n") >= 7)
    z = F.try_divide(F.col("revenue") - F.col("baseline_mean"), F.nullif(F.col("baseline_std"), F.lit(0.0)))
    return stats.select(
        "sales_date",
        "revenue",
        "baseline_mean",
        "baseline_std",
        z.alias("z_score"),
        F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("is_anomaly"),
    )


# ------------------------------------------------------------------ countries


def country_kpis_fr(star: DataFrame, country_names: DataFrame) -> DataFrame:
    """Valid-sales KPIs per line country with French name, ISO code and EU flag.

    Aggregated first, so the lookup joins one row per country.
    """
    per_country = valid_sales(star).groupBy("country").agg(
        F.count_distinct("invoice_no").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_amount").alias("revenue"),
    )
    lookup = country_names.select(F.col("country_name").alias("country"), "country_fr", "iso_code", "in_eu")
    return per_country.join(lookup, "country", "left").select(
        "country", "country_fr", "iso_code", "in_eu", "orders", "customers", "units", "revenue"
    )


def kpi_country_monthly(star: DataFrame, dim_invoice: DataFrame) -> DataFrame:
    """Valid-sales KPIs per invoice country and calendar month.

    Orders, distinct customers, units, exact revenue and AOV (rounded half
    up to 8 decimals) -- the daily KPI table at country x month grain, with
    each line taking its invoice's country as the dashboard does.
    """
    lines = with_invoice_country(valid_sales(star), dim_invoice)
    grouped = lines.groupBy("country", year_month(F.col("sales_date")).alias("year_month")).agg(
        F.count_distinct("invoice_no").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_amount").alias("revenue"),
    )
    return grouped.withColumn("aov", money_ratio(F.col("revenue"), F.col("orders")))


def approx_distinct_customers_daily(star: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per day (relative error ~``rsd``)."""
    return valid_sales(star).groupBy("sales_date").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def approx_invoice_amount_quantiles(star: DataFrame, dim_invoice: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of valid invoice amounts per invoice country.

    ``percentile_approx`` keeps a bounded-size sketch per group; its rank
    error is at most 1/``accuracy`` of the group size.
    """
    amounts = (
        valid_sales(star)
        .groupBy("invoice_no")
        .agg(F.sum("line_amount").alias("amount"))
        .where(F.col("amount").isNotNull())
    )
    countries = dim_invoice.select("invoice_no", "country")
    joined = amounts.join(countries, "invoice_no", "left")
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return joined.groupBy("country").agg(F.count(F.lit(1)).alias("invoices"), q.alias("_q")).select(
        "country",
        "invoices",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def stratified_line_sample(star: DataFrame, dim_invoice: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Bernoulli sample of star lines with the same fraction in every invoice country.

    Each line is kept when a hash of (seed, its row identity) falls below
    ``fraction``; the hash depends only on the line, never on partitioning or
    row order, so the same seed and input give the same sample on any
    cluster.  The star must carry the lineage columns ``source_file``,
    ``sheet_name`` and ``row_no`` that identify each line.
    """
    lines = with_invoice_country(star, dim_invoice)
    u = F.pmod(F.xxhash64(F.lit(seed), "source_file", "sheet_name", "row_no"), F.lit(1_000_000_007)) / F.lit(
        1_000_000_007.0
    )
    return lines.where(u < F.lit(fraction)).select(
        "invoice_no",
        "sales_date",
        "customer_id",
        "stock_code",
        "quantity",
        "unit_price",
        "line_amount",
        "is_cancelled",
        "country",
    )
