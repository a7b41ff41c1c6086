"""Warehouse models: staging, facts, dimensions, KPIs and the star view.

Each model is a plain function from its input DataFrames to a DataFrame, so the
dependency graph is the call graph.  ``SalesModels`` wires them together
lazily from the current raw lines; nothing is computed until an action runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import (
    blank_to_null,
    description_class,
    is_c_prefixed,
    iso_weekday,
    line_amount,
    money_ratio,
    normalize_description,
    trim_spaces,
    year_month,
)
from tillroll.sources.landed import current_raw_lines

STG_COLUMNS = [
    "invoice_no",
    "stock_code",
    "customer_id",
    "product_description",
    "country",
    "quantity",
    "unit_price",
    "invoice_ts",
    "invoice_day",
    "line_amount",
]
FACT_SALES_COLUMNS = [
    "invoice_no",
    "invoice_day",
    "invoice_ts",
    "customer_id",
    "stock_code",
    "country",
    "quantity",
    "unit_price",
    "line_amount",
]
STAR_COLUMNS = [
    "invoice_no",
    "sales_date",
    "customer_id",
    "stock_code",
    "country",
    "quantity",
    "unit_price",
    "line_amount",
    "is_cancelled",
]
DIM_DATE_COLUMNS = ["date_day", "year", "month", "year_month", "iso_week", "dow"]


# ---------------------------------------------------------------- staging


def stage_lines(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """stg_sales: clean keys and text, cast types, add the day and the exact amount.

    ``invoice_no`` is trimmed (case kept); ``stock_code`` trimmed and
    upper-cased, a blank code staying ''.  Description and country are
    trimmed with blanks nulled.  ``quantity`` becomes an int under ANSI
    casting, so a value outside the int range fails the job instead of
    wrapping.  Lines without an invoice or stock code are dropped; nothing
    else is, and repeated lines stay repeated.  ``keep`` passes extra input
    columns (such as lineage) through unchanged.
    """
    invoice_ts = F.col("invoice_date").cast("timestamp_ntz")
    quantity = F.col("quantity").cast("int")
    staged = raw.select(
        trim_spaces(F.col("invoice_no").cast("string")).alias("invoice_no"),
        F.upper(trim_spaces(F.col("stock_code").cast("string"))).alias("stock_code"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        blank_to_null(F.col("product_description")).alias("product_description"),
        blank_to_null(F.col("country")).alias("country"),
        quantity.alias("quantity"),
        F.col("unit_price").cast("decimal(18,4)").alias("unit_price"),
        invoice_ts.alias("invoice_ts"),
        F.to_date(invoice_ts).alias("invoice_day"),
        line_amount(quantity, F.col("unit_price").cast("decimal(18,4)")).alias("line_amount"),
        *[F.col(c) for c in keep],
    )
    return staged.where(F.col("invoice_no").isNotNull() & F.col("stock_code").isNotNull())


# ---------------------------------------------------------------- facts


def build_fact_sales(stg: DataFrame) -> DataFrame:
    """fact_sales: every staged line without its description."""
    return stg.select(*FACT_SALES_COLUMNS)


def line_cancelled(invoice_no: Column, quantity: Column) -> Column:
    """Line cancellation flag: 'C' prefix OR negative quantity (three-valued)."""
    return is_c_prefixed(invoice_no) | (quantity < 0)


def build_fact_sales_star(stg: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """fact_sales_star: lines with all four dimension keys and a cancellation flag.

    ``is_cancelled`` is NULL when the quantity is NULL on an invoice that
    does not start with 'C' (SQL three-valued OR).
    """
    keyed = stg.where(F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull())
    return keyed.select(
        "invoice_no",
        F.col("invoice_day").alias("sales_date"),
        "customer_id",
        "stock_code",
        "country",
        "quantity",
        "unit_price",
        "line_amount",
        line_cancelled(F.col("invoice_no"), F.col("quantity")).alias("is_cancelled"),
        *[F.col(c) for c in keep],
    )


def valid_sales(star: DataFrame) -> DataFrame:
    """Lines that count as sales in the KPI tables.

    Positive quantity on an invoice not starting with 'C'.  A NULL quantity
    is not a sale.  Prices are not checked.
    """
    not_cancelled = ~F.coalesce(is_c_prefixed(F.col("invoice_no")), F.lit(False))
    return star.where((F.col("quantity") > 0) & not_cancelled)


def build_invoice_days(stg: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged lines added up per invoice, customer, country and day, with sold units apart from others.

    The customer, invoice and date dimensions and the KPIs per day and customer are the same
    over these rows as over the lines, of which there are many more.  ``keep`` names further
    columns whose values stay apart.
    """
    days = stg.groupBy("invoice_no", "customer_id", "country", "invoice_day", (F.col("quantity") > 0).alias("is_sold"), *keep)
    return days.agg(
        F.min("invoice_ts").alias("invoice_ts"),
        F.sum("quantity").alias("quantity"),
        F.sum("line_amount").alias("line_amount"),
    )


def star_invoice_days(days: DataFrame) -> DataFrame:
    """What ``build_invoice_days`` adds up from lines of the star fact, under that fact's column names."""
    keyed = days.where(F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull())
    return keyed.withColumnRenamed("invoice_day", "sales_date")


# ---------------------------------------------------------------- dimensions


def build_dim_customers(stg: DataFrame) -> DataFrame:
    """dim_customers: one row per known customer with the greatest country.

    ``max`` on strings compares in binary code point order, so
    'United Kingdom' > 'USA'.  Partial aggregation before the shuffle keeps a
    very large account from landing its lines in one task.
    """
    return (
        stg.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("country").alias("country"))
    )


def pick_latest_description(stg: DataFrame) -> DataFrame:
    """Per stock code, the description a product dimension should show.

    Order: a non-NULL description first, then the latest invoice time (NULL
    times last), then the smallest description.  The pick is a single ``min``
    over a struct whose fields encode that order, so it is an ordinary
    partially-aggregated group-by rather than a window: a hot stock code is
    reduced to one candidate per map task before the shuffle.
    """
    code = blank_to_null(F.col("stock_code"))
    desc = blank_to_null(F.col("product_description"))
    ts = F.col("invoice_ts")
    # Negated distance from a fixed instant turns "latest first" into ascending order.
    newest_first = -(ts - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    rank_key = F.struct(
        desc.isNull().alias("no_desc"),
        ts.isNull().alias("no_ts"),
        newest_first.alias("age"),
        desc.alias("desc"),
    )
    return (
        stg.select(code.alias("stock_code"), rank_key.alias("k"))
        .where(F.col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(F.min("k").alias("k"))
        .select("stock_code", F.col("k.desc").alias("picked"))
    )


def build_dim_products(stg: DataFrame) -> DataFrame:
    """dim_products: one row per stock code, latest usable description, product class.

    The classification follows the pick, so one late 'damaged' note relabels
    a real product as a non-product.
    """
    picked = pick_latest_description(stg)
    norm = normalize_description(F.col("picked"))
    cls = description_class(norm)
    return picked.select(
        "stock_code",
        F.when(cls == "Product", F.col("picked")).otherwise(cls).alias("product_description"),
        (cls == "Product").alias("is_product"),
    )


def build_dim_invoice(stg: DataFrame) -> DataFrame:
    """dim_invoice: one header per invoice number (case-sensitive)."""
    return stg.groupBy("invoice_no").agg(
        F.min("invoice_ts").alias("invoice_ts"),
        F.min("invoice_day").alias("invoice_day"),
        F.max("country").alias("country"),
        F.coalesce(is_c_prefixed(F.col("invoice_no")), F.lit(False)).alias("is_cancelled"),
    )


def calendar_attributes(day: Column) -> list[Column]:
    """Calendar columns of a date: year, month, 'YYYY-MM', ISO week, ISO weekday."""
    return [
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        year_month(day).alias("year_month"),
        F.weekofyear(day).alias("iso_week"),
        iso_weekday(day).alias("dow"),
    ]


def build_dim_date(star: DataFrame) -> DataFrame:
    """dim_date: gap-free calendar over the star fact's sales dates, both ends included.

    The bounds are one global aggregate; the spine is generated from that
    single row, so its size is the number of days spanned and never depends
    on the number of lines.  An empty fact gives NULL bounds and no rows.
    """
    bounds = star.agg(F.min("sales_date").alias("lo"), F.max("sales_date").alias("hi"))
    spine = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date_day")
    )
    return spine.select("date_day", *calendar_attributes(F.col("date_day"))).orderBy("date_day")


# ---------------------------------------------------------------- KPIs


def kpi_aggregates() -> list[Column]:
    """Orders, units and revenue over valid sales."""
    return [
        F.count_distinct("invoice_no").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_amount").alias("revenue"),
    ]


def with_aov(kpis: DataFrame) -> DataFrame:
    return kpis.withColumn("aov", money_ratio(F.col("revenue"), F.col("orders")))


def build_kpi_daily(star: DataFrame) -> DataFrame:
    """kpi_daily: orders, units, revenue and AOV per sales date over valid sales."""
    daily = valid_sales(star).groupBy("sales_date").agg(*kpi_aggregates())
    return with_aov(daily).orderBy("sales_date")


def build_kpi_weekly(star: DataFrame) -> DataFrame:
    """kpi_weekly: orders, units, revenue and AOV per ISO week over valid sales.

    A week belongs to the year of its Thursday.  An invoice with lines on
    several days of a week is one order.
    """
    weeks = valid_sales(star).groupBy(
        F.extract(F.lit("YEAROFWEEK"), F.col("sales_date")).cast("int").alias("iso_year"),
        F.weekofyear("sales_date").alias("iso_week"),
    )
    return with_aov(weeks.agg(*kpi_aggregates()))


def build_kpi_product(star: DataFrame, dim_products: DataFrame) -> DataFrame:
    """kpi_product: KPIs per stock code with the dimension's description.

    Aggregated before the lookup join: both sides then hold one row per
    code, so the join never sees line-level volume.  The empty stock code
    has no dimension row and keeps a NULL description.
    """
    per_code = valid_sales(star).groupBy("stock_code").agg(*kpi_aggregates())
    described = per_code.join(
        dim_products.select("stock_code", "product_description"), "stock_code", "left"
    )
    return with_aov(described).select(
        "stock_code", "product_description", "orders", "units", "revenue", "aov"
    )


def build_kpi_customer(star: DataFrame) -> DataFrame:
    """kpi_customer: first/last valid purchase dates and KPIs per customer."""
    per_customer = valid_sales(star).groupBy("customer_id").agg(
        F.min("sales_date").alias("first_purchase_date"),
        F.max("sales_date").alias("last_purchase_date"),
        *kpi_aggregates(),
    )
    return with_aov(per_customer)


# ---------------------------------------------------------------- star view


def build_sales_star(star: DataFrame, dim_products: DataFrame, dim_invoice: DataFrame) -> DataFrame:
    """sales_star: every star line with product description, invoice country and calendar.

    The calendar join is replaced by computing the same attributes from
    ``sales_date``: the date dimension is a pure function of the date and
    spans every fact date by construction, so the join could never miss or
    multiply a row.  The product and invoice lookups are left joins on keys
    unique in the dimension, so the row count equals the fact's.
    """
    products = dim_products.select("stock_code", "product_description")
    invoices = dim_invoice.select("invoice_no", "country")
    joined = star.drop("country").join(products, "stock_code", "left").join(invoices, "invoice_no", "left")
    return joined.select(
        "invoice_no",
        "sales_date",
        "customer_id",
        "stock_code",
        "quantity",
        "unit_price",
        "line_amount",
        "product_description",
        "country",
        F.col("sales_date").alias("date_day"),
        *calendar_attributes(F.col("sales_date")),
    )


# ---------------------------------------------------------------- wiring


class SalesModels:
    """Lazily wired warehouse models over the current raw lines.

    Properties return DataFrames (plans), not data.  ``replace`` lets a
    refresh substitute a saved table for a model so that dependants read the
    stored result instead of recomputing it.
    """

    def __init__(self, raw_current: DataFrame, landed: DataFrame | None = None):
        self.raw_current = raw_current
        self._landed = landed
        self._overrides: dict[str, DataFrame] = {}

    @classmethod
    def from_landed(cls, landed: DataFrame) -> "SalesModels":
        return cls(current_raw_lines(landed), landed)

    def replace(self, name: str, df: DataFrame) -> None:
        self._overrides[name] = df
        self.__dict__.pop(name, None)

    def _get(self, name: str, build) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return build()

    def _lines(self, *columns: str) -> DataFrame:
        """Staged lines for a model that uses only these raw columns beside the two keys."""
        if self._landed is None or "stg_sales" in self._overrides:
            return self.stg_sales
        return stage_lines(current_raw_lines(self._landed, ["invoice_no", "stock_code", *columns]))

    @property
    def fact_lines(self) -> DataFrame:
        """Staged lines without descriptions."""
        used = ("quantity", "invoice_date", "unit_price", "customer_id", "country")
        return self._lines(*used).drop("product_description")

    @property
    def stg_sales(self) -> DataFrame:
        return self._get("stg_sales", lambda: stage_lines(self.raw_current))

    @property
    def fact_sales(self) -> DataFrame:
        return self._get("fact_sales", lambda: build_fact_sales(self.fact_lines))

    @property
    def fact_sales_star(self) -> DataFrame:
        return self._get("fact_sales_star", lambda: build_fact_sales_star(self.fact_lines))

    @property
    def valid_sales(self) -> DataFrame:
        return valid_sales(self.fact_sales_star)

    @property
    def dim_customers(self) -> DataFrame:
        return self._get("dim_customers", lambda: build_dim_customers(self._lines("customer_id", "country")))

    @property
    def dim_products(self) -> DataFrame:
        return self._get("dim_products", lambda: build_dim_products(self._lines("product_description", "invoice_date")))

    @property
    def dim_invoice(self) -> DataFrame:
        return self._get("dim_invoice", lambda: build_dim_invoice(self._lines("invoice_date", "country")))

    @property
    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: build_dim_date(self.fact_sales_star))

    @property
    def kpi_daily(self) -> DataFrame:
        return self._get("kpi_daily", lambda: build_kpi_daily(self.fact_sales_star))

    @property
    def kpi_product(self) -> DataFrame:
        return self._get("kpi_product", lambda: build_kpi_product(self.fact_sales_star, self.dim_products))

    @property
    def kpi_customer(self) -> DataFrame:
        return self._get("kpi_customer", lambda: build_kpi_customer(self.fact_sales_star))

    @property
    def sales_star(self) -> DataFrame:
        return self._get(
            "sales_star",
            lambda: build_sales_star(self.fact_sales_star, self.dim_products, self.dim_invoice),
        )

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)
