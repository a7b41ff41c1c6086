"""Data-quality checks over the warehouse models.

A check is a DataFrame of violations; it passes when it is empty.  The
report runs the warehouse's 23 declared tests (10 not-null, 6 unique,
7 relationships) and returns one row per test.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_NULL_TESTS = [
    ("dim_customers", "customer_id"),
    ("dim_products", "stock_code"),
    ("dim_products", "product_description"),
    ("fact_sales", "invoice_no"),
    ("fact_sales", "stock_code"),
    ("dim_invoice", "invoice_no"),
    ("dim_invoice", "invoice_day"),
    ("kpi_daily", "sales_date"),
    ("kpi_product", "stock_code"),
    ("kpi_customer", "customer_id"),
]
UNIQUE_TESTS = [
    ("dim_customers", "customer_id"),
    ("dim_products", "stock_code"),
    ("dim_invoice", "invoice_no"),
    ("kpi_daily", "sales_date"),
    ("kpi_product", "stock_code"),
    ("kpi_customer", "customer_id"),
]
# (child table, child column, parent table, parent column)
RELATIONSHIP_TESTS = [
    ("fact_sales", "stock_code", "dim_products", "stock_code"),
    ("fact_sales", "customer_id", "dim_customers", "customer_id"),
    ("dim_invoice", "customer_id", "dim_customers", "customer_id"),
    ("fact_sales_star", "sales_date", "dim_date", "date_day"),
    ("fact_sales_star", "stock_code", "dim_products", "stock_code"),
    ("fact_sales_star", "customer_id", "dim_customers", "customer_id"),
    ("fact_sales_star", "invoice_no", "dim_invoice", "invoice_no"),
]
ORPHAN_DETAIL = [t for t in RELATIONSHIP_TESTS if t[0] != "dim_invoice"]



@dataclass(frozen=True)
class DataTest:
    """A declared test of one column; a relationship also names its parent."""

    table: str
    column: str
    check: str
    parent: str | None = None
    parent_column: str | None = None

    @property
    def tables(self) -> set[str]:
        """The tables that the test reads."""
        return {self.table} | ({self.parent} if self.parent else set())


TESTS = [
    *[DataTest(table, column, "not_null") for table, column in NOT_NULL_TESTS],
    *[DataTest(table, column, "unique") for table, column in UNIQUE_TESTS],
    *[DataTest(table, column, "relationships", *parent) for table, column, *parent in RELATIONSHIP_TESTS],
]
#: Key columns with another name than the key they hold.
KEYS = {"date_day": "sales_date"}


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur in two or more rows, with their count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL child keys without a parent row, with the number of child rows (``lines``) holding each.

    Child rows are counted per key before the join, so a key on a large share of them is one row there.
    """
    child = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("lines"))
    keys = parent.select(F.col(parent_column).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.join(keys, F.col(column) == F.col("_parent_key"), "left_anti")


def _key_counts(table: str, df: DataFrame, column: str) -> DataFrame:
    """Rows of a table for each value of a key column, NULL included."""
    return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n")).select(F.lit(table).alias("table"), "value", "n")


def _failures(test: DataTest) -> Column:
    """A test's failures, from one row for each key value with every table's number of rows."""
    n, known = F.col(f"n.{test.table}"), F.col("value").isNotNull()
    if test.check == "not_null":
        return F.sum(F.when(~known, n))
    if test.check == "unique":
        return F.count_if(known & (n > 1))
    return F.sum(F.when(known & F.col(f"n.{test.parent}").isNull(), n))


def run_tests(tests: Iterable[DataTest], model: Callable[[str], DataFrame]) -> DataFrame:
    """Run data tests; one row per test with failures and status.

    Tests on the same key, such as all on stock codes, are answered together: every table
    is reduced to its rows per key value, and these counts meet in one aggregate.  A test on
    a column its table does not have reports status 'error' and NULL failures.
    """
    by_key: dict[str, list[DataTest]] = {}
    for test in tests:
        found = test.column in model(test.table).columns
        by_key.setdefault(KEYS.get(test.column, test.column) if found else "", []).append(test)
    parts = []
    for key, group in by_key.items():
        columns = dict.fromkeys((t.table, t.column) for t in group) | dict.fromkeys((t.parent, t.parent_column) for t in group if t.parent)
        if key:
            counts = reduce(DataFrame.unionByName, [_key_counts(table, model(table), column) for table, column in columns])
            per_value = counts.groupBy("value").agg(F.struct(*[F.sum(F.when(F.col("table") == t, F.col("n"))).alias(t) for t, _ in columns]).alias("n"))
            found = per_value.agg(*[F.coalesce(_failures(t), F.lit(0)).cast("bigint").alias(str(k)) for k, t in enumerate(group)])
        else:
            found = model(group[0].table).sparkSession.range(1).select(*[F.lit(None).cast("bigint").alias(str(k)) for k in range(len(group))])
        rows = [F.struct(F.lit(t.table).alias("table_name"), F.lit(t.column).alias("column_name"), F.lit(t.check).alias("check"), F.col(str(k)).alias("failures")) for k, t in enumerate(group)]
        parts.append(found.select(F.inline(F.array(*rows))))
    status = F.when(F.col("failures").isNull(), "error").when(F.col("failures") == 0, "pass").otherwise("fail")
    return reduce(DataFrame.unionByName, parts).withColumn("status", status)


def quality_report(model: Callable[[str], DataFrame] | Mapping[str, DataFrame]) -> DataFrame:
    """Run the 23 declared tests; ``model`` gives a model's DataFrame by name (preferably a stored table)."""
    return run_tests(TESTS, model.__getitem__ if isinstance(model, Mapping) else model)


def _as_text(c):
    """Key values as text; dates as 'YYYY-MM-DD'."""
    return c.cast("string")


def orphan_key_detail(model: Callable[[str], DataFrame] | Mapping[str, DataFrame]) -> DataFrame:
    """Each child key value without a parent row, with the number of child rows holding it."""
    get = model.__getitem__ if isinstance(model, Mapping) else model
    parts = []
    for child, column, parent, parent_column in ORPHAN_DETAIL:
        orphans = orphan_keys(get(child), column, get(parent), parent_column)
        parts.append(
            orphans.select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                _as_text(F.col(column)).alias("value"),
                "lines",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_detail(model: Callable[[str], DataFrame] | Mapping[str, DataFrame]) -> DataFrame:
    """Each repeated key value in the dimension and KPI tables, with its count."""
    get = model.__getitem__ if isinstance(model, Mapping) else model
    parts = []
    for table, column in UNIQUE_TESTS:
        parts.append(
            repeated_values(get(table).select(column), column).select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                _as_text(F.col(column)).alias("value"),
                F.col("occurrences").cast("bigint").alias("occurrences"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def control_totals(raw_current: DataFrame, star: DataFrame) -> DataFrame:
    """Raw row count and total star-fact amount in one row.

    Both figures come from one pass over a union of the two inputs, tagged
    by side, so no join is needed to put them in one row.
    """
    amount_type = star.schema["line_amount"].dataType.simpleString()
    raw_side = raw_current.select(F.lit(1).alias("raw_row"), F.lit(None).cast(amount_type).alias("line_amount"))
    star_side = star.select(F.lit(0).alias("raw_row"), F.col("line_amount"))
    both = raw_side.unionByName(star_side)
    return both.agg(
        F.coalesce(F.sum("raw_row"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.sum("line_amount").cast("decimal(38,8)").alias("star_amount"),
    )
