"""Anonymise customers without recent sales in every table that names them.

A lapsed customer gets a new negative number, the same in all tables.  It is a keyed hash of
the old one, and the key exists only in the memory of the run: no table ever holds old and
new numbers side by side, and nobody can compute one from the other afterwards.
"""

from __future__ import annotations

import datetime as dt
import hmac
import secrets
from collections.abc import Iterable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillroll.functions import moment
from tillroll.storage import TableStore

SALES_TABLES = ("retail_lines", "branch_lines", "staging_sales")
TABLES = (*SALES_TABLES, "country_history")
PERSONAL_TEXTS = ("customer_name", "customer_city")
REPORT = "table_name string, row_count bigint, rows_changed bigint, customers bigint"


def customer_activity(tables: Mapping[str, DataFrame], before: dt.datetime) -> DataFrame:
    """Each customer number, its rows in each table, and whether it has ``lapsed``: all its sales have a date before the given time.

    Customers without a row in the sales tables have lapsed; negative numbers never do.  Rows
    without a customer are counted under NULL.
    """
    sold_before = F.coalesce(F.col("invoice_date") < moment(before), F.lit(False))
    rows = [
        df.select("customer_id", (sold_before if name in SALES_TABLES else F.lit(True)).alias("old"), F.lit(name).alias("table_name"))
        for name, df in tables.items()
    ]
    lapsed = F.coalesce(F.bool_and("old") & (F.col("customer_id") >= 0), F.lit(False))
    counts = [F.count_if(F.col("table_name") == name).alias(name) for name in tables]
    return reduce(DataFrame.unionByName, rows).groupBy("customer_id").agg(lapsed.alias("lapsed"), *counts)


def retention_report(activity: DataFrame, names: Iterable[str]) -> DataFrame:
    """All rows of each table, those of lapsed customers, and how many such customers it names."""

    def counts(name: str) -> Column:
        rows, lapsed = F.col(name), F.col("lapsed")
        return F.struct(F.coalesce(F.sum(rows), F.lit(0)), F.coalesce(F.sum(F.when(lapsed, rows)), F.lit(0)), F.count_if(lapsed & (rows > 0))).alias(name)

    found = activity.agg(*[counts(name) for name in names]).first()
    return activity.sparkSession.createDataFrame([(name, *found[name]) for name in names], REPORT)


def with_new_numbers(activity: DataFrame) -> DataFrame:
    """Lapsed customers with a ``new_id`` that no other customer has."""
    while True:
        key = secrets.token_bytes(32)

        @F.arrow_udf(LongType())
        def number(ids: pa.Array) -> pa.Array:
            digests = (hmac.digest(key, str(value).encode(), "sha256") for value in ids.to_pylist())
            return pa.array([-1 - (int.from_bytes(digest[:8], "big") >> 1) for digest in digests], pa.int64())

        lapsed = activity.where("lapsed").select("customer_id", number("customer_id").alias("new_id"))
        taken = lapsed.select("new_id").unionAll(activity.where("customer_id < 0").select("customer_id"))
        if taken.groupBy("new_id").count().where("count > 1").isEmpty():
            return lapsed


def anonymise(table: DataFrame, lapsed: DataFrame) -> DataFrame:
    """A table with new numbers for lapsed customers and without their names.

    Rows without a customer skip the join, where they would all meet in one task.
    """
    known = table.where("customer_id IS NOT NULL").join(lapsed, "customer_id", "left")
    changed = F.col("new_id").isNotNull()
    known = known.withColumns(
        {"customer_id": F.coalesce("new_id", "customer_id")}
        | {name: F.when(~changed, F.col(name)) for name in PERSONAL_TEXTS if name in table.columns}
    )
    return known.select(*table.columns).unionByName(table.where("customer_id IS NULL"))


def apply_retention(store: TableStore, before: dt.datetime) -> DataFrame:
    """Anonymise the stored ``TABLES``, all at once, and report the changes of each.

    Superseded copies would still link old and new numbers by their other columns.  Those that
    ``store`` wrote itself are removed; ``store.superseded()`` lists the ones of earlier runs.
    """
    tables = {name: store.read(name) for name in TABLES}
    activity = store.written(store.write(customer_activity(tables, before), "activity"))
    lapsed = with_new_numbers(activity)
    report = retention_report(activity, TABLES)
    store.commit({name: store.write(anonymise(table, lapsed), name) for name, table in tables.items()})
    store.remove_superseded()
    return report
