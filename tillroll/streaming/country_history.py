"""The stored customer country history, kept up to date load by load.

A merge reads the stored versions and the new lines only, never the lines of earlier
loads.  It can close a customer's current version and open new ones; all other stored
versions stay as they are.  Merging a load again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.versioning import change_versions

COLUMNS = ["customer_id", "version", "country", "valid_from", "valid_to"]
SCHEMA = "customer_id bigint, version bigint, country string, valid_from timestamp_ntz, valid_to timestamp_ntz"
COMMITS = "number bigint, path string"


def merge_lines(history: DataFrame, lines: DataFrame) -> DataFrame:
    """``history`` with the versions that staged ``lines`` open.

    Lines count when customer, time and country are known and the time is later than the
    start of the customer's current version (the one with the greatest number).  That
    version stands as the first event before the new lines, so the same change-point rule
    numbers stored and new versions.
    """
    current = history.groupBy("customer_id").agg(
        F.max("version").alias("last_version"),
        F.max_by(F.struct("valid_from", "country"), "version").alias("last"),
    )
    events = lines.select("customer_id", "invoice_ts", "country").dropna().distinct()
    events = events.join(current, "customer_id", "left").where(
        F.col("last").isNull() | (F.col("invoice_ts") > F.col("last.valid_from"))
    )
    opening = current.select("customer_id", F.col("last.valid_from").alias("invoice_ts"), F.col("last.country").alias("country"))
    found = change_versions(
        events.select("customer_id", "invoice_ts", "country").unionByName(opening), "customer_id", "invoice_ts", "country"
    )
    numbered = found.join(current.select("customer_id", "last_version"), "customer_id", "left").select(
        "customer_id",
        (F.col("version") + F.coalesce(F.col("last_version") - 1, F.lit(0))).cast("bigint").alias("version"),
        "country",
        "valid_from",
        "valid_to",
    )
    # One full join: a stored version takes the end that a new one gives it, and new versions are added.
    news = numbered.select("customer_id", "version", *[F.col(c).alias(f"new_{c}") for c in COLUMNS[2:]])
    return history.select(*COLUMNS).join(news, ["customer_id", "version"], "full").select(
        "customer_id",
        "version",
        F.coalesce("country", "new_country").alias("country"),
        F.coalesce("valid_from", "new_valid_from").alias("valid_from"),
        F.coalesce("new_valid_to", "valid_to").alias("valid_to"),
    )


class StoredCountryHistory:
    """The history in a folder on shared storage.

    Each merge writes a complete new copy and then names it in the commit log, so readers
    see either the history before it or the one after, also when a merge stops half-way.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _last(self) -> tuple[int, str] | None:
        try:
            commits = self.spark.read.schema(COMMITS).parquet(f"{self.root}/commits")
            return commits.orderBy(F.desc("number")).first()
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def current(self) -> DataFrame:
        """The stored versions; none before the first ``replace``."""
        last = self._last()
        return self.spark.read.schema(SCHEMA).parquet(last[1]) if last else self.spark.createDataFrame([], SCHEMA)

    def replace(self, history: DataFrame) -> None:
        """Store ``history`` in place of the present one."""
        last = self._last()
        path = f"{self.root}/history/{uuid.uuid4().hex}"
        history.select(*[F.col(c).cast("timestamp_ntz").alias(c) if c.startswith("valid") else F.col(c) for c in COLUMNS]).write.parquet(path)
        commit = self.spark.range(1).select(F.lit(last[0] + 1 if last else 0).cast("bigint").alias("number"), F.lit(path).alias("path"))
        commit.write.mode("append").parquet(f"{self.root}/commits")

    def merge(self, lines: DataFrame) -> None:
        """Apply the staged lines of a load."""
        self.replace(merge_lines(self.current(), lines))
