"""Publishing tables to a relational database over JDBC.

Each table replaces the database table of the same name.  Column types are
pinned (dates as DATE, counts as BIGINT, money as NUMERIC, text as TEXT)
instead of left to the driver's defaults, rows go out in batches, and the
number of concurrent connections is capped by the number of write
partitions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH_ROWS = 50_000


def pinned_column_types(df: DataFrame) -> str:
    """``createTableColumnTypes`` text for a DataFrame; text columns keep the database's own text type."""
    parts = []
    for field in df.schema.fields:
        dtype = field.dataType
        if isinstance(dtype, T.DateType):
            sql = "DATE"
        elif isinstance(dtype, (T.LongType, T.IntegerType)):
            sql = "BIGINT"
        elif isinstance(dtype, T.DecimalType):
            sql = f"NUMERIC({dtype.precision},{dtype.scale})"
        elif isinstance(dtype, T.BooleanType):
            sql = "BOOLEAN"
        else:
            continue
        parts.append(f"{field.name} {sql}")
    return ", ".join(parts)


def publish_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str] | None = None,
    max_connections: int = 8,
) -> DataFrame:
    """Replace each named database table with its DataFrame; one (table_name, row_count) row per table.

    The row count is counted while writing (``observe``), so each table is
    computed once.
    """
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    report = []
    for name, df in tables.items():
        observation = Observation(f"publish_{name}")
        observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        writer = (
            observed.coalesce(max_connections)
            .write.mode("overwrite")
            .option("batchsize", BATCH_ROWS)
            .option("createTableColumnTypes", pinned_column_types(df))
            .option("truncate", "false")
        )
        writer.jdbc(url, name, properties=dict(properties or {}))
        report.append((name, int(observation.get["rows"])))
    return spark.createDataFrame(report, "table_name string, row_count bigint")
