"""Connected components of an undirected graph held as an edge DataFrame.

Minimum-label propagation: every node starts with its own id as label and
repeatedly takes the smallest label among itself and its neighbours, until
no label changes.  Each round is two joins and a group-by over the edges;
the label table is checkpointed to the shared checkpoint folder every round
so the lineage stays one round long.  The number of rounds is bounded by
the largest component's diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 10_000) -> DataFrame:
    """(node, component) with component = the smallest node id in the node's component."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    both = (
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
        .unionByName(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
        .distinct()
        .checkpoint()
    )
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    for _ in range(max_rounds):
        offered = both.join(labels, both["b"] == labels["node"]).select(
            F.col("a").alias("node"), F.col("label").alias("offer")
        )
        best = offered.groupBy("node").agg(F.min("offer").alias("offer"))
        updated = (
            labels.join(best, "node", "left")
            .select("node", F.least("label", F.coalesce("offer", "label")).alias("label"), F.col("label").alias("_old"))
            .checkpoint()
        )
        changed = updated.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = updated.drop("_old")
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError("connected components did not converge")
