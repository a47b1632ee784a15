"""Connected components of an undirected graph held as an edge table.

Min-label propagation: every node starts labelled with itself; each round a
node takes the least label among itself and its neighbours, then follows its
label's own label (pointer jumping), which halves long chains every round.
The loop stops when no label changes.  Each round's labels are checkpointed
to the shared checkpoint folder so the lineage stays one round deep and a
lost executor only recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.session import shared_work_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Columns node_id, component_id (least node text), component_size."""
    spark = edges.sparkSession
    shared_work_dir(spark)
    pairs = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(
        F.col("u").isNotNull() & F.col("v").isNotNull()
    )
    both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    both = both.checkpoint()
    labels = both.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("label")).select(
        "node", F.least("node", "label").alias("label")
    )
    while True:
        offered = both.join(labels.withColumnRenamed("node", "u"), "u").groupBy(
            F.col("v").alias("node")
        ).agg(F.min("label").alias("offer"))
        stepped = labels.join(offered, "node", "left").select(
            "node",
            F.col("label").alias("old"),
            F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
        )
        jumped = stepped.alias("a").join(
            stepped.select("node", "label").alias("b"), F.col("a.label") == F.col("b.node"), "left"
        ).select(
            F.col("a.node").alias("node"),
            F.col("a.old").alias("old"),
            F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"),
        ).checkpoint()
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.select("node", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("node_id"),
        F.col("label").alias("component_id"),
        F.col("component_size").cast("long"),
    )
