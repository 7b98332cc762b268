"""Connected components of an edge list, as distributed rounds of DataFrame joins.

Every vertex starts labelled with its own id. Each round (1) lowers a vertex's label to
the smallest label among its neighbours and (2) lets it jump to its label's label
(pointer jumping), which shortens long chains quickly. Labels only decrease and are
always ids from the same component, so the rounds stop, and at the fixed point every
vertex carries the smallest id of its component.

Labels are checkpointed each round, which cuts the growing lineage and lets a lost
executor recompute one round rather than all of them. A hub vertex with millions of
edges is a hot join key; adaptive execution splits its partition. One label may end up on
most vertices, so rows are dealt over several tasks per label when labels are looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Tasks over which the vertices of one label are dealt.
SALTS = 16


def jump(labels: DataFrame) -> DataFrame:
    """Give each vertex its label's label, if that is smaller."""
    used = labels.select("label").distinct()
    parents = labels.select(F.col("vertex").alias("label"), F.col("label").alias("parent"))
    moves = used.join(parents, "label").where("parent < label")  # none once every label is its own
    moves = moves.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salt = F.pmod(F.xxhash64("vertex"), F.lit(SALTS)).cast("int")
    dealt = labels.withColumn("salt", salt).join(moves, ["label", "salt"], "left")
    return dealt.select("vertex", F.coalesce("parent", "label").alias("label"))


def component_labels(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Columns: vertex and component (smallest vertex id of its component).

    Every end of an edge is a vertex, self-loops included.
    """
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(F.col("u").isNotNull() & F.col("v").isNotNull())
    vertices = e.select(F.col("u").alias("vertex")).union(e.select(F.col("v").alias("vertex"))).distinct()
    links = e.union(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).where(F.col("u") != F.col("v")).distinct()
    links = links.checkpoint(eager=True)
    labels = vertices.select("vertex", F.col("vertex").alias("label")).checkpoint(eager=True)
    while True:
        offers = (
            links.join(labels.withColumnRenamed("vertex", "u"), "u")
            .groupBy(F.col("v").alias("vertex"))
            .agg(F.min("label").alias("offer"))
        )
        lowered = labels.join(offers, "vertex", "left").select(
            "vertex", F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        jumped = jump(lowered.checkpoint(eager=True)).checkpoint(eager=True)
        changed = (
            jumped.join(labels.withColumnRenamed("label", "old"), "vertex")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            break
    return labels.select("vertex", F.col("label").alias("component"))


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Columns: vertex, component (smallest vertex id of its component), component_size."""
    labels = component_labels(edges, src, dst)
    # Checkpointed, so that adaptive execution can split a large component in the join.
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")).checkpoint(eager=True)
    return labels.join(sizes, "component").select("vertex", "component", "component_size")
