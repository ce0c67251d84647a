"""Connected components using randomized contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.skew.joins import salted_join
from ledgerlens.sources.scratch import materialize


def build_edges_by_shared_value(
    df: DataFrame, node_col: str, value_col: str
) -> DataFrame:
    """Return edges (``node``, ``other``) connecting nodes that share a non-null value.

    Each node links to the smallest id in its group, so n nodes yield n - 1 edges, not all pairs.
    """
    members = df.select(F.col(node_col).alias("node"), value_col).dropna()
    hubs = (
        members.groupBy(value_col)
        .agg(F.min("node").alias("other"), F.max("node").alias("last"))
        .where(F.col("other") != F.col("last"))
    )
    edges = salted_join(members, hubs, value_col).select("node", "other")
    return edges.where(F.col("node") != F.col("other"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list with its ``component``, identified by one member's id.

    In each iteration, every node takes the lowest-ranked label among itself and its neighbours, and
    nodes with the same label merge. With a random ranking the graph shrinks by a constant factor,
    so even a long chain converges in a logarithmic number of iterations. Each iteration is
    materialized to truncate the lineage.
    """
    edges = materialize(edges.select("node", "other"))
    label_mappings = []
    while not label_mappings or not edges.isEmpty():
        label_mappings.append(
            materialize(_propagate_labels(edges, len(label_mappings)))
        )
        edges = materialize(_contract_edges(edges, label_mappings[-1]))

    # Compose the mappings in reverse order so that the largest table is joined only once.
    components = label_mappings.pop()
    for mapping in reversed(label_mappings):
        final_labels = components.toDF("component", "final")
        composed = salted_join(mapping, final_labels, "component", "left")
        components = materialize(
            composed.select("node", F.coalesce("final", "component").alias("component"))
        )
    return components


def _propagate_labels(edges: DataFrame, iteration: int) -> DataFrame:
    # Two iterations with the same ranking collapse a star graph of any size. The first two rank by
    # id, because the hub of each shared-value star already has the smallest id.
    def rank(node_col: str) -> Column:
        return (
            F.col(node_col)
            if iteration < 2
            else F.xxhash64(F.lit(iteration // 2), node_col)
        )

    min_endpoint = F.when(rank("node") < rank("other"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        edges.withColumn("winner", min_endpoint)
        .select(F.explode(F.array("node", "other")).alias("node"), "winner")
        .groupBy("node")
        .agg(F.min_by("winner", rank("winner")).alias("component"))
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    with_left_label = salted_join(edges, labels.toDF("node", "left"), "node")
    with_both_labels = salted_join(
        with_left_label, labels.toDF("other", "right"), "other"
    )
    return (
        with_both_labels.where(F.col("left") != F.col("right"))
        .select(
            F.greatest("left", "right").alias("node"),
            F.least("left", "right").alias("other"),
        )
        .distinct()
    )
