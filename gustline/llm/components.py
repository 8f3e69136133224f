"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.frames import store


def _min_parents(edges: DataFrame) -> DataFrame:
    # Materialize so the join gets its own shuffle, where partitions skewed by high-degree nodes
    # can be split.
    return store(edges.groupBy("node").agg(F.min("parent").alias("least")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = F.expr("if(parent = least, node, parent)").alias("node")
    return edges.join(_min_parents(edges), "node").select(
        child, F.col("least").alias("parent")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined_df = edges.join(grandparents, "parent", "left")
    return joined_df.select("node", F.coalesce("least", "parent").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, has_parent)")
    degrees = endpoints.groupBy("node").agg(
        F.expr("max(has_parent) * count(*)").alias("degree")
    )
    return degrees.filter("degree > 1").count() == 0


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given (`left`, `right`) edges, label each `node` with the minimum id in its `component`.

    The minimum nodes themselves are omitted from the output. The number of iterations is
    logarithmic in the longest path length, and each iteration is checkpointed to shared storage.
    """
    edges = pairs.selectExpr(
        "greatest(left, right) AS node", "least(left, right) AS parent"
    )
    edges = store(edges.filter("node != parent").distinct())
    while not _is_star_forest(edges):
        edges = store(_large_star(store(_small_star(edges))).distinct())
    return edges.withColumnRenamed("parent", "component")
