"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from tachoflow.llm.scratch import ScratchDir
from tachoflow.operators.skew import skew_aware_join


def find_connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots have no row of their own.

    Each input edge has a `node` and a smaller `root`. The iteration count is logarithmic in component size, and
    the edge count never grows. High-degree nodes are safe because edges are aggregated or joined with skew handling.
    """
    edges = scratch.store(edges.distinct())
    while not _is_star_forest(edges):
        edges = scratch.store(_small_star(scratch.store(_large_star(edges))))
    return edges


def _min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest neighbor of its root, if that is smaller than the root."""
    joined = skew_aware_join(
        edges, _min_roots(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its smallest root."""
    child_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = skew_aware_join(edges, _min_roots(edges), ["node"], "inner")
    return joined.select(child_node, "least").toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("links")
    )
    return degrees.where("has_root = 1 AND links > 1").count() == 0
