"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.staging import staged


def _towards_minimum(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hangs each vertex's neighbours on the smallest vertex that the vertex sees.

    The minimum is a partial aggregate and the join back is an ordinary equi-join, so a vertex
    with very many neighbours is never gathered in one place.
    """
    if both_ways:
        seen = edges.select("node", "root").union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    else:
        seen = edges
    least = seen.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
    hung = seen.join(least, "node")
    if both_ways:
        hung = hung.where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    else:
        hung = hung.select(F.col("root").alias("node"), F.col("least").alias("root")).union(
            least.select("node", F.col("least").alias("root")))
    return hung.where("node != root").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every vertex that is not the smallest of its component.

    ``edges`` has two columns of one orderable type. ``root`` is the smallest vertex reachable.
    Self-links and repeated links change nothing; rows with a null end are ignored. The number
    of steps grows with the logarithm of the longest path, and each step is written out.
    """
    a, b = edges.columns
    now = staged(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                 .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now
        before = state
        now = staged(_towards_minimum(_towards_minimum(now, True), False), "links")
