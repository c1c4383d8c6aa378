"""Connected components of a graph whose nodes are integers, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.llm.texts import discard, stored


def components(links: DataFrame) -> DataFrame:
    """The nodes of ``links`` (columns ``a`` and ``b``) with the ``label`` of their component.

    In each round a node joins the neighbour that a hash puts lowest, if that is lower than
    itself; links then lead between what is left. A node that is not lowest among its neighbours
    vanishes, so the number of rounds grows with the logarithm of the nodes.
    """
    edges = stored(links.where("a != b").select("a", "b").distinct())
    labels = stored(edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("label", F.col("node")))
    salt = 0
    while not edges.isEmpty():
        salt += 1

        def rank(column: str, salt: int = salt) -> F.Column:
            return F.struct(F.xxhash64(F.lit(salt), column), F.col(column).alias("node"))

        both = edges.union(edges.select("b", "a"))
        joins = stored(
            both.groupBy("a")
            .agg(F.min(rank("b")).alias("low"))
            .where(F.col("low") < rank("a"))
            .select(F.col("a").alias("label"), F.col("low.node").alias("joins"))
        )
        earlier = (labels, edges, joins)
        labels = stored(labels.join(joins, "label", "left").select("node", F.coalesce("joins", "label").alias("label")))
        for end in ("a", "b"):
            moved = joins.select(F.col("label").alias(end), F.col("joins"))
            rest = "b" if end == "a" else "a"
            edges = edges.join(moved, end, "left").select(F.coalesce("joins", end).alias(end), rest)
        edges = stored(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        discard(*earlier)
    discard(edges)
    return labels
