"""Connected components of a link table, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlens.session import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (``a``, ``b``) reaches.

    Returns ``node`` and ``root`` for all nodes but the roots themselves. Alternates two
    steps that connect every node to its smallest neighbour, which needs a number of
    rounds that grows with the logarithm of the longest path.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    # Done when no node is both a member and a root, and every member has one root.
    while edges.select("a").unionByName(edges.select(F.col("b").alias("a")).distinct()) \
            .groupBy("a").count().where("count > 1").head(1):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .where("a <> b").distinct()
        edges = stored(edges, "edges")
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = edges.join(least, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
                                              .alias("a"), F.col("low").alias("b")).where("a <> b") \
            .unionByName(least.select("a", F.col("low").alias("b"))).distinct()
        edges = stored(edges, "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
