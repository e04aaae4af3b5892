"""Connected components of a graph of links, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyframe.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each round joins every node to the smallest of its neighbours and contracts the links accordingly,
    until none is left, so chains shorten by half or more. Rounds are cut by checkpoints.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a <> b")
    members = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node")).checkpoint()
    while not links.isEmpty():
        both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
        parents = both.groupBy("node").agg(F.least("node", F.min("other")).alias("parent"))
        # A parent may itself have a smaller parent: go there at once.
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        parents = parents.join(above, "parent").select("node", F.col("above").alias("root")).checkpoint()
        members = (members.join(parents, members["component"] == parents["node"], "left")
                   .select(members["node"], F.coalesce("root", "component").alias("component")).checkpoint())
        links = (links.join(parents.toDF("a", "root_a"), "a").join(parents.toDF("b", "root_b"), "b")
                 .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
                 .where("a <> b").distinct().checkpoint())
    return members
