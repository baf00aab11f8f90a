"""Connected components of a graph held as DataFrames, by smallest labels.

Every vertex starts with its own id as label. In each round it takes the smallest label among
itself and its neighbours, and then that label's own label, so long chains shorten by half or
more. Rounds repeat until no label changes, however many that takes; each is kept with a
reliable checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlake.session import cut_lineage


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component``: the smallest vertex id of each vertex's component.

    ``vertices`` has ``id``; ``edges`` has ``src, dst`` (undirected). A vertex without
    edges is its own component.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = cut_lineage(both.distinct())
    labels = cut_lineage(vertices.select("id", F.col("id").alias("component")).distinct())
    while True:
        offers = both.join(labels.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(F.min("component").alias("offer"))
        near = labels.join(offers, "id", "left").select(
            "id", F.col("component").alias("before"), F.least("component", "offer").alias("component")
        )
        further = near.select(F.col("id").alias("component"), F.col("component").alias("further"))
        moved = cut_lineage(
            near.join(further, "component", "left").select("id", "before", F.least("component", "further").alias("component"))
        )
        labels = moved.select("id", "component")
        if moved.filter("component <> before").isEmpty():
            return labels
