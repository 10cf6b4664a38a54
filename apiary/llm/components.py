"""Connected components of a graph, by spreading the smallest key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apiary.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(key, component) for every end of the edges (a, b); a component is its smallest key.

    Every round takes the smallest component among a node's neighbours, then the component
    of that component, so the number of rounds grows with the logarithm of a path's length.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "component-edges")
    found = stored(both.groupBy(F.col("a").alias("key")).agg(F.least(F.first("a"), F.min("b")).alias("component")), "components")
    while True:
        near = both.join(found, F.col("b") == F.col("key")).groupBy("a").agg(F.min("component").alias("near"))
        step = found.join(near, F.col("key") == F.col("a")).select("key", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        above = found.select(F.col("key").alias("via"), F.col("component").alias("top"))
        step = stored(step.join(above, "via").select("key", "old", F.least("via", "top").alias("component")), "components")
        found = step.select("key", "component")
        if step.where("old <> component").limit(1).count() == 0:
            return found
