"""Connected groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlex.session import saved


def components(links: DataFrame) -> DataFrame:
    """Connected components of the undirected links ``(a, b)``: ``(node, component)``.

    ``component`` is the smallest node of the component.  Alternates the large-star and
    small-star steps, which turn any graph into stars in a logarithmic number of rounds;
    every round is an aggregate and a join, so no component is gathered in one task.
    """
    stars = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .where("u <> v").distinct())
    state = None
    while True:
        both = stars.union(stars.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(lowest.select("u", "m")).where("u <> v").distinct())
        stars = saved(small)
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        stars.select("v", "v").distinct())
