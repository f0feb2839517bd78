"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node of ``links`` (columns ``a``, ``b``).

    Every round hangs each node's larger neighbours, then its smaller ones, on the smallest node it knows.
    A long chain thus halves from round to round instead of moving one step. Links are kept in tables of
    the work folder between rounds, and the loop ends when a round changes nothing. Nodes that only link
    to themselves, and nulls, are left out.
    """
    spark = links.sparkSession
    stars = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        spark, "links",
    )
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % 1_000_000_007)).first()
        if state == seen:
            return stars
        seen = state
        both = stars.union(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        large = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        large = large.distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        stars = materialize(small.union(lowest).distinct(), spark, "links")
