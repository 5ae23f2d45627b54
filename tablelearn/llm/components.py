"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of the links (a, b) but the smallest of its component, which names it.

    Every node hands its larger neighbours, and then all of them, to the smallest one it knows, until only stars are
    left; this takes few rounds also for long chains. Minimums are formed before rows move, so a node with very many
    links is no obstacle. Links of a node with itself, repeated links and links with a null are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    stars = (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        stars = small.where("a != b").distinct().checkpoint()
