"""Connected components of a link table, computed in distributed rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.storage import store


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("low"))
    return both.where("b > a").join(low.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(low.hint("merge"), "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(
        low.select("a", F.col("low").alias("b"))).distinct()


def component_labels(pairs: DataFrame) -> DataFrame:
    """Every linked node with the smallest node of its component: ``node``, ``label``.

    ``pairs`` has columns ``a`` and ``b``. Each round rewires links towards
    the smallest node in sight and is stored in the shared folder, so that a lost
    executor costs one round at most; it ends when a round changes nothing,
    after about as many rounds as the logarithm of the longest chain.
    """
    links = store(pairs.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("label")).unionAll(
                links.select(F.col("b").alias("node"), F.col("b").alias("label"))).distinct()
        before = state
        links = store(_small_star(_large_star(links)))
