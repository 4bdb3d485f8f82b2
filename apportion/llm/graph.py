"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apportion.sources.workspace import ensure_checkpointing


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())


def components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: node, component (its smallest node).

    ``links`` has two columns of one type, a and b, in any direction; repeated links, links
    of a node to itself and nulls do no harm.  Large-star and small-star steps
    alternate: each joins a node's neighbours to the smallest node next to it, until
    every component is a star around its smallest node.  Steps are joins and grouped
    minima, so no task holds the neighbours of a node, and each round is checkpointed.
    """
    ensure_checkpointing(links.sparkSession)
    links = (
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a <> b")
        .distinct()
        .checkpoint()
    )
    before = _state(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = small.union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
