"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetiq.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge, by alternating large-star and small-star.

    ``edges`` has the integer columns ``a`` and ``b``. Edges with a null end and loops are
    ignored, repeated edges count once. Returns ``node`` and ``component``, the smallest node
    that can be reached; an empty graph gives no rows.

    Large-star links the larger neighbours of each node to the smallest of its neighbourhood,
    small-star does so with the smaller ones, until every component is a star around its
    smallest node. A hub's edges are never gathered in one place: minima are combined before
    the shuffle, and the join that hands them back can be split where a key is hot.
    """
    links = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    before = _digest(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low"))
        large = (
            both.join(lowest, "u")
            .where("v > u")
            .select(F.col("v").alias("u"), F.least("low", "u").alias("v"))
        )
        large = stored(large.distinct(), "large-star")
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (
            large.join(lowest, "u")
            .select("low", F.explode(F.array("u", "v")).alias("u"))
            .select("u", F.col("low").alias("v"))
            .where("u <> v")
        )
        links = stored(small.distinct(), "small-star")
        after = _digest(links)
        if after == before:
            break
        before = after
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _digest(links: DataFrame) -> tuple[int, int | None]:
    """Two values that stay the same only while the edges do."""
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    return row[0], row[1]
