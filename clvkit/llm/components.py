"""Connected components of links that do not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvkit.llm.tables import written


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: columns ``node``, ``component``.

    ``links`` has columns ``a`` and ``b``.  Alternates two star steps until nothing
    changes: first every larger neighbour, then every smaller one, is linked to the
    smallest node nearby.  Nodes with very many links are only ever aggregated and
    joined, never gathered.  Links of a node to itself and null ends are ignored.
    """
    edges = written(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct(),
        "links",
    )
    state, before = _state(edges), None
    while state != before:
        both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        large = (
            both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        ).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (
            large.join(low, "u")
            .select(F.explode(F.array(F.struct("v", "low"), F.struct(F.col("u").alias("v"), "low"))).alias("e"))
            .select(F.col("e.v").alias("u"), F.col("e.low").alias("v"))
            .where("u <> v")
            .distinct()
        )
        edges = written(small, "links")
        before, state = state, _state(edges)
    found = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return found.union(edges.select("v", "v").distinct())
