"""Graph helpers shared by clustering jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.session import ensure_checkpoint_dir


def _with_least_neighbour(links: DataFrame) -> DataFrame:
    """Attach to each (node, other) row the least ``other`` of its node.

    A grouped minimum joined back, rather than a window: the minimum is reduced
    before the shuffle and adaptive execution can split a node with many links.
    """
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph; ``edges`` has columns (src, dst).

    Links are rewired towards smaller nodes until every component is a star
    around its least node: first each node's larger neighbours, then its
    smaller ones are attached to the least node it knows. Chains shorten
    geometrically, so the number of rounds grows with the logarithm of the
    longest path; the loop ends when a round changes nothing. Each round is
    checkpointed to the session's checkpoint folder, which cuts the lineage and
    survives lost executors. Rows with a null end are ignored; a link of a node
    to itself makes it a component of its own. Returns (node, component).
    """
    ensure_checkpoint_dir(edges.sparkSession)
    given = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    links = (given.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("other"))
             .distinct().checkpoint())
    alone = links.where(F.col("node") == F.col("other")).select("node")
    links = links.where(F.col("node") != F.col("other"))
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == seen:
            break
        seen = state
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (_with_least_neighbour(both).where(F.col("other") > F.col("node"))
                  .select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct())
        smaller = _with_least_neighbour(larger)
        links = (smaller.select(F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(F.col("other"))
                                .alias("node"), F.col("least").alias("other"))
                 .unionByName(smaller.select("node", F.col("least").alias("other"))).distinct().checkpoint())
    roots = links.select(F.col("other").alias("node")).unionByName(alone).distinct()
    roots = roots.join(links.select("node"), "node", "left_anti")
    return (links.select("node", F.col("other").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))
