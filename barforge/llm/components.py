"""Connected components of a large graph of links, as a series of Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from barforge.workspace import Workspace


def _link_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbours and itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return (both.where("b > a").join(least, "a")
                .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return (links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b")))
                 .where("a > b").distinct())


def connected_components(ws: Workspace, links: DataFrame) -> DataFrame:
    """(id, component_id) of every node with a link; the component's smallest id.

    ``links`` holds pairs (a, b) of ids.  Each round moves links toward smaller
    ids and stores them, never more than before, until every node hangs on its
    component's smallest id.  No node's neighbours are gathered in one place.
    """
    links = ws.store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .where("a > b").distinct(), "links")
    while True:
        # Done when each node has one link and no node is both an end and a centre.
        centres = links.select(F.col("b").alias("a")).distinct()
        if links.isEmpty() or (links.join(centres, "a", "left_semi").isEmpty()
                               and links.groupBy("a").count().where("count > 1").isEmpty()):
            break
        links = ws.store(_link_smaller(_link_larger(links)), "links")
    return (links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
                 .unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component_id"))
                                   .distinct()))
