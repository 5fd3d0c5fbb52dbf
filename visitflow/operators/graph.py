"""Connected components of a link table, in few rounds also on long chains.

Each round rewires every node to the smallest neighbour it knows (first over
all neighbours, then over the smaller ones), so distances shrink fast and the
links end as stars around the smallest node of each component. Rounds run
until nothing changes; there is no cap. Links live in Spark throughout: the
driver sees a row count and a checksum per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.session import shared_dir


def _star_to_larger(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest node next to it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return both.where(F.col("b") > F.col("a")).join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _star_to_smaller(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them. Links run from larger to smaller."""
    smallest = links.groupBy("a").agg(F.min("b").alias("root"))
    moved = links.join(smallest, "a").where(F.col("b") != F.col("root")).select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("root").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected links in the first two columns of ``links``.

    Returns ``node, component`` for every node that is linked to another one,
    where ``component`` is the smallest node reachable. Self links and links
    with a null end say nothing and are skipped; repeated links count once.
    """
    shared_dir(links.sparkSession)
    first, second = (F.col(f"`{c}`") for c in links.columns[:2])
    stars = (
        links.where(first != second)
        .select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
        .distinct()
        .checkpoint(eager=True)
    )
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
        stars = _star_to_smaller(_star_to_larger(stars)).checkpoint(eager=True)
