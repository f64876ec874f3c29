"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from macropanel.llm.scratch import stored


CENTRES = 1000


def _least_neighbours(neighbours: DataFrame) -> DataFrame:
    """Per node its smallest neighbour, ``low``, and how many it has."""
    return neighbours.groupBy("node").agg(F.min("other").alias("low"), F.count("*").alias("degree"))


def _with_least(rows: DataFrame, least: DataFrame, count: int) -> DataFrame:
    """``rows`` with ``low`` of their node, where ``count`` links were made into ``least``.

    The neighbours of all nodes are twice the links at most, so fewer than ``CENTRES`` nodes can have more than their
    share of them. These are broadcast and their rows stay where they are; only rows of other nodes are shuffled.
    """
    share = 2 * count / CENTRES
    centres = least.where(F.col("degree") > share).select("node", "low")
    marked = rows.join(F.broadcast(centres), "node", "left")
    others = marked.where("low is null").drop("low").join(least.where(F.col("degree") <= share).select("node", "low"), "node")
    return marked.where("low is not null").unionByName(others)


def _large_star(links: DataFrame, count: int) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    tied = _with_least(both.where("other > node"), _least_neighbours(both), count)
    return tied.select(F.col("other").alias("a"), F.least("node", "low").alias("b"))


def _small_star(links: DataFrame, count: int) -> DataFrame:
    """Tie a node's smaller neighbours, and the node itself, to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).where("node > other")
    least = _least_neighbours(down)
    moved = _with_least(down, least, count).where("other > low").select("other", "low")
    return moved.union(least.select("node", "low")).toDF("a", "b")


def component_roots(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a``, ``b``): the smallest node reachable from it.

    Alternates two star operations until the links stop changing, which takes a number of rounds that grows
    with the logarithm of the component size. Neighbourhoods are reduced to their minimum before they are shuffled, and
    the links of a node with very many stay spread over all tasks. Loops and repeated links are allowed; nulls are ignored.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            return links.toDF("node", "root")
        before = seen
        links = stored(_small_star(_large_star(links, seen[0]), seen[0]).distinct())
