"""Groups of linked items: inside one task, and over the whole cluster."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import written


class Groups:
    """Groups of the rows of one task.  Every row ends with one hub, so a group of
    n rows leaves the task as n links and not as n²."""

    def __init__(self, rows: int):
        self.hub = np.arange(rows)

    def join(self, row: int, others: np.ndarray) -> None:
        hubs = np.unique(self.hub[np.append(others, row)])
        if hubs.size > 1:
            self.hub[np.isin(self.hub, hubs)] = hubs[0]

    def join_pairs(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join row ``a[i]`` with row ``b[i]`` for every i.  For groups built by this alone."""
        while True:
            low, high = np.minimum(self.hub[a], self.hub[b]), np.maximum(self.hub[a], self.hub[b])
            apart = low < high
            if not apart.any():
                return
            np.minimum.at(self.hub, high[apart], low[apart])
            while (self.hub[self.hub] != self.hub).any():
                self.hub = self.hub[self.hub]


def connected(links: DataFrame) -> DataFrame:
    """Connected components of the pairs in ``links`` (columns ``a``, ``b``).

    Returns one row per item that has a link to another: ``item`` and ``root``, some
    item of its group.  Each round every item moves to the neighbour with the least
    pseudo-random rank and links between the same two items merge, which removes a
    constant share of the items on average, whatever the shape of the groups.  Every
    round's tables are written to the shared folder.
    """
    def tidy(df: DataFrame) -> DataFrame:
        return written(df.filter(F.col("a") != F.col("b")).distinct(), "links")

    moves = []
    links = tidy(links.select("a", "b"))
    while not links.isEmpty():
        # A rank that holds for two rounds: a star finds its least leaf, then gathers there.
        rank = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(len(moves) // 2)).alias("rank"), F.col(c).alias("item"))
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min(rank("b")).alias("best"))
        move = written(nearest.select(F.col("a").alias("item"), F.least("best", rank("a"))["item"].alias("root")), "moves")
        moves.append(move)
        for end, other in (("a", "b"), ("b", "a")):
            links = (links.join(move.withColumnRenamed("item", end), end)
                     .select(F.col("root").alias(end), other))
        links = tidy(links.select("a", "b"))
    if not moves:
        return links.select(F.col("a").alias("item"), F.col("b").alias("root"))

    def follow(later: DataFrame, move: DataFrame) -> DataFrame:
        later = later.select(F.col("item").alias("root"), F.col("root").alias("next"))
        return written(move.join(later, "root", "left").select("item", F.coalesce("next", "root").alias("root")), "groups")

    return reduce(follow, reversed(moves[:-1]), moves[-1])


def judge(classes: DataFrame, compared: DataFrame) -> DataFrame:
    """Links and group of each class of equal items.

    ``classes`` has ``key``, ``class_id`` (the least id) and ``copies``; ``compared``
    has links ``a`` to ``b`` that hold the groups together, and the ``n_links`` that
    each row adds to the class ``a``.  Returns ``key``, ``class_id``, ``n_links`` (other
    items linked with each item, copies included) and ``group_id``.
    """
    counts = compared.groupBy("a").agg(F.sum("n_links").alias("linked")).withColumnRenamed("a", "key")
    roots = connected(compared).withColumnRenamed("item", "key")
    judged = written(classes.select("key", "class_id", "copies").join(counts, "key", "left").join(roots, "key", "left")
                     .withColumn("root", F.coalesce("root", "key")), "judged")
    least = written(judged.groupBy("root").agg(F.min("class_id").alias("group_id")), "least")
    return written(judged.join(least, "root").select(
        "key", "class_id", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), "group_id"), "judged")
