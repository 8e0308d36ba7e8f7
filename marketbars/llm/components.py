"""Connected components of a graph given as links, by repeated joins and aggregations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F


def forest_roots(nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``nodes`` positions, the smallest position reachable by the links ``left[i] - right[i]``."""
    root = np.arange(nodes)
    while len(left):
        low, high = np.minimum(root[left], root[right]), np.maximum(root[left], root[right])
        open_links = low != high
        left, right = left[open_links], right[open_links]
        np.minimum.at(root, high[open_links], low[open_links])
        while (root[root] != root).any():
            root = root[root]
    return root


def _to_smallest(links: DataFrame, with_self: bool) -> DataFrame:
    """``(a, b, m)``: each link with the smallest neighbour of ``a``, or ``a`` itself if that may be smaller.

    The minima are written before the join, so that adaptive execution can
    split the links of a node that holds many of them.
    """
    least = F.min("b")
    minima = links.groupBy("a").agg((F.least("a", least) if with_self else least).alias("m")).checkpoint()
    return links.join(minima, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``: the smallest node reachable from it.

    ``links`` has two columns of one type that orders; direction, repeats and
    links of a node with itself do not matter, and links with a null are
    ignored. Alternates two steps until each component is a star around its
    smallest node: link larger neighbours to the smallest one, then the
    smaller ones. The number of steps grows with the logarithm of the longest
    path. Every state is written to the checkpoint folder.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    nodes = links.select(a.alias("a"), b.alias("b")).where("a is not null and b is not null")
    alone = nodes.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
    state = nodes.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    mark = _mark(state)
    while mark[0]:
        both = state.union(state.select("b", "a")).checkpoint()
        large = _to_smallest(both, with_self=True).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct().checkpoint()
        small = _to_smallest(large, with_self=False)
        hung = F.array(F.struct(F.col("a").alias("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
        state = small.select(F.explode(hung).alias("x")).select("x.*").where("a != b").distinct().checkpoint()
        if mark == (mark := _mark(state)):
            break
    stars = state.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = state.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return stars.union(centres).union(alone).groupBy("node").agg(F.min("component").alias("component"))


def _mark(state: DataFrame) -> tuple:
    """Number of links and a sum of their hashes: equal only if nothing has changed."""
    return tuple(state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
