"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewake.llm.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a long, b long) with its component.

    Returns (node, label), label being one node of the component. Each round
    hooks every node to its smallest neighbour and contracts the graph, so the
    edge table shrinks until it is empty; the hooks of all rounds are then
    followed from the last to the first. Nulls and self-loops are ignored.
    """
    live = materialize(_tidy(edges.select("a", "b")), "components")
    hooks: list[DataFrame] = []
    while not live.isEmpty():
        both = live.unionAll(live.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hook = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
        hook = materialize(hook.select("node", F.least("node", "label").alias("label")), "components")
        hooks.append(hook)
        left = hook.select(F.col("node").alias("a"), F.col("label").alias("left"))
        right = hook.select(F.col("node").alias("b"), F.col("label").alias("right"))
        moved = live.join(left, "a").join(right, "b").select(F.col("left").alias("a"), F.col("right").alias("b"))
        live = materialize(_tidy(moved), "components")
    if not hooks:
        return live.select(F.col("a").alias("node"), F.col("b").alias("label"))
    labels = hooks.pop()
    while hooks:
        later = labels.select(F.col("node").alias("label"), F.col("label").alias("last"))
        labels = hooks.pop().join(later, "label", "left").select("node", F.coalesce("last", "label").alias("label"))
    return labels


def _tidy(edges: DataFrame) -> DataFrame:
    """Each undirected edge once, smaller node first, without self-loops."""
    ordered = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return ordered.filter(F.col("a") != F.col("b")).distinct()
