"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from brandwise.operators.skew import lookup
from brandwise.sources.scratch import ScratchTable, materialize


def label_components(edges: DataFrame) -> DataFrame:
    """Return (node, label) for each endpoint of the (node, neighbour) edges. The label is a node in its component.

    Each iteration contracts every node into one member of its neighbourhood. Even iterations pick the smallest id,
    which collapses a star in one step. Odd iterations pick the smallest reseeded hash, which shrinks any graph,
    including a long chain, by a constant fraction in expectation (Bögeholz, Brand and Todor, 2020).
    """
    labels = None
    for iteration in count():
        endpoints = array("node", "neighbour")
        candidates = edges.withColumn("label", explode(endpoints)).withColumn(
            "leader", explode(endpoints)
        )
        leader = (
            min_by("leader", xxhash64("leader", lit(iteration)))
            if iteration % 2
            else F.min("leader")
        )
        leaders = materialize(
            candidates.groupBy("label").agg(leader.alias("leader")), "leaders"
        )
        labels = (
            leaders.toDF("node", "label")
            if labels is None
            else _relabel_nodes(labels, leaders, "label")
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, leaders, "node"), leaders, "neighbour"
        )
        remaining = ScratchTable(
            contracted.where(col("node") != col("neighbour")).distinct(), "edges"
        )
        if not remaining.count:
            return labels
        edges = remaining.rows


def _relabel_nodes(df: DataFrame, leaders: DataFrame, node_col: str) -> DataFrame:
    joined = lookup(df, leaders.toDF(node_col, "leader"), node_col, "left")
    return joined.withColumn(node_col, coalesce("leader", node_col)).select(*df.columns)
