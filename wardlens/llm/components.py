"""Connected components: union-find within a task, and graph contraction across a cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.frames import salted_left_join
from wardlens.operators.joins import GroupStats
from wardlens.sources.scratch import materialize_to_parquet
from wardlens.sources.versions import create_empty_dataframe


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union node pairs in place, so ``roots`` maps each node to the smallest in its component."""
    while len(unmerged := np.flatnonzero(roots[src] != roots[dst])):
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` that has a neighbour with a representative node of its ``component``.

    ``edges_df`` has the integer columns ``one`` and ``other``. The graph is contracted iteratively
    (Łącki, Mirrokni and Włodarczyk, 2018): each node merges into the node with the lowest hash
    among itself and its neighbours. Even a path graph shrinks by a constant factor, and fully
    contracted components drop out. Each iteration is materialised. To avoid skew, neither a
    high-degree node's edges nor the nodes sharing a leader are gathered in a single task.
    """
    contractions = []
    while not (
        edges_df := materialize_to_parquet(_deduplicate_edges(edges_df), "links")
    ).isEmpty():
        leaders_df = materialize_to_parquet(
            _select_leaders(edges_df, seed=len(contractions)), "leaders"
        )
        contractions.append(leaders_df.select("node", "component"))
        leader_lookup = GroupStats(leaders_df, ["node"], size="degree")
        for endpoint_col, opposite_col in (("one", "other"), ("other", "one")):
            joined_df = leader_lookup.attach_to(
                edges_df.withColumnRenamed(endpoint_col, "node")
            )
            edges_df = joined_df.select(
                F.col("component").alias(endpoint_col), opposite_col
            )

    labels_df = (
        contractions.pop()
        if contractions
        else create_empty_dataframe(
            edges_df.sparkSession, "node bigint, component bigint"
        )
    )
    for leaders_df in reversed(contractions):
        mapping_df = labels_df.selectExpr("node AS component", "component AS merged")
        labels_df = salted_left_join(
            leaders_df, mapping_df, "component", "node"
        ).selectExpr("node", "coalesce(merged, component) AS component")
    return labels_df


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    canonical_df = edges_df.selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    )
    return canonical_df.filter("one != other").distinct()


def _select_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    candidates_df = edges_df.selectExpr(
        "explode(array(one, other)) AS node",
        f"if(xxhash64({seed}, one) < xxhash64({seed}, other), one, other) AS offer",
    )
    leader = F.expr(f"min_by(offer, xxhash64({seed}, offer))")
    return candidates_df.groupBy("node").agg(
        leader.alias("component"), F.count("*").alias("degree")
    )
