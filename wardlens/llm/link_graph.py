"""Personalised PageRank over a table of links, using only DataFrame operations."""

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.frames import get_shuffle_partitions
from wardlens.operators.joins import GroupStats
from wardlens.sources.scratch import checkpoint_with_metrics

DAMPING = 0.85
MAX_ITERATIONS = 20
TOLERANCE = 1e-4
# Nodes with a higher out-degree are salted to spread their links across several tasks.
LINKS_PER_SALT_BUCKET = 10_000


def personalised_pagerank(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    links_per_share: int = LINKS_PER_SALT_BUCKET,
) -> DataFrame:
    """Compute the ``rank`` of each ``node``: its visit probability in a random walk with restart.

    ``links`` has distinct ``source`` and ``target`` pairs and is read three times; ``seeds`` has a
    ``node`` column. The walk follows a link with probability ``damping``; otherwise, or at a
    dangling node, it restarts at a seed. Ranks sum to 1, and power iteration stops once their L1
    change is below ``tolerance``. Without seeds all ranks are 0.
    """
    ranks, metrics = checkpoint_with_metrics(
        _build_nodes(links, seeds),
        seeds="count_if(is_seed)",
        linking_seeds="count_if(is_seed AND degree > 0)",
    )
    restart_prob = F.col("is_seed").cast("double") / max(metrics["seeds"], 1)
    ranks = ranks.withColumn("rank", restart_prob)
    if not metrics["linking_seeds"]:
        return ranks.select("node", "rank")

    n_salt_buckets = F.ceil(F.col("degree") / links_per_share)
    dangling_mass = 1 - metrics["linking_seeds"] / metrics["seeds"]
    salted_links = _partition_links(links, ranks, n_salt_buckets).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        for _ in range(max_iterations):
            rank = (
                damping * F.col("inflow")
                + (1 - damping + damping * dangling_mass) * restart_prob
            )
            ranks, metrics = checkpoint_with_metrics(
                _with_incoming_rank(ranks, salted_links, n_salt_buckets)
                .withColumn("rank", rank)
                .drop("inflow"),
                change="sum(abs(rank - before))",
                stranded="sum(if(degree = 0, rank, 0))",
            )
            dangling_mass = metrics["stranded"]
            if metrics["change"] < tolerance:
                break
    finally:
        salted_links.unpersist()
    return ranks.select("node", "rank")


def _build_nodes(links: DataFrame, seeds: DataFrame) -> DataFrame:
    endpoints = links.selectExpr(
        "stack(2, source, 1, target, 0) AS (node, degree)", "false AS is_seed"
    )
    occurrences = endpoints.unionByName(
        seeds.selectExpr("node", "0 AS degree", "true AS is_seed")
    )
    return occurrences.groupBy("node").agg(
        F.sum("degree").alias("degree"), F.max("is_seed").alias("is_seed")
    )


def _partition_links(
    links: DataFrame, nodes: DataFrame, n_salt_buckets: Column
) -> DataFrame:
    """Partition links once by source and salt (``share``), so iterations shuffle only ranks."""
    hubs = nodes.select(
        F.col("node").alias("source"), n_salt_buckets.alias("shares")
    ).filter("shares > 1")
    salt = F.pmod(F.xxhash64("target"), F.coalesce("shares", F.lit(1)))
    return (
        GroupStats(hubs, ["source"], size="shares")
        .attach_to(links, "left")
        .select("source", salt.alias("share"), "target")
        .repartition(get_shuffle_partitions(links), "source", "share")
    )


def _with_incoming_rank(
    ranks: DataFrame, salted_links: DataFrame, n_salt_buckets: Column
) -> DataFrame:
    contributions = ranks.filter("degree > 0 AND rank > 0").select(
        F.col("node").alias("source"),
        F.explode(F.sequence(F.lit(0), n_salt_buckets - 1)).alias("share"),
        (F.col("rank") / F.col("degree")).alias("inflow"),
    )
    incoming = salted_links.join(
        contributions.hint("shuffle_hash"), ["source", "share"]
    )
    return (
        ranks.select("node", "degree", "is_seed", "rank", F.lit(0.0).alias("inflow"))
        .unionByName(
            incoming.selectExpr("target AS node", "inflow"), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(
            F.max("degree").alias("degree"),
            F.max("is_seed").alias("is_seed"),
            F.max("rank").alias("before"),
            F.sum("inflow").alias("inflow"),
        )
    )
