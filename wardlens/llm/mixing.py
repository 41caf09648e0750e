"""Mix sources according to target weights, with a cap on the number of epochs per source.

Uses only DataFrame operations, so it scales to any number of sources. A document's repeat count
depends on its source and a hash of its id, so the mix is independent of row order and partitioning.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.llm.frames import RANDOM_KEY_BOUND, seeded_random_key
from wardlens.llm.tables import DOCUMENTS
from wardlens.operators.joins import GroupStats, null_safe_join
from wardlens.operators.ranking import with_row_number
from wardlens.sources.scratch import (
    checkpoint_with_metrics,
    materialize_to_parquet,
    stored_meanwhile,
)

MAX_EPOCHS = 3
WEIGHT_CYCLE = (1, 2, 3)
SEED = 42


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many words each document contributes, using source weights 1, 2, 3, 1, ..."""
    documents = DOCUMENTS.read(spark, sf_dir)
    return plan_mix(documents, assign_cyclic_weights(documents))


def word_count(text: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    words = F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(words, F.lit(0))


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, in code point order with nulls last."""
    sources = documents.select(F.col("source").cast("string")).distinct()
    numbered = with_row_number(sources, [F.asc_nulls_last("source")], "position")
    cycle_index = ((F.col("position") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", F.get(F.lit(list(cycle)), cycle_index).alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    budget: float | None = None,
    max_epochs: float = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Compute the repeat count for each row of ``doc_id``, ``source`` and ``text``.

    The ``budget`` (default: the corpus size) is split across sources in proportion to ``weights``
    (``source`` and ``weight``). Each target is capped at ``max_epochs`` times the source size, and
    the excess is redistributed by weight until no source exceeds its cap. Every document is
    included once per full epoch. The remainder is sampled in a seeded random order for as long as
    that brings the source closer to its target, so it ends within half a document of the target.

    Returns ``doc_id``, ``size`` (default: ``word_count``), ``source_size``, ``target``,
    ``taken`` (size times repeats), ``repeats`` and ``source``.

    A null source is treated as a regular source. Sources without a positive weight are excluded
    from the mix, and sources of size 0 are included once. Null or negative sizes count as 0. Rows
    with a duplicate id within a source are all counted and get the same repeat count. Other
    columns are ignored.
    """
    doc_sizes = materialize_to_parquet(
        _compute_document_sizes(documents, size, seed), "document-sizes"
    )
    quotas = _compute_quotas(doc_sizes, weights, budget, max_epochs)
    return quotas.attach_to(doc_sizes).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * _repeat_count()).alias("taken"),
        _repeat_count().alias("repeats"),
        "source",
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    budget: float | None = None,
    max_epochs: float = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Replicate each row by its ``plan_mix`` repeat count, preserving all columns."""
    with stored_meanwhile(
        _compute_document_sizes(documents, size, seed), "document-sizes"
    ) as doc_sizes:
        quotas = _compute_quotas(doc_sizes, weights, budget, max_epochs)
    packed = documents.select(F.struct("*").alias("row"), *_source_and_random_key(seed))
    copies = F.array_repeat("row", _repeat_count().cast("int"))
    return quotas.attach_to(packed).select(F.inline(copies))


def allocate_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` to a materialised DataFrame of ``weight`` and ``source_size`` per source.

    Uses water-filling: uncapped sources get ``scale`` times their weight. Each iteration caps the
    sources that have reached their limit and increases ``scale`` to redistribute the remaining
    budget, until no more sources are capped.
    """
    cap = F.when(
        F.col("weight") > 0, F.col("source_size") * float(max_epochs)
    ).otherwise(0.0)
    scale, prev_capped_count = 0.0, -1
    while True:
        is_capped = F.col("weight") * scale >= cap
        capped_count, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", F.least(F.col("weight") * scale, cap))
        scale = max(scale, (budget - capped_size) / uncapped_weight)
        prev_capped_count = capped_count


def _source_and_random_key(seed: int) -> list[Column]:
    fallback_text = F.when(F.isnull("doc_id"), F.col("text"))
    return [
        F.col("source").cast("string"),
        seeded_random_key(seed, "doc_id", fallback_text).alias("draw"),
    ]


def _compute_document_sizes(
    documents: DataFrame, size: Column | None, seed: int
) -> DataFrame:
    size = F.greatest((word_count() if size is None else size).cast("bigint"), F.lit(0))
    return documents.select("doc_id", size.alias("size"), *_source_and_random_key(seed))


def _repeat_count() -> Column:
    return F.expr("epochs + if(draw <= last_draw, 1, 0)")


def _compute_quotas(
    doc_sizes: DataFrame, weights: DataFrame, budget: float | None, max_epochs: float
) -> GroupStats:
    """Compute each source's full ``epochs`` and the ``last_draw`` cutoff for its partial epoch."""
    if max_epochs <= 0 or (budget is not None and budget < 0):
        raise ValueError("The most epochs must be positive and the budget not negative")
    source_sizes = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    weights = weights.groupBy(F.col("source").cast("string").alias("source")).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    weighted = null_safe_join(source_sizes, weights, ["source"], "left").withColumn(
        "weight", F.expr("greatest(nanvl(weight, 0), 0)")
    )
    sources, metrics = checkpoint_with_metrics(
        weighted,
        size="coalesce(sum(source_size), 0)",
        largest="coalesce(max(documents), 1)",
    )
    targets = allocate_source_targets(
        sources, metrics["size"] if budget is None else budget, max_epochs
    )
    epochs = F.expr(
        "if(source_size = 0, sign(weight), floor(target / source_size))"
    ).cast("bigint")
    targets = targets.withColumn("epochs", epochs).withColumn(
        "remainder", F.expr("target - epochs * source_size")
    )
    cutoffs = _find_sampling_cutoffs(
        doc_sizes, targets.filter("remainder > 0"), metrics["largest"]
    )
    quotas = null_safe_join(targets, cutoffs, ["source"], "left")
    return GroupStats(quotas, ["source"], size="documents")


def _find_sampling_cutoffs(
    doc_sizes: DataFrame, targets: DataFrame, max_doc_count: int
) -> DataFrame:
    """Find the ``draw`` at which each source's cumulative size is closest to its remainder.

    To avoid sorting a whole source, sizes are aggregated by ``draw`` range (``band``), and only the
    band that reaches the remainder is searched. Each step handles roughly the square root of the
    source's document count.
    """
    width = RANDOM_KEY_BOUND // (math.isqrt(max_doc_count) + 1)
    banded = doc_sizes.withColumn("band", F.expr(f"draw DIV {width}"))
    bands = _with_preceding_size(banded, "band")
    cutoff_bands = (
        null_safe_join(bands, targets.select("source", "remainder"), ["source"])
        .filter("before < remainder AND remainder <= before + size")
        .selectExpr("source", "band", "remainder - before AS remainder")
    )
    band_stats = GroupStats(cutoff_bands, ["source", "band"], size="remainder")
    documents = _with_preceding_size(
        band_stats.attach_to(banded), "draw", "band", "remainder"
    )
    cutoff_expr = f"max(if(before + size / 2 <= remainder, draw, band * {width} - 1)) AS last_draw"
    return documents.groupBy("source").agg(F.expr(cutoff_expr))


def _with_preceding_size(df: DataFrame, order_col: str, *group_cols: str) -> DataFrame:
    """Sum ``size`` by source and ``order_col``, with the exclusive running total as ``before``."""
    totals = df.groupBy("source", order_col, *group_cols).agg(
        F.sum("size").alias("size")
    )
    running_total = F.sum("size").over(Window.partitionBy("source").orderBy(order_col))
    return totals.withColumn("before", running_total - F.col("size"))
