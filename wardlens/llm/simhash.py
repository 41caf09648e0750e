"""Near-duplicate detection with SimHash (Charikar, 2002) and bit-sliced comparison.

Fingerprints are deduplicated first, then bucketed by several blocking keys. Each key is a subset of
the bits, chosen so that any two fingerprints within the Hamming radius share a key (Manku, Jain and
Das Sarma, 2007). Skewed buckets are re-bucketed on additional bits, or split into tiles that run in
separate tasks. All pairs in a tile are compared, and each task emits only a spanning forest of its
matches. Connectivity is exact at any scale.
"""

import random
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.llm.bit_slices import find_hamming_pairs
from wardlens.llm.components import connected_components, union_components
from wardlens.llm.frames import document_sort_key, salted_left_join, unique_column_name
from wardlens.llm.tables import DOCUMENTS
from wardlens.llm.workers import make_arrow_udf, utf8
from wardlens.operators.joins import GroupStats
from wardlens.sources.scratch import checkpoint_with_metrics, materialize_to_parquet

SHINGLE_WORDS = 4
RADIUS = 4
# Approximate maximum number of fingerprints on each side of a tile.
TILE_ROWS = 4096

_HASH_SEED = 42
_HASHES_PER_BATCH = 2**14
# More blocks in a key make buckets smaller, but multiply the number of keys.
_MAX_KEY_BLOCKS = 4
_MAX_BUCKET_SPLITS = 32
_MAX_REFINEMENTS = 3


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(DOCUMENTS.read(spark, sf_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Map each row of ``doc_id`` and ``text`` to ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``radius`` are connected. ``component_id`` is the smallest
    id in the connected component, and is null only if all its ids are null. Null, empty and blank
    texts have fingerprint 0 and are matched as usual. Returns one row per input row, including
    duplicates. Other columns are ignored.
    """
    grouped = materialize_to_parquet(
        _assign_components(documents, shingle_words, radius, tile_rows),
        "near-duplicates",
    )
    component_ids = grouped.groupBy("component").agg(
        F.min("document.id").alias("component_id")
    )
    return salted_left_join(grouped, component_ids, "component", "document").select(
        F.col("document.id").alias("doc_id"), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all columns.

    Keeps the row with the smallest id, nulls last. Ties are broken by hashes of the other columns.
    """
    key_col = unique_column_name(documents, "_document")
    row_number_col = unique_column_name(documents, "_copy")
    grouped = _assign_components(documents, shingle_words, radius, tile_rows)
    canonical_keys = grouped.groupBy("component").agg(F.min("document").alias(key_col))
    tiebreak_cols = [
        f"`{name.replace('`', '``')}`" for name in documents.columns if name != "text"
    ]
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.xxhash64(F.struct(*tiebreak_cols).cast("string"))
    )
    # The window and the join share one shuffle only if their key types match exactly.
    document_key = document_sort_key("doc_id", "text").cast(
        canonical_keys.schema[key_col].dataType
    )
    return (
        documents.withColumn(key_col, document_key)
        .withColumn(row_number_col, F.row_number().over(dedup_window))
        .filter(F.col(row_number_col) == 1)
        .join(canonical_keys.select(key_col), key_col)
        .drop(key_col, row_number_col)
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    Only A-Z is lowercased, and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}")
    return make_arrow_udf(lambda data: _compute_simhash(data, shingle_words), "bigint")(
        utf8(text)
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int = RADIUS, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges (``one``, ``other``) transitively connecting fingerprints within ``radius``."""
    if not 0 <= radius < 64:
        raise ValueError(f"The radius must be from 0 to 63 bits, not {radius}")
    distinct, metrics = checkpoint_with_metrics(
        fingerprints.select("fingerprint").distinct(), count="count(*)"
    )
    keys = _keys(build_blocking_masks(metrics["count"], radius, tile_rows))
    bucketed = distinct.select("fingerprint", F.explode(keys).alias("bucket"))
    return (
        _assign_tiles(_refine_large_buckets(bucketed, radius, tile_rows))
        .repartition("tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(
            lambda batches: _find_tile_edges(batches, radius),
            "one bigint, other bigint",
        )
    )


def build_blocking_masks(count: int, radius: int, tile_rows: int) -> list[int]:
    """Build signed bit masks such that fingerprints within ``radius`` match under at least one.

    The bits are split into ``radius + key_blocks`` blocks, and each combination of ``key_blocks``
    blocks is a key. Keys are just long enough that, for ``count`` random fingerprints, a bucket
    fits in one tile.
    """
    for key_blocks in range(1, min(_MAX_KEY_BLOCKS, 64 - radius) + 1):
        num_blocks = radius + key_blocks
        if count / 2 ** (64 // num_blocks * key_blocks) <= tile_rows / 2:
            break
    blocks = [
        2 ** (64 * (i + 1) // num_blocks) - 2 ** (64 * i // num_blocks)
        for i in range(num_blocks)
    ]
    return _to_signed_int64(map(sum, combinations(blocks, key_blocks)))


def _assign_components(
    documents: DataFrame, shingle_words: int, radius: int, tile_rows: int
) -> DataFrame:
    """Return the ``document`` key, ``fingerprint`` and ``component`` label for each row."""
    fingerprints = documents.select(
        document_sort_key("doc_id", "text").alias("document"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize_to_parquet(fingerprints, "simhashes")
    components = connected_components(
        find_near_duplicate_edges(fingerprints, radius, tile_rows)
    )
    labels = components.withColumnRenamed("node", "fingerprint")
    return salted_left_join(fingerprints, labels, "fingerprint", "document").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _keys(masks: Sequence[int], *prefix_cols: str) -> Column:
    masked_bits = (F.col("fingerprint").bitwiseAND(mask) for mask in masks)
    return F.array(
        *(
            F.xxhash64(*prefix_cols, F.lit(n), bits)
            for n, bits in enumerate(masked_bits)
        )
    )


def _to_signed_int64(masks: Iterable[int]) -> list[int]:
    return np.array(list(masks), np.uint64).view(np.int64).tolist()


def _refine_large_buckets(
    bucketed: DataFrame, radius: int, tile_rows: int
) -> DataFrame:
    """Add ``shares``, the number of tile-sized splits that each bucket needs.

    Tiling is quadratic in bucket size, so buckets needing too many splits are first re-bucketed on
    new random blocks of bits. Fingerprints within the radius still match on at least one block.
    """
    for refinement in range(_MAX_REFINEMENTS + 1):
        split_counts = bucketed.groupBy("bucket").agg(
            F.ceil(F.count("*") / tile_rows).alias("shares")
        )
        large_buckets, metrics = checkpoint_with_metrics(
            split_counts.filter("shares > 1"), most="max(shares)"
        )
        if not metrics["most"]:
            return bucketed.withColumn("shares", F.lit(1))
        with_splits = GroupStats(large_buckets, ["bucket"], size="shares").attach_to(
            bucketed, "left"
        )
        if metrics["most"] <= _MAX_BUCKET_SPLITS or refinement == _MAX_REFINEMENTS:
            return with_splits.fillna(1, ["shares"])
        bits = random.Random(refinement).sample([2**bit for bit in range(64)], 64)
        masks = _to_signed_int64(
            sum(bits[block :: radius + 1]) for block in range(radius + 1)
        )
        keys = F.when(F.col("shares") > _MAX_BUCKET_SPLITS, _keys(masks, "bucket"))
        buckets = F.explode(keys.otherwise(F.array("bucket"))).alias("bucket")
        bucketed = materialize_to_parquet(
            with_splits.select("fingerprint", buckets), "buckets"
        )


def _assign_tiles(bucketed: DataFrame) -> DataFrame:
    """Hash-partition each bucket into splits, with a ``tile`` per split and per pair of splits.

    ``side`` is 0 when a split is compared with itself; otherwise -1 or 1 identifies the split.
    """
    split_pairs = bucketed.selectExpr(
        "fingerprint",
        "bucket",
        "pmod(xxhash64(fingerprint), shares) AS own",
        "explode(sequence(0, shares - 1)) AS met",
    )
    return split_pairs.selectExpr(
        "xxhash64(bucket, least(own, met), greatest(own, met)) AS tile",
        "tinyint(sign(own - met)) AS side",
        "fingerprint",
    )


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        tiles, sides, fingerprints = (column.to_numpy() for column in batch.columns)
        tile_boundaries = tiles[1:] != tiles[:-1]
        side_ends = _find_run_ends(tile_boundaries | (sides[1:] != sides[:-1]))
        starts = np.where(sides == 0, np.arange(len(batch)) + 1, side_ends)

        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        unsigned = fingerprints.view(np.uint64)
        for left, right in find_hamming_pairs(
            unsigned, starts, _find_run_ends(tile_boundaries), radius
        ):
            union_components(roots, node_indices[left], node_indices[right])
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"one": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
        )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no tile spans two batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        tiles = combined["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        pending = [combined.slice(last_tile_start)]
        if last_tile_start:
            yield combined.slice(0, last_tile_start)
    yield from pending


def _find_run_ends(boundaries: np.ndarray) -> np.ndarray:
    """Return the exclusive end index of each row's run, given a mask of boundaries between rows."""
    ends = np.append(np.flatnonzero(boundaries), len(boundaries)) + 1
    return np.repeat(ends, np.diff(ends, prepend=0))
