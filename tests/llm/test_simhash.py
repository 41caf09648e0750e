"""Test SimHash fingerprints, edges and duplicate groups against an all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_table_rows,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from wardlens.llm.bit_slices import find_hamming_pairs
from wardlens.llm.components import connected_components
from wardlens.llm.simhash import (
    drop_near_duplicates,
    build_blocking_masks,
    near_duplicate_groups,
    find_near_duplicate_edges,
    simhash_components,
)
from wardlens.llm.tables import DOCUMENTS


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - 3, 1)) if words else ()
    hashes = [
        xxhash.xxh64(" ".join(words[i : i + 4]), seed=42).intdigest() for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def reference_hamming_components(fingerprints, radius=4):
    pairs = combinations(set(fingerprints), 2)
    return reference_components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius],
    )


def brute_force_duplicate_groups(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = reference_hamming_components([fp for _, fp in fingerprints])
    for doc_id, fp in fingerprints:
        ids = [
            other_id
            for other_id, other_fp in fingerprints
            if other_fp in components[fp] and other_id is not None
        ]
        yield doc_id, f"{fp:016x}", min(ids, default=None)


def collect_components(components_df):
    nodes_by_component = {}
    for node, component in components_df.collect():
        nodes_by_component.setdefault(component, set()).add(node)
    return set(map(frozenset, nodes_by_component.values()))


def generate_clustered_fingerprints(count, seed=1):
    """Generate fingerprints, most within a few bits of one of three cluster centres."""
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    bit_flips = (
        rng.sample(range(64), rng.choice([1, 2, 3, 4, 5, 30])) for _ in range(count)
    )
    fingerprints = [
        rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    ]
    return np.array(fingerprints, np.uint64)


def test_corpus_matches_brute_force(spark, landed):
    expected = brute_force_duplicate_groups(
        read_table_rows(landed, DOCUMENTS, "doc_id", "text")
    )
    assert_same_rows(simhash_components(spark, landed), expected)


def test_edge_cases_match_brute_force(spark):
    long_text = generate_text(1, 70_000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, f"{long_text} more", "WORD"]),
        (4, "word"),
        (None, "alone"),
    ]
    groups = near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    actual = [
        (doc_id, f"{fp % 2**64:016x}", canonical_id)
        for doc_id, fp, canonical_id in groups
    ]
    assert_same_rows(actual, brute_force_duplicate_groups(rows))


def test_keeps_one_complete_row_per_duplicate_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 2000) for seed in range(3))
    rows = [
        (5, text_a),
        (2, f"{text_a} end", "en"),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (7, text_c),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, (None, "x"), (8, None), (9, "")])
    )
    expected = [rows[1], (7, text_b), (7, text_c), (None, "x"), (8, None)]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df,
        with_conflicting_columns(create_documents_df(spark, expected)).collect(),
    )


def test_drop_near_duplicates_shuffles_texts_once(spark, as_if_huge):
    plan = get_executed_plan(
        drop_near_duplicates(create_documents_df(spark, [(1, "one"), (2, "two")]))
    )
    plan_above_scan = plan.partition("Scan ExistingRDD[doc_id")[0]
    assert plan_above_scan.count("Exchange") == 1


def test_empty_input(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 63])
def test_find_hamming_pairs_matches_brute_force(radius):
    fingerprints = generate_clustered_fingerprints(1500)
    rng = np.random.default_rng(radius)
    starts = rng.integers(0, 700, len(fingerprints))
    ends = rng.integers(600, 1501, len(fingerprints))
    batches = find_hamming_pairs(fingerprints, starts, ends, radius)
    actual = [
        pair for left, right in batches for pair in zip(left.tolist(), right.tolist())
    ]
    indices = np.arange(len(fingerprints))
    in_range = (starts[:, None] <= indices) & (indices < ends[:, None])
    within_radius = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    assert sorted(actual) == list(
        map(tuple, np.argwhere(in_range & within_radius).tolist())
    )


@pytest.mark.parametrize("count", [10**3, 10**8, 10**10, 10**12])
def test_fingerprints_four_bits_apart_share_a_blocking_key(count):
    masks = build_blocking_masks(count, 4, 4096)
    rng = random.Random(count)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not flipped_bits & mask for mask in masks)


@pytest.mark.parametrize("tile_rows", [4096, 40, 4])
def test_oversized_buckets_preserve_connected_components(
    spark, configure, as_if_huge, tile_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    fingerprints = generate_clustered_fingerprints(900).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint bigint"
    ).coalesce(2)
    components_df = connected_components(
        find_near_duplicate_edges(fingerprints_df, tile_rows=tile_rows)
    )
    expected = {
        group
        for group in reference_hamming_components(fingerprints).values()
        if len(group) > 1
    }
    assert collect_components(components_df) == expected


def test_skewed_bucket_is_rebucketed(spark, plans_run_by):
    """A third of the random fingerprints share their low 13 bits; a tenth have a near duplicate."""
    base_df = spark.range(30_000).selectExpr(
        "id", "xxhash64(id) << if(id % 3 = 0, 13, 0) AS bits"
    )
    near_duplicates_df = base_df.filter("id % 10 = 0").selectExpr(
        f"bits ^ {2**20 + 2**30 + 2**40 + 2**60}"
    )
    fingerprints_df = (
        base_df.select("bits").union(near_duplicates_df).toDF("fingerprint")
    )
    edges = []
    plans = plans_run_by(
        lambda: edges.extend(
            find_near_duplicate_edges(fingerprints_df, tile_rows=64).collect()
        )
    )
    assert any("/buckets-" in plan for plan in plans)
    assert len(set(edges)) == 3000


def test_connected_components_handles_chain_and_star_graphs(spark, either_size):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, -n) for n in range(1, 200)]
        + [(5000, 5000)]
    )
    edges_df = spark.createDataFrame(edges * 2, "one bigint, other bigint").coalesce(2)
    expected = {frozenset(range(301)), frozenset([1000, *range(-199, 0)])}
    assert collect_components(connected_components(edges_df)) == expected
