"""Test generic operators against Python reference implementations on skewed synthetic data."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from wardlens.concurrency import run_concurrently
from wardlens.operators.batches import split_by_range
from wardlens.operators.box_plots import box_stats
from wardlens.operators.distributions import histogram
from wardlens.operators.joins import GroupStats
from wardlens.operators.ranking import desc_with_tiebreakers, top_k, with_running_totals
from wardlens.operators.sketches import heavy_hitters

_random = random.Random(1)
ROWS = [
    (
        row_id,
        _random.choice([None] * 6 + ["a", "a", "b", f"rare {row_id}"]),
        float(value),
    )
    for row_id, value in enumerate(int(_random.paretovariate(1)) for _ in range(300))
]
GROUPS = defaultdict(list)
for _row in sorted(ROWS, key=lambda row: (-row[2], row[0])):
    GROUPS[_row[1]].append(_row)


@pytest.fixture
def rows(spark, either_size):
    return spark.createDataFrame(ROWS, "id bigint, kind string, amount double")


def reference_box_plot_stats(values: list[float]) -> tuple:
    q1, q2, q3 = np.percentile(values, [25, 50, 75]).tolist()
    inliers = [
        value
        for value in values
        if q1 - 1.5 * (q3 - q1) <= value <= q3 + 1.5 * (q3 - q1)
    ]
    return (
        len(values),
        q1,
        q2,
        q3,
        min(inliers),
        max(inliers),
        len(values) - len(inliers),
    )


def test_top_k_per_group(rows):
    actual = top_k(rows, desc_with_tiebreakers("amount", "id"), 5, "rank", by=["kind"])
    expected = [
        (*row, rank)
        for group in GROUPS.values()
        for rank, row in enumerate(group[:5], 1)
    ]
    assert_same_rows(actual, expected)


def test_running_totals(rows):
    totals = {"position": "1", "so_far": "amount"}
    actual = with_running_totals(
        rows, desc_with_tiebreakers("amount", "id"), totals, by=["kind"]
    )
    expected = [
        (*row, position, total)
        for group in GROUPS.values()
        for position, (row, total) in enumerate(
            zip(group, accumulate(r[2] for r in group)), 1
        )
    ]
    assert_same_rows(actual, expected)


def test_box_stats_per_group(rows):
    expected = [
        (kind, *reference_box_plot_stats([row[2] for row in group]))
        for kind, group in GROUPS.items()
    ]
    assert_same_rows(box_stats(rows, "amount", ["kind"], "size"), expected)


def test_box_stats_are_exact_for_large_groups(spark, as_if_huge):
    rng = np.random.default_rng(1)
    groups = {
        "smooth": rng.lognormal(size=60_002),
        "ascending": np.arange(1002.0),
        "tied": rng.integers(0, 5, 20_000) * 1.0,
        "gap at the median": np.concatenate([rng.random(5000), rng.random(5000) + 1e6]),
        "constant": np.zeros(3000),
    }
    kinds = [kind for kind, amounts in groups.items() for _ in amounts]
    amounts = np.concatenate(list(groups.values()))
    df = spark.createDataFrame(
        pa.table({"id": range(len(kinds)), "kind": kinds, "x": amounts})
    )
    with_duplicates = df.union(df.filter("x > 3"))
    expected = [
        (kind, *reference_box_plot_stats(amounts.tolist()))
        for kind, amounts in groups.items()
    ]
    assert_same_rows(
        box_stats(with_duplicates, "x", ["kind"], "size", ["kind", "id"]), expected
    )


def test_box_stats_raises_when_quartile_is_outside_band(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr("wardlens.operators.box_plots.BAND", 0)
    with pytest.raises(Exception, match="missed its band"):
        box_stats(spark.range(10_000), "id", [], "size").collect()


def test_box_stats_and_histogram_without_grouping(rows):
    amounts = [row[2] for row in ROWS]
    assert_same_rows(
        box_stats(rows, "amount", [], "size"), [reference_box_plot_stats(amounts)]
    )
    counts, edges = (array.tolist() for array in np.histogram(amounts, 7))
    bins = zip(range(7), edges, edges[1:], counts)
    assert_same_rows(histogram(rows, "amount", [], "size", 7), bins)


def test_group_stats_are_joined_to_every_row_in_group(spark, rows):
    sizes = {kind: len(GROUPS[kind]) for kind in (None, "a")}
    stats = spark.createDataFrame(sizes.items(), "kind string, size bigint")
    joined = GroupStats(stats, ["kind"], "size").attach_to(rows, "left")
    assert_same_rows(joined, [(*row, sizes.get(row[1])) for row in ROWS])


def test_top_k_rejects_zero_limit(spark):
    with pytest.raises(ValueError, match="at least one"):
        top_k(spark.range(1), ["id"], 0, "rank")


def test_split_by_range_assigns_each_row_to_one_batch(spark):
    ids = [-(2**63), -5, 0, 0, 7, 2**63 - 1]
    batches = split_by_range(
        spark.createDataFrame([(i,) for i in ids], "id bigint"), "id"
    )
    assert len(batches) == 3
    assert sorted(row.id for batch in batches for row in batch.collect()) == ids


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = """CASE WHEN id % 3 = 0 THEN 'a third' WHEN id % 600 IN (1, 2, 4) THEN 'just enough'
        WHEN id % 600 IN (5, 7) THEN 'too few' ELSE string(id) END AS name"""
    df = spark.range(600_000, numPartitions=5).selectExpr(name_expr)
    actual = {row.name: row for row in heavy_hitters(df, "name", 0.005).collect()}
    expected = {"a third": 200_000, "just enough": 3000}
    assert actual.keys() == expected.keys()
    assert all(
        abs(row.estimate - expected[name]) <= 300 for name, row in actual.items()
    )
    assert {row.total for row in actual.values()} == {600_000}


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(10).count())]
        )
    assert results == [10]
