"""Test line deduplication against a brute-force comparison with all earlier lines."""

import random

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_table_rows,
    generate_text,
    with_conflicting_columns,
)
from wardlens.llm.line_dedup import (
    deduplicated_lines,
    drop_duplicate_lines,
    is_within_edit_distance,
)
from wardlens.llm.rolling import ngram_hashes
from wardlens.llm.tables import DOCUMENTS

RESULT_COLUMNS = ("doc_id", "n_lines", "n_removed", "text")


def brute_force_line_dedup(rows, max_edits):
    """Deduplicate lines by comparing each with all earlier lines within ``max_edits`` in length."""
    seen_by_length = {}
    for doc_id, text in sorted(rows):
        lines = [] if text is None else text.split("\n")
        kept_lines = []
        for line in lines:
            lengths = range(len(line) - max_edits, len(line) + max_edits + 1)
            candidates = (
                other for length in lengths for other in seen_by_length.get(length, ())
            )
            is_blank = not line.strip(" \t\r\x0b\x0c")
            if is_blank or not any(
                is_within_edit_distance(line, other, max_edits) for other in candidates
            ):
                kept_lines.append(line)
            if not is_blank:
                seen_by_length.setdefault(len(line), set()).add(line)
        yield doc_id, len(lines), len(lines) - len(kept_lines), text and "\n".join(
            kept_lines
        )


@settings(deadline=None)
@given(st.text("abc", max_size=7), st.text("abc", max_size=7), st.integers(0, 3))
def test_edit_distance_check_matches_levenshtein(left, right, max_edits):
    (distance,) = duckdb.execute("SELECT levenshtein(?, ?)", [left, right]).fetchone()
    assert is_within_edit_distance(left, right, max_edits) == (distance <= max_edits)


def test_corpus_matches_brute_force(spark, landed):
    expected = brute_force_line_dedup(
        read_table_rows(landed, DOCUMENTS, "doc_id", "text"), 1
    )
    assert_same_rows(deduplicated_lines(spark, landed), expected)


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_random_edits_match_brute_force(spark, as_if_huge, edits):
    rng = random.Random(edits)

    def apply_random_edits(line):
        for _ in range(rng.randint(0, edits + 1)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", "a", "😀"])
                + line[pos + rng.randint(0, 1) :]
            )
        return line

    originals = [
        "".join(rng.choices("aabcdé ", k=rng.randint(1, 17))) for _ in range(150)
    ]
    lines = originals + [apply_random_edits(line) for line in originals * 2]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start::40]) for start in range(40)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    deduped_df = drop_duplicate_lines(create_documents_df(spark, rows), edits)
    assert_same_rows(
        deduped_df.select(*RESULT_COLUMNS), brute_force_line_dedup(rows, edits)
    )


def test_handles_long_lines_duplicate_rows_and_null_ids(spark):
    long_line = generate_text(1, 50_000)
    repeated_chars = "=" * 100_000
    rows = [
        (None, "Shared footer.\nUnnamed"),
        (2, f"{long_line[:999]}#{long_line[1000:]}\n\nOwn words\n{repeated_chars}-"),
        (1, f"{long_line}\nShared footer\n{repeated_chars}"),
        (3, "Twice over\nTwice over"),
        (3, "Twice over\nTwice over"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows), "n_lines")
    deduped_df = drop_duplicate_lines(docs_df)
    assert deduped_df.columns == [*docs_df.columns, "n_removed"]
    expected = [
        (None, 2, 1, "Unnamed"),
        (2, 4, 2, "\nOwn words"),
        (1, 3, 0, rows[2][1]),
    ]
    assert_same_rows(
        deduped_df.select(*RESULT_COLUMNS), expected + [(3, 2, 1, "Twice over")] * 2
    )


def test_hash_collisions_are_resolved_by_edit_distance(spark):
    """A Thue-Morse word and its complement have the same polynomial hash for any base."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    complement = word.translate({97: "b", 98: "a"})
    prefix = generate_text(1, 500)
    assert ngram_hashes(word, 2048) == ngram_hashes(complement, 2048)
    deduped_df = drop_duplicate_lines(
        create_documents_df(spark, [(1, prefix + word), (2, prefix + complement)])
    )
    assert_same_rows(deduped_df.select("doc_id", "n_removed"), [(1, 0), (2, 0)])


def test_lines_with_common_prefix_are_not_shuffled_by_prefix(
    spark, configure, plans_run_by
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        (n, f"This page was written by {generate_text(n // 2, 9)[:20]}{n % 2}")
        for n in range(200)
    ]
    results = []
    plans = plans_run_by(
        lambda: results.append(drop_duplicate_lines(create_documents_df(spark, rows)))
    )
    (join_plan,) = (
        plan for plan in plans if "Left keys [2]: [coalesce(segment" in plan
    )
    assert "BroadcastHashJoin" in join_plan and "SortMergeJoin" not in join_plan
    assert_same_rows(
        results[0].select(*RESULT_COLUMNS), brute_force_line_dedup(rows, 1)
    )


def test_empty_input(spark):
    assert drop_duplicate_lines(create_documents_df(spark, [])).collect() == []
