"""Test winnowing against a brute-force implementation and verify its match guarantee."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from wardlens.llm.rolling import ngram_hashes
from wardlens.llm.winnowing import (
    KGRAM_SIZE,
    WINDOW_SIZE,
    compare_texts,
    build_fingerprint_index,
    winnow,
    with_fingerprints,
)


def brute_force_winnowing(text, kgram_size, window_size):
    """Hash each k-gram independently and select the rightmost minimum in each window."""
    size = min(kgram_size, len(text))
    kgrams = (
        [text[pos : pos + size] for pos in range(len(text) - size + 1)] if text else []
    )
    hashes = [
        int(ngram_hashes(kgram, size)[0]) >> window_size.bit_length()
        for kgram in kgrams
    ]
    starts = range(max(len(hashes) - window_size + 1, 1)) if hashes else ()
    windows = (
        reversed(range(len(hashes))[start : start + window_size]) for start in starts
    )
    positions = sorted({min(indices, key=hashes.__getitem__) for indices in windows})
    return [hashes[pos] for pos in positions], positions


@settings(deadline=None)
@given(st.text("ab😀\x00", max_size=80), st.integers(1, 6), st.integers(1, 17))
def test_matches_brute_force_with_frequent_ties(text, kgram_size, window_size):
    actual = tuple(array.tolist() for array in winnow(text, kgram_size, window_size))
    assert actual == brute_force_winnowing(text, kgram_size, window_size)


def test_long_text_preserves_fingerprints_across_chunk_boundaries():
    text = generate_text(1, 3000) + "z" * 9000 + generate_text(2, 500)
    actual = tuple(array.tolist() for array in winnow(text, KGRAM_SIZE, WINDOW_SIZE))
    assert actual == brute_force_winnowing(text, KGRAM_SIZE, WINDOW_SIZE)


@settings(deadline=None)
@given(
    st.text(min_size=50, max_size=50),
    st.lists(st.text(max_size=99), min_size=4, max_size=4),
)
def test_shared_50_character_passage_matches_at_same_relative_offset(passage, padding):
    def get_relative_fingerprints(prefix, suffix):
        hashes, positions = winnow(prefix + passage + suffix, KGRAM_SIZE, WINDOW_SIZE)
        return set(zip(hashes.tolist(), (positions - len(prefix)).tolist()))

    assert any(
        0 <= offset <= 50 - KGRAM_SIZE
        for _, offset in get_relative_fingerprints(*padding[:2])
        & get_relative_fingerprints(*padding[2:])
    )


def test_fingerprints_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(3, 60)),
        (None, generate_text(3, 60)),
    ]
    documents_df = with_conflicting_columns(create_documents_df(spark, rows), "hashes")
    expected = [
        (doc_id, *brute_force_winnowing(text or "", KGRAM_SIZE, WINDOW_SIZE))
        for doc_id, text in rows
    ]
    assert_same_rows(
        with_fingerprints(documents_df).select("doc_id", "hashes", "positions"),
        expected,
    )
    expected_index = [
        (doc_id, *entry)
        for doc_id, *fingerprints in expected
        for entry in zip(*fingerprints)
    ]
    assert_same_rows(build_fingerprint_index(documents_df), expected_index)
    assert with_fingerprints(create_documents_df(spark, [])).collect() == []


def test_similarity_reflects_text_overlap(spark):
    text_a, text_b, text_c = (generate_text(seed, 100_000) for seed in range(3))
    pairs = [
        (text_a, text_a),
        (text_a + text_b, text_a + text_c),
        (text_a, text_b),
        (None, ""),
        ("a", None),
    ]
    pairs_df = spark.createDataFrame(pairs, "text string, other string").coalesce(1)
    scores = compare_texts(pairs_df, ["other"]).select("other_likeness").collect()
    assert [score for (score,) in scores] == [
        1,
        pytest.approx(1 / 3, abs=0.01),
        0,
        1,
        0,
    ]
