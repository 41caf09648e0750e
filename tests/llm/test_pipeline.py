"""End-to-end pipeline tests on the landed corpus with injected test cases, and on empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_table_rows,
    with_conflicting_columns,
)
from wardlens.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from wardlens.llm.token_shards import read_token_shards
from wardlens.sources.scratch import materialize_to_parquet


def ids_after_each_stage(spark, docs_df, data_dir):
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize_to_parquet(stage(spark, docs_df, data_dir), name)
        yield Counter(doc_id for (doc_id,) in docs_df.select("doc_id").collect())


def test_stages_drop_injected_rows_and_keep_clean_documents(spark, landed):
    text_by_id = dict(read_table_rows(landed, DOCUMENTS, "doc_id", "text"))
    labels = read_table_rows(landed, LABELS, "doc_id", "quality")
    high_quality_ids = [doc_id for doc_id, quality in labels if quality]
    longest_text = max((text_by_id[doc_id] for doc_id in high_quality_ids), key=len)
    (benchmark_text,), *_ = read_table_rows(landed, BENCHMARK, "text")
    # Synthetic spam, duplicate and benchmark-contaminated documents.
    spam_id, duplicate_id, near_duplicate_id, contaminated_id = range(10**6, 10**6 + 4)
    injected_rows = [
        (spam_id, "BUY!! NOW!! " * 100),
        (duplicate_id, longest_text),
        (duplicate_id, longest_text),
        (near_duplicate_id, f"{longest_text} The end."),
        (contaminated_id, f"{longest_text[:600]} {benchmark_text}"),
    ]
    edge_case_rows = [(None, text) for text in EDGE_CASE_TEXTS]
    injected_df = create_documents_df(
        spark, [(*row, "en", "src0") for row in injected_rows] + edge_case_rows
    )
    docs_df = with_conflicting_columns(DOCUMENTS.read(spark, landed).union(injected_df))

    filtered, deduped, decontaminated, mixed, written = ids_after_each_stage(
        spark, docs_df, landed
    )
    assert spam_id not in filtered and {
        duplicate_id,
        near_duplicate_id,
        contaminated_id,
    } <= set(filtered)
    assert sum(doc_id in filtered for doc_id in high_quality_ids) >= 0.99 * len(
        high_quality_ids
    )
    assert contaminated_id in deduped and not {duplicate_id, near_duplicate_id} & set(
        deduped
    )
    assert contaminated_id not in decontaminated and len(decontaminated) > 0.9 * len(
        deduped
    ) > 0.7 * len(filtered)
    assert set(mixed) < set(decontaminated) and max(mixed.values()) > 1
    assert written == mixed


def test_pipeline_writes_contiguous_sequences_and_matches_cli_output(
    spark, landed, tmp_path
):
    records = sorted(corpus_pipeline.run_pipeline(spark, landed).collect())
    corpus_pipeline.main([landed, str(tmp_path)])
    assert read_token_shards(spark, str(tmp_path), with_ids=False).collect() == records
    offsets = [0, *(record["start"] + record["n_tokens"] for record in records)]
    assert (
        len(records) > 500 and [record["start"] for record in records] == offsets[:-1]
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_every_stage_handles_empty_input(spark, landed, stage):
    assert_same_rows(stage(spark, create_documents_df(spark, []), landed), [])
