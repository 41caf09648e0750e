"""Test benchmark decontamination against a brute-force search. All items are synthetic."""

import hashlib
import re

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_table_rows,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from wardlens.llm.decontamination import (
    benchmark_contamination,
    drop_contaminated,
    find_contamination,
)
from wardlens.llm.tables import BENCHMARK, DOCUMENTS

QUESTION = generate_text(1, 14)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (2, "Où est-il?"),
    (3, None),
    (4, " ... "),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"😀 {QUESTION.upper().replace(' ', ', ')}!",
    " ".join(QUESTION.split()[:9]),
    " ".join(QUESTION.split()[2:12]),
    "x" + " ".join(QUESTION.split()[:10]),
    "où est il où EST il — OÙ est il",
    f"{generate_text(2, 200_000)} {QUESTION}",
]


def tokenize_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_contamination(docs, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                str(item_id)
            )
    for doc_id, text in docs:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids)


@pytest.fixture
def items(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, BENCHMARK.schema).coalesce(1)


def test_corpus_matches_brute_force(spark, landed):
    docs = read_table_rows(landed, DOCUMENTS, "doc_id", "text")
    matches = brute_force_contamination(
        docs, read_table_rows(landed, BENCHMARK, "item_id", "text")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in matches
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_contamination(spark, landed).drop("spans"), expected)


@pytest.mark.parametrize("max_window_bytes", [2**20, 250])
def test_edge_cases_match_brute_force_with_one_or_more_automata(
    spark, items, max_window_bytes
):
    rows = [*enumerate(TEXTS), (None, QUESTION), (None, QUESTION)]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows), "n_hit")
    result_df = find_contamination(docs_df, items, max_window_bytes=max_window_bytes)
    assert result_df.columns == [*docs_df.columns, "n_words", "items", "spans"]
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "items"),
        brute_force_contamination(rows, BENCHMARK_ITEMS),
    )


def test_span_offsets_refer_to_original_text(spark, items):
    text = f"Ünï 😀 -- où...EST\n\nil?  and then ({QUESTION.title()})"
    (spans,) = (
        find_contamination(create_documents_df(spark, [(1, text)]), items)
        .select("spans")
        .first()
    )
    passages = [text[span["start"] : span["end"]] for span in spans]
    assert passages == ["où...EST\n\nil", QUESTION.title()]
    assert [(span["first_word"], span["words"]) for span in spans] == [(2, 3), (7, 14)]


def test_question_and_answer_columns_are_matched_separately(spark):
    item = (None, "why so", "just because")
    benchmark_df = spark.createDataFrame([item], "item_id int, q string, a string")
    docs_df = create_documents_df(spark, [(1, "well, just because"), (2, "so just")])
    result_df = find_contamination(docs_df, benchmark_df, ["q", "a"]).select(
        "doc_id", "items"
    )
    assert_same_rows(result_df, [(1, ["null"]), (2, [])])


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark, items):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(1, QUESTION), (2, None), (3, "a"), (3, "a")])
    )
    clean_df = drop_contaminated(docs_df, items)
    assert_same_rows(clean_df, docs_df.filter("doc_id > 1").collect())
    assert "Exchange" not in get_executed_plan(clean_df)


def test_empty_tables(spark, items):
    assert find_contamination(create_documents_df(spark, []), items).collect() == []
    result_df = find_contamination(
        create_documents_df(spark, [(1, "two words")]), items.limit(0)
    )
    assert result_df.select("n_words", "n_hit").collect() == [(2, 0)]
