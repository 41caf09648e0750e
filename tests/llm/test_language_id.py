"""Test language identification: held-out accuracy, codebook construction and decoding."""

import random
import zlib
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_table_rows,
    generate_text,
    with_conflicting_columns,
)
from wardlens.llm.language_id import (
    LanguageModel,
    build_codebook,
    identify_languages,
    language_predictions,
    train_language_model,
)
from wardlens.llm.tables import DOCUMENTS

# Synthetic languages, each with its own alphabet.
ALPHABETS = {
    f"l{n:02}": "".join(random.Random(n).sample(ascii_lowercase, 9)) for n in range(11)
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 40, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(20)
    ]
    invalid_rows = [
        (1, None, "null text"),
        (2, "123", "no letter"),
        (3, "no language", None),
    ]
    return train_language_model(
        with_conflicting_columns(create_documents_df(spark, rows + invalid_rows))
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, landed, tmp_path
):
    labels = dict(read_table_rows(landed, DOCUMENTS, "doc_id", "lang"))
    predictions = language_predictions(spark, landed).collect()
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert {row["doc_id"] for row in predictions if row["held_out"]} == held_out_ids
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert np.mean(is_correct) >= 0.98

    corrupted_lang = F.when(F.col("doc_id").isin(held_out_ids), "xx").otherwise(
        F.col("lang")
    )
    corrupted_df = DOCUMENTS.read(spark, landed).withColumns(
        {"lang": corrupted_lang, "source": F.lit("other")}
    )
    corrupted_df.repartition(3).write.parquet(DOCUMENTS.path(str(tmp_path)))
    assert_same_rows(language_predictions(spark, str(tmp_path)), predictions)


def test_identifies_known_languages_and_flags_unknown_as_ambiguous(spark, model):
    assert list(model.languages) == list(ALPHABETS)
    rows = [
        (0, generate_text(99, 30, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
    ]
    docs_df = create_documents_df(spark, [*rows, (1, generate_text(1, 30, "αβγδεζηθ"))])
    *known, unknown = identify_languages(docs_df, model).collect()
    assert all(
        row["lang_pred"] == row["lang"] and not row["ambiguous"] for row in known
    )
    assert unknown["ambiguous"] and unknown["lang_pred"] in ALPHABETS


def test_handles_edge_cases_and_does_not_truncate_long_text(spark, model):
    long_text = generate_text(1, 500, ALPHABETS["l00"]) + generate_text(
        2, 200_000, ALPHABETS["l05"]
    )
    docs_df = create_documents_df(
        spark, [(None, text) for text in [*EDGE_CASE_TEXTS, long_text, long_text]]
    )
    predictions = identify_languages(
        with_conflicting_columns(docs_df, "score"), model
    ).collect()
    undetermined = [i for i, row in enumerate(predictions) if row["lang_pred"] == "und"]
    assert undetermined == [0, 1, 2, 3, 5] and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert [row["lang_pred"] for row in predictions[-2:]] == ["l05", "l05"]


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "só", "pt")], ("pt", 1))]
)
def test_training_on_zero_or_one_language(spark, rows, expected):
    trained_model = train_language_model(create_documents_df(spark, rows))
    predictions_df = identify_languages(
        create_documents_df(spark, [(1, "text")]), trained_model
    )
    assert predictions_df.select("lang_pred", "score").collect() == [expected]
    assert (
        identify_languages(create_documents_df(spark, []), trained_model).collect()
        == []
    )


@pytest.mark.parametrize("count", [2, 3, 4, 5, 6, 8, 9, 100])
def test_codewords_differ_in_at_least_half_their_bits_and_no_bit_is_constant(count):
    codewords = build_codebook(count)
    assert all(
        2 * (left != right).sum() >= len(left)
        for left, right in combinations(codewords, 2)
    )
    assert (abs(codewords.sum(axis=0)) < count).all()


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codebook(4)
    uniform_model = LanguageModel("abcd", codewords, np.full((4, 7), 1 / 7), None)
    for bit in range(7):
        assert (
            uniform_model.decode(
                3 * codewords[2] * np.where(np.arange(7) == bit, -1, 1)
            ).argmax()
            == 2
        )

    unreliable_bits = np.flatnonzero(codewords[2] != codewords[0])[:3]
    margins = 3 * codewords[2]
    reliability = np.full((4, 7), 1 / 7)
    margins[unreliable_bits] *= -1
    reliability[2] = np.where(np.isin(np.arange(7), unreliable_bits), 0.02, 0.235)
    assert uniform_model.decode(margins).argmax() == 0
    assert (
        LanguageModel("abcd", codewords, reliability, None).decode(margins).argmax()
        == 2
    )
