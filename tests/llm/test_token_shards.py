"""Test token shard round trips against reference tokenization and bitwise checksums."""

import os
import struct
import sys
import zlib
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_table_rows,
    generate_text,
    with_conflicting_columns,
)
from wardlens.llm.encoding import Encoder
from wardlens.llm.framing import crc32c, frame_records
from wardlens.llm.tables import DOCUMENTS
from wardlens.llm.token_shards import (
    TOKENIZER_FILE,
    read_token_shards,
    token_records,
    write_token_shards,
)


def tokenizer_path(filename=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str(), 2, parse_special_tokens=True)


def reference_token_records(tokenizer, ordered_rows, eos_token_id=0):
    offset = 0
    for doc_id, text in ordered_rows:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            eos_token_id,
        ]
        yield doc_id, offset, len(ids), zlib.crc32(
            struct.pack(f"<{len(ids)}I", *ids)
        ), ids
        offset += len(ids)


def bitwise_crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


def test_corpus_matches_reference_encoding(spark, landed, tokenizer):
    expected = reference_token_records(
        tokenizer, sorted(read_table_rows(landed, DOCUMENTS, "doc_id", "text"))
    )
    assert_same_rows(token_records(spark, landed), [record[:4] for record in expected])


@pytest.mark.parametrize(
    ("name", "end_id"), [(TOKENIZER_FILE, 0), ("word_bpe_49k.json", 70_000)]
)
def test_edge_cases_round_trip_in_order_across_shards(
    spark, configure, tmp_path, name, end_id
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200_000), "a <|endoftext|> b"]
    rows = [
        (-(2**63), "first"),
        *enumerate(texts),
        (50, "twice"),
        (50, "twice"),
        (None, "last"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, reversed(rows)), "start"
    )
    output = write_token_shards(docs_df, str(tmp_path), tokenizer_path(name), end_id)
    assert len(output.read_summary()["shards"]) > 2
    expected = reference_token_records(
        Tokenizer.from_file(tokenizer_path(name)), rows, end_id
    )
    assert read_token_shards(spark, str(tmp_path)).collect() == list(expected)


def test_index_supports_shuffled_reads_and_corruption_is_detected(
    spark, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [(doc_id, generate_text(doc_id, 5)) for doc_id in range(50)]
    output = write_token_shards(create_documents_df(spark, rows), str(tmp_path))
    unshuffled, shuffled, same_seed, other_seed = (
        read_token_shards(spark, str(tmp_path), seed).collect()
        for seed in (None, 1, 1, 2)
    )
    assert (
        unshuffled != shuffled == same_seed != other_seed
        and sorted(shuffled) == unshuffled
    )
    assert min(shuffled[:10])["doc_id"] < 15 and max(shuffled[:10])["doc_id"] > 35

    # Flip one bit to simulate corruption.
    shard_path = min(Path(output.folder).glob("*.tfrecord"))
    data = bytearray(shard_path.read_bytes())
    data[30] ^= 1
    shard_path.write_bytes(data)
    with pytest.raises(PySparkException, match="is damaged"):
        read_token_shards(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    write_token_shards(create_documents_df(spark, []), str(tmp_path))
    assert read_token_shards(spark, str(tmp_path)).collect() == []


TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u1680\u2003\u3000'sé1.日",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=25))
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, fragments):
    text = "".join(fragments)
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode([text.encode()] * 2) == [encoder.pack(expected)] * 2


def test_cache_eviction_preserves_token_ids(tokenizer, landed, monkeypatch):
    monkeypatch.setattr("wardlens.llm.encoding.MAX_REMEMBERED_WORDS", 200)
    small_cache_encoder = Encoder(tokenizer.to_str(), 2, parse_special_tokens=True)
    for (text,) in read_table_rows(landed, DOCUMENTS, "text"):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert small_cache_encoder.encode([text.encode()]) == [
            small_cache_encoder.pack(expected)
        ]


def test_pre_tokenizer_treats_all_isalpha_characters_as_letters(tokenizer):
    letters = "".join(filter(str.isalpha, map(chr, range(sys.maxunicode + 1))))
    assert len(tokenizer.pre_tokenizer.pre_tokenize_str(letters)) == 1


def test_special_tokens_can_be_encoded_as_plain_text(tokenizer):
    encoder = Encoder(tokenizer.to_str(), 2, parse_special_tokens=False)
    assert len(encoder.encode([b"<|endoftext|>"])[0]) > 2


@settings(deadline=None)
@given(st.lists(st.binary(max_size=700), max_size=6))
def test_crc32c_matches_bitwise_reference(messages):
    assert crc32c(messages).tolist() == list(map(bitwise_crc32c, messages))


def test_record_framing_matches_tfrecord_format():
    def masked_crc32c(data):
        checksum = bitwise_crc32c(data)
        return struct.pack(
            "<I", ((checksum >> 15 | checksum << 17) + 0xA282EAD8) % 2**32
        )

    assert crc32c([b"123456789"]).tolist() == [0xE3069283]
    payload = generate_text(1, 9000).encode()
    length = struct.pack("<Q", len(payload))
    assert frame_records([payload]) == length + masked_crc32c(
        length
    ) + payload + masked_crc32c(payload)
