"""Store a tokenised corpus as binary shards that support streaming and random access for training.

Shard ``tokens-N.tfrecord`` holds one checksummed record per document (see ``framing``). A payload
contains the document id as int64, a 16-bit flag that is 0 if the id is null, the bytes per token id
as uint16, and the token ids. The sidecar ``tokens-N.index`` has three int64 values per record: its
offset, its length, and the number of preceding tokens in the shard. All numbers are little-endian.
The output summary lists the shards in order.
"""

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.encoding import Encoder, bytes_per_token_id
from wardlens.llm.frames import seeded_random_key
from wardlens.llm.framing import FRAME_OVERHEAD_BYTES, frame_records, unframe_records
from wardlens.llm.tables import DOCUMENTS
from wardlens.llm.workers import broadcast_cached_factory, utf8
from wardlens.sources.filesystem import Location
from wardlens.sources.scratch import new_scratch_path
from wardlens.sources.task_files import create, open_file
from wardlens.sources.versions import Version, VersionedFolder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0

_PAYLOAD_HEADER_FORMAT = "<qHH"
_INDEX_ENTRY_FORMAT = "<3q"
_INDEX_SCHEMA = "shard bigint, offset bigint, length bigint, start bigint"
_SEQUENCES_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
_BYTES_PER_BATCH = 1024**2
_MAX_OPEN_SHARDS = 128


def token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token shards and read back the metadata for each record."""
    return export_tokens(
        DOCUMENTS.read(spark, sf_dir), new_scratch_path(spark, "tokens")
    )


def export_tokens(
    documents: DataFrame, output_folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Write token shards and read them back with ``read_token_shards``, omitting the token ids."""
    write_token_shards(documents, output_folder, tokenizer_path)
    return read_token_shards(documents.sparkSession, output_folder, with_ids=False)


def write_token_shards(
    documents: DataFrame,
    output_folder: str,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    parse_special_tokens: bool = True,
) -> Version:
    """Tokenise each ``text``, append ``end_id`` and publish the records in ``doc_id`` order.

    ``tokenizer_path`` is a ``tokenizers`` file on the driver, and defaults to ``TOKENIZER_FILE`` in
    ``$TOKENIZER_DIR``. Special token strings in the text are encoded as special tokens, or as
    ordinary text if ``parse_special_tokens`` is false.

    Null or empty text is encoded as just ``end_id``. Null ids sort last, and rows with the same id
    are ordered by text hash. Duplicate rows are preserved; other columns are ignored.
    """
    spark = documents.sparkSession
    path = tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    bytes_per_id = bytes_per_token_id(tokenizer_json, end_id)
    get_encoder = broadcast_cached_factory(
        spark, Encoder, tokenizer_json, bytes_per_id, parse_special_tokens
    )

    def serialise(batch: pa.RecordBatch) -> Iterator[bytes]:
        encoded = chain.from_iterable(
            map(get_encoder().encode, _batch_by_size(batch["text"].to_pylist()))
        )
        for doc_id, token_ids in zip(batch["doc_id"].to_pylist(), encoded):
            header = struct.pack(
                _PAYLOAD_HEADER_FORMAT, doc_id or 0, doc_id is not None, bytes_per_id
            )
            yield header + token_ids + end_id.to_bytes(bytes_per_id, "little")

    texts = documents.select(F.col("doc_id").cast("bigint"), utf8("text").alias("text"))
    ordered = texts.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    with VersionedFolder(spark, output_folder).publish() as output:
        folder = Location(spark, output.folder).qualified()
        shard_stats = ordered.mapInArrow(
            lambda batches: _write_shard(
                chain.from_iterable(map(serialise, batches)), folder
            ),
            "name string, records bigint, ids bigint",
        )
        shards = [shard.asDict() for shard in sorted(shard_stats.collect())]
        output.write_summary(id_bytes=bytes_per_id, end_id=end_id, shards=shards)
    return output


def read_token_shards(
    spark: SparkSession,
    folder: str,
    shuffle_seed: int | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Read the latest published sequences in a folder via the index, verifying their checksums.

    Returns ``doc_id``, ``start`` (the token offset in the corpus), ``n_tokens``, ``ids_crc32``
    (computed over the token ids as int32) and, if ``with_ids`` is set, ``ids``. With a
    ``shuffle_seed``, rows are returned in a globally random order; only the index is shuffled.
    Corrupt data fails the read.
    """
    output = VersionedFolder(spark, folder).current()
    base = Location(spark, output.folder).qualified()
    shards = []
    token_offset = 0
    for shard in output.read_summary()["shards"]:
        shards.append((f"{base}/{shard['name']}", shard["records"], token_offset))
        token_offset += shard["ids"]
    broadcast_shards = spark.sparkContext.broadcast(shards)

    def read_indexes(id_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id in chain.from_iterable(
            batch["id"].to_pylist() for batch in id_batches
        ):
            yield _read_index(shard_id, *broadcast_shards.value[shard_id])

    def read_sequences(
        index_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sequences in _read_records(
            index_batches, [path for path, *_ in broadcast_shards.value]
        ):
            yield sequences if with_ids else sequences.drop_columns("ids")

    schema = f"{_SEQUENCES_SCHEMA}, ids array<int>" if with_ids else _SEQUENCES_SCHEMA
    shard_ids = spark.range(len(shards), numPartitions=max(len(shards), 1))
    if shuffle_seed is None:
        return shard_ids.mapInArrow(
            lambda batches: read_sequences(read_indexes(batches)), schema
        )
    index = shard_ids.mapInArrow(read_indexes, _INDEX_SCHEMA)
    return index.orderBy(seeded_random_key(shuffle_seed, "start"), "start").mapInArrow(
        read_sequences, schema
    )


def _write_shard(sequences: Iterator[bytes], folder: str) -> Iterator[pa.RecordBatch]:
    if (first := next(sequences, None)) is None:
        return
    name = f"tokens-{TaskContext.get().partitionId():08d}"
    record_count = offset = token_count = 0
    with create(f"{folder}/{name}.tfrecord") as shard, create(
        f"{folder}/{name}.index"
    ) as index:
        for payloads in _batch_by_size(chain([first], sequences)):
            entries = []
            for payload in payloads:
                entries.append(
                    struct.pack(
                        _INDEX_ENTRY_FORMAT,
                        offset,
                        len(payload) + FRAME_OVERHEAD_BYTES,
                        token_count,
                    )
                )
                offset += len(payload) + FRAME_OVERHEAD_BYTES
                token_count += len(_parse_payload(payload)[1])
            shard.write(frame_records(payloads))
            index.write(b"".join(entries))
            record_count += len(payloads)
    yield pa.record_batch(
        {"name": [name], "records": [record_count], "ids": [token_count]}
    )


def _read_index(
    shard_id: int, path: str, record_count: int, shard_start: int
) -> pa.RecordBatch:
    with open_file(f"{path}.index") as index:
        data = index.read()
    if len(data) != record_count * struct.calcsize(_INDEX_ENTRY_FORMAT):
        raise ValueError(
            f"The index of {path} is damaged: it does not list {record_count} records"
        )
    offsets, lengths, token_offsets = (
        np.frombuffer(data, "<i8").reshape(record_count, -1).T
    )
    columns = [
        np.full(record_count, shard_id),
        offsets,
        lengths,
        token_offsets + shard_start,
    ]
    return pa.record_batch(columns, names=_INDEX_SCHEMA.split()[::2])


def _read_records(
    index_batches: Iterator[pa.RecordBatch], paths: list[str]
) -> Iterator[pa.RecordBatch]:
    open_shard = lru_cache(_MAX_OPEN_SHARDS)(
        lambda shard_id: open_file(f"{paths[shard_id]}.tfrecord")
    )
    for entries in index_batches:
        locations = zip(
            *(entries[name].to_pylist() for name in ("shard", "offset", "length"))
        )
        for batch in _batch_by_size(
            open_shard(shard_id).read_at(size, offset)
            for shard_id, offset, size in locations
        ):
            batch_entries, entries = entries[: len(batch)], entries[len(batch) :]
            try:
                payloads = unframe_records(batch)
            except ValueError as error:
                shard_paths = " or ".join(
                    paths[shard_id]
                    for shard_id in batch_entries["shard"].unique().to_pylist()
                )
                raise ValueError(f"Shard {shard_paths} is damaged: {error}") from error
            yield _build_sequence_batch(payloads, batch_entries["start"])


def _build_sequence_batch(
    payloads: list[bytes], token_offsets: pa.Array
) -> pa.RecordBatch:
    doc_ids, packed = zip(*map(_parse_payload, payloads))
    token_ids = [sequence.astype("<i4") for sequence in packed]
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": token_offsets,
            "n_tokens": list(map(len, token_ids)),
            "ids_crc32": list(map(zlib.crc32, token_ids)),
            "ids": pa.array(token_ids, pa.list_(pa.int32())),
        }
    )


def _parse_payload(payload: bytes) -> tuple[int | None, np.ndarray]:
    doc_id, has_doc_id, bytes_per_id = struct.unpack_from(
        _PAYLOAD_HEADER_FORMAT, payload
    )
    token_ids = np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=struct.calcsize(_PAYLOAD_HEADER_FORMAT)
    )
    return (doc_id if has_doc_id else None), token_ids


def _batch_by_size(items: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Group consecutive items into batches of about ``_BYTES_PER_BATCH`` to amortise overhead."""
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += len(item) + FRAME_OVERHEAD_BYTES
        if batch_bytes >= _BYTES_PER_BATCH:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
