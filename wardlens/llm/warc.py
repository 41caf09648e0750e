"""Deduplicated web archives: each payload is stored once, and duplicates become revisit records.

Only headers are shuffled by payload digest. The key is salted to avoid skew, so even a payload
shared by a third of all pages is distributed across the cluster.
"""

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.llm.frames import salt, salted_left_join
from wardlens.llm.tables import PAGES
from wardlens.llm.warc_format import (
    IDENTICAL_PAYLOAD_PROFILE,
    read_records,
    serialize_record,
    split_http,
)
from wardlens.llm.workers import utf8
from wardlens.sources.filesystem import Location, require_input
from wardlens.sources.scratch import (
    new_scratch_path,
    materialize_to_parquet,
    stored_meanwhile,
)
from wardlens.sources.task_files import create, open_file
from wardlens.sources.versions import Version, VersionedFolder

RESPONSE, REVISIT = "response", "revisit"
# A revisit record saves no space for payloads below this size.
MIN_REVISIT_BYTES = 100
COMPRESSION_LEVEL = 3

_HTML_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PAGE_ID_HEADER = "Wardlens-Page-ID"
_RECORDS_SCHEMA = (
    "archive string, record_id string, record_type string, page_id string, url string, "
    "date string, declared_digest string, http_header binary, payload binary, "
    "payload_bytes bigint, payload_digest string"
)
_BYTES_PER_BATCH = 8 * 1024**2


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and return the record metadata for each."""
    return archive_and_list(
        PAGES.read(spark, sf_dir), new_scratch_path(spark, "archives")
    )


def archive_and_list(pages_df: DataFrame, output_folder: str) -> DataFrame:
    """Write archives, read them back, and return each page's record with revisits resolved."""
    output = write_archives(pages_df, output_folder)
    records_df = read_archives(pages_df.sparkSession, output.folder, payloads=False)
    return resolve_revisits(records_df).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def write_archives(
    pages_df: DataFrame,
    output_folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> Version:
    """Publish ``.warc.gz`` files with one record per page (``page_id``, ``url``, ``html``).

    Among pages with identical HTML of at least ``min_revisit_bytes``, the one with the lowest ID
    is written as a response and the rest as revisits. Null IDs sort last, and ties are broken by
    URL. Duplicate rows count as the same capture and produce identical records. Null HTML becomes
    an empty payload, a null URL is omitted from the header, and extra columns are ignored. All
    records are dated ``captured_at``, which defaults to the current time.
    """
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    payload = utf8("html")
    captures_df = pages_df.select(
        "page_id",
        F.col("url").cast("string"),
        F.lit(_format_warc_date(capture_time)).alias("date"),
        F.lit(RESPONSE).alias("record_type"),
        F.format_string(_HTML_HEADER, F.length(payload))
        .cast("binary")
        .alias("http_header"),
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
        F.sha2(payload, 256).alias("payload_digest"),
    )
    return _publish_archives(captures_df, captures_df, output_folder, min_revisit_bytes)


def run_archive_deduplication(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> Version:
    """Merge arbitrary WARC files into archives deduplicated by payload.

    The earliest response keeps the payload. Later ones become revisits, and existing revisits are
    updated to reference it. URLs, dates and HTTP headers are preserved; record IDs and digests are
    regenerated. Nothing is published if a revisit's response is missing from the input.
    """
    headers_df = resolve_revisits(read_archives(spark, input_folder, payloads=False))
    if (
        orphan := headers_df.where("payload_digest IS NULL")
        .select("record_id", "archive")
        .first()
    ):
        raise ValueError(
            f"No response for revisit {orphan['record_id']} in {orphan['archive']}"
        )
    responses_df = read_archives(spark, input_folder).where(_is_record_type(RESPONSE))
    captures_df = responses_df.unionByName(
        headers_df.where(_is_record_type(REVISIT)), allowMissingColumns=True
    )
    return _publish_archives(captures_df, headers_df, output_folder, min_revisit_bytes)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the responses and revisits from all ``.warc`` and ``.warc.gz`` files under a folder.

    Files are streamed, so only individual records need to fit in memory. Responses include
    ``payload_bytes`` and a SHA-256 ``payload_digest`` computed from the bytes read, plus the
    ``payload`` if requested. These columns are null for revisits. A corrupt record fails the read.
    """
    require_input(spark, folder)
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for row in _read_captures(path):
                rows.append(row if payloads else {**row, "payload": None})
                batch_bytes += 1024 + (row["payload_bytes"] or 0)
                if batch_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    records_df = (
        reader.load(folder).select("path").mapInArrow(read_partition, _RECORDS_SCHEMA)
    )
    return records_df.withColumn("page_id", F.col("page_id").try_cast("bigint"))


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Join each revisit to the response with the same declared digest, across all archives.

    A revisit gets that response's ``payload``, ``payload_bytes`` and ``payload_digest``, its page
    ID as ``refers_to`` and its record ID as ``refers_to_record``. If several responses match, the
    first by date, page ID and URL is used. If none match, these columns remain null.
    """
    records_df = materialize_to_parquet(records_df, "warc-records")
    responses_df = records_df.where(_is_record_type(RESPONSE))
    revisits_df = records_df.where(_is_record_type(REVISIT))
    payload_cols = ["payload", "payload_bytes", "payload_digest"]
    ref_cols = [
        F.col("page_id").alias("refers_to"),
        F.col("record_id").alias("refers_to_record"),
    ]
    originals_df = responses_df.groupBy("declared_digest").agg(
        F.min_by(
            F.struct(*payload_cols, *ref_cols), F.struct(_capture_key(), "record_id")
        ).alias("original")
    )
    resolved_df = salted_left_join(
        revisits_df.drop(*payload_cols), originals_df, "declared_digest", "record_id"
    )
    return responses_df.unionByName(
        resolved_df.selectExpr("* EXCEPT (original)", "original.*"),
        allowMissingColumns=True,
    )


def _capture_key() -> Column:
    """Build the key that identifies a capture of a payload. The lowest key is the original."""
    return F.struct("date", F.isnull("page_id").alias("unnamed"), "page_id", "url")


def _is_record_type(record_type: str) -> Column:
    return F.col("record_type") == record_type


def _with_dedup_keys(records_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    return records_df.select(
        F.col("payload_digest").alias("digest"),
        salt(records_df, "page_id", "url", "date").alias("share"),
        _capture_key().alias("capture"),
        _is_record_type(RESPONSE).alias("has_payload"),
        (
            _is_record_type(REVISIT) | (F.col("payload_bytes") >= min_revisit_bytes)
        ).alias("may_revisit"),
        "http_header",
        "payload",
    )


def _publish_archives(
    captures_df: DataFrame,
    headers_df: DataFrame,
    output_folder: str,
    min_revisit_bytes: int,
) -> Version:
    """Deduplicate the captures and publish them as a new version.

    ``headers_df`` must have the same rows as ``captures_df``, but its payloads may be null.
    """
    spark = captures_df.sparkSession
    captures_df, headers_df = (
        _with_dedup_keys(df, min_revisit_bytes) for df in (captures_df, headers_df)
    )
    with (
        stored_meanwhile(
            _find_original_captures(headers_df), "warc-originals"
        ) as originals_df,
        VersionedFolder(spark, output_folder).publish() as output,
    ):
        folder = Location(spark, output.folder).qualified()
        write_counts_df = captures_df.join(
            originals_df, ["digest", "share"], "left"
        ).mapInArrow(
            lambda batches: _write_archive(batches, folder),
            "records bigint, revisits bigint",
        )
        totals_df = write_counts_df.selectExpr(
            "count(*) AS archives",
            "coalesce(sum(records), 0) AS records",
            "coalesce(sum(revisits), 0) AS revisits",
        )
        output.write_summary(**totals_df.first().asDict())
    return output


def _find_original_captures(headers_df: DataFrame) -> DataFrame:
    """Return the ``original`` of each duplicated payload, once per salt bucket it occurs in."""
    buckets_df = headers_df.groupBy("digest", "share").agg(
        F.expr("min(capture) FILTER (WHERE has_payload) AS first"),
        F.count("*").alias("captures"),
    )
    digest_window = Window.partitionBy("digest")
    return (
        buckets_df.withColumns(
            {
                "original": F.min("first").over(digest_window),
                "total": F.sum("captures").over(digest_window),
            }
        )
        .where("total > 1")
        .select("digest", "share", "original")
    )


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    if (first_row := next(rows, None)) is None:
        return
    file_name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
    record_count = revisit_count = 0
    with create(f"{folder}/{file_name}") as archive:
        archive.write(_build_warcinfo_record(file_name))
        for row in chain([first_row], rows):
            is_original = row["has_payload"] and row["original"] == row["capture"]
            original = (
                row["original"] if row["may_revisit"] and not is_original else None
            )
            archive.write(_build_capture_record(row, original))
            record_count += 1
            revisit_count += original is not None
    yield pa.record_batch({"records": [record_count], "revisits": [revisit_count]})


def _build_warcinfo_record(file_name: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": _format_warc_date(datetime.now(timezone.utc)),
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    block = b"software: wardlens\r\nformat: WARC File Format 1.1\r\n"
    return serialize_record(fields, block, COMPRESSION_LEVEL)


def _build_capture_record(row: dict, original: dict | None) -> bytes:
    capture = row["capture"]
    digest = row["digest"]
    http_header = row["http_header"]
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _make_record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": capture["url"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        _PAGE_ID_HEADER: capture["page_id"],
        "Content-Type": "application/http; msgtype=response" if http_header else None,
    }
    if not original:
        return serialize_record(fields, http_header + row["payload"], COMPRESSION_LEVEL)
    fields |= {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _make_record_id(original, digest),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return serialize_record(fields, http_header, COMPRESSION_LEVEL)


def _make_record_id(capture: dict, digest: str) -> str:
    """Build a deterministic record ID, so any task can reference a record in another archive."""
    record_key = repr((capture["date"], capture["page_id"], capture["url"], digest))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"


def _format_warc_date(timestamp: datetime) -> str:
    return timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")


def _read_captures(path: str) -> Iterator[dict]:
    with io.BufferedReader(open_file(path), 1024**2) as stream:
        try:
            for fields, block in read_records(
                gzip.open(stream) if path.endswith(".gz") else stream
            ):
                if fields.get("warc-type") in (RESPONSE, REVISIT):
                    yield {"archive": path, **_parse_capture(fields, block)}
        except (ValueError, EOFError, gzip.BadGzipFile) as error:
            raise ValueError(f"{path} is damaged: {error}") from error


def _parse_capture(fields: dict[str, str], block: bytes) -> dict:
    http_header, payload = split_http(fields, block)
    is_response = fields["warc-type"] == RESPONSE
    digest = hashlib.sha256(payload).hexdigest() if is_response else None
    declared_digest = fields.get("warc-payload-digest")
    algorithm, _, value = (declared_digest or "").partition(":")
    if (
        digest
        and algorithm == "sha256"
        and len(value) == len(digest)
        and value.lower() != digest
    ):
        raise ValueError(
            f"the payload of {fields.get('warc-record-id')} does not fit its digest"
        )
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "page_id": fields.get(_PAGE_ID_HEADER.lower()),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "declared_digest": declared_digest,
        "http_header": http_header,
        "payload": payload if is_response else None,
        "payload_bytes": len(payload) if is_response else None,
        "payload_digest": digest,
    }
