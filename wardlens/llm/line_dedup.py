"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Near duplicates are found by joining deletion neighbourhoods (Bocek, Hunt and Stiller, 2007). A
variant is a line with some characters deleted. Each deletion either drops the character (a "gap",
representing an insertion or deletion) or replaces it with a sentinel (a "mark", representing a
substitution). Two lines are within ``k`` edits if and only if they share a variant whose marks plus
the gaps on both sides total at most ``k``. Each line is therefore compared only with the earliest
line that produces each variant, which avoids an all-pairs comparison.

A line has at least as many variants as characters, so variants are generated only for lines that
pass a cheap segment filter. The filter has no false negatives: if a line is split into ``k + 1``
segments, ``k`` edits leave at least one unchanged.
"""

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.frames import (
    document_sort_key,
    salted_left_join,
    get_shuffle_partitions,
    shuffles_released,
    unique_column_name,
)
from wardlens.llm.rolling import BASE, BASE_INVERSE, code_points, powers
from wardlens.llm.tables import DOCUMENTS
from wardlens.llm.workers import make_arrow_udf, utf8
from wardlens.operators.joins import GroupStats
from wardlens.sources.scratch import materialize_to_parquet, stored_meanwhile

MAX_EDITS = 1

_SENTINEL_CODE_POINT = 0x110001
_VARIANTS_SCHEMA = (
    "turn long NOT NULL, variant long NOT NULL, gaps byte NOT NULL, marks byte NOT NULL"
)
_VARIANTS_PER_BATCH = 2**16


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text without the lines that are within one edit of an earlier line."""
    documents = DOCUMENTS.read(spark, sf_dir).select("doc_id", "text")
    return drop_duplicate_lines(documents).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def drop_duplicate_lines(documents: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Remove lines from ``text`` that are within ``max_edits`` of any earlier line, kept or not.

    An edit inserts, deletes or substitutes one code point. Lines are split on line feeds and
    ordered by ``doc_id``, nulls last, then by position. A line that passes the segment filter costs
    ``O(length ** max_edits)``, so more than one edit is practical only for short lines.

    All rows and columns are preserved. ``n_lines`` and ``n_removed`` are added, replacing existing
    columns with the same names. Blank lines are always retained. A null text stays null and has no
    lines. Rows with the same id and text count as one document and get the same result; different
    texts with the same id are ordered by text hash.
    """
    if max_edits < 0:
        raise ValueError(f"The number of edits cannot be negative: {max_edits}")
    key_col, retained_col, lines_col = (
        unique_column_name(documents, name) for name in ("_document", "_kept", "_lines")
    )
    keyed = documents.withColumn(key_col, document_sort_key("doc_id", "text"))
    texts = keyed.select(F.col(key_col).alias("document"), "text")
    with shuffles_released(documents.sparkSession):
        retained_lines = _find_retained_lines(texts, max_edits).toDF(
            key_col, retained_col
        )

    blank_indices = F.filter(
        F.transform(lines_col, lambda _, i: i), lambda i: _is_blank(F.get(lines_col, i))
    )
    retained_indices = F.sort_array(
        F.concat(blank_indices, F.coalesce(retained_col, F.array()))
    )
    n_lines = F.coalesce(F.array_size(lines_col), F.lit(0)).cast("bigint")
    return (
        keyed.join(retained_lines, key_col, "left")
        .withColumn(lines_col, _split_lines())
        .withColumn(retained_col, retained_indices)
        .withColumns(
            {
                "text": F.array_join(
                    F.transform(retained_col, lambda i: F.get(lines_col, i)), "\n"
                ),
                "n_lines": n_lines,
                "n_removed": n_lines - F.coalesce(F.array_size(retained_col), F.lit(0)),
            }
        )
        .drop(key_col, retained_col, lines_col)
    )


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Check whether the edit distance is at most ``max_edits``, in time linear in line length."""
    if left == right or not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = len(commonprefix([left, right]))
    return any(
        is_within_edit_distance(
            left[prefix_len + i :], right[prefix_len + j :], max_edits - 1
        )
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def _split_lines() -> Column:
    return F.split(F.col("text").cast("string"), "\n")


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def _find_retained_lines(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return, per ``document``, the ``numbers`` of lines that do not duplicate an earlier line."""
    with stored_meanwhile(
        _find_first_occurrences(texts, max_edits), "first-lines"
    ) as unique_lines:
        if not max_edits:
            return materialize_to_parquet(
                _group_lines_by_document(unique_lines), "kept-lines"
            )
        with stored_meanwhile(
            _find_candidate_lines(unique_lines, texts), "suspect-lines"
        ) as candidates:
            retained_lines = unique_lines.join(
                _find_near_duplicate_lines(candidates, max_edits), "place", "left_anti"
            )
            return materialize_to_parquet(
                _group_lines_by_document(retained_lines), "kept-lines"
            )


def _group_lines_by_document(lines: DataFrame) -> DataFrame:
    return lines.groupBy("place.document").agg(
        F.collect_list("place.number").alias("numbers")
    )


def _find_first_occurrences(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return each distinct line's first position (``place``) and segment hashes (``segments``)."""
    lines = texts.select(
        "document", F.posexplode(_split_lines()).alias("number", "line")
    )
    hashed = (
        lines.filter(~_is_blank(F.col("line")))
        .withColumn("length", F.length("line"))
        .select(
            F.struct("document", "number").alias("place"),
            F.xxhash64("line").alias("line_hash"),
            _segment_hashes(max_edits).alias("segments"),
        )
    )
    # Grouping by both the line hash and the segment hashes makes the collision risk negligible.
    first_occurrences = hashed.groupBy("line_hash", "segments").agg(
        F.min("place").alias("place")
    )
    return first_occurrences.drop("line_hash")


def _segment_hashes(max_edits: int) -> Column:
    """Build segment hashes such that any two lines within ``max_edits`` share at least one.

    The shorter line determines the segment width. The first unchanged segment is shifted by at most
    its index, and if it is the last segment, it is a suffix of both lines.
    """
    hashes = []
    for length_diff in range(max_edits + 1):
        width = f"int(greatest(length - {length_diff}, 0) DIV {max_edits + 1})"
        hashes += [
            f"xxhash64({index}, substr(line, {index} * {width} + {shift + 1}, {width}))"
            for index in range(max_edits)
            for shift in range(-index, index + 1)
        ]
        hashes.append(f"xxhash64({max_edits}, substr(line, length - {width} + 1))")
    return F.array_distinct(F.array(*map(F.expr, hashes)))


def _find_candidate_lines(unique_lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each ``line`` that shares a segment with another line, with its position (``place``).

    Templated lines may share a prefix, so the most frequent segments are never used as shuffle
    keys, which avoids skew. ``turn`` is a compact line id that increases with ``place`` and stands
    in for it in each line's many variant rows.
    """
    segments = unique_lines.select("place", F.explode("segments").alias("segment"))
    shared_segments = segments.groupBy("segment").count().filter("count > 1")
    matched = GroupStats(shared_segments, ["segment"], size="count").attach_to(segments)
    candidate_positions = materialize_to_parquet(
        _group_lines_by_document(matched.select("place").distinct()), "suspect-places"
    )
    return (
        texts.join(candidate_positions, "document")
        .withColumn("lines", _split_lines())
        .select("document", "lines", F.explode("numbers").alias("number"))
        .selectExpr("struct(document, number) AS place", "lines[number] AS line")
        .distinct()
        .orderBy("place")
        .withColumn("turn", F.monotonically_increasing_id())
    )


def _find_near_duplicate_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Find the position (``place``) of each line within ``max_edits`` of an earlier line."""
    variants = (
        candidates.select("turn", utf8("line").alias("line"))
        .repartition(get_shuffle_partitions(candidates), "turn")
        .mapInArrow(
            lambda batches: _emit_variants(batches, max_edits), _VARIANTS_SCHEMA
        )
        .repartition("variant")
    )
    # Both sides of the join read the same rows and columns, so Spark reuses a single shuffle.
    candidate_pairs = (
        variants.join(_find_earliest_per_variant(variants, max_edits), "variant")
        .filter(
            f"earlier < turn AND gaps + its_gaps + greatest(marks, its_marks) <= {max_edits}"
        )
        .select("turn", "earlier")
        .distinct()
    )
    earlier_lines = candidates.selectExpr("turn AS earlier", "line AS earlier_line")
    pairs = salted_left_join(
        materialize_to_parquet(candidate_pairs, "line-pairs"),
        earlier_lines,
        "earlier",
        "turn",
    )
    verify_udf = make_arrow_udf(
        lambda *lines: is_within_edit_distance(*map(_decode_line, lines), max_edits),
        "boolean",
    )
    return pairs.join(candidates, "turn").filter(
        verify_udf(utf8("line"), utf8("earlier_line"))
    )


def _find_earliest_per_variant(variants: DataFrame, max_edits: int) -> DataFrame:
    """Return the earliest line id for each shared variant and gap count."""
    earliest_ids = (
        F.expr(f"min(if(gaps = {gaps}, turn, NULL))") for gaps in range(max_edits + 1)
    )
    return (
        variants.groupBy("variant", F.col("marks").alias("its_marks"))
        .agg(F.array(*earliest_ids).alias("firsts"), F.count("*").alias("holders"))
        .filter("holders > 1")
        .select(
            "variant", "its_marks", F.posexplode("firsts").alias("its_gaps", "earlier")
        )
    )


def _decode_line(line: bytes) -> str:
    return line.decode(errors="replace")


def _emit_variants(
    batches: Iterator[pa.RecordBatch], max_edits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks, n_buffered = [], 0
        for row_index, line in enumerate(batch["line"].to_pylist()):
            for hashes, gaps, marks in _generate_variant_hashes(
                code_points(_decode_line(line)), max_edits
            ):
                chunks.append((hashes, row_index, gaps, marks))
                n_buffered += len(hashes)
                if n_buffered >= _VARIANTS_PER_BATCH:
                    yield from _build_variant_batches(batch["turn"], chunks)
                    chunks, n_buffered = [], 0
        if chunks:
            yield from _build_variant_batches(batch["turn"], chunks)


def _build_variant_batches(
    line_ids: pa.Array, chunks: list[tuple]
) -> Iterator[pa.RecordBatch]:
    hashes, row_indices, gaps, marks = zip(*chunks)
    counts = list(map(len, hashes))
    row_indices = np.repeat(row_indices, counts)
    variants = pa.record_batch(
        {
            "variant": np.concatenate(hashes).view(np.int64),
            "gaps": np.repeat(np.int8(gaps), counts),
            "marks": np.repeat(np.int8(marks), counts),
        }
    )
    for start in range(0, len(row_indices), 2 * _VARIANTS_PER_BATCH):
        batch_slice = slice(start, start + 2 * _VARIANTS_PER_BATCH)
        yield variants[batch_slice].add_column(
            0, "turn", line_ids.take(row_indices[batch_slice])
        )


def _generate_variant_hashes(
    codes: np.ndarray, max_edits: int, start: int = 0, gaps: int = 0, marks: int = 0
) -> Iterator[tuple[np.ndarray, int, int]]:
    """Yield the hashes of a line and all its variants, in chunks with equal gap and mark counts.

    The final deletion is vectorised over all positions using the line's prefix hashes.
    """
    weights = powers(BASE, len(codes))
    terms = codes * weights
    prefix_hashes = terms.cumsum()
    line_hash = terms.sum(keepdims=True)
    if not gaps + marks:
        yield line_hash, 0, 0
    yield np.unique(
        (prefix_hashes - terms + (line_hash - prefix_hashes) * BASE_INVERSE)[start:]
    ), gaps + 1, marks
    yield (line_hash - terms + weights * _SENTINEL_CODE_POINT)[start:], gaps, marks + 1
    for i in range(start, len(codes)) if max_edits > 1 else ():
        marked = codes.copy()
        marked[i] = _SENTINEL_CODE_POINT
        yield from _generate_variant_hashes(
            np.delete(codes, i), max_edits - 1, i, gaps + 1, marks
        )
        yield from _generate_variant_hashes(
            marked, max_edits - 1, i + 1, gaps, marks + 1
        )
