"""Detect benchmark contamination in a corpus, so that test data does not leak into training.

Documents and benchmark items are normalised the same way: A-Z is lower-cased, and a word is a run
of ASCII letters, digits and non-ASCII characters. All item windows (word n-grams) are compiled into
an Aho-Corasick automaton, which scans each document once, map-side, without a shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import chain

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.frames import salted_left_join, unique_column_name, with_struct_fields
from wardlens.llm.tables import BENCHMARK, DOCUMENTS
from wardlens.llm.workers import make_arrow_udf, broadcast_cached_factory, utf8
from wardlens.sources.scratch import checkpoint_with_metrics, materialize_to_parquet

WINDOW_WORDS = 10
# An automaton uses about 50 bytes of memory per byte of window text, in each Python worker.
MAX_WINDOW_BYTES = 8 * 1024**2

_SPACE = ord(" ")
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
_MATCHES_SCHEMA = (
    "n_words bigint, n_hit bigint, items array<string>, "
    "spans array<struct<first_word: bigint, words: bigint, start: bigint, end: bigint>>"
)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's contaminated word count, matched benchmark items and match spans."""
    matches_df = find_contamination(
        DOCUMENTS.read(spark, sf_dir), BENCHMARK.read(spark, sf_dir)
    )
    return matches_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "spans",
    )


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    item_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_window_bytes: int = MAX_WINDOW_BYTES,
) -> DataFrame:
    """Annotate each ``text`` with its overlap with a benchmark's ``item_columns``, such as question
    and answer. Each column is windowed separately; a value shorter than a window is matched whole.

    Adds or replaces these columns: ``n_words``; ``n_hit``, the number of words covered by a
    matching window; ``items``, the sorted ``item_id`` strings of those windows; and ``spans``, the
    runs of matched words. Each span has its ``first_word``, its length in ``words``, and its
    ``start`` and exclusive ``end`` in code points of the original text. Positions are 0-based.

    Null or empty texts have no words, and null or empty items have no windows. A null item ID is
    reported as "null". Duplicate items count once, while duplicate documents each keep their row.

    The total window size is checked before broadcasting. Above ``max_window_bytes``, the windows
    are sharded across several automata, giving the same result at the cost of one scan per shard.
    """
    windows_df = _build_benchmark_windows(benchmark_df, item_columns, window_words)
    df, matches, temp_cols = _match_windows(documents_df, windows_df, max_window_bytes)
    return with_struct_fields(df, matches, ["n_words", "n_hit", "items", "spans"]).drop(
        *temp_cols
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    item_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_window_bytes: int = MAX_WINDOW_BYTES,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` would match, preserving all input columns."""
    windows_df = _build_benchmark_windows(benchmark_df, item_columns, window_words)
    df, matches, temp_cols = _match_windows(documents_df, windows_df, max_window_bytes)
    return df.filter(matches["n_hit"] == 0).drop(*temp_cols)


def _build_benchmark_windows(
    benchmark_df: DataFrame, item_columns: Sequence[str], size: int
) -> DataFrame:
    if size < 1:
        raise ValueError(f"A window needs at least one word, not {size}")

    def extract_windows(text: bytes) -> list[bytes]:
        words = text.translate(_NORMALISATION_TABLE).split()
        starts = range(max(len(words) - size, 0) + 1) if words else ()
        return [b" ".join(words[start : start + size]) for start in starts]

    texts_df = benchmark_df.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"),
        F.explode(F.array(*map(utf8, item_columns))).alias("text"),
    )
    windows = F.explode(make_arrow_udf(extract_windows, "array<binary>")("text"))
    return texts_df.select(windows.alias("window"), "item").distinct()


def _match_windows(
    documents_df: DataFrame, windows_df: DataFrame, max_bytes: int
) -> tuple[DataFrame, Column, list[str]]:
    """Return a DataFrame, a match expression over it, and the temporary columns to drop."""
    windows_df, metrics = checkpoint_with_metrics(
        windows_df, bytes="coalesce(sum(length(window) + octet_length(item)), 0)"
    )
    num_shards = max(math.ceil(metrics["bytes"] / max_bytes), 1)
    final_shard, *other_shards = (
        windows_df.filter(
            F.pmod(F.xxhash64("window", "item"), F.lit(num_shards)) == shard
        )
        for shard in range(num_shards)
    )
    no_matches = F.lit(None).cast(f"array<struct<{_MATCHES_SCHEMA}>>")
    if not other_shards:
        return documents_df, _scan_for_windows(final_shard, no_matches), []

    digest_col = unique_column_name(documents_df, "_digest")
    prior_matches_col = unique_column_name(documents_df, "_earlier")
    keyed_df = documents_df.withColumn(digest_col, F.sha2(utf8("text"), 256))
    hits_df = None
    for shard in other_shards:
        scanned_df = keyed_df.select(
            digest_col, _scan_for_windows(shard, no_matches).alias("found")
        )
        # Filter via explode so that Spark does not re-evaluate the scan UDF for the predicate.
        only_hits = F.explode(
            F.filter(F.array("found"), lambda matches: matches["n_hit"] > 0)
        )
        shard_hits_df = materialize_to_parquet(
            scanned_df.select(digest_col, only_hits.alias("found")).distinct(), "hits"
        )
        hits_df = shard_hits_df if hits_df is None else hits_df.union(shard_hits_df)
    prior_matches_df = hits_df.groupBy(digest_col).agg(
        F.collect_list("found").alias(prior_matches_col)
    )
    joined_df = salted_left_join(keyed_df, prior_matches_df, digest_col, "doc_id")
    return (
        joined_df,
        _scan_for_windows(final_shard, F.col(prior_matches_col)),
        [digest_col, prior_matches_col],
    )


def _scan_for_windows(windows_df: DataFrame, prior_matches: Column) -> Column:
    pairs = [(bytes(window), item) for window, item in windows_df.collect()]
    get_scanner = broadcast_cached_factory(
        windows_df.sparkSession, _WindowScanner, pairs
    )
    return make_arrow_udf(
        lambda text, matches: get_scanner().scan(text, matches or []), _MATCHES_SCHEMA
    )(utf8("text"), prior_matches)


class _WindowScanner:
    """Aho-Corasick matcher over UTF-8 bytes. Windows are space-padded to match whole words."""

    def __init__(self, windows: Sequence[tuple[bytes, str]]):
        items_by_window = defaultdict(list)
        for window, item in windows:
            items_by_window[window].append(item)
        self._items = list(items_by_window.values())
        self._words = np.array(
            [window.count(b" ") + 1 for window in items_by_window], np.int64
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for window_id, window in enumerate(items_by_window):
            self._automaton.add_word(f" {window.decode('latin-1')} ", window_id)
        self._automaton.make_automaton()

    def scan(self, text: bytes, prior_matches: Sequence[dict]) -> tuple:
        """Find the matches in a text and merge them with those from other shards."""
        padded = np.frombuffer(b" %b " % text.translate(_NORMALISATION_TABLE), np.uint8)
        in_word = padded != _SPACE
        keep_mask = np.concatenate(([True], in_word[1:] | in_word[:-1]))
        normalised = padded[keep_mask]
        space_offsets = np.flatnonzero(normalised == _SPACE)
        n_words = len(space_offsets) - 1

        hits = (
            self._automaton.iter(normalised.tobytes().decode("latin-1"))
            if self._items
            else ()
        )
        end_offsets, window_ids = (
            np.fromiter(chain.from_iterable(hits), np.int64).reshape(-1, 2).T
        )
        if not len(window_ids) and not prior_matches:
            return n_words, 0, [], []

        items = {
            item
            for window_id in np.unique(window_ids)
            for item in self._items[window_id]
        }
        end_words = np.searchsorted(space_offsets, end_offsets)
        coverage_deltas = np.bincount(
            end_words - self._words[window_ids], minlength=n_words + 1
        )
        coverage_deltas -= np.bincount(end_words, minlength=n_words + 1)
        hit_mask = np.cumsum(coverage_deltas) > 0
        for matches in prior_matches:
            items.update(matches["items"])
            for span in matches["spans"]:
                hit_mask[span["first_word"] : span["first_word"] + span["words"]] = True
        return (
            n_words,
            int(hit_mask.sum()),
            sorted(items),
            _compute_match_spans(text, in_word, hit_mask),
        )


def _compute_match_spans(
    text: bytes, in_word: np.ndarray, hit_mask: np.ndarray
) -> list[tuple]:
    """Map runs of matched words to byte offsets in the original text, then to code points."""
    first_words, end_words = (
        np.flatnonzero(np.diff(hit_mask, prepend=False)).reshape(-1, 2).T
    )
    byte_starts, byte_ends = np.flatnonzero(np.diff(in_word)).reshape(-1, 2).T
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    starts, ends = (
        offsets - np.searchsorted(continuation_offsets, offsets)
        for offsets in (byte_starts[first_words], byte_ends[end_words - 1])
    )
    return list(
        zip(
            first_words.tolist(),
            (end_words - first_words).tolist(),
            starts.tolist(),
            ends.tolist(),
        )
    )
