"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every character k-gram is hashed, and the minimum of each window of ``window_size`` hashes is
selected along with its position. Two texts with a common substring of ``k + window_size - 1``
characters are guaranteed to share a hash, while common substrings shorter than ``k`` are ignored.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.frames import unique_column_name, with_struct_fields
from wardlens.llm.rolling import ngram_hashes
from wardlens.llm.workers import make_arrow_udf, utf8

# These defaults detect every common substring of 50 characters, with one hash per 18 characters.
KGRAM_SIZE = 16
WINDOW_SIZE = 35

_WINDOWS_PER_CHUNK = 2**13


def fingerprint(
    text: Column | str, k: int = KGRAM_SIZE, window_size: int = WINDOW_SIZE
) -> Column:
    """Return a struct of the selected ``hashes`` and their zero-based code point ``positions``.

    Text is not normalized. Ties within a window go to the rightmost hash. Text shorter than a full
    window is treated as a single window, and text shorter than ``k`` as a single k-gram. Null or
    empty text has no hashes.
    """
    if k < 1 or window_size < 1:
        raise ValueError(
            f"Gram and window must be at least 1, not {k} and {window_size}"
        )
    return make_arrow_udf(
        lambda data: winnow(data.decode(errors="replace"), k, window_size),
        "hashes array<bigint>, positions array<int>",
    )(utf8(text))


def with_fingerprints(
    documents_df: DataFrame, k: int = KGRAM_SIZE, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Add or replace the ``hashes`` and ``positions`` columns with the fingerprint of ``text``."""
    return with_struct_fields(
        documents_df, fingerprint("text", k, window_size), ["hashes", "positions"]
    )


def build_fingerprint_index(
    documents_df: DataFrame, k: int = KGRAM_SIZE, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Build a passage lookup index: one (``doc_id``, ``hash``, ``position``) row per selected hash."""
    fingerprints_df = with_fingerprints(
        documents_df.select("doc_id", "text"), k, window_size
    )
    entries = F.inline(F.arrays_zip("hashes", "positions")).alias("hash", "position")
    return fingerprints_df.select("doc_id", entries)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    union_size = F.size(F.array_union(left["hashes"], right["hashes"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def fingerprint_to_hex(fingerprint_col: Column) -> Column:
    """Format a fingerprint's hashes as space-separated hexadecimal values, in position order."""
    return F.array_join(
        F.transform(fingerprint_col["hashes"], lambda value: F.hex(value)), " "
    )


def compare_texts(
    df: DataFrame,
    other_cols: Sequence[str],
    k: int = KGRAM_SIZE,
    window_size: int = WINDOW_SIZE,
) -> DataFrame:
    """Compare each row's ``text`` with other text columns, such as its later revisions.

    Adds a hexadecimal ``<column>_fingerprint`` for ``text`` and each of ``other_cols``, and the
    Jaccard similarity ``<column>_likeness`` for each of ``other_cols``. Existing columns with
    these names are overwritten.
    """
    temp_cols = {
        name: unique_column_name(df, f"_print{i}")
        for i, name in enumerate(["text", *other_cols])
    }
    baseline = F.col(temp_cols["text"])
    return (
        df.withColumns(
            {temp_cols[name]: fingerprint(name, k, window_size) for name in temp_cols}
        )
        .withColumns(
            {
                f"{name}_fingerprint": fingerprint_to_hex(F.col(temp_cols[name]))
                for name in temp_cols
            }
        )
        .withColumns(
            {
                f"{name}_likeness": jaccard_similarity(baseline, F.col(temp_cols[name]))
                for name in other_cols
            }
        )
        .drop(*temp_cols.values())
    )


def winnow(text: str, k: int, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected hashes and their positions, processing the text in overlapping chunks."""
    if not text:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    # Reserve the low bits of each hash for its offset from the right end of the window.
    offset_bits = window_size.bit_length()
    k = min(k, len(text))
    window_size = min(window_size, len(text) - k + 1)
    overlap = k + window_size - 2

    hashes, positions, last_position = [], [], -1
    for start in range(0, len(text) - overlap, _WINDOWS_PER_CHUNK):
        kgram_hashes = ngram_hashes(
            text[start : start + _WINDOWS_PER_CHUNK + overlap], k
        )
        minima = _window_minima(kgram_hashes >> offset_bits << offset_bits, window_size)
        offsets = (minima & (2**offset_bits - 1)).astype(np.int32)
        min_positions = (
            np.arange(len(minima), dtype=np.int32) + (start + window_size - 1) - offsets
        )
        new_indices = np.flatnonzero(
            min_positions != np.concatenate(([last_position], min_positions[:-1]))
        )
        hashes.append(minima[new_indices] >> offset_bits)
        positions.append(min_positions[new_indices])
        last_position = min_positions[-1]
    return np.concatenate(hashes).view(np.int64), np.concatenate(positions)


def _window_minima(keys: np.ndarray, window_size: int) -> np.ndarray:
    """Compute each window's minimum key plus its offset from the right end, by doubling the span.

    The offset is added before comparing, so ties go to the rightmost key.
    """
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        keys = np.minimum(keys[:-step] + step, keys[step:])
        span += step
    return keys
