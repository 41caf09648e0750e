"""Two feature views of a document, each a fixed-length vector in [0, 1] quantised to bytes.

The content view covers vocabulary and character patterns, but not page size or origin. The metadata
view covers only size, origin and similar properties that a crawler records about a page.
"""

import math
import zlib
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import zstandard

WORD_BUCKETS = 256
TAG_BUCKETS = 128

# All remaining ASCII characters form one extra class. Non-ASCII bytes count as lowercase.
_CHAR_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t\r",
    "\n",
    ".,;:'\"-()",
    "!?",
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_CHAR_CLASS_BY_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        len(_CHAR_CLASSES),
    )
    for byte in range(128)
).ljust(256, b"\0")
_FEATURE_BINS = np.arange(20)


def extract_content_features(text: bytes) -> bytes:
    """Encode square-root frequencies of hashed words, repetitions and character class bigrams."""
    word_hashes = np.fromiter(map(zlib.crc32, text.lower().split()), np.uint64)
    bigrams = np.sort(word_hashes[:-1] << 32 | word_hashes[1:])
    repetitions = [
        np.count_nonzero(values[1:] == values[:-1]) for values in (word_hashes, bigrams)
    ]
    word_counts = np.bincount(
        (word_hashes % WORD_BUCKETS).astype(np.intp), minlength=WORD_BUCKETS
    )

    class_ids = np.frombuffer(text.translate(_CHAR_CLASS_BY_BYTE), np.uint8)
    class_bigram_counts = np.bincount(
        class_ids[:-1] * _NUM_CHAR_CLASSES + class_ids[1:],
        minlength=_NUM_CHAR_CLASSES**2,
    )

    frequencies = np.concatenate([word_counts, repetitions, class_bigram_counts]) / max(
        len(word_hashes), 1
    )
    return _pack_features(np.sqrt(frequencies))


def extract_metadata_features(text: bytes, tags: Sequence[int]) -> bytes:
    """Encode the page's hashed tags (such as its source), size, layout and compression ratio.

    Numeric features are thermometer-encoded so a linear model can weight each range independently.
    """
    size = len(text) + 1
    numeric_features = [
        math.log2(size),
        math.log2(size / (text.count(b"\n") + 1)),
        2 * size / (text.count(b" ") + 1) - 6,
        len(_FEATURE_BINS) * len(zstandard.compress(text, 1)) / size,
    ]
    tag_flags = np.zeros(TAG_BUCKETS)
    tag_flags[list(tags)] = 1
    return _pack_features(
        np.concatenate(
            [tag_flags, np.subtract.outer(numeric_features, _FEATURE_BINS).ravel()]
        )
    )


def unpack_features(vectors: Sequence[bytes]) -> np.ndarray:
    """Decode one or more packed vectors of the same view into a matrix with one row each."""
    return np.frombuffer(b"".join(vectors), np.uint8).reshape(
        len(vectors), -1
    ) / np.float32(255)


def _pack_features(values: np.ndarray) -> bytes:
    return (np.minimum(np.maximum(values, 0), 1) * 255 + 0.5).astype(np.uint8).tobytes()
