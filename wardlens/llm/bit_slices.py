"""Bit-sliced Hamming distance search over 64-bit fingerprints, 64 comparisons at a time.

Fingerprints are stored transposed: word ``j`` of plane ``b`` holds bit ``b`` of the fingerprints
``64 j`` to ``64 j + 63``, a block of 64 lanes. A single XOR finds the lanes that differ from a
query at that bit. The 64 distance counters are also bit-sliced, with one word per counter bit.
"""

from collections.abc import Iterator

import numpy as np

LANES = 64

_ALL_LANES_MASK = np.uint64(2**64 - 1)
# Read planes in strided groups of eight, since neighbouring fingerprints share runs of bits.
_PLANE_GROUPS = np.arange(64).reshape(8, 8).T.tolist()
_BLOCKS_PER_BATCH = 2**13


def find_hamming_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare each fingerprint ``i`` with ``fingerprints[starts[i]:ends[i]]``.

    Yields the indices of the pairs that differ in at most ``radius`` bits, in bounded batches.
    """
    planes = to_bit_planes(fingerprints)
    block_counts = np.where(starts < ends, (ends - 1) // LANES - starts // LANES + 1, 0)
    cumulative_counts = np.cumsum(block_counts)
    for offset in range(0, int(block_counts.sum()), _BLOCKS_PER_BATCH):
        positions = np.arange(
            offset, min(offset + _BLOCKS_PER_BATCH, cumulative_counts[-1])
        )
        queries = np.searchsorted(cumulative_counts, positions, side="right")
        blocks = (
            starts[queries] // LANES
            + positions
            - (cumulative_counts - block_counts)[queries]
        )
        in_range = _lane_mask_from(starts[queries], blocks) & ~_lane_mask_from(
            ends[queries], blocks
        )
        indices, masks = _find_lanes_within_radius(
            planes, fingerprints[queries], blocks, in_range, radius
        )
        hits, lanes = np.nonzero(
            np.unpackbits(_to_byte_matrix(masks), axis=1, bitorder="little")
        )
        yield queries[indices[hits]], blocks[indices[hits]] * LANES + lanes


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose unsigned fingerprints into 64 bit planes, zero-padding the last block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    bits = np.unpackbits(_to_byte_matrix(padded), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def _find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of query-block pairs with active lanes within ``radius``."""
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counter_bits = [
        np.full_like(masks, _ALL_LANES_MASK if bias >> i & 1 else 0)
        for i in range(width)
    ]
    indices = np.arange(len(queries))
    for group in _PLANE_GROUPS:
        diffs = [planes[bit][blocks] ^ -(queries >> bit & 1) for bit in group]
        for diff_a, diff_b in zip(diffs[::2], diffs[1::2]):
            # A carry-save adder adds two planes at once; only its carry propagates to higher bits.
            partial_sum = diff_a ^ diff_b
            carry = (diff_a & diff_b) | (counter_bits[0] & partial_sum)
            counter_bits[0] ^= partial_sum
            for i in range(1, width):
                counter_bits[i], carry = (
                    counter_bits[i] ^ carry,
                    counter_bits[i] & carry,
                )
            masks = masks & ~carry
        # Prune blocks whose lanes have all overflowed.
        if len(active := np.flatnonzero(masks)) < len(masks):
            indices, queries, blocks, masks, *counter_bits = (
                values[active]
                for values in (indices, queries, blocks, masks, *counter_bits)
            )
        if not len(indices):
            break
    return indices, masks


def _lane_mask_from(index: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Return a mask per block of the lanes holding fingerprints at or after ``index``."""
    lane = np.maximum(index - blocks * LANES, 0).astype(np.uint64)
    return np.where(lane < LANES, _ALL_LANES_MASK << (lane % LANES), 0)


def _to_byte_matrix(words: np.ndarray) -> np.ndarray:
    return words.astype("<u8").view(np.uint8).reshape(-1, 8)
