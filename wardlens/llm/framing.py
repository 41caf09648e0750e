"""Length-delimited records with masked CRC-32C checksums, as in TFRecord files::

    uint64 length | uint32 checksum of the length | payload | uint32 checksum of the payload

All numbers are little-endian.
"""

import struct
from collections.abc import Sequence

import numpy as np

_HEAD_BYTES, _TAIL_BYTES = 12, 4
FRAME_OVERHEAD_BYTES = _HEAD_BYTES + _TAIL_BYTES

# The reflected Castagnoli polynomial, and the offset added to a rotated checksum to mask it.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8
# This four-byte prefix sets a zeroed register to all ones, the CRC-32C initial value.
_CRC_PRESET = bytes.fromhex("54641f64")
_BLOCK_BYTES = 64


def frame_records(payloads: Sequence[bytes]) -> bytes:
    """Frame each payload with its length and checksums, and concatenate the records."""
    parts = [
        part
        for payload in payloads
        for part in (struct.pack("<Q", len(payload)), payload)
    ]
    checksums = masked_checksums(parts)
    return b"".join(
        part + struct.pack("<I", checksum) for part, checksum in zip(parts, checksums)
    )


def unframe_records(records: Sequence[bytes]) -> list[bytes]:
    """Extract payloads from complete records. Raises ``ValueError`` on a bad length or checksum."""
    payloads = [record[_HEAD_BYTES:-_TAIL_BYTES] for record in records]
    if frame_records(payloads) != b"".join(records):
        raise ValueError("a record does not fit its length or checksums")
    return payloads


def masked_checksums(messages: Sequence[bytes]) -> list[int]:
    """Compute masked (rotated and offset) CRCs, which stay reliable on data with embedded CRCs."""
    crcs = crc32c(messages)
    return ((crcs >> 15 | crcs << 17) + _MASK_DELTA).tolist()


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each message. The standard library has no implementation.

    CRCs are linear, so messages are split into blocks that are checksummed in one vectorised pass.
    Each block's CRC is then advanced past the remaining blocks of its message, and the results are
    combined with XOR.
    """
    if not messages:
        return np.empty(0, np.uint32)
    # Left-padding with zeros has no effect on a zeroed register.
    padded = [
        bytes(-(len(data) + 4) % _BLOCK_BYTES) + _CRC_PRESET + data for data in messages
    ]
    block_counts = np.array([len(data) // _BLOCK_BYTES for data in padded])
    blocks = np.frombuffer(b"".join(padded), "<u4").reshape(block_counts.sum(), -1)

    word_table = (
        np.arange(256, dtype="<u4") << np.arange(0, 32, 8, dtype="<u4")[:, None]
    )
    block_table = word_table
    for _ in range(32):
        word_table = word_table >> 1 ^ (word_table & 1) * np.uint32(_POLYNOMIAL)
    crcs = np.zeros(len(blocks), "<u4")
    for words in blocks.T:
        crcs = _advance_crc_registers(crcs ^ words, word_table)
        block_table = _advance_crc_registers(block_table, word_table)

    end_offsets = block_counts.cumsum()
    remaining_blocks = np.repeat(end_offsets, block_counts) - np.arange(len(blocks)) - 1
    while remaining_blocks.any():
        odd = np.flatnonzero(remaining_blocks & 1)
        crcs[odd] = _advance_crc_registers(crcs[odd], block_table)
        remaining_blocks = remaining_blocks >> 1
        block_table = _advance_crc_registers(block_table, block_table)
    return ~np.bitwise_xor.reduceat(crcs, end_offsets - block_counts)


def _advance_crc_registers(registers: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Advance CRC registers over zero bytes, using a table indexed by byte position and value."""
    register_bytes = registers.astype("<u4", copy=False)[..., None].view(np.uint8)
    advanced = table[0].take(register_bytes[..., 0])
    for byte_index in (1, 2, 3):
        advanced ^= table[byte_index].take(register_bytes[..., byte_index])
    return advanced
