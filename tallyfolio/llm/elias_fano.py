"""Elias-Fano encoding for sorted integers: about 2 + log2(mean gap) bits per value, with random access.

Each value is split into high and low bits. The low bits are stored verbatim. For the high bits, value ``i`` sets bit
``high + i`` of a bit vector, so finding the ``i``-th set bit (select) recovers them. A rank directory stores the
number of set bits before each block of that vector, so a lookup reads only one block.

Layout, little-endian: count (4 bytes), number of blocks (4), low width (1), directory (4 per block), upper bits
(64 bytes per block), low bits.
"""

import struct

import numpy as np

_HEADER_FORMAT = "<IIB"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_BLOCK_BITS = 512


def encode(values: np.ndarray) -> bytes:
    """Encode unsigned 64-bit integers sorted in ascending order. Duplicates are allowed."""
    values = np.asarray(values, np.uint64)
    if (values[1:] < values[:-1]).any():
        raise ValueError("values must be in ascending order")
    count = len(values)
    max_value = int(values.max(initial=0))
    low_width = max((max_value // max(count, 1)).bit_length() - 1, 0)
    num_blocks = ((max_value >> low_width) + count) // _BLOCK_BITS + 1
    upper = np.zeros((num_blocks, _BLOCK_BITS), bool)
    upper.flat[(values >> np.uint64(low_width)).astype(np.int64) + np.arange(count)] = (
        True
    )
    popcounts = upper.sum(axis=1)
    lower = (
        values[:, None] >> np.arange(low_width, dtype=np.uint64) & np.uint64(1)
    ).astype(bool)
    directory = (np.cumsum(popcounts) - popcounts).astype("<u4")
    packed = [np.packbits(bits, bitorder="little").tobytes() for bits in (upper, lower)]
    return b"".join(
        [
            struct.pack(_HEADER_FORMAT, count, num_blocks, low_width),
            directory.tobytes(),
            *packed,
        ]
    )


class EliasFano:
    """Zero-copy, random-access reader for Elias-Fano encoded bytes."""

    def __init__(self, encoded: bytes):
        self._count, num_blocks, self._width = struct.unpack_from(
            _HEADER_FORMAT, encoded
        )
        self._directory = np.frombuffer(encoded, "<u4", num_blocks, _HEADER_BYTES)
        bits = np.frombuffer(
            encoded, np.uint8, offset=_HEADER_BYTES + self._directory.nbytes
        )
        upper, self._lower = np.split(bits, [num_blocks * _BLOCK_BITS // 8])
        self._upper = upper.reshape(num_blocks, -1)

    def __len__(self) -> int:
        return self._count

    def select(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at the given indexes, unpacking only the blocks that contain them."""
        indexes = np.asarray(indexes, np.int64)
        if ((indexes < 0) | (indexes >= self._count)).any():
            raise IndexError(f"there are {self._count} values")
        block = np.searchsorted(self._directory, indexes, side="right") - 1
        unique_blocks, row = np.unique(block, return_inverse=True)
        set_bit_rows, set_bit_columns = np.nonzero(
            np.unpackbits(self._upper[unique_blocks], axis=1, bitorder="little")
        )
        column = set_bit_columns[
            np.searchsorted(set_bit_rows, row) + indexes - self._directory[block]
        ]
        high = (block * _BLOCK_BITS + column - indexes).astype(np.uint64)
        bit_offsets = indexes[:, None] * self._width + np.arange(self._width)
        low_bits = (self._lower[bit_offsets >> 3] >> (bit_offsets & 7) & 1).astype(
            np.uint64
        )
        low = (low_bits << np.arange(self._width, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64
        )
        return high << np.uint64(self._width) | low
