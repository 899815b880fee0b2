"""Vectorized CRC-32 for large batches of byte strings.

Strings of equal length are stacked as the rows of a byte matrix. Each column then updates the
checksums of all rows with one table lookup, so Python loops over lengths rather than individual
strings. The results match ``zlib.crc32``.
"""

from math import isqrt

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# CRC-32 generator polynomial in reflected (bit-reversed) form.
_POLYNOMIAL = np.uint32(0xEDB88320)
_ALL_ONES = np.uint32(0xFFFFFFFF)
_MAX_MATRIX_WIDTH = 256


def _build_crc_table() -> np.ndarray:
    remainders = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        remainders = (remainders >> 1) ^ ((remainders & 1) * _POLYNOMIAL)
    return remainders


_CRC_TABLE = _build_crc_table()


def crc32_of_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the unsigned CRC-32 of each span ``data[start:start + length]``."""
    checksums = np.empty(len(starts), np.uint32)
    length_order = np.argsort(lengths)
    for group in np.split(
        length_order, np.flatnonzero(np.diff(lengths[length_order])) + 1
    ):
        if len(group):
            matrix = sliding_window_view(data, lengths[group[0]])[starts[group]]
            checksums[group] = crc32_of_rows(matrix)
    return checksums


def crc32_of_rows(matrix: np.ndarray) -> np.ndarray:
    """Return the unsigned CRC-32 of each row of a byte matrix."""
    states = np.full(len(matrix), _ALL_ONES)
    update_fn = (
        _update_crc if matrix.shape[1] <= _MAX_MATRIX_WIDTH else _update_crc_blockwise
    )
    return update_fn(states, matrix) ^ _ALL_ONES


def _update_crc(states: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    for column in matrix.T:
        states = _CRC_TABLE.take(states.astype(np.uint8) ^ column) ^ (states >> 8)
    return states


def _update_crc_blockwise(states: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``_update_crc`` in O(sqrt(n)) iterations, for long rows such as embedded files.

    Each row is split into blocks of about sqrt(n) bytes. CRC is linear, so processing a block is
    equivalent to processing as many zero bytes and XORing in the block's CRC from a zero state.
    """
    block_size = isqrt(matrix.shape[1])
    prefix_length = matrix.shape[1] % block_size
    states = _update_crc(states, matrix[:, :prefix_length])
    blocks = matrix[:, prefix_length:].reshape(-1, block_size)
    block_crcs = _update_crc(np.zeros(len(blocks), np.uint32), blocks).reshape(
        len(matrix), -1
    )

    bit_positions = np.arange(32, dtype=np.uint32)
    zeros_operator = _update_crc(
        np.uint32(1) << bit_positions, np.zeros((32, block_size), np.uint8)
    )
    for block_crc in block_crcs.T:
        bits = (states[:, None] >> bit_positions) & 1
        states = np.bitwise_xor.reduce(bits * zeros_operator, axis=1) ^ block_crc
    return states
