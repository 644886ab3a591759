"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): stores each uint32 in one to four little-endian bytes.

Byte lengths are stored in a separate control stream. Each control byte holds the lengths of four values, with the
first in its lowest two bits, so decoding is a branch-free table lookup per control byte.
"""

from __future__ import annotations

import numpy as np

_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 0b11) + 1
# For each control byte, a mask of which of its four values' 16 bytes are stored in the data stream.
_STORED_BYTES = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def control_byte_count(count: int) -> int:
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` as control bytes and data bytes. The last group of four is zero-padded."""
    padded = np.zeros(4 * control_byte_count(len(values)), "<u4")
    padded[: len(values)] = values
    length_codes = (
        (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    ).reshape(-1, 4)
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    return control, padded.view(np.uint8).compress(
        _STORED_BYTES.take(control, axis=0).ravel()
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    decoded_bytes = np.zeros(16 * len(control), np.uint8)
    decoded_bytes[np.flatnonzero(_STORED_BYTES.take(control, axis=0))] = data
    return decoded_bytes.view("<u4")[:count]
