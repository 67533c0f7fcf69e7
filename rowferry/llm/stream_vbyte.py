"""Stream VByte (Lemire, Kurz and Rupp, 2018): encodes 32-bit integers in one to four bytes each.

Lengths are stored separately from the data, using two bits per value and four values per control
byte, least significant bits first. A table lookup on the control bytes therefore locates all data
bytes in one vectorized operation, with no loop over values.
"""

import numpy as np

_LENGTH_TABLE = 1 + ((np.arange(256)[:, None] >> np.arange(0, 8, 2)) & 3)

# For each control byte, a mask of which of the 16 bytes of its four little-endian values are stored.
_BYTE_MASK_TABLE = (np.arange(4) < _LENGTH_TABLE[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> bytes:
    """Encode values as control bytes followed by data bytes, zero-padding to a multiple of four."""
    padded = np.zeros(4 * _count_groups(len(values)), "<u4")
    padded[: len(values)] = values
    extra_bytes = sum((padded >= 256**size).view(np.uint8) for size in (1, 2, 3))
    control = sum(extra_bytes[i::4] << 2 * i for i in range(4))
    data = padded.view(np.uint8).compress(
        _BYTE_MASK_TABLE.take(control, axis=0).ravel()
    )
    return control.tobytes() + data.tobytes()


def decode(encoded: bytes, count: int) -> np.ndarray:
    """Decode the output of ``encode`` back into its ``count`` values."""
    control, data = np.split(np.frombuffer(encoded, np.uint8), [_count_groups(count)])
    positions = np.flatnonzero(_BYTE_MASK_TABLE.take(control, axis=0))
    if len(control) != _count_groups(count) or len(positions) != len(data):
        raise ValueError(f"{len(encoded)} bytes do not hold {count} values")
    decoded = np.zeros(16 * len(control), np.uint8)
    decoded[positions] = data
    return decoded.view("<u4")[:count]


def _count_groups(count: int) -> int:
    return (count + 3) // 4
