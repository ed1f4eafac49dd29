"""Length-delimited records with masked CRC-32C checksums, framed as in the TFRecord format.

    length: uint64 | masked checksum of the length: uint32 | payload | masked checksum of the payload: uint32

All integers are little-endian. The length has its own checksum so that corruption is detected before it is used.
"""

import struct
from functools import lru_cache

import numpy as np

FRAMING_BYTES = 16

# The reflected Castagnoli polynomial, and the constant that the format adds to a rotated checksum.
_CRC_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8

_STRIDE = 2048


class CorruptRecordError(ValueError):
    """Raised when a record fails length or checksum validation."""


class RecordFramer:
    """Frames and validates records. Each instance holds 2 MB of lookup tables, so create one per task."""

    def __init__(self):
        # Row i holds the CRC contribution of each byte value at position i of a full stride.
        table = np.empty((_STRIDE, 256), np.uint32)
        table[-1] = np.arange(256)
        for _ in range(8):
            table[-1] = (table[-1] >> 1) ^ (table[-1] & 1) * np.uint32(_CRC_POLYNOMIAL)
        for row in reversed(range(_STRIDE - 1)):
            table[row] = (table[row + 1] >> 8) ^ table[-1][table[row + 1] & 255]
        self._table = table.ravel()
        self._rows = np.arange(_STRIDE) * 256
        self._length_checksum = lru_cache(2**16)(self._checksum)

    def crc32c(self, data: bytes) -> int:
        """Compute the CRC-32C of `data` by table lookup, one stride at a time."""
        byte_values = np.frombuffer(data, np.uint8)
        crc = 0xFFFFFFFF
        for start in range(0, len(data), _STRIDE):
            size = min(_STRIDE, len(data) - start)
            indices = self._rows[-size:] + byte_values[start : start + size]
            indices[:4] ^= np.frombuffer(crc.to_bytes(4, "little"), np.uint8)[:size]
            crc = (crc >> 8 * size) ^ int(
                np.bitwise_xor.reduce(self._table.take(indices))
            )
        return crc ^ 0xFFFFFFFF

    def _checksum(self, data: bytes) -> bytes:
        """Return the masked CRC-32C. Masking keeps it effective for payloads that contain checksums themselves."""
        crc = self.crc32c(data)
        return struct.pack("<I", ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)

    def frame(self, payload: bytes) -> bytes:
        """Wrap the payload in a record with a length prefix and checksums."""
        length = struct.pack("<Q", len(payload))
        return b"".join(
            (length, self._length_checksum(length), payload, self._checksum(payload))
        )

    def unframe(self, record: bytes) -> bytes:
        """Validate exactly one record and return its payload."""
        length, payload = record[:8], record[12:-4]
        has_expected_length = int.from_bytes(length, "little") + FRAMING_BYTES == len(
            record
        )
        if record[8:12] != self._length_checksum(length) or not has_expected_length:
            raise CorruptRecordError(
                "The length of a record is damaged, or the record is cut off."
            )
        if record[-4:] != self._checksum(payload):
            raise CorruptRecordError("The payload of a record is damaged.")
        return payload
