"""Compact bytes for model state: working frames are smooth and compress well."""

from __future__ import annotations

import zlib

try:
    import zstandard

    _ZC = zstandard.ZstdCompressor(level=1)
    _ZD = zstandard.ZstdDecompressor()
    CODEC = "zstd"
except ImportError:
    zstandard = None
    CODEC = "zlib"


def pack(data: bytes) -> bytes:
    if CODEC == "zstd":
        return _ZC.compress(data)
    return zlib.compress(data, 1)


def unpack(blob: bytes, codec: str) -> bytes:
    """Bytes that ``pack`` made, by any codec (``packed``) or a known one, or that are as they were (``raw``)."""
    if codec == "packed":
        codec = "zstd" if bytes(blob[:4]) == b"\x28\xb5\x2f\xfd" else "zlib"
    if codec == "raw":
        return bytes(blob)
    if codec == "zstd":
        if zstandard is None:
            raise RuntimeError("state was written with zstd, which is not installed")
        return _ZD.decompress(blob)
    return zlib.decompress(blob)
