"""Pixels of PNG pictures."""

from __future__ import annotations

import struct
import zlib

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_COLOUR_8_BIT = (8, 2, 0, 0, 0)


def _chunks(content: bytes):
    """Type and data of each chunk; ends early where the file is cut off or a checksum fails."""
    at = len(_SIGNATURE)
    while at + 12 <= len(content):
        size, kind = struct.unpack_from(">I4s", content, at)
        end = at + 12 + size
        if end > len(content) or zlib.crc32(content[at + 4:end - 4]) != int.from_bytes(content[end - 4:end], "big"):
            return
        yield kind, content[at + 8:end - 4]
        at = end


def _unfiltered(lines: np.ndarray) -> np.ndarray | None:
    """Undo each scan line's filter; ``lines`` has the filter's number first and three bytes a pixel."""
    above = np.zeros(lines.shape[1] - 1, np.uint8)
    rows = []
    for kind, line in zip(lines[:, 0].tolist(), lines[:, 1:]):
        if kind == 1:
            line = np.cumsum(line.reshape(-1, 3), axis=0, dtype=np.uint8).ravel()
        elif kind == 2:
            line = line + above
        elif kind in (3, 4):
            done, up = [0, 0, 0], [0, 0, 0, *above.tolist()]
            for i, value in enumerate(line.tolist()):
                left, top, corner = done[i], up[i + 3], up[i]
                if kind == 3:
                    guess = (left + top) // 2
                else:
                    guess = min((left, top, corner), key=lambda near: abs(left + top - corner - near))
                done.append((value + guess) & 255)
            line = np.array(done[3:], np.uint8)
        elif kind:
            return None
        rows.append(line)
        above = line
    return np.stack(rows)


def png_pixels(content: bytes | None) -> np.ndarray | None:
    """Red, green and blue of every pixel (height x width x 3), or None.

    Only complete and valid files of 8-bit colour without interlacing are read.
    """
    if not content or not content.startswith(_SIGNATURE):
        return None
    chunks = list(_chunks(content))
    kinds = [kind for kind, _ in chunks]
    if len(chunks) < 3 or kinds[0] != b"IHDR" or kinds[-1] != b"IEND" or kinds.count(b"IHDR") + kinds.count(b"IEND") != 2:
        return None
    if len(_SIGNATURE) + sum(12 + len(data) for _, data in chunks) != len(content) or len(chunks[0][1]) != 13:
        return None
    width, height, *form = struct.unpack(">II5B", chunks[0][1])
    if tuple(form) != _COLOUR_8_BIT or not width or not height:
        return None
    packed = b"".join(data for kind, data in chunks if kind == b"IDAT")
    size = height * (1 + 3 * width)
    unpacker = zlib.decompressobj()
    try:
        # One byte more than due tells a picture with too much data.
        data = unpacker.decompress(packed, size + 1)
    except zlib.error:
        return None
    if len(data) != size or not unpacker.eof:
        return None
    rows = _unfiltered(np.frombuffer(data, np.uint8).reshape(height, -1))
    return None if rows is None else rows.reshape(height, width, 3)
