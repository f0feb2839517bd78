"""Pixels of PNG files, for jobs that read pictures from a column of bytes."""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}  # by colour type: grey, RGB, palette, grey and alpha, RGB and alpha


def chunks(content: bytes) -> dict[bytes, bytes]:
    """Contents of the file's chunks; those of a kind are joined. Raises ValueError unless the file is whole."""
    if content[:8] != SIGNATURE:
        raise ValueError("not a PNG file")
    found: dict[bytes, bytes] = {}
    at = 8
    while b"IEND" not in found:
        if at + 12 > len(content):
            raise ValueError("the file is cut off")
        (size,), kind = struct.unpack(">I", content[at : at + 4]), content[at + 4 : at + 8]
        data, check = content[at + 8 : at + 8 + size], content[at + 8 + size : at + 12 + size]
        if check != struct.pack(">I", zlib.crc32(kind + data)):
            raise ValueError("a chunk is damaged or cut off")
        found[kind] = found.get(kind, b"") + data
        at += 12 + size
    return found


def unfiltered(row: np.ndarray, above: np.ndarray, kind: int) -> np.ndarray:
    """A row of pixels (width x channels) from its differences to neighbours, as filter ``kind`` wrote them."""
    if kind == 0:
        return row
    if kind == 1:
        return np.cumsum(row, axis=0, dtype=np.uint8)
    if kind == 2:
        return row + above
    if kind not in (3, 4):
        raise ValueError("unknown filter")
    out = np.empty_like(row)
    for channel in range(row.shape[1]):
        left = corner = 0
        values = []
        for change, up in zip(row[:, channel].tolist(), above[:, channel].tolist()):
            if kind == 3:
                guess = (left + up) // 2
            else:
                # Whichever neighbour is nearest to left + up - corner; on ties left, then up.
                guess = min((abs(up - corner), 0, left), (abs(left - corner), 1, up), (abs(left + up - 2 * corner), 2, corner))[2]
            left, corner = (change + guess) & 255, up
            values.append(left)
        out[:, channel] = values
    return out


def decode_png(content: bytes) -> np.ndarray:
    """Height x width x 3 bytes. Grey is repeated in all channels, alpha dropped; raises ValueError for what can't be read.

    Reads 8 bits per channel without interlacing.
    """
    try:
        parts = chunks(content)
        width, height, depth, colour, _, _, interlaced = struct.unpack(">IIBBBBB", parts[b"IHDR"])
        if depth != 8 or interlaced or not width or not height:
            raise ValueError("only whole pictures with 8 bits per channel are read")
        channels = CHANNELS[colour]
        raw = np.frombuffer(zlib.decompress(parts[b"IDAT"]), np.uint8).reshape(height, 1 + width * channels)
        rows, above = [], np.zeros((width, channels), np.uint8)
        for line in raw:
            above = unfiltered(line[1:].reshape(width, channels), above, int(line[0]))
            rows.append(above)
        pixels = np.stack(rows)
        if colour == 3:
            return np.frombuffer(parts[b"PLTE"], np.uint8).reshape(-1, 3)[pixels[:, :, 0]]
        return pixels[:, :, :3] if channels > 2 else np.repeat(pixels[:, :, :1], 3, axis=2)
    except (KeyError, IndexError, struct.error, zlib.error) as error:
        raise ValueError(f"damaged picture: {error}") from error
