"""A small PNG reader used inside tasks: header fields, a strict completeness check,
and decoding to an RGB array (any bit depth and colour type, interlaced or not). Only the standard library's zlib and numpy are used."""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Adam7 passes: (x start, y start, x step, y step).
ADAM7 = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]


def read_header(content: bytes) -> tuple[int, int] | None:
    """(width, height) from the IHDR chunk, or None when the header is unreadable."""
    if len(content) < 33 or not content.startswith(SIGNATURE) or content[12:16] != b"IHDR":
        return None
    if struct.unpack(">I", content[8:12])[0] != 13:
        return None
    return struct.unpack(">II", content[16:24])


def _chunks(content: bytes):
    pos = len(SIGNATURE)
    while pos + 12 <= len(content):
        length = struct.unpack(">I", content[pos:pos + 4])[0]
        ctype = content[pos + 4:pos + 8]
        data = content[pos + 8:pos + 8 + length]
        crc_bytes = content[pos + 8 + length:pos + 12 + length]
        if len(data) < length or len(crc_bytes) < 4:
            yield ctype, None, False
            return
        ok = (zlib.crc32(ctype + data) & 0xFFFFFFFF) == struct.unpack(">I", crc_bytes)[0]
        yield ctype, data, ok
        pos += 12 + length
        if ctype == b"IEND":
            return


def _row_bytes(width: int, channels: int, depth: int) -> int:
    return (width * channels * depth + 7) // 8


def expected_size(width: int, height: int, depth: int, color: int, interlace: int) -> int:
    ch = CHANNELS[color]
    if not interlace:
        return height * (1 + _row_bytes(width, ch, depth))
    total = 0
    for x0, y0, dx, dy in ADAM7:
        w = (width - x0 + dx - 1) // dx if width > x0 else 0
        h = (height - y0 + dy - 1) // dy if height > y0 else 0
        if w and h:
            total += h * (1 + _row_bytes(w, ch, depth))
    return total


def parse(content: bytes):
    """(ihdr tuple, palette, raw image bytes) when the file is a complete PNG (signature,
    header, every chunk checksum valid, image data of exactly the expected size, end
    chunk), else None."""
    if not content.startswith(SIGNATURE):
        return None
    ihdr, palette, idat, ended, first = None, None, [], False, True
    for ctype, data, ok in _chunks(content):
        if data is None or not ok:
            return None
        if first:
            if ctype != b"IHDR" or len(data) != 13:
                return None
            first = False
            ihdr = struct.unpack(">IIBBBBB", data)
        elif ctype == b"PLTE":
            palette = data
        elif ctype == b"IDAT":
            idat.append(data)
        elif ctype == b"IEND":
            ended = True
    if ihdr is None or not ended or not idat:
        return None
    width, height, depth, color, _, _, interlace = ihdr
    if color not in CHANNELS or width == 0 or height == 0:
        return None
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error:
        return None
    if len(raw) != expected_size(width, height, depth, color, interlace):
        return None
    return ihdr, palette, raw


def is_complete(content: bytes) -> bool:
    return parse(content) is not None


def _unfilter(raw: bytes, height: int, stride: int, bpp: int) -> np.ndarray:
    """The bytes of each row, from their differences to bytes on the left, above, or both."""
    lines = np.frombuffer(raw, np.uint8, height * (stride + 1)).reshape(height, stride + 1)
    kinds, rows = lines[:, 0], lines[:, 1:].copy()
    if (kinds > 2).any():
        return _unfilter_diagonals(rows, kinds, bpp)
    for y, kind in enumerate(kinds):
        if kind == 1:
            rows[y] = np.cumsum(rows[y].reshape(-1, bpp), axis=0, dtype=np.uint8).ravel()
        elif kind == 2 and y:
            rows[y] += rows[y - 1]
    return rows


def _unfilter_diagonals(rows: np.ndarray, kinds: np.ndarray, bpp: int) -> np.ndarray:
    """As :func:`_unfilter`, for filters that look left and up at once. A pixel needs only
    pixels of the two diagonals before its own, so each diagonal is undone in one go."""
    height, width = len(rows), rows.shape[1] // bpp
    pixels, kinds = rows.reshape(height * width, bpp), kinds[:, None]
    is_left, is_up, is_mean, is_nearest = (np.where(kinds == k, np.int16(-1), np.int16(0)) for k in (1, 2, 3, 4))
    # By row, after a row of zeros: the last diagonal and the one before it.
    last, before = np.zeros((2, height + 1, bpp), np.int16)
    for diagonal in range(width + height - 1):
        top, end = max(0, diagonal - width + 1), min(height, diagonal + 1)
        place = slice(diagonal + top * (width - 1), diagonal + (end - 1) * (width - 1) + 1, max(width - 1, 1))
        left, up, corner = last[top + 1:end + 1], last[top:end], before[top:end]
        far_left, far_up = np.abs(up - corner), np.abs(left - corner)
        far_corner = np.abs(left + up - 2 * corner)
        nearest = np.where((far_left <= far_up) & (far_left <= far_corner), left, np.where(far_up <= far_corner, up, corner))
        own = slice(top, end)
        guess = (left & is_left[own]) | (up & is_up[own]) | ((left + up >> 1) & is_mean[own]) | (nearest & is_nearest[own])
        value = (pixels[place] + guess) & 255
        pixels[place] = value
        before[top + 1:end + 1] = value
        last, before = before, last
    return rows


def _samples(raw: bytes, width: int, height: int, channels: int, depth: int) -> np.ndarray:
    """The unscaled samples of one image, or one interlace pass, as (height, width, channels)."""
    rows = _unfilter(raw, height, _row_bytes(width, channels, depth), max(1, channels * depth // 8))
    if depth == 16:
        pairs = rows.reshape(height, width, channels, 2).astype(np.int64)
        return pairs[..., 0] * 256 + pairs[..., 1]
    if depth == 8:
        return rows.reshape(height, width, channels).astype(np.int64)
    bits = np.unpackbits(rows, axis=1).reshape(height, -1, depth)
    values = (bits * (1 << np.arange(depth - 1, -1, -1))).sum(axis=2)
    return values[:, :width * channels].reshape(height, width, channels)


def decode_rgb(content: bytes) -> np.ndarray | None:
    """Pixels as float32 (height, width, 3) in [0, 1]; None when the file is not a
    complete PNG. Interlaced images are put together from their passes. Alpha is dropped,
    grey is repeated to three channels and palette indices are looked up."""
    parsed = parse(content)
    if parsed is None:
        return None
    (width, height, depth, color, _, _, interlace), palette, raw = parsed
    if depth not in (1, 2, 4, 8, 16):
        return None
    ch = CHANNELS[color]
    samples, at = np.zeros((height, width, ch), np.int64), 0
    for x0, y0, dx, dy in ADAM7 if interlace else [(0, 0, 1, 1)]:
        part = samples[y0::dy, x0::dx]
        if part.size:
            part[:] = _samples(raw[at:], part.shape[1], part.shape[0], ch, depth)
            at += part.shape[0] * (1 + _row_bytes(part.shape[1], ch, depth))
    px = samples.astype(np.float32) / (1 if color == 3 else (1 << depth) - 1)
    if color == 3:
        if palette is None:
            return None
        pal = np.frombuffer(palette, dtype=np.uint8).reshape(-1, 3).astype(np.float32) / 255.0
        index = np.clip(px[..., 0].astype(np.int64), 0, len(pal) - 1)
        return pal[index]
    if ch in (1, 2):
        return np.repeat(px[..., :1], 3, axis=2)
    return px[..., :3]


def _bilinear_matrix(n_in: int, n_out: int) -> np.ndarray:
    """Weights mapping n_in samples to n_out with half-pixel centres (edge-clamped)."""
    pos = (np.arange(n_out) + 0.5) * n_in / n_out - 0.5
    pos = np.clip(pos, 0, n_in - 1)
    lo = np.floor(pos).astype(int)
    hi = np.minimum(lo + 1, n_in - 1)
    frac = pos - lo
    m = np.zeros((n_out, n_in), dtype=np.float64)
    m[np.arange(n_out), lo] += 1 - frac
    m[np.arange(n_out), hi] += frac
    return m


def resize_bilinear(img: np.ndarray, height: int, width: int) -> np.ndarray:
    """Bilinear resize of an (h, w, c) image to (height, width, c)."""
    my = _bilinear_matrix(img.shape[0], height)
    mx = _bilinear_matrix(img.shape[1], width)
    src = img.astype(np.float64)
    out = np.stack([my @ src[:, :, c] @ mx.T for c in range(src.shape[2])], axis=2)
    return out.astype(np.float32)
