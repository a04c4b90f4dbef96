"""Per-image helpers run inside Arrow batches on the executors.

``decode`` turns file bytes into an RGB ``uint8`` array of shape (h, w, 3).
When Pillow is installed it decodes every format; otherwise PNG is read with
the standard library (``zlib``) and NumPy, and other formats are unreadable.  ``phash`` is the
DCT perceptual hash: greyscale, resize to ``4 * hash_size`` square, 2-D
DCT-II, keep the top-left ``hash_size`` square and set the bits above its
median.  ``preprocess`` is the fixed resize / centre-crop / normalise step
that precedes a feature model.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

try:
    from PIL import Image as _PIL
except ImportError:
    _PIL = None

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# ITU-R BT.601 luma weights, used for greyscale conversion.
LUMA = np.array([0.299, 0.587, 0.114])

# Per-channel mean and standard deviation of the feature model's training images.
IMAGENET_MEAN = np.array([0.485, 0.456, 0.406])
IMAGENET_STD = np.array([0.229, 0.224, 0.225])


class DecodeError(ValueError):
    """The bytes are not a complete image that can be read."""


def _average_line(line: bytes, above: bytes, bpp: int) -> bytearray:
    """A line that was stored as differences from the mean of the left and the upper byte."""
    out = bytearray(bpp) + line  # the bytes left of the line are zeros
    for x, up in enumerate(above):
        out[x + bpp] = (out[x + bpp] + ((out[x] + up) >> 1)) & 0xFF
    return out[bpp:]


def _paeth_line(line: bytes, above: bytes, bpp: int) -> bytearray:
    """A line that was stored as differences from the left, upper or upper left byte, whichever fits them best."""
    out = bytearray(bpp) + line
    for x, (b, c) in enumerate(zip(above, bytes(bpp) + above, strict=False)):
        a = out[x]
        pa, pb, pc = abs(b - c), abs(a - c), abs(a + b - c - c)
        out[x + bpp] = (out[x + bpp] + (a if pa <= pb and pa <= pc else b if pb <= pc else c)) & 0xFF
    return out[bpp:]


def _unfilter(raw: bytes, height: int, stride: int, bpp: int) -> np.ndarray:
    rows = np.frombuffer(raw, dtype=np.uint8)
    if rows.size != height * (stride + 1):
        raise DecodeError("image data has the wrong size")
    rows = rows.reshape(height, stride + 1)
    out = np.zeros((height, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.int32)
    for y in range(height):
        kind, line = rows[y, 0], rows[y, 1:].astype(np.int32)
        if kind == 0:
            cur = line
        elif kind == 1:
            cur = (np.cumsum(line.reshape(-1, bpp), axis=0) & 0xFF).ravel()
        elif kind == 2:
            cur = (line + prev) & 0xFF
        elif kind in (3, 4):
            rebuild = _average_line if kind == 3 else _paeth_line
            cur = np.frombuffer(rebuild(rows[y, 1:].tobytes(), prev.astype(np.uint8).tobytes(), bpp), dtype=np.uint8).astype(np.int32)
        else:
            raise DecodeError("unknown PNG filter")
        out[y] = cur
        prev = cur
    return out


_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


def _decode_png(data: bytes) -> np.ndarray:
    pos, idat, header, palette, ended = 8, [], None, None, False
    while pos + 8 <= len(data):
        length, kind = struct.unpack(">I4s", data[pos : pos + 8])
        body = data[pos + 8 : pos + 8 + length]
        if len(body) != length or pos + 12 + length > len(data):
            raise DecodeError("truncated PNG chunk")
        crc = struct.unpack(">I", data[pos + 8 + length : pos + 12 + length])[0]
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise DecodeError("PNG chunk checksum mismatch")
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
            break
        pos += 12 + length
    if header is None or not ended or not idat:
        raise DecodeError("incomplete PNG")
    width, height, depth, colour, _, _, interlace = header
    if width == 0 or height == 0 or colour not in _CHANNELS:
        raise DecodeError("bad PNG header")
    if depth != 8 or interlace != 0:
        if _PIL is None:
            raise DecodeError("PNG variant needs Pillow")
        return _decode_other(data)
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error as exc:
        raise DecodeError(str(exc)) from exc
    n = _CHANNELS[colour]
    px = _unfilter(raw, height, width * n, n).reshape(height, width, n)
    if colour == 3:
        if palette is None:
            raise DecodeError("palette image without palette")
        idx = px[..., 0]
        if idx.max() >= len(palette):
            raise DecodeError("palette index out of range")
        return palette[idx]
    if n in (1, 2):
        return np.repeat(px[..., :1], 3, axis=2)
    return px[..., :3]


def _decode_other(data: bytes) -> np.ndarray:
    import io

    try:
        with _PIL.open(io.BytesIO(data)) as im:
            im.load()
            return np.asarray(im.convert("RGB"))
    except Exception as exc:
        raise DecodeError(str(exc)) from exc


def decode(data: bytes | None) -> np.ndarray:
    """RGB pixels of an image file's bytes; raises ``DecodeError`` when unreadable."""
    if data is None:
        raise DecodeError("unreadable")
    data = bytes(data)
    if not data:
        raise DecodeError("empty")
    if _PIL is not None:
        # Pillow's C decoders are much faster; PNG is lossless, so the pixels are the same.
        return _decode_other(data)
    if data.startswith(PNG_SIGNATURE):
        return _decode_png(data)
    raise DecodeError("not a PNG and no decoder for other formats")


def resize(img: np.ndarray, height: int, width: int, rows: slice = slice(None), columns: slice = slice(None)) -> np.ndarray:
    """Bilinear resize (pixel centres aligned) of an (h, w) or (h, w, c) float array; of the result, ``rows`` and ``columns``."""
    h, w = img.shape[:2]
    ys = np.clip((np.arange(height)[rows] + 0.5) * h / height - 0.5, 0, h - 1)
    xs = np.clip((np.arange(width)[columns] + 0.5) * w / width - 0.5, 0, w - 1)
    y0, x0 = np.floor(ys).astype(int), np.floor(xs).astype(int)
    y1, x1 = np.minimum(y0 + 1, h - 1), np.minimum(x0 + 1, w - 1)
    fy, fx = ys - y0, xs - x0
    if img.ndim == 3:
        fy, fx = fy[:, None, None], fx[None, :, None]
    else:
        fy, fx = fy[:, None], fx[None, :]
    # Each line that is needed is stretched once, however many lines of the result rest on it.
    used, at = np.unique(np.concatenate([y0, y1]), return_inverse=True)
    lines = img[used]
    lines = (lines[:, x0] * (1 - fx) + lines[:, x1] * fx).swapaxes(0, 1)
    # Columns lie one after another in memory: the order in which models add up pixels, and so their rounding, rests on it.
    top, bottom = (np.take(lines, rows, axis=1).swapaxes(0, 1) for rows in (at[: len(y0)], at[len(y0) :]))
    return top * (1 - fy) + bottom * fy


def dct_matrix(n: int) -> np.ndarray:
    """Orthonormal DCT-II matrix of size n."""
    k = np.arange(n)[:, None]
    i = np.arange(n)[None, :]
    m = np.cos(np.pi * (2 * i + 1) * k / (2 * n)) * np.sqrt(2.0 / n)
    m[0] /= np.sqrt(2.0)
    return m


def phash(rgb: np.ndarray, hash_size: int = 8) -> int:
    """64-bit (for hash_size 8) DCT perceptual hash as a signed integer; bit i is coefficient i."""
    n = hash_size * 4
    grey = rgb.astype(np.float64) @ LUMA
    small = resize(grey, n, n)
    d = dct_matrix(n)
    coeffs = (d @ small @ d.T)[:hash_size, :hash_size].ravel()
    bits = coeffs > np.median(coeffs)
    value = 0
    for i, b in enumerate(bits):
        if b:
            value |= 1 << i
    if value >= 1 << 63:
        value -= 1 << 64
    return value


def preprocess(rgb: np.ndarray, resize_to: int = 256, crop: int = 224) -> np.ndarray:
    """Resize the short side to ``resize_to``, centre-crop ``crop``, scale to [0, 1] and normalise.

    Returns a float32 array of shape (3, crop, crop).
    """
    h, w = rgb.shape[:2]
    if h <= w:
        nh, nw = resize_to, max(1, round(w * resize_to / h))
    else:
        nh, nw = max(1, round(h * resize_to / w)), resize_to
    top, left = (nh - crop) // 2, (nw - crop) // 2
    img = resize(rgb.astype(np.float64), nh, nw, slice(top, top + crop), slice(left, left + crop)) / 255.0
    img = (img - IMAGENET_MEAN) / IMAGENET_STD
    return img.transpose(2, 0, 1).astype(np.float32)


def pooled_colour_features(batch: np.ndarray, grid: int = 4) -> np.ndarray:
    """A small deterministic feature model: mean of each channel over a ``grid`` x ``grid`` layout.

    ``batch`` has shape (n, 3, s, s); the result (n, 3 * grid * grid).  It
    stands in for a learned model where none is supplied.
    """
    n, c, s, _ = batch.shape
    cell = s // grid
    trimmed = batch[:, :, : cell * grid, : cell * grid]
    pooled = trimmed.reshape(n, c, grid, cell, grid, cell).mean(axis=(3, 5))
    return pooled.reshape(n, -1).astype(np.float32)
