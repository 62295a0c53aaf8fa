"""Integer pixel kernels: resize, gray and blur.

Every step is defined in integer arithmetic with one rounding, so results are
exact and the same on every executor. Kernels work on a stack of frames of
one shape at a time: arrays of shape (n, height, width, channels).
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

# Fixed Gaussian taps (they sum to 256) for the small kernel sizes, which use
# tabulated kernels instead of the sigma rule.
FIXED_TAPS = {
    1: [256],
    3: [64, 128, 64],
    5: [16, 64, 96, 64, 16],
    7: [4, 24, 60, 80, 60, 24, 4],
}

# Taps of the 21 x 21 working blur, offsets -10 to 10.
TAPS_21 = [0, 1, 2, 4, 7, 11, 15, 20, 25, 28, 30, 28, 25, 20, 15, 11, 7, 4, 2, 1, 0]

# BT.601 luma weights for B, G and R, in thousandths.
LUMA_B, LUMA_G, LUMA_R = 114, 587, 299
LUMA_WEIGHTS = np.array([[LUMA_B, LUMA_G, LUMA_R]], dtype=np.float32) / 1000


@lru_cache(maxsize=64)
def resize_axis(src: int, dst: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Neighbour indices and integer weights of bilinear resize along one axis.

    Output index i maps to n = clamp((2i + 1) * src - dst, 0, (src - 1) * 2dst);
    the neighbours are a = n div 2dst and b = min(a + 1, src - 1), weighted
    2dst - n mod 2dst and n mod 2dst. The weights of one index sum to 2dst.
    """
    i = np.arange(dst, dtype=np.int64)
    n = np.clip((2 * i + 1) * src - dst, 0, (src - 1) * 2 * dst)
    a = n // (2 * dst)
    b = np.minimum(a + 1, src - 1)
    wb = n % (2 * dst)
    wa = 2 * dst - wb
    return a, b, wa, wb


def resize(stack: np.ndarray, height: int, width: int) -> np.ndarray:
    """Bilinear resize with half-pixel centres, rounded half up once."""
    _, h, w, _ = stack.shape
    if (h, w) == (height, width):
        return stack
    ax, bx, wax, wbx = resize_axis(w, width)
    ay, by, way, wby = resize_axis(h, height)
    acc = np.int64 if 255 * 4 * width * height >= 2**31 else np.int32
    s = stack.astype(acc)
    t = s[:, :, ax, :] * wax.astype(acc)[None, None, :, None]
    t += s[:, :, bx, :] * wbx.astype(acc)[None, None, :, None]
    o = np.take(t, ay, axis=1)
    o *= way.astype(acc)[None, :, None, None]
    o2 = np.take(t, by, axis=1)
    o2 *= wby.astype(acc)[None, :, None, None]
    o += o2
    o += 2 * width * height
    o //= 4 * width * height
    return o.astype(np.uint8)


def to_gray(stack: np.ndarray) -> np.ndarray:
    """(114 B + 587 G + 299 R + 500) div 1000; one-channel frames pass through."""
    if stack.shape[3] == 1:
        return stack
    s = stack.astype(np.int32)
    g = s[..., 0] * LUMA_B + s[..., 1] * LUMA_G + s[..., 2] * LUMA_R + 500
    g //= 1000
    return g.astype(np.uint8)[..., None]


def gaussian_taps(size: int) -> list[int]:
    """Integer taps summing to 256 for an odd kernel size, sigma from the size."""
    if size == 21:
        return list(TAPS_21)
    if size in FIXED_TAPS:
        return list(FIXED_TAPS[size])
    if size < 1 or size % 2 == 0:
        raise ValueError(f"blur size must be odd and positive, got {size}")
    sigma = 0.3 * ((size - 1) / 2 - 1) + 0.8
    c = size // 2
    g = [math.exp(-((i - c) ** 2) / (2 * sigma * sigma)) for i in range(size)]
    total = sum(g)
    taps = [int(round(v / total * 256)) for v in g]
    taps[c] += 256 - sum(taps)
    return taps


@lru_cache(maxsize=64)
def mirror_index(n: int, radius: int) -> np.ndarray:
    """Source index of positions -radius .. n-1+radius, mirrored without repeating the edge."""
    idx = np.arange(-radius, n + radius, dtype=np.int64)
    if n == 1:
        return np.zeros_like(idx)
    period = 2 * (n - 1)
    m = np.mod(idx, period)
    return np.where(m >= n, period - m, m)


def _blur_axis(a: np.ndarray, taps: list[int], axis: int) -> np.ndarray:
    r = len(taps) // 2
    n = a.shape[axis]
    padded = np.take(a, mirror_index(n, r), axis=axis)

    def window(k: int) -> np.ndarray:
        sl = [slice(None)] * a.ndim
        sl[axis] = slice(k, k + n)
        return padded[tuple(sl)]

    out = taps[r] * window(r)
    for k in range(r):
        t, u = taps[k], taps[2 * r - k]
        if t == 0 and u == 0:
            continue
        if t == u:
            out += t * (window(k) + window(2 * r - k))
        else:
            out += t * window(k) + u * window(2 * r - k)
    return out


# Axes up to this length are blurred by banded matrix products; longer ones tap by tap.
MATRIX_BLUR_MAX = 1024
# Rows of the matrix in one product, along the frame's rows and down its columns: few enough to skip
# most of the zeros beside the band. A block of rows goes through all that follows while it is in the cache.
ALONG, DOWN, DOWN_RESIZED = 32, 16, 48


def _bands(m: np.ndarray, rows: int) -> list[tuple[int, int, int, int, np.ndarray]]:
    """A banded matrix in blocks of rows: first and end row, first and end column, and the block between them."""
    out = []
    for lo in range(0, len(m), rows):
        part = m[lo : lo + rows]
        used = np.flatnonzero(part.any(axis=0))
        first, end = int(used[0]), int(used[-1]) + 1
        out.append((lo, lo + len(part), first, end, np.ascontiguousarray(part[:, first:end])))
    return out


def _turned(bands: list) -> list:
    """The same bands with each block transposed in memory: products with them are faster than with transposed views."""
    return [(*place, np.ascontiguousarray(part.T)) for *place, part in bands]


def _along_rows(turned: list, plane: np.ndarray, length: int) -> np.ndarray:
    """``plane @ m.T`` for a banded m of ``length`` rows, given as turned bands."""
    out = np.empty((len(plane), length), dtype=np.float32)
    for lo, hi, first, end, part in turned:
        np.matmul(plane[:, first:end], part, out=out[:, lo:hi])
    return out


@lru_cache(maxsize=64)
def blur_matrix(n: int, size: int) -> np.ndarray:
    """The (n, n) float32 matrix applying the taps along one axis with mirrored borders."""
    taps = gaussian_taps(size)
    r = len(taps) // 2
    idx = mirror_index(n, r)
    m = np.zeros((n, n), dtype=np.float32)
    rows = np.repeat(np.arange(n), len(taps))
    cols = np.concatenate([idx[i : i + len(taps)] for i in range(n)])
    np.add.at(m, (rows, cols), np.tile(np.asarray(taps, dtype=np.float32), n))
    return m


@lru_cache(maxsize=64)
def blur_bands(n: int, size: int, rows_at_once: int) -> list[tuple[int, int, int, int, np.ndarray]]:
    """The blur matrix of an axis as bands."""
    return _bands(blur_matrix(n, size), rows_at_once)


@lru_cache(maxsize=64)
def blur_steps(height: int, width: int, size: int) -> tuple[list, list]:
    """Turned bands that blur along the rows, and bands that blur down the columns and divide by 2**16."""
    down = [(*place, part * np.float32(2.0**-16)) for *place, part in blur_bands(height, size, DOWN)]
    return _turned(blur_bands(width, size, ALONG)), down


def _blur_plane(plane: np.ndarray, size: int) -> np.ndarray:
    """Blur of one channel given as float32 integers.

    Times 2**16, every partial sum is an integer below 2**24 (at most 255 * 256 * 256 + 32768), so the products are exact.
    """
    h, w = plane.shape
    along, down = blur_steps(h, w, size)
    rows, out = _along_rows(along, plane, w), np.empty((h, w), dtype=np.uint8)
    for lo, hi, first, end, part in down:
        both = part @ rows[first:end]
        both += 0.5
        out[lo:hi] = both
    return out


def blur(stack: np.ndarray, size: int = 21) -> np.ndarray:
    """Separable Gaussian blur: rows, then columns, (sum + 32768) >> 16."""
    n, h, w, c = stack.shape
    if max(h, w) > MATRIX_BLUR_MAX:
        taps = gaussian_taps(size)
        both = _blur_axis(_blur_axis(stack.astype(np.int32), taps, axis=2), taps, axis=1)
        both += 32768
        both >>= 16
        return both.astype(np.uint8)
    out = np.empty(stack.shape, dtype=np.uint8)
    for i in range(n):
        for ch in range(c):
            out[i, :, :, ch] = _blur_plane(stack[i, :, :, ch].astype(np.float32), size)
    return out


# Up to this product of both axes' weight sums, the division is part of the weights.
DIVIDED_BEFORE = 8192


@lru_cache(maxsize=64)
def resize_matrices(h: int, w: int, height: int, width: int) -> tuple[np.ndarray, np.ndarray, float, int] | None:
    """How a plane is resized by products: matrices along rows and down columns, what is added between, and the divisor left.

    None where float32 is not exact. Sums of integer weights are, below 2**23, and a quotient that is no integer is
    further from the next one than float32 rounds. Up to ``DIVIDED_BEFORE`` the division may come first: what is
    added lies half-way between two integer sums, so quotients stay at least 1 / (2 * 8192) from an integer, and all
    roundings of values below 256 add up to less than that.
    """
    matrices, sums = [], []
    for src, dst in ((h, height), (w, width)):
        a, b, wa, wb = resize_axis(src, dst)
        common = int(np.gcd.reduce(np.concatenate([wa, wb])))
        m = np.zeros((dst, src), dtype=np.float32)
        np.add.at(m, (np.arange(dst), a), wa // common)
        np.add.at(m, (np.arange(dst), b), wb // common)
        matrices.append(m)
        sums.append(2 * dst // common)
    (down, along), total = matrices, sums[0] * sums[1]
    if 256 * total >= 2**22:
        return None
    if total > DIVIDED_BEFORE:
        return along, down, 0.0, total
    return along, down / np.float32(total), (total // 2 + 0.5) / sums[0], 1


@lru_cache(maxsize=64)
def resize_bands(h: int, w: int, height: int, width: int) -> tuple[list, list, float, int] | None:
    """The same with turned bands along rows and bands down columns."""
    found = resize_matrices(h, w, height, width)
    if found is None:
        return None
    along, down, added, divisor = found
    return _turned(_bands(along, ALONG)), _bands(down, ALONG if divisor > 1 else DOWN_RESIZED), added, divisor


def _resized_blocks(frame: np.ndarray, height: int, width: int):
    """Blocks of rows of the frame resized as in :func:`resize`: first and end row, and float32 integers by channel."""
    h, w, c = frame.shape
    planes = frame.transpose(2, 0, 1).astype(np.float32, order="C")
    if (h, w) == (height, width):
        yield 0, h, planes
        return
    along, down, added, divisor = resize_bands(h, w, height, width)
    rows = _along_rows(along, planes.reshape(c * h, w), width).reshape(c, h, width)
    rows += added
    for lo, hi, first, end, part in down:
        block = part @ rows[:, first:end]
        if divisor > 1:
            block += divisor / 2
            block /= divisor
        yield lo, hi, np.floor(block, out=block)


def _luma(planes: np.ndarray) -> np.ndarray:
    """Float32 planes of B, G and R as rounded luma."""
    # Half of one more thousandth keeps sums 0.0005 from an integer, where float32 rounds by less than 0.0001.
    gray = LUMA_WEIGHTS @ planes.reshape(3, -1)
    gray += 0.5005
    return np.floor(gray, out=gray).reshape(planes.shape[1:])


def luma(frame: np.ndarray) -> np.ndarray | None:
    """One frame's luma as in :func:`to_gray`, or None for other than one or three channels."""
    if frame.shape[2] == 1:
        return frame[:, :, 0]
    return _luma(frame.transpose(2, 0, 1).astype(np.float32, order="C")).astype(np.uint8) if frame.shape[2] == 3 else None


def _gray_plane(frame: np.ndarray, height: int, width: int) -> np.ndarray | None:
    """The resized frame's luma as float32 integers, rounded as in :func:`resize` and :func:`to_gray`; None where float32 is not exact."""
    if frame.shape[:2] != (height, width) and resize_bands(*frame.shape[:2], height, width) is None:
        return None
    out = np.empty((height, width), dtype=np.float32)
    for lo, hi, block in _resized_blocks(frame, height, width):
        out[lo:hi] = _luma(block) if len(block) == 3 else block[0]
    return out


def resize_gray(stack: np.ndarray, height: int, width: int) -> np.ndarray:
    """Exactly ``to_gray(resize(stack, height, width))`` for BGR stacks, one channel plane at a time.

    Each resized channel is rounded as in :func:`resize` and weighted into the
    luma sum at once, so the three-channel resized frame is never stored.
    """
    n, h, w, c = stack.shape
    if c != 3 or 255 * 4 * width * height >= 2**31 or (h, w) == (height, width):
        return to_gray(resize(stack, height, width))
    ax, bx, wax, wbx = resize_axis(w, width)
    ay, by, way, wby = resize_axis(h, height)
    wax, wbx, way, wby = (v.astype(np.int32) for v in (wax, wbx, way, wby))
    denominator = 4 * width * height
    acc = np.full((n, height, width), 500, dtype=np.int32)
    for ch, weight in ((0, LUMA_B), (1, LUMA_G), (2, LUMA_R)):
        plane = stack[..., ch].astype(np.int32)
        t = plane[:, :, ax] * wax + plane[:, :, bx] * wbx
        o = np.take(t, ay, axis=1)
        o *= way[None, :, None]
        o2 = np.take(t, by, axis=1)
        o2 *= wby[None, :, None]
        o += o2
        o += denominator // 2
        o //= denominator
        o *= weight
        acc += o
    acc //= 1000
    return acc.astype(np.uint8)[..., None]


def preprocess(stack: np.ndarray, height: int | None, width: int | None, blur_size: int) -> np.ndarray:
    """Resize (when a working size is set), gray, blur: the working frames.

    Frames are taken one at a time through all three steps, so a frame stays in the processor's cache.
    """
    n, h, w, c = stack.shape
    height, width = (height, width) if height and width else (h, w)
    if c in (1, 3) and max(height, width) <= MATRIX_BLUR_MAX:
        out = np.empty((n, height, width, 1), dtype=np.uint8)
        for i in range(n):
            gray = _gray_plane(stack[i], height, width)
            if gray is None:
                break
            out[i, :, :, 0] = _blur_plane(gray, blur_size)
        else:
            return out
    return blur(resize_gray(stack, height, width), blur_size)


def _gray_part(frame: np.ndarray, height: int, width: int, rows: slice, cols: slice) -> np.ndarray:
    """A part of :func:`_gray_plane`, from the pixels it depends on."""
    h, w, c = frame.shape
    if (h, w) == (height, width):
        planes = frame[rows, cols].transpose(2, 0, 1).astype(np.float32, order="C")
    else:
        along, down, added, divisor = resize_matrices(h, w, height, width)
        (ax, bx, *_), (ay, by, *_) = resize_axis(w, width), resize_axis(h, height)
        xs, ys = slice(ax[cols.start], bx[cols.stop - 1] + 1), slice(ay[rows.start], by[rows.stop - 1] + 1)
        planes = frame[ys, xs].transpose(2, 0, 1).astype(np.float32, order="C")
        planes = (planes.reshape(-1, planes.shape[2]) @ along[cols, xs].T).reshape(c, planes.shape[1], -1)
        planes += added
        planes = down[rows, ys] @ planes
        if divisor > 1:
            planes += divisor / 2
            planes /= divisor
        np.floor(planes, out=planes)
    return _luma(planes) if c == 3 else planes[0]


def preprocess_part(frame: np.ndarray, height: int, width: int, blur_size: int, rows: slice, cols: slice) -> np.ndarray:
    """Exactly the part ``[rows, cols]`` of one frame's :func:`preprocess`, without the rest."""
    resized = frame.shape[:2] != (height, width)
    if frame.shape[2] not in (1, 3) or max(height, width) > MATRIX_BLUR_MAX or (resized and not resize_matrices(*frame.shape[:2], height, width)):
        return preprocess(frame[None], height, width, blur_size)[0, rows, cols, 0]
    r = blur_size // 2
    y0, x0 = max(rows.start - r, 0), max(cols.start - r, 0)
    gray = _gray_part(frame, height, width, slice(y0, min(rows.stop + r, height)), slice(x0, min(cols.stop + r, width)))
    along, down = blur_matrix(width, blur_size), blur_matrix(height, blur_size)
    blurred = np.empty((len(gray), cols.stop - cols.start), dtype=np.float32)
    for lo in range(cols.start, cols.stop, ALONG):
        hi, first, end = min(lo + ALONG, cols.stop), max(lo - r, 0), min(lo + ALONG + r, x0 + gray.shape[1])
        np.matmul(gray[:, first - x0 : end - x0], along[lo:hi, first:end].T, out=blurred[:, lo - cols.start : hi - cols.start])
    out = np.empty((rows.stop - rows.start, blurred.shape[1]), dtype=np.uint8)
    for lo in range(rows.start, rows.stop, ALONG):
        hi, first, end = min(lo + ALONG, rows.stop), max(lo - r, 0), min(lo + ALONG + r, y0 + len(gray))
        both = down[lo:hi, first:end] @ blurred[first - y0 : end - y0]
        both *= np.float32(2.0**-16)
        both += 0.5
        out[lo - rows.start : hi - rows.start] = both
    return out
