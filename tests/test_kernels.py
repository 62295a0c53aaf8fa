"""Pixel kernels, background model and contour tracing against hand-worked cases and brute force."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stillwatch.functions import imaging
from stillwatch.functions.background import BackgroundModel, classify


def stack(img):
    img = np.asarray(img, dtype=np.uint8)
    if img.ndim == 2:
        img = img[..., None]
    return img[None]


def test_gray_of_pure_colours():
    for bgr, want in [((255, 0, 0), 29), ((0, 255, 0), 150), ((0, 0, 255), 76), ((255, 255, 255), 255)]:
        assert imaging.to_gray(stack([[bgr]])).ravel().tolist() == [want]


def test_gray_passes_one_channel_and_undoes_repeat():
    g = np.random.default_rng(0).integers(0, 256, (5, 7), dtype=np.uint8)
    assert np.array_equal(imaging.to_gray(stack(g))[0, ..., 0], g)
    rgb = np.repeat(g[..., None], 3, axis=2)
    assert np.array_equal(imaging.to_gray(stack(rgb))[0, ..., 0], g)


def test_resize_laws():
    assert imaging.resize(stack([[0, 10], [20, 32]]), 1, 1).ravel().tolist() == [16]
    const = np.full((24, 32, 3), 77, np.uint8)
    assert np.all(imaging.resize(stack(const), 480, 640) == 77)
    img = np.random.default_rng(1).integers(0, 256, (24, 32, 3), dtype=np.uint8)
    assert np.array_equal(imaging.resize(stack(img), 24, 32)[0], img)


def brute_resize(img, dy, dx):
    h, w = img.shape
    out = np.zeros((dy, dx), np.int64)
    for j in range(dy):
        ay, by, way, wby = (v[j] for v in imaging.resize_axis(h, dy))
        for i in range(dx):
            ax, bx, wax, wbx = (v[i] for v in imaging.resize_axis(w, dx))
            s = way * (wax * int(img[ay, ax]) + wbx * int(img[ay, bx])) + wby * (wax * int(img[by, ax]) + wbx * int(img[by, bx]))
            out[j, i] = (s + 2 * dx * dy) // (4 * dx * dy)
    return out


@settings(max_examples=25, deadline=None)
@given(st.integers(1, 7), st.integers(1, 7), st.integers(1, 9), st.integers(1, 9), st.integers(0, 2**31))
def test_resize_matches_pixel_formula(h, w, dy, dx, seed):
    img = np.random.default_rng(seed).integers(0, 256, (h, w), dtype=np.uint8)
    got = imaging.resize(stack(img), dy, dx)[0, ..., 0]
    assert np.array_equal(got, brute_resize(img, dy, dx))


def brute_blur(img, taps):
    h, w = img.shape
    r = len(taps) // 2

    def m(i, n):
        if n == 1:
            return 0
        while i < 0 or i >= n:
            i = -i if i < 0 else 2 * (n - 1) - i
        return i

    out = np.zeros_like(img)
    for y in range(h):
        for x in range(w):
            s = 0
            for a in range(-r, r + 1):
                for b in range(-r, r + 1):
                    s += taps[a + r] * taps[b + r] * int(img[m(y + a, h), m(x + b, w)])
            out[y, x] = (s + 32768) >> 16
    return out


@settings(max_examples=20, deadline=None)
@given(st.integers(1, 9), st.integers(1, 9), st.sampled_from([3, 5, 21]), st.integers(0, 2**31))
def test_blur_matches_pixel_formula(h, w, size, seed):
    img = np.random.default_rng(seed).integers(0, 256, (h, w), dtype=np.uint8)
    got = imaging.blur(stack(img), size)[0, ..., 0]
    assert np.array_equal(got, brute_blur(img, imaging.gaussian_taps(size)))


def test_blur_taps_and_laws():
    assert imaging.gaussian_taps(21) == [0, 1, 2, 4, 7, 11, 15, 20, 25, 28, 30, 28, 25, 20, 15, 11, 7, 4, 2, 1, 0]
    assert imaging.gaussian_taps(3) == [64, 128, 64]
    assert all(sum(imaging.gaussian_taps(s)) == 256 for s in (1, 3, 5, 7, 9, 11, 21, 31))
    const = np.full((30, 40), 123, np.uint8)
    assert np.all(imaging.blur(stack(const), 21) == 123)
    img = np.random.default_rng(3).integers(0, 256, (30, 40), dtype=np.uint8)
    a = imaging.blur(stack(img), 21)[0, ..., 0]
    b = imaging.blur(stack(img[:, ::-1]), 21)[0, ..., 0]
    assert np.array_equal(a[:, ::-1], b)


def test_background_golden():
    s = [np.full((1, 6), 100, np.uint8)] * 2
    p = np.array([[119, 120, 81, 80, 50, 49]], np.uint8)
    assert classify(p, s, 2, 400).ravel().tolist() == [0, 255, 0, 127, 127, 255]


def test_old_samples_are_forgotten():
    m = BackgroundModel(n_samples=3, k=2, stride=1, dist2=400)
    out = []
    for i, v in enumerate([200, 200, 50, 50, 50, 200]):
        mask, _ = m.apply(np.full((1, 1), v, np.uint8), i)
        out.append(int(mask[0, 0]))
    assert out[-1] == 255


def test_object_enters_history():
    """A bright object appears at frame 5 and stays (stride 4): foreground until it fills the history."""
    m = BackgroundModel(n_samples=21, k=2, stride=4, dist2=400)
    fg = []
    for i in range(20):
        v = 200 if i >= 5 else 50
        mask, warm = m.apply(np.full((2, 2), v, np.uint8), i)
        fg.append((i, bool(mask.any()), warm))
    assert [i for i, f, w in fg if f and not w] == list(range(5, 13))


def test_still_scene_never_moves():
    m = BackgroundModel(n_samples=21, k=2, stride=4, dist2=400)
    frame = np.random.default_rng(5).integers(0, 256, (8, 8), dtype=np.uint8)
    for i in range(30):
        mask, warm = m.apply(frame, i)
        assert warm == (i < 2)
        if not warm:
            assert not mask.any()


def rect(h, w, x, y, rw, rh):
    m = np.zeros((h, w), bool)
    m[y : y + rh, x : x + rw] = True
    return m


def brute_outer_regions(mask):
    """Outer regions by flood fill: 8-connected blobs not enclosed by another blob."""
    h, w = mask.shape
    pad = np.zeros((h + 2, w + 2), bool)
    pad[1:-1, 1:-1] = mask
    outside = np.zeros_like(pad)
    todo = [(0, 0)]
    outside[0, 0] = True
    while todo:
        y, x = todo.pop()
        for dy, dx in ((0, 1), (1, 0), (0, -1), (-1, 0)):
            yy, xx = y + dy, x + dx
            if 0 <= yy < h + 2 and 0 <= xx < w + 2 and not pad[yy, xx] and not outside[yy, xx]:
                outside[yy, xx] = True
                todo.append((yy, xx))
    filled = ~outside
    seen = np.zeros_like(filled)
    boxes = []
    for y in range(h + 2):
        for x in range(w + 2):
            if filled[y, x] and not seen[y, x]:
                pts = []
                seen[y, x] = True
                todo = [(y, x)]
                while todo:
                    cy, cx = todo.pop()
                    pts.append((cy, cx))
                    for dy in (-1, 0, 1):
                        for dx in (-1, 0, 1):
                            yy, xx = cy + dy, cx + dx
                            if 0 <= yy < h + 2 and 0 <= xx < w + 2 and filled[yy, xx] and not seen[yy, xx]:
                                seen[yy, xx] = True
                                todo.append((yy, xx))
                ys = [p[0] - 1 for p in pts]
                xs = [p[1] - 1 for p in pts]
                boxes.append((min(xs), min(ys), max(xs) - min(xs) + 1, max(ys) - min(ys) + 1))
    return boxes


@settings(max_examples=20, deadline=None)
@given(st.integers(1, 12), st.integers(1, 12), st.integers(1, 20), st.integers(1, 20), st.integers(0, 2**31))
def test_fused_resize_gray_equals_steps(h, w, dy, dx, seed):
    img = np.random.default_rng(seed).integers(0, 256, (2, h, w, 3), dtype=np.uint8)
    assert np.array_equal(imaging.resize_gray(img, dy, dx), imaging.to_gray(imaging.resize(img, dy, dx)))


def test_blur_multiplies_little_more_than_its_band():
    bands = imaging.blur_bands(640, 21, imaging.ALONG)
    assert [b[0] for b in bands[1:]] == [b[1] for b in bands[:-1]] and bands[-1][1] == 640
    assert sum(part.size for *_, part in bands) < 640 * 640 / 10


def test_working_frames_equal_the_single_steps():
    rng = np.random.default_rng(3)
    for shape in ((2, 24, 32, 3), (1, 37, 53, 3), (1, 480, 640, 1), (1, 5, 7, 1)):
        stack = rng.integers(0, 256, shape, dtype=np.uint8)
        steps = imaging.blur(imaging.to_gray(imaging.resize(stack, 480, 640)), 21)
        assert np.array_equal(imaging.preprocess(stack, 480, 640, 21), steps)


def test_resized_planes_are_exact_at_every_weight():
    """Divided before or after the sums, half-way values and all others round as in integer arithmetic."""
    rng = np.random.default_rng(5)
    for h, w in ((24, 32), (36, 48), (45, 60), (50, 64), (96, 128), (135, 240), (1080, 1920)):
        stack = rng.integers(0, 256, (1, h, w, 3), dtype=np.uint8)
        if imaging.resize_bands(h, w, 480, 640):
            planes = np.concatenate([block for _, _, block in imaging._resized_blocks(stack[0], 480, 640)], axis=1)
            assert np.array_equal(planes.transpose(1, 2, 0), imaging.resize(stack, 480, 640)[0])


def test_masks_equal_the_rule_pixel_by_pixel():
    rng = np.random.default_rng(6)
    for shape, dist2 in (((6, 8), 400), ((5, 7), 400), ((16, 24), 1), ((16, 24), 70_000), ((4, 6), 0)):
        frame, *samples = rng.choice(np.array([0, 1, 20, 60, 79, 80, 100, 127, 128, 200, 236, 255], np.uint8), (14, *shape))
        close = sum((frame.astype(int) - s) ** 2 < dist2 for s in samples)
        shadow = sum((s > 0) & (frame <= s) & (2 * frame.astype(int) >= s) for s in samples)
        for k in (1, 2, 5):
            expected = np.where(close >= k, 0, np.where(shadow >= k, 127, 255))
            assert np.array_equal(classify(frame, samples, k, dist2), expected)
