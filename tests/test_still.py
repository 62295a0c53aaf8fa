"""The lazy background model: the masks of whole frames, with only changed parts prepared."""

import numpy as np
import pytest

from stillwatch.functions import imaging
from stillwatch.functions.background import BackgroundModel
from stillwatch.functions.motion_kernel import RawFrame, prepare
from stillwatch.functions.still import LazyFrame, SavedFrame, StillModel
from stillwatch.params import MotionParams

PARAMS = MotionParams(stride=4, n_samples=5)


def _video(rng, shapes, channels=3, noise=3):
    """Noisy frames of a still scene with a moving block and one change of light."""
    scenes = {s: rng.integers(60, 180, (*s, channels)) for s in set(shapes)}
    for i, (h, w) in enumerate(shapes):
        img = scenes[h, w] + rng.integers(-noise, noise + 1, (h, w, channels)) + (40 if i > 22 else 0)
        if i % 3:
            y, x = i % (h - 6), (2 * i) % (w - 8)
            img[y : y + 6, x : x + 8] += 60 if i % 2 else -50
        yield RawFrame(i, h, w, channels, np.clip(img, 0, 255).astype(np.uint8).tobytes())


@pytest.mark.parametrize("channels", [1, 3])
@pytest.mark.parametrize("size", [(480, 640), (None, None), (50, 70)])
def test_masks_equal_those_of_whole_frames(channels, size):
    params = PARAMS.with_(work_height=size[0], work_width=size[1])
    shapes = [(24, 32)] * 30 if size[0] is None else [(24, 32)] * 14 + [(37, 53)] * 12 + [(24, 32)] * 8
    whole = BackgroundModel(params.n_samples, params.k, params.stride, params.dist2)
    lazy, resumed = StillModel(params), None
    for frame in _video(np.random.default_rng(5), shapes, channels):
        if frame.frame_no == 10:
            resumed = StillModel(params, [SavedFrame(s) for s in whole.samples], whole.frames_seen)
        expected = whole.apply(prepare([frame], params)[0], frame.frame_no)
        for model in filter(None, (lazy, resumed)):
            mask, warm = model.apply(LazyFrame(frame, params), frame.frame_no)
            assert warm == expected[1]
            assert np.array_equal(mask, expected[0]), frame.frame_no


def test_unchanged_frames_are_not_prepared(monkeypatch):
    rng, prepared = np.random.default_rng(1), []
    scene = rng.integers(60, 180, (24, 32, 3))
    for name in ("preprocess", "preprocess_part"):
        kernel = getattr(imaging, name)
        monkeypatch.setattr(imaging, name, lambda *a, kernel=kernel: prepared.append(1) or kernel(*a))
    model = StillModel(PARAMS)
    for i in range(20):
        data = (scene + rng.integers(-3, 4, scene.shape)).astype(np.uint8).tobytes()
        mask, warm = model.apply(LazyFrame(RawFrame(i, 24, 32, 3, data), PARAMS), i)
        assert warm or not mask.any()
    assert not prepared
