"""Parameters of the motion pipeline."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class MotionParams:
    """Settings of the motion-detection stages.

    The defaults are the working setup: frames are scaled to 640 x 480, made
    gray, blurred with a 21 x 21 Gaussian, compared with the last 21 history
    samples of their camera and reduced to regions of at least 2000 square
    pixels (500 * 4, bound included).
    """

    work_width: int | None = 640
    work_height: int | None = 480
    blur_size: int = 21
    n_samples: int = 21
    k: int = 2
    stride: int = 24
    dist2: int = 400
    min_area: float = 2000.0
    shadows_as_motion: bool = True
    suppress_warmup: bool = True
    chunk_len: int = 128
    # "samples": deterministic history samples; "knn": three banks refreshed at random (seeded).
    model: str = "samples"
    knn_history: int = 500

    def with_(self, **changes) -> "MotionParams":
        return replace(self, **changes)

    def working_shape(self, height: int, width: int) -> tuple[int, int]:
        """Height and width of a frame after the resize stage."""
        h = self.work_height if self.work_height else height
        w = self.work_width if self.work_width else width
        return h, w


DEFAULT = MotionParams()
