"""Drawing movement boxes on frames."""

from __future__ import annotations

import numpy as np

# Outline colour in B, G, R order, and its luma for one-channel frames.
RED_BGR = (0, 0, 255)
RED_GRAY = 76


def draw_boxes(frame: np.ndarray, boxes, work_w: int, work_h: int, thickness: int = 2) -> np.ndarray:
    """Paint the outline of each box, scaled from the working size to the frame's size.

    A box (x, y, w, h) has corners (x, y) and (x + w, y + h). Pixels within
    Chebyshev distance ``thickness // 2`` of the scaled outline are painted,
    clipped to the frame.
    """
    if not boxes:
        return frame
    out = frame.copy()
    h, w, c = out.shape
    t = thickness // 2
    colour = np.array(RED_BGR if c == 3 else [RED_GRAY] * c, dtype=np.uint8)
    sx, sy = w / work_w, h / work_h
    ys = np.arange(h)[:, None]
    xs = np.arange(w)[None, :]
    for bx, by, bw, bh in boxes:
        x1, y1 = int(round(bx * sx)), int(round(by * sy))
        x2, y2 = int(round((bx + bw) * sx)), int(round((by + bh) * sy))
        outer = (xs >= x1 - t) & (xs <= x2 + t) & (ys >= y1 - t) & (ys <= y2 + t)
        inner = (xs > x1 + t) & (xs < x2 - t) & (ys > y1 + t) & (ys < y2 - t)
        out[outer & ~inner] = colour
    return out
