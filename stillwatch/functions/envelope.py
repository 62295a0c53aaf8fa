"""Safe decoding of pickled frame envelopes.

An envelope is a pickled mapping with ``frame_no``, ``frame`` (raw bytes),
``shape`` and ``dtype``. Loading a pickle can run arbitrary code, so the
unpickler here resolves exactly one global, ``numpy.dtype``, to an inert
stand-in that only records the type code; any other global is refused and
the file becomes an error row.
"""

from __future__ import annotations

import io
import pickle

# Type-code kinds of NumPy dtypes and the names they take.
KIND_NAMES = {"u": "uint", "i": "int", "f": "float", "c": "complex", "b": "bool"}


class DTypeName:
    """Stand-in for ``numpy.dtype`` that records the type code and nothing else."""

    def __init__(self, code=None, *args):
        self.code = code if isinstance(code, str) else None

    def __setstate__(self, state):
        self.state = state

    @property
    def itemsize(self) -> int | None:
        c = self.code or ""
        digits = c.lstrip("<>|=")[1:]
        return int(digits) if digits.isdigit() else None

    @property
    def name(self) -> str | None:
        c = (self.code or "").lstrip("<>|=")
        if not c or c[0] not in KIND_NAMES or self.itemsize is None:
            return None
        if c[0] == "b":
            return "bool"
        return f"{KIND_NAMES[c[0]]}{self.itemsize * 8}"


class _Unpickler(pickle.Unpickler):
    def find_class(self, module, name):
        if module == "numpy" and name == "dtype":
            return DTypeName
        raise pickle.UnpicklingError(f"refused global {module}.{name}")


def decode_envelope(content: bytes):
    """Decode one envelope to (frame_no, height, width, channels, dtype, data, error).

    On any failure all fields but ``error`` are None; nothing raises.
    """
    bad = (None, None, None, None, None, None)
    if content is None:
        return (*bad, "no content")
    try:
        obj = _Unpickler(io.BytesIO(bytes(content))).load()
    except Exception as exc:
        return (*bad, f"unreadable pickle: {type(exc).__name__}: {exc}")
    if type(obj) is not dict:
        return (*bad, f"envelope is a {type(obj).__name__}, not a dict")
    missing = [k for k in ("frame_no", "frame", "shape", "dtype") if k not in obj]
    if missing:
        return (*bad, f"missing keys: {', '.join(missing)}")
    fno, frame, shape, dtype = obj["frame_no"], obj["frame"], obj["shape"], obj["dtype"]
    if type(fno) is not int:
        return (*bad, "frame_no is not an integer")
    if not isinstance(frame, (bytes, bytearray)):
        return (*bad, "frame is not bytes")
    if not isinstance(shape, (tuple, list)) or len(shape) not in (2, 3):
        return (*bad, "shape must hold two or three integers")
    if any(type(s) is not int or s < 1 for s in shape):
        return (*bad, "shape must hold positive integers")
    if not isinstance(dtype, DTypeName) or dtype.name is None:
        return (*bad, "dtype is not a numpy dtype")
    h, w = shape[0], shape[1]
    c = shape[2] if len(shape) == 3 else 1
    need = h * w * c * dtype.itemsize
    if len(frame) != need:
        return (*bad, f"frame holds {len(frame)} bytes, shape needs {need}")
    if not (-(2**63) <= fno < 2**63) or max(h, w, c) >= 2**31:
        return (*bad, "number out of range")
    return fno, h, w, c, dtype.name, bytes(frame), None
