"""Int8 quantization of unit vectors, with a bound on the resulting cosine similarity error."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

_INT8_MAX = 127


def quantize(unit_vectors: np.ndarray) -> pa.Array:
    """Quantize each row to int8, scaled so that its largest absolute component is 127."""
    codes = np.rint(
        unit_vectors * (_INT8_MAX / np.abs(unit_vectors).max(axis=1, keepdims=True))
    ).astype(np.int8)
    return pa.array(map(np.ndarray.tobytes, codes), pa.binary())


class QuantizedVectors:
    """One or more vectors of the same dimension, as encoded by `quantize`."""

    def __init__(self, codes: pa.Array | pa.ChunkedArray, dimensions: int) -> None:
        self._codes = np.frombuffer(
            b"".join(codes.to_numpy(zero_copy_only=False)), np.int8
        ).reshape(-1, dimensions)
        self._norms = np.sqrt(
            np.einsum("ij,ij->i", self._codes, self._codes, dtype=np.int64)
        ).astype(np.float32)

    def units(self, row_indices: np.ndarray) -> np.ndarray:
        """Return the selected rows as float32 unit vectors."""
        return self._codes[row_indices] / self._norms[row_indices, None]

    def loosened(self, min_cosine: float) -> float:
        """Return a lower bound on the cosine between the `units` of two vectors whose true cosine reaches `min_cosine`.

        Rounding changes each component by at most 0.5, which bounds the angle between a vector and its quantized form.
        The angle between two quantized vectors exceeds the true angle by at most twice that bound.
        """
        dimensions = self._codes.shape[1]
        max_angle_error = math.asin(
            min(1.0, math.sqrt(dimensions) / 2 / float(self._norms.min()))
        )
        float_error = (dimensions + 8) * float(np.finfo(np.float32).eps)
        return (
            math.cos(min(math.pi, math.acos(min_cosine) + 2 * max_angle_error))
            - float_error
        )
