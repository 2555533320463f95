"""Euclidean locality-sensitive hashing with 2-stable projections (Datar, Immorlica, Indyk and Mirrokni, 2004)."""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from fareline.llm.sketches import band_keys

# Quantization steps per unit for vectors and projection directions. Quantizing makes their dot products exact,
# so a vector hashes to the same buckets on every machine and in every batch.
_VECTOR_STEPS, _DIRECTION_STEPS = 2.0**20, 2.0**10


@dataclass(frozen=True)
class HashFamily:
    """An LSH family that maps a unit vector to ``tables`` bucket keys.

    Each key combines ``projections`` values of the form ``floor((a . v + b) / width)``.
    """

    projections: int
    tables: int
    width: float
    seed: int = 0

    @classmethod
    def for_corpus(
        cls, n_elements: int, cosine: float, recall: float, seed: int = 0
    ) -> "HashFamily":
        """Build a family in which pairs with similarity exactly ``cosine`` collide with probability ``recall``.

        ``n_elements`` is the total element count across all vectors. A false collision shuffles whole vectors,
        while an extra table shuffles only one key per vector. Keys therefore get longer with both the number and
        the dimension of the vectors, and tables are added to maintain recall.
        """
        max_distance = math.sqrt(max(2 - 2 * cosine, 1e-6))
        width = 4 * max_distance
        false_collision_prob = collision_probability(math.sqrt(2), width)
        projections = math.ceil(
            math.log(max(n_elements, 2)) / -math.log(false_collision_prob)
        )
        tables = math.ceil(
            math.log1p(-recall)
            / math.log1p(-(collision_probability(max_distance, width) ** projections))
        )
        return cls(projections, tables, width, seed)

    def buckets(self, unit_vectors: np.ndarray) -> pa.ListArray:
        """Return each unit vector's bucket key in every table."""
        directions, shifts = _sample_projections(self, unit_vectors.shape[1])
        projected = (
            np.rint(unit_vectors * _VECTOR_STEPS)
            @ directions
            / (_VECTOR_STEPS * _DIRECTION_STEPS)
        )
        quantized = np.floor(projected / self.width + shifts).astype(np.int64)
        return band_keys(quantized + (unit_vectors.shape[1] << 32), self.tables)


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points ``distance`` apart collide under one quantized Gaussian projection."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) + math.sqrt(2 / math.pi) / ratio * math.expm1(
        -(ratio**2) / 2
    )


def normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors of equal length into rows of a float64 matrix, avoiding overflow."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@lru_cache(maxsize=4)
def _sample_projections(
    family: HashFamily, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng([family.seed, dimensions])
    count = family.projections * family.tables
    return np.rint(
        rng.standard_normal((dimensions, count)) * _DIRECTION_STEPS
    ), rng.random(count)
