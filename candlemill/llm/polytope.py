"""Multiprobe cross-polytope LSH, following Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015).

Each vector is randomly rotated and hashed to the nearest vertex of the cross-polytope: the index and sign of its
largest absolute coordinate. Three rounds of sign flips and fast Hadamard transforms approximate the rotation. A bucket
key combines several such hashes, and additional probes visit the next closest buckets.

Buckets are balanced only if the vectors are isotropic, but real embeddings often have a few dominant directions. To
reduce skew, a hasher can first partially *whiten* the vectors, shrinking them along a sample's dominant directions.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass, replace

import numpy as np

from candlemill.llm.words import splitmix64
from candlemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_TABLES = 2000

# Shorter vectors are padded, since Hadamard rounds approximate a random rotation poorly in low dimensions.
_MIN_WIDTH = 32
# The bucket count scales with the vector count, keeping about this many unrelated vectors per bucket.
_TARGET_BUCKET_SIZE = 32
_MIN_BITS = 8
# The factor by which buckets may exceed the target size before the hasher is retuned, and the most bits it may add.
_MAX_LOAD_FACTOR = 2
_MAX_EXTRA_BITS = 8
_MEASURED_BITS = 14
# The collision rate is estimated on batches of this many pairs and tables, until this many collisions are observed.
_TRIAL_PAIRS = 1000
_TRIAL_TABLES = 4
_TRIAL_COLLISIONS = 200
# Sketches separate matching from unrelated pairs by this many standard deviations, missing under 1 match in 100,000.
_SKETCH_DEVIATIONS = 4.5
_MAX_SKETCH_BITS = 1024
# Storage and shuffle cost of a bucket entry, excluding its sketch.
_ENTRY_BITS = 1024


class RecallError(ValueError):
    """Raised when the target recall requires more hash tables than allowed."""


@dataclass(frozen=True, eq=False)
class PolytopeHasher:
    """Hash vectors of a given ``dimension`` into ``tables`` independent tables of 2 ** ``bits`` buckets each.

    ``flattening`` defines the whitening: its rows are orthogonal, and their squared norms are the fractions to remove
    along them. After whitening, matching vectors are expected to have a cosine similarity of at least ``min_cosine``.
    """

    dimension: int
    bits: int
    tables: int
    probes: int
    seed: int
    min_cosine: float = 1.0
    flattening: np.ndarray | None = None

    @property
    def sketch_bits(self) -> int:
        """The sketch size at which unrelated pairs nearly always have a larger Hamming distance than matching pairs."""
        p_diff = math.acos(self.min_cosine) / math.pi
        min_bits = (
            _SKETCH_DEVIATIONS
            * (math.sqrt(p_diff * (1 - p_diff)) + 0.5)
            / max(0.5 - p_diff, 0.01)
        ) ** 2
        return min(64 * math.ceil(min_bits / 64), _MAX_SKETCH_BITS)

    @property
    def max_differing_bits(self) -> int:
        p_diff = math.acos(self.min_cosine) / math.pi
        bits = self.sketch_bits
        return (
            math.ceil(
                bits * p_diff
                + _SKETCH_DEVIATIONS * math.sqrt(bits * p_diff * (1 - p_diff))
            )
            + 1
        )

    def flattened(self, vectors: np.ndarray) -> np.ndarray:
        return (
            vectors
            if self.flattening is None
            else vectors - vectors @ self.flattening.T @ self.flattening
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys by vector, table and probe. Probe 0 is the home bucket; the rest follow by distance."""
        columns = self._columns(vectors)
        return np.stack(
            [self._probe(columns, table) for table in range(self.tables)], axis=1
        )

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Pack the signs of ``sketch_bits`` rotated coordinates. A pair differs in each with probability angle / pi."""
        columns = self._columns(vectors)
        bits = self.sketch_bits
        rotated = np.vstack(
            [
                self._rotate(columns, 0, index)
                for index in range(-(-bits // len(columns)))
            ]
        )
        return np.packbits(rotated[:bits] > 0, axis=0).T

    def _probe(self, columns: np.ndarray, table: int) -> np.ndarray:
        """Run a beam search over a table's hashes. A vertex's cost is its squared score gap to the nearest vertex."""
        count = columns.shape[1]
        vertex_bits = len(columns).bit_length()
        keys = np.full((count, 1), self.dimension << 20 | table, np.int64)
        costs = np.zeros((count, 1), np.float32)
        for index, used_bits in enumerate(range(0, self.bits, vertex_bits)):
            # The last hash uses only as many coordinates as the remaining bits can encode.
            rotated = self._rotate(columns, table + 1, index)[
                : 1 << min(vertex_bits, self.bits - used_bits) - 1
            ].T
            scores = np.hstack([rotated, -rotated])
            vertices = np.argpartition(
                -scores, min(self.probes, scores.shape[1]) - 1, axis=1
            )[:, : self.probes]
            gaps = scores.max(axis=1, keepdims=True) - np.take_along_axis(
                scores, vertices, axis=1
            )
            keys = (
                splitmix64(keys).view(np.int64)[:, :, None] + vertices[:, None, :]
            ).reshape(count, -1)
            costs = (costs[:, :, None] + np.square(gaps)[:, None, :]).reshape(count, -1)
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys = np.take_along_axis(keys, best, axis=1)
            costs = np.take_along_axis(costs, best, axis=1)
        return keys

    def _columns(self, vectors: np.ndarray) -> np.ndarray:
        """Return the whitened vectors as columns, zero-padded to a power of two."""
        columns = np.zeros(
            (max(_MIN_WIDTH, 1 << (self.dimension - 1).bit_length()), len(vectors)),
            np.float32,
        )
        columns[: self.dimension] = self.flattened(vectors).T
        return columns

    def _rotate(self, columns: np.ndarray, *seed_parts: int) -> np.ndarray:
        flips = (
            np.random.RandomState([self.seed, *seed_parts]).randint(
                2, size=(3, len(columns), 1)
            )
            * 2
            - 1
        )
        for signs in (flips / math.sqrt(len(columns))).astype(np.float32):
            columns = hadamard_transform(columns * signs)
        return columns


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform to each column in place, in log2(height) butterfly stages."""
    for level in range(len(columns).bit_length() - 1):
        upper, lower = columns.reshape(len(columns) >> level + 1, 2, -1).swapaxes(0, 1)
        difference = upper - lower
        upper += lower
        lower[:] = difference
    return columns


def fit_hasher(
    sample: np.ndarray,
    count: int,
    probes: int,
    min_cosine: float,
    recall: float,
    seed: int,
    max_tables: int,
) -> PolytopeHasher:
    """Fit a hasher that reaches ``recall`` without oversized buckets for ``count`` vectors distributed like the sample.

    Whitening and extra bits both reduce bucket sizes, but require more tables. Each whitening is fitted on one half of
    the sample and validated on the other, and the strongest that costs at most twice the cheapest is selected. If none
    is feasible, the buckets stay oversized, which increases runtime but does not reduce recall.
    """
    train, holdout = np.array_split(_l2_normalize(sample), 2)
    dimension = sample.shape[1]
    bits = max(_MIN_BITS, (count // _TARGET_BUCKET_SIZE).bit_length())
    baseline = calibrated_hasher(
        dimension, bits, probes, min_cosine, recall, seed, max_tables
    )
    if (
        dimension == 1
        or len(holdout) < _TARGET_BUCKET_SIZE
        or _estimate_required_bits(baseline, holdout, count, min_cosine) <= bits
    ):
        return baseline
    neighbours = _sample_at_cosine(np.random.RandomState(seed), holdout, min_cosine)
    costs = {}
    for whitening in (*_iter_whitening_matrices(train), None):
        candidate = replace(baseline, flattening=whitening)
        cosines = (
            _l2_normalize(candidate.flattened(holdout))
            * _l2_normalize(candidate.flattened(neighbours))
        ).sum(axis=1)
        # Whitening separates some pairs more than others. Higher recall on most pairs offsets the few hardest ones.
        cosine = round(np.quantile(cosines, 0.05), 6)
        required_bits = max(
            bits, _estimate_required_bits(candidate, holdout, count, min_cosine)
        )
        if required_bits <= bits + _MAX_EXTRA_BITS and cosine > 0:
            with suppress(RecallError):
                hasher = calibrated_hasher(
                    dimension, required_bits, probes, cosine, recall, seed, max_tables
                )
                costs[replace(hasher, flattening=whitening)] = hasher.tables * (
                    hasher.sketch_bits + _ENTRY_BITS
                )
    return next(
        (hasher for hasher, cost in costs.items() if cost <= 2 * min(costs.values())),
        baseline,
    )


@functools.lru_cache(maxsize=256)
def calibrated_hasher(
    dimension: int,
    bits: int,
    probes: int,
    min_cosine: float,
    recall: float,
    seed: int,
    max_tables: int = MAX_TABLES,
) -> PolytopeHasher:
    """Return a hasher with enough tables to reach ``recall`` at exactly ``min_cosine``, and more for closer pairs.

    The per-table collision rate is estimated on random pairs, since it depends only on the angle.
    """
    hasher = PolytopeHasher(dimension, bits, _TRIAL_TABLES, probes, seed, min_cosine)
    rng = np.random.RandomState(seed)
    if dimension == 1:
        return hasher
    collisions = 0
    trials = 0
    min_rate = 1 - (1 - recall) ** (1 / max_tables)
    while collisions < _TRIAL_COLLISIONS and trials * min_rate < _TRIAL_COLLISIONS:
        vectors = _l2_normalize(rng.standard_normal((_TRIAL_PAIRS, dimension)))
        left_keys = hasher.buckets(vectors)
        right_keys = hasher.buckets(_sample_at_cosine(rng, vectors, min_cosine))
        collisions += (
            ((left_keys[..., :1] == right_keys) | (right_keys[..., :1] == left_keys))
            .any(axis=2)
            .sum()
        )
        trials += _TRIAL_PAIRS * _TRIAL_TABLES
    if collisions < trials * min_rate:
        raise RecallError(
            f"a recall of {recall} at a cosine of {min_cosine} needs more than {max_tables} tables"
        )
    return replace(
        hasher,
        tables=math.ceil(
            math.log(1 - recall) / math.log(1 - min(collisions / trials, 0.9))
        ),
    )


def _iter_whitening_matrices(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Yield whitening matrices from strongest to weakest. Each caps the energy along every direction at a limit."""
    _, singular_values, directions = np.linalg.svd(vectors, full_matrices=False)
    energies = np.square(singular_values)
    # Even isotropic vectors reach this energy along some direction because of sampling noise.
    noise_floor = (
        np.median(energies)
        * (1 + math.sqrt(min(vectors.shape) / max(vectors.shape))) ** 2
    )
    limits = energies[0] / 3.0 ** np.arange(1, 9)
    for limit in np.unique(np.maximum(limits, noise_floor)):
        if (is_dominant := energies > limit).any():
            yield directions[is_dominant] * np.sqrt(
                1 - np.sqrt(limit / energies[is_dominant, None])
            )


def _estimate_required_bits(
    hasher: PolytopeHasher, vectors: np.ndarray, count: int, min_cosine: float
) -> int:
    """Estimate the hash bits needed to keep false-positive collisions low among ``count`` vectors like these.

    The sample is too small to measure the collision rate for many bits. Since hashes are independent, the rate is
    extrapolated from fewer bits.
    """
    is_dissimilar = vectors @ vectors.T < min_cosine
    target_rate = _MAX_LOAD_FACTOR * _TARGET_BUCKET_SIZE / count
    for bits in range(min(hasher.bits, _MEASURED_BITS), _MEASURED_BITS + 1):
        keys_by_table = (
            replace(hasher, bits=bits, tables=4 * _TRIAL_TABLES, probes=1)
            .buckets(vectors)[..., 0]
            .T
        )
        collision_rate = np.mean(
            [(is_dissimilar & (keys[:, None] == keys)).mean() for keys in keys_by_table]
        )
        if collision_rate <= target_rate:
            return bits
    return math.ceil(_MEASURED_BITS * math.log(target_rate) / math.log(collision_rate))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _sample_at_cosine(
    rng: np.random.RandomState, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """Sample a random unit vector with exactly the given cosine similarity to each input vector."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * _l2_normalize(orthogonal)
