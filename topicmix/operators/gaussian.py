"""Gaussian mixture parameters and their factorised form.

A ``Mixture`` holds k weights, means and full covariances.  Before scoring, every covariance is
factorised once on the driver (model-sized work) into a whitening matrix and a log
pseudo-determinant, following the project's density rule:

* decompose Σ = U·diag(λ)·Uᵀ and keep eigenvalues λ_i > max(λ)·1e6·2^-52;
* maha²(x) = Σ_kept (u_i·(x − μ))² / λ_i, so offsets along dropped directions count nothing;
* log_pdf(x) = −½·(d·ln 2π + Σ_kept ln λ_i + maha²(x)), with the full dimension d.

The factorised form is what executors receive (by broadcast); it is a few arrays of k·d² doubles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from topicmix.config import EIGEN_CUTOFF_FACTOR

LOG_2PI = math.log(2.0 * math.pi)

# Up to this many dimensions, all components are scored at once, coordinate by coordinate, over so many points:
# what is in work then stays in a core's cache.  With more dimensions, each component has a matrix product of its own.
LOW_DIMENSIONS, POINTS_AT_ONCE = 4, 512


@dataclass(frozen=True)
class Mixture:
    """k weights (k,), means (k, d) and covariances (k, d, d), all float64."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def __post_init__(self):
        w = np.asarray(self.weights, dtype=np.float64).reshape(-1)
        m = np.asarray(self.means, dtype=np.float64)
        c = np.asarray(self.covariances, dtype=np.float64)
        if m.ndim != 2 or c.shape != (m.shape[0], m.shape[1], m.shape[1]) or w.shape[0] != m.shape[0]:
            raise ValueError(f"inconsistent mixture shapes: weights {w.shape}, means {m.shape}, covariances {c.shape}")
        object.__setattr__(self, "weights", w)
        object.__setattr__(self, "means", m)
        object.__setattr__(self, "covariances", c)

    @property
    def k(self) -> int:
        return self.means.shape[0]

    @property
    def d(self) -> int:
        return self.means.shape[1]

    @staticmethod
    def spherical(means: np.ndarray, variance: float, weights: np.ndarray | None = None) -> "Mixture":
        means = np.asarray(means, dtype=np.float64)
        k, d = means.shape
        w = np.full(k, 1.0 / k) if weights is None else np.asarray(weights, dtype=np.float64)
        return Mixture(w, means, np.broadcast_to(np.eye(d) * variance, (k, d, d)).copy())

    def factorise(self) -> "Factors":
        return Factors.of(self)


def eigen_spectrum(cov: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Eigenvalues, eigenvectors (columns) and the kept-mask of the density rule."""
    sym = 0.5 * (cov + cov.T)
    lam, vec = np.linalg.eigh(sym)
    top = lam.max() if lam.size else 0.0
    keep = (lam > top * EIGEN_CUTOFF_FACTOR) & (lam > 0.0)
    return lam, vec, keep


@dataclass(frozen=True)
class Factors:
    """Per component: whitening matrix W (d, d) with zero columns for dropped directions,
    the log-density constant −½(d·ln 2π + log pseudo-determinant), and the rank."""

    weights: np.ndarray
    means: np.ndarray
    whiten: np.ndarray
    log_const: np.ndarray
    rank: np.ndarray

    @staticmethod
    def of(mix: Mixture) -> "Factors":
        k, d = mix.k, mix.d
        whiten = np.zeros((k, d, d))
        log_const = np.empty(k)
        rank = np.empty(k, dtype=np.int64)
        for j in range(k):
            lam, vec, keep = eigen_spectrum(mix.covariances[j])
            scale = np.zeros(d)
            scale[keep] = 1.0 / np.sqrt(lam[keep])
            whiten[j] = vec * scale[None, :]
            log_const[j] = -0.5 * (d * LOG_2PI + float(np.sum(np.log(lam[keep]))))
            rank[j] = int(keep.sum())
        return Factors(mix.weights.copy(), mix.means.copy(), whiten, log_const, rank)

    @property
    def k(self) -> int:
        return self.means.shape[0]

    @property
    def d(self) -> int:
        return self.means.shape[1]

    def maha2(self, x: np.ndarray) -> np.ndarray:
        """Squared Mahalanobis distances, shape (n, k)."""
        if self.d <= LOW_DIMENSIONS:
            parts = [self.distances(self.offsets(x[i : i + POINTS_AT_ONCE])) for i in range(0, len(x), POINTS_AT_ONCE)]
            return np.concatenate(parts, axis=1).T if parts else np.empty((0, self.k))
        out = np.empty((x.shape[0], self.k))
        for j in range(self.k):
            y = (x - self.means[j]) @ self.whiten[j]
            out[:, j] = np.einsum("ij,ij->i", y, y)
        return out

    def offsets(self, x: np.ndarray) -> np.ndarray:
        """What lies between each component's mean and each point, shape (d, k, n)."""
        return np.ascontiguousarray(x.T)[:, None, :] - self.means.T[:, :, None]

    def distances(self, offsets: np.ndarray) -> np.ndarray:
        """Squared Mahalanobis distances of such offsets, shape (k, n)."""
        total = np.zeros(offsets.shape[1:])
        for axis in range(self.d):
            along = self.whiten[:, 0, axis, None] * offsets[0]
            for i in range(1, self.d):
                along += self.whiten[:, i, axis, None] * offsets[i]
            total += along * along
        return total

    def log_pdf(self, x: np.ndarray) -> np.ndarray:
        """Log densities, shape (n, k)."""
        return self.log_const[None, :] - 0.5 * self.maha2(x)

    def log_weights(self) -> np.ndarray:
        with np.errstate(divide="ignore"):
            return np.log(self.weights)


def log_weighted(factors: Factors, log_pdf: np.ndarray, floor: float) -> np.ndarray:
    """ln a[n, j] with a = floor + weight_j·pdf_j, computed in log space (exact under underflow)."""
    la = log_pdf + factors.log_weights()[None, :]
    if floor > 0.0:
        la = np.logaddexp(math.log(floor), la)
    return la


def log_sum_exp(a: np.ndarray) -> np.ndarray:
    """Row-wise ln Σ exp, stable for very small and very large values."""
    top = np.max(a, axis=1)
    safe = np.where(np.isfinite(top), top, 0.0)
    with np.errstate(divide="ignore"):
        return safe + np.log(np.sum(np.exp(a - safe[:, None]), axis=1))
