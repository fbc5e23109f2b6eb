"""Expectation-maximisation steps as a partial aggregate in Arrow and a final aggregate in Spark.

E-step (per point x and component j)::

    a[j] = floor + weight_j·pdf_j(x)        (computed as a log, exact when densities underflow)
    r[j] = a[j] / Σ_i a[i]                 loglik(x) = ln Σ_i a[i]

Each task folds its points into per-component statistics — mass Σr, first moment Σr·(x−c),
second moment Σr·(x−c)(x−c)ᵀ (or only its diagonal) and the log-likelihood share Σr·loglik(x) —
and emits them as one packed array per model.  The executors add the arrays up in two levels, so that
no task adds those of all partitions, and only the merged, model-sized result reaches the driver.

``c`` is the component's current mean when ``center=True`` (training: avoids cancellation in
Σr·xxᵀ − mass·μμᵀ) and 0 for raw moments.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicmix.operators.gaussian import LOW_DIMENSIONS, POINTS_AT_ONCE, Factors, Mixture, log_sum_exp, log_weighted
from topicmix.operators.scoring import _SQL_TYPES, broadcast_models, constant_column, vectors_of

KINDS = ("full", "diag", "tied")

# Most tasks that one pass over the points is folded in.  Each sends k·(d²+d+2) numbers to the merge, which
# so stays the same size however many partitions the points have.
MOST_TASKS = 10_000
# Tasks whose statistics are added up together, before these sums are.
TASKS_A_SHARE = 100


@dataclass
class Stats:
    """Merged statistics of one model: n points, per component mass, loglik share, s1 (k, d),
    s2 (k, d, d) or its diagonal (k, d), taken about ``center`` (k, d)."""

    n: float
    mass: np.ndarray
    loglik: np.ndarray
    s1: np.ndarray
    s2: np.ndarray
    center: np.ndarray

    @property
    def total_loglik(self) -> float:
        return float(self.loglik.sum())

    def raw(self) -> "Stats":
        """The same statistics about the origin: s1 = Σr·x, s2 = Σr·xxᵀ."""
        c = self.center
        s1 = self.s1 + self.mass[:, None] * c
        if self.s2.ndim == 3:
            s2 = (
                self.s2
                + np.einsum("ki,kj->kij", c, self.s1)
                + np.einsum("ki,kj->kij", self.s1, c)
                + self.mass[:, None, None] * np.einsum("ki,kj->kij", c, c)
            )
        else:
            s2 = self.s2 + 2.0 * c * self.s1 + self.mass[:, None] * c * c
        return Stats(self.n, self.mass, self.loglik, s1, s2, np.zeros_like(c))


def _width(d: int, kind: str) -> int:
    return 2 + d + (d if kind == "diag" else d * d)


def fold(fac: Factors, x: np.ndarray, floor: float, moment: str, center: bool) -> np.ndarray:
    """The statistics of some points under one model: mass, log-likelihood share and moments, a row per component."""
    d = fac.d
    sums = np.zeros((fac.k, _width(d, moment)))
    if d <= LOW_DIMENSIONS:
        for start in range(0, len(x), POINTS_AT_ONCE):
            _fold_low(fac, x[start : start + POINTS_AT_ONCE], floor, moment, center, sums)
        return sums
    la = log_weighted(fac, fac.log_pdf(x), floor)
    lse = log_sum_exp(la)
    r = np.exp(la - lse[:, None])
    sums[:, 0] = r.sum(axis=0)
    sums[:, 1] = r.T @ lse
    for j in range(fac.k):
        dx = x - fac.means[j] if center else x
        rj = r[:, j]
        sums[j, 2 : 2 + d] = rj @ dx
        if moment == "diag":
            sums[j, 2 + d :] = rj @ (dx * dx)
        else:
            sums[j, 2 + d :] = ((dx * rj[:, None]).T @ dx).ravel()
    return sums


def _fold_low(fac: Factors, x: np.ndarray, floor: float, moment: str, center: bool, sums: np.ndarray) -> None:
    """Add the statistics of a few points in a few dimensions to ``sums``, for all components at once."""
    d = fac.d
    offsets = fac.offsets(x)
    r = (fac.log_const + fac.log_weights())[:, None] - 0.5 * fac.distances(offsets)
    # Everything is taken relative to the largest term, so that neither tiny nor huge densities get lost.
    log_floor = math.log(floor) if floor > 0.0 else -math.inf
    top = np.maximum(r.max(axis=0), log_floor)
    r -= top
    np.exp(r, out=r)
    r += np.exp(log_floor - top)
    total = r.sum(axis=0)
    r /= total
    sums[:, 0] += r.sum(axis=1)
    sums[:, 1] += r @ (top + np.log(total))
    about = offsets if center else np.broadcast_to(x.T[:, None, :], offsets.shape)
    for a in range(d):
        held = r * about[a]
        sums[:, 2 + a] += held.sum(axis=1)
        if moment == "diag":
            sums[:, 2 + d + a] += np.einsum("kn,kn->k", held, about[a])
            continue
        for b in range(a, d):
            both = np.einsum("kn,kn->k", held, about[b])
            for place in {a * d + b, b * d + a}:
                sums[:, 2 + d + place] += both


def partial_stats(
    points: DataFrame,
    models: Sequence[tuple[tuple, Mixture]],
    floor: float,
    kind: str = "full",
    center: bool = True,
    tags: Sequence[tuple[str, str]] = (),
    vector_col: str = "vector",
) -> DataFrame:
    """Per-partition partial statistics: ``tags…, share, stats``, one row per model.

    ``stats`` starts with the point count.  Then follow, for each component, its mass, log-likelihood share,
    first moment, and second moment (d² values row by row, or d for ``diag``).
    """
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}")
    moment = "diag" if kind == "diag" else "full"
    d = models[0][1].d
    factors = [(tuple(tv), Factors.of(m)) for tv, m in models]
    shipped = broadcast_models(points.sparkSession, factors)
    tags = list(tags)
    schema = T.StructType(
        [T.StructField(n, _SQL_TYPES[t], False) for n, t in tags]
        + [
            T.StructField("stats", T.ArrayType(T.DoubleType(), False), False),
        ]
    )
    names = [f.name for f in schema.fields]
    width = _width(d, moment)

    def kernel(batches):
        import pyarrow as pa

        loaded = shipped.value
        acc = [np.zeros((fac.k, width)) for _, fac in loaded]
        count = 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = vectors_of(batch, vector_col, d)
            count += x.shape[0]
            for sums, (_, fac) in zip(acc, loaded):
                sums += fold(fac, x, floor, moment, center)
        if count == 0:
            return
        for sums, (tag_values, _) in zip(acc, loaded):
            cols = [constant_column(v, t, 1) for v, (_, t) in zip(tag_values, tags)]
            stats = pa.array([np.concatenate([[float(count)], sums.ravel()])], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*cols, stats], names=names)

    folded = points.select(vector_col).coalesce(MOST_TASKS).mapInArrow(kernel, schema)
    return folded.withColumn("share", F.floor(F.spark_partition_id() / TASKS_A_SHARE))


def merge_partials(*partials: DataFrame, tags: Sequence[str] = ()) -> DataFrame:
    """``tags…, share, stats``: the element-wise sum of partial statistics, which can be merged again."""
    union = partials[0]
    for p in partials[1:]:
        union = union.unionByName(p)
    added = vector_to_array(Summarizer.sum(array_to_vector("stats"))).alias("stats")
    shares = union.groupBy(*tags, "share").agg(added)
    return shares.groupBy(*tags, (F.col("share") * 0).alias("share")).agg(added)


def unpack(packed: np.ndarray, k: int, d: int, kind: str, center: np.ndarray) -> Stats:
    """The statistics of one model from its merged array."""
    table = packed[1:].reshape(k, _width(d, kind))
    s2 = table[:, 2 + d :]
    s2 = s2 if kind == "diag" else s2.reshape(k, d, d)
    return Stats(float(packed[0]), table[:, 0].copy(), table[:, 1].copy(), table[:, 2 : 2 + d].copy(), s2.copy(), center)


def collect_stats(
    points: DataFrame,
    models: Sequence[tuple[tuple, Mixture]],
    floor: float,
    kind: str = "full",
    center: bool = True,
    tags: Sequence[tuple[str, str]] = (),
    vector_col: str = "vector",
) -> dict[tuple, Stats]:
    """One E-step pass over ``points`` for every model; returns merged ``Stats`` per model key."""
    partial = partial_stats(points, models, floor, kind, center, tags, vector_col)
    names = [n for n, _ in tags]
    merged = {tuple(row[n] for n in names): np.array(row["stats"]) for row in merge_partials(partial, tags=names).collect()}
    out = {}
    for key, mix in models:
        none = np.zeros(1 + mix.k * _width(mix.d, kind))
        about = mix.means.copy() if center else np.zeros((mix.k, mix.d))
        out[tuple(key)] = unpack(merged.get(tuple(key), none), mix.k, mix.d, kind, about)
    return out


def m_step(stats: Stats, previous: Mixture, kind: str = "full", reg: float = 0.0) -> Mixture:
    """New weights, means and covariances from merged statistics.

    weight = mass / N, mean = s1 / mass, covariance = s2 / mass − mean·meanᵀ (+ reg·I); the diagonal
    form keeps only the diagonal and the tied form gives every component Σ_j mass_j·Σ_j / N.  A
    component with no mass keeps its previous mean and covariance.
    """
    k, d = previous.k, previous.d
    n = stats.n if stats.n > 0 else float(stats.mass.sum())
    weights = stats.mass / n
    means = previous.means.copy()
    covs = previous.covariances.copy()
    for j in range(k):
        m = stats.mass[j]
        if not m > 0.0:
            continue
        delta = stats.s1[j] / m
        means[j] = stats.center[j] + delta
        if kind == "diag":
            second = stats.s2[j] if stats.s2.ndim == 2 else np.diag(stats.s2[j])
            covs[j] = np.diag(second / m - delta * delta)
        else:
            covs[j] = stats.s2[j] / m - np.outer(delta, delta)
    if kind == "tied":
        shared = np.einsum("k,kij->ij", stats.mass, covs) / n
        covs = np.broadcast_to(shared, (k, d, d)).copy()
    if reg:
        updated = (stats.mass > 0.0) | (kind == "tied")
        covs[updated] += reg * np.eye(d)
    return Mixture(weights, means, covs)
