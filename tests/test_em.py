import math

import numpy as np
import pytest

from topicmix.config import PROJECT_FLOOR
from topicmix.operators import em
from topicmix.operators.em import collect_stats, m_step
from topicmix.operators.gaussian import Factors, Mixture
from topicmix.operators.scoring import mixture_measures
from topicmix.plans.fitting import bic, fit_mixture

SQUARE = [[0.0, 0.0], [2.0, 0.0], [0.0, 2.0], [2.0, 2.0]]


def points(spark, xs, parts=1):
    df = spark.createDataFrame([(i, [float(v) for v in x]) for i, x in enumerate(xs)], "line_no bigint, vector array<double>")
    return df.repartition(parts)


def test_one_component_square(spark):
    start = Mixture(np.array([1.0]), np.array([[0.5, 0.5]]), np.array([np.eye(2) * 3]))
    raw = collect_stats(points(spark, SQUARE), [((), start)], 0.0, "full", center=False)[()]
    assert raw.mass[0] == pytest.approx(4.0)
    np.testing.assert_allclose(raw.s1[0], [4, 4])
    np.testing.assert_allclose(raw.s2[0], [[8, 4], [4, 8]])
    new = m_step(collect_stats(points(spark, SQUARE), [((), start)], 0.0)[()], start)
    np.testing.assert_allclose(new.means[0], [1, 1])
    np.testing.assert_allclose(new.covariances[0], np.eye(2), atol=1e-12)
    ll = mixture_measures(points(spark, SQUARE), [((), new)]).first()["loglik"]
    assert ll == pytest.approx(-11.351508, abs=1e-6)
    assert bic(ll, 1, 2, 4)[1] == pytest.approx(29.634488, abs=1e-6)


def test_two_squares_with_and_without_floor(spark):
    xs = SQUARE + [[x + 100, y + 100] for x, y in SQUARE]
    start = Mixture.spherical(np.array([[1.0, 1.0], [101.0, 101.0]]), 10.0)
    plain = m_step(collect_stats(points(spark, xs), [((), start)], 0.0)[()], start)
    np.testing.assert_allclose(plain.weights, [0.5, 0.5])
    np.testing.assert_allclose(plain.covariances[0], np.eye(2), atol=1e-9)
    floored = m_step(collect_stats(points(spark, xs), [((), start)], PROJECT_FLOOR)[()], start)
    assert floored.means[0][0] == pytest.approx(1.001656, abs=1e-6)
    assert floored.covariances[0][0][0] == pytest.approx(1.165549, abs=1e-6)
    assert floored.covariances[0][0][1] == pytest.approx(0.165549, abs=1e-6)


def test_floor_swamps_100_dimensions(spark):
    rng = np.random.default_rng(3)
    start = Mixture.spherical(rng.normal(size=(4, 100)), 10.0)
    stats = collect_stats(points(spark, rng.normal(size=(20, 100))), [((), start)], PROJECT_FLOOR)[()]
    np.testing.assert_allclose(stats.mass, [5.0] * 4, rtol=1e-9)


def test_statistics_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(11)
    xs = rng.normal(size=(300, 2)) * 5
    start = Mixture.spherical(rng.normal(size=(3, 2)) * 5, 10.0)
    one = collect_stats(points(spark, xs, 1), [((), start)], PROJECT_FLOOR)[()]
    many = collect_stats(points(spark, xs, 7), [((), start)], PROJECT_FLOOR)[()]
    np.testing.assert_allclose(one.mass, many.mass, rtol=1e-10)
    np.testing.assert_allclose(one.s2, many.s2, rtol=1e-9, atol=1e-9)
    assert one.total_loglik == pytest.approx(many.total_loglik, rel=1e-12)


def numpy_em(x, w, mu, cov, floor, iters, kind="full"):
    """Independent reference EM written with solve and slogdet."""
    n, d = x.shape
    trace = []
    for _ in range(iters):
        logp = np.empty((n, len(w)))
        for j in range(len(w)):
            diff = x - mu[j]
            _, logdet = np.linalg.slogdet(cov[j])
            maha = np.einsum("ni,ni->n", diff, np.linalg.solve(cov[j], diff.T).T)
            logp[:, j] = -0.5 * (d * math.log(2 * math.pi) + logdet + maha)
        a = floor + w * np.exp(logp)
        trace.append(np.log(a.sum(1)).sum())
        r = a / a.sum(1, keepdims=True)
        mass = r.sum(0)
        w = mass / n
        mu = (r.T @ x) / mass[:, None]
        cov = np.stack([((r[:, j, None] * (x - mu[j])).T @ (x - mu[j])) / mass[j] for j in range(len(w))])
        if kind == "diag":
            cov = np.stack([np.diag(np.diag(c)) for c in cov])
        if kind == "tied":
            shared = np.einsum("k,kij->ij", mass, cov) / n
            cov = np.stack([shared] * len(w))
    return w, mu, cov, trace


@pytest.mark.parametrize("kind", ["full", "diag", "tied"])
def test_fit_matches_independent_numpy_em(spark, kind):
    rng = np.random.default_rng(5)
    centres = np.array([[-20.0, 0.0], [0.0, 15.0], [20.0, -5.0]])
    xs = np.concatenate([c + rng.normal(size=(80, 2)) * 3 for c in centres])
    start = Mixture.spherical(centres + 2.0, 10.0)
    fit = fit_mixture(points(spark, xs, 4), start, max_iter=4, tol=0.0, covariance=kind)
    w, mu, cov, trace = numpy_em(xs, start.weights, start.means, start.covariances, PROJECT_FLOOR, 4, kind)
    assert fit.iterations == 4
    np.testing.assert_allclose(fit.model.weights, w, rtol=1e-8)
    np.testing.assert_allclose(fit.model.means, mu, rtol=1e-8, atol=1e-8)
    np.testing.assert_allclose(fit.model.covariances, cov, rtol=1e-7, atol=1e-8)
    np.testing.assert_allclose([t[1] for t in fit.trace], trace, rtol=1e-10)


def test_fit_stops_on_tolerance_and_never_on_first_iteration(spark):
    xs = np.random.default_rng(1).normal(size=(50, 2))
    start = Mixture.spherical(np.array([[0.0, 0.0]]), 1.0)
    fit = fit_mixture(points(spark, xs), start, max_iter=10, tol=1e9)
    assert fit.iterations == 2
    assert [c for _, _, c in fit.trace] == [False, True]
    assert [i for i, _ in fit.snapshots] == [0, 1, 2]


def test_many_partitions_are_folded_in_fewer_tasks(spark, monkeypatch):
    monkeypatch.setattr(em, "MOST_TASKS", 2)
    points = spark.createDataFrame([([float(i), 1.0],) for i in range(40)], "vector array<double>").repartition(10)
    partial = em.partial_stats(points, [((), Mixture.spherical([[0.0, 0.0]], 1.0))], 0.0, center=False)
    assert partial.count() == 2
    monkeypatch.setattr(em, "TASKS_A_SHARE", 1)
    for added in (em.merge_partials(partial), em.merge_partials(em.merge_partials(partial))):
        (row,) = added.collect()
        np.testing.assert_allclose(row.stats[:2] + row.stats[3:5], [40, 40, sum(range(40)), 40], rtol=1e-12)
    nothing = em.partial_stats(points.limit(0), [((), Mixture.spherical([[0.0, 0.0]], 1.0))], 0.0)
    assert em.merge_partials(nothing).collect() == []


@pytest.mark.parametrize("moment", ["full", "diag"])
@pytest.mark.parametrize("center", [True, False])
def test_few_dimensions_are_folded_at_once_with_the_same_sums(monkeypatch, moment, center):
    rng = np.random.default_rng(9)
    x = np.concatenate([rng.normal(size=(1300, 3)) * 20, [[1e4, 0.0, 0.0]]])
    covariances = np.stack([np.diag([4.0, 9.0, 0.0])] + [np.cov(rng.normal(size=(3, 9))) * 50 for _ in range(4)])
    factors = Factors.of(Mixture(np.array([0.0, 0.1, 0.2, 0.3, 0.4]), rng.normal(size=(5, 3)) * 20, covariances))
    for floor in (0.0, PROJECT_FLOOR):
        together = em.fold(factors, x, floor, moment, center)
        with monkeypatch.context() as one_by_one:
            one_by_one.setattr(em, "LOW_DIMENSIONS", 0)
            np.testing.assert_allclose(together, em.fold(factors, x, floor, moment, center), rtol=1e-9, atol=1e-6)
