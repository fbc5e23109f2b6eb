import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from topicmix.operators.gaussian import Mixture
from topicmix.operators.scoring import score_models
from topicmix.plans.prediction import predict_hard, predict_soft


def one(mean, cov, weight=1.0):
    return Mixture(np.array([weight]), np.array([mean], float), np.array([cov], float))


def test_peak_density():
    f = one([3.0, -2.0], 10 * np.eye(2)).factorise()
    lp = f.log_pdf(np.array([[3.0, -2.0]]))[0, 0]
    assert lp == pytest.approx(-4.140462, abs=1e-6)
    assert math.exp(lp) == pytest.approx(0.015915, abs=1e-6)


def test_correlated_covariance():
    f = one([0.0, 0.0], [[2.0, 1.0], [1.0, 2.0]]).factorise()
    x = np.array([[1.0, 0.0]])
    assert f.maha2(x)[0, 0] == pytest.approx(2 / 3, abs=1e-9)
    assert f.log_pdf(x)[0, 0] == pytest.approx(-2.720517, abs=1e-6)


def test_singular_covariance_uses_pseudo_determinant():
    f = one([0.0, 0.0], [[0.0, 0.0], [0.0, 4.0]]).factorise()
    x = np.array([[5.0, 2.0]])
    assert f.rank[0] == 1
    assert f.maha2(x)[0, 0] == pytest.approx(1.0, abs=1e-9)
    assert f.log_pdf(x)[0, 0] == pytest.approx(-3.031024, abs=1e-6)


def _points(spark, rows):
    return spark.createDataFrame(
        [(f"s{i}", i, w, [float(v) for v in vec]) for i, (w, vec) in enumerate(rows)],
        "source string, line_no bigint, word string, vector array<double>",
    )


def test_hard_prediction_tie_and_underflow(spark):
    mix = Mixture(np.array([0.5, 0.5]), np.array([[-1.0, 0.0], [1.0, 0.0]]), np.stack([np.eye(2)] * 2))
    pts = _points(spark, [("tie", [0, 0]), ("far", [1000, 0])])
    got = {r["word"]: (r["topic"], r["score"]) for r in predict_hard(pts, mix).collect()}
    assert got["tie"][0] == 0
    assert got["far"] == (1, 0.0)


def test_weights_change_posterior_but_not_density(spark):
    mix = Mixture(np.array([0.99, 0.01]), np.array([[0.0], [3.0]]), np.stack([np.eye(1)] * 2))
    pts = _points(spark, [("x", [2.0])])
    dens = predict_hard(pts, mix, "density").first()
    post = predict_hard(pts, mix, "posterior").first()
    assert (dens["topic"], round(dens["score"], 6)) == (1, 0.241971)
    assert (post["topic"], round(post["prob"], 6)) == (0, 0.956691)
    probs = predict_soft(pts, mix, "posterior").first()["scores"]
    assert sum(probs) == pytest.approx(1.0)


def test_scoring_matches_numpy_in_100_dimensions(spark):
    rng = np.random.default_rng(7)
    d, k = 100, 3
    a = rng.normal(size=(k, d, d)) / 10
    covs = np.einsum("kij,klj->kil", a, a) + 0.05 * np.eye(d)
    mix = Mixture(np.full(k, 1 / k), rng.normal(size=(k, d)), covs)
    x = rng.normal(size=(40, d))
    pts = _points(spark, [(f"w{i}", v) for i, v in enumerate(x)])
    got = np.array([r["log_pdf"] for r in score_models(pts, [((), mix)], ["line_no"]).orderBy("line_no").collect()])
    for j in range(k):
        sign, logdet = np.linalg.slogdet(covs[j])
        diff = x - mix.means[j]
        maha = np.einsum("ni,ni->n", diff, np.linalg.solve(covs[j], diff.T).T)
        want = -0.5 * (d * math.log(2 * math.pi) + logdet + maha)
        np.testing.assert_allclose(got[:, j], want, rtol=1e-9, atol=1e-6)


def test_equal_vectors_get_equal_scores(spark):
    mix = Mixture(np.array([0.5, 0.5]), np.array([[0.0, 0.0], [2.0, 2.0]]), np.stack([np.eye(2)] * 2))
    pts = _points(spark, [("a", [1.0, 1.0]), ("a", [1.0, 1.0]), ("b", [5.0, -3.0])]).repartition(3)
    rows = predict_hard(pts, mix).where(F.col("word") == "a").collect()
    assert rows[0]["topic"] == rows[1]["topic"] and rows[0]["score"] == rows[1]["score"]
