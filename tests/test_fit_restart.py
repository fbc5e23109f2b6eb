import os

import numpy as np
import pytest

from topicmix.operators.gaussian import Mixture
from topicmix.plans import fitting, jobs
from topicmix.sources.fitlog import FitLog


@pytest.fixture()
def points(spark):
    rng = np.random.default_rng(6)
    x = np.concatenate([rng.normal(at, 1.5, (150, 2)) for at in ([0, 0], [5, 1], [2, 6])])
    return spark.createDataFrame([(row.tolist(),) for row in x], "vector array<double>")


START = Mixture.spherical([[1.0, 1.0], [3.0, 1.0], [2.0, 3.0]], 10.0)


def test_a_stopped_fit_ends_like_one_without_a_stop(spark, points, scratch, monkeypatch):
    whole = fitting.fit_mixture(points, START, max_iter=30, tol=0.05)
    record = FitLog.record

    def stop_after_iteration_3(self, iteration, *rest):
        record(self, iteration, *rest)
        if iteration == 4:
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(FitLog, "record", stop_after_iteration_3)
        fitting.fit_in_folder(points, START, scratch, max_iter=30, tol=0.05)
    # A snapshot that the stop left without its last lines is ignored.
    os.makedirs(f"{scratch}/snapshots/iteration=5")
    with open(f"{scratch}/snapshots/iteration=4/run-1.json") as last, open(f"{scratch}/snapshots/iteration=5/run-1.json", "w") as half:
        half.write(last.read()[:-200])

    fit = fitting.fit_in_folder(points, START, scratch, max_iter=30, tol=0.05)
    assert fit.iterations == whole.iterations > 5 and [i for i, _ in fit.snapshots] == list(range(whole.iterations + 1))
    for name in ("weights", "means", "covariances"):
        np.testing.assert_allclose(getattr(fit.model, name), getattr(whole.model, name), rtol=1e-9, atol=1e-9)
    rows = FitLog(spark, scratch).trace().orderBy("iteration").collect()
    assert [row.run for row in rows] == [1] * 4 + [2] * (whole.iterations - 4)
    assert [row.converged for row in rows] == [False] * (whole.iterations - 1) + [True]
    np.testing.assert_allclose([row.loglik for row in rows], [loglik for _, loglik, _ in whole.trace], rtol=1e-12)
    # A fit that has ended isn't run again.
    assert fitting.fit_in_folder(points, START, scratch, max_iter=30, tol=0.05).iterations == whole.iterations


def test_clustering_assigns_words_and_writes_its_files(spark, scratch):
    # Two clear groups of words, a repeated one, and lines that can't be read.
    lines = [f"left{i},{i % 3},{i % 2}" for i in range(30)] + [f"right{i},{40 + i % 3},{i % 2}" for i in range(30)]
    lines += ["left0,0,0", "broken,1", "", "nan,nan,1"]
    table = spark.createDataFrame([("a", n, line) for n, line in enumerate(lines)], "source string, line_no long, line string")
    start = Mixture.spherical([[1.0, 1.0], [35.0, 1.0]], 10.0)
    rows = jobs.cluster_lines(table, start, scratch, 2.0**-23, 0.0).collect()
    assert len(rows) == 61 and all(row.topic == row.word.startswith("right") for row in rows)
    model = {row.component: row for row in spark.read.json(f"{scratch}/model").collect()}
    assert abs(model[0].weight - 31 / 61) < 1e-6 and abs(model[1].mean[0] - 41) < 1e-3
    first = next(row for row in rows if row.word == "left1")
    cov = np.array(model[0].covariance)
    apart = np.array([1.0, 1.0]) - model[0].mean
    want = np.exp(-0.5 * apart @ np.linalg.solve(cov, apart)) / (2 * np.pi * np.sqrt(np.linalg.det(cov)))
    assert abs(first.score - want) < 1e-9 * want
    assert spark.read.csv(f"{scratch}/rejected_lines").first()[0] == "3"
    assert spark.read.csv(f"{scratch}/predictions_by_topic").count() == spark.read.text(f"{scratch}/predictions_soft").count() == 61
    with pytest.raises(ValueError, match="3 lines"):
        jobs.cluster_lines(table, start, f"{scratch}/again", 2.0**-23, 0.0, on_bad="fail")
