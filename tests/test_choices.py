import hashlib

import numpy as np
import pytest
from topicmix.plans.fitting import fit_mixture, init_random_samples, kmeans_centres, sample_hash, select_k_bic


@pytest.fixture(scope="module")
def two_round_groups(spark):
    """Points around (0, 0) and (40, 0) with equal spread in all directions."""
    x = np.random.default_rng(3).normal(size=(400, 2)) + np.repeat([[0, 0], [40, 0]], 200, axis=0)
    rows = [("s", i, [float(v) for v in row]) for i, row in enumerate(x)]
    return x, spark.createDataFrame(rows, "source string, line_no long, vector array<double>").persist()


def test_kmeans_and_bic_find_the_groups(two_round_groups):
    x, points = two_round_groups
    centres = kmeans_centres(points, 2)
    want = [x[:200].mean(axis=0), x[200:].mean(axis=0)]
    np.testing.assert_allclose(centres[np.argsort(centres[:, 0])], want, atol=1e-9)
    rows = select_k_bic(points, [2, 41]).collect()  # 41 components would need 410 points
    assert [(r.k, r.n_params, r.is_best) for r in rows] == [(2, 11, True)]


def test_random_start_takes_blocks_in_hash_order(two_round_groups):
    x, points = two_round_groups
    order = [r.line_no for r in points.select("line_no", sample_hash(7).alias("h")).orderBy("h").collect()]
    model = sorted(init_random_samples(points, 3, 5, 7).collect(), key=lambda r: r.component)
    for j, row in enumerate(model):
        block = x[order[5 * j : 5 * j + 5]]
        np.testing.assert_allclose(row["mean"], block.mean(axis=0))
        np.testing.assert_allclose(row["covariance"], np.diag(block.var(axis=0)), atol=1e-12)
    with pytest.raises(ValueError):
        init_random_samples(points, 41, 10)
