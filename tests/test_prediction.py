import math

import pytest

from topicmix.operators.gaussian import Mixture
from topicmix.plans.prediction import filter_topic, predict_hard, scored, topic_top_words


@pytest.fixture(scope="module")
def points(spark):
    rows = [("s", 1, "near", [0.0, 0.0]), ("s", 2, "far", [1e6, 0.0])]
    return spark.createDataFrame(rows, "source string, line_no long, word string, vector array<double>")


def test_weights_decide_between_equal_components(points):
    mix = Mixture.spherical([[0.0, 0.0]] * 2, 1.0)
    mix = Mixture([0.2, 0.8], mix.means, mix.covariances)
    got = {r.word: (r.topic, r.prob) for r in predict_hard(points, mix, "posterior").collect()}
    assert got == {"near": (1, pytest.approx(0.8)), "far": (1, pytest.approx(0.8))}


def test_responsibilities_share_out_what_the_floor_leaves(points):
    mix = Mixture.spherical([[0.0, 0.0], [0.0, 0.0]], 1.0)
    floor = 0.01
    got = {r.word: r.responsibility for r in scored(points, mix, ["word"], ("responsibility",), floor).collect()}
    weighted = 0.5 / (2 * math.pi) + floor
    assert got["near"] == pytest.approx([weighted / (2 * weighted)] * 2)
    assert got["far"] == pytest.approx([0.5, 0.5])


def test_top_words_take_the_best_point_of_a_word(spark):
    rows = [(0, "b", 0.5), (0, "b", 0.9), (0, "a", 0.9), (0, "c", 0.1), (1, "c", 0.3)]
    assigned = spark.createDataFrame(rows, "topic int, word string, score double")
    got = sorted(tuple(r) for r in topic_top_words(assigned, 2).collect())
    assert got == [(0, 1, "a", 0.9), (0, 2, "b", 0.9), (1, 1, "c", 0.3)]
    assert filter_topic(assigned, 1).count() == 1
