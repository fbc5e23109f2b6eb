import math
import random

import numpy as np

from topicmix.llm import search


def by_hand(rows, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    out = []
    for query in (i for i in whole if i % 5 == 0):
        scores = [(-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query]
        out += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def found(spark, rows, k=5):
    vectors = search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    return sorted(map(tuple, search.top_matches(vectors.where("id % 5 = 0"), vectors, k).collect()))


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(search.blocks, "__defaults__", (16,))
    draw = random.Random(1)
    rows = [(i, [draw.randrange(-8, 8) / 8 for _ in range(3)]) for i in range(150)]
    rows += [(i, [0.5, 0.5, 0.5]) for i in range(200, 260)]  # ties
    assert found(spark, rows) == by_hand(rows, 5)


def test_left_out_vectors_and_few_candidates(spark):
    good = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (5, [0.0, 1.0])]
    odd = [(2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (10, [float("inf"), 1.0]), (None, [1.0, 1.0]), (15, [1.0])]
    assert found(spark, good + odd + good[:1]) == by_hand(good, 5)
    assert found(spark, []) == []


def test_scores_beyond_exact_floats(spark):
    large = float(2**22)
    rows = [(0, [large, 1.0]), (1, [large, 1.0]), (2, [large, 2.0])]
    assert found(spark, rows)[0][2:] == (2, (256 * 2**22) ** 2 + 256 * 512)


def test_a_task_gets_each_vector_of_its_tile_once(spark, monkeypatch):
    # Many small blocks on both sides: sent as pairs of blocks, they would fill more than one Arrow batch can hold.
    monkeypatch.setattr(search.blocks, "__defaults__", (4,))
    draw = random.Random(3)
    rows = [(i, [draw.randrange(-8, 8) / 8 for _ in range(3)]) for i in range(300)]
    vectors = search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    for tile_bytes in (1 << 20, 2000):
        got = search.top_matches(vectors.where("id % 5 = 0"), vectors, 5, tile_bytes)
        assert sorted(map(tuple, got.collect())) == by_hand(rows, 5)
        plan = got._jdf.queryExecution().optimizedPlan().toString()
        assert "FlatMapCoGroupsInArrow" in plan and "Join" not in plan


def test_later_slices_must_beat_the_best_so_far(monkeypatch):
    monkeypatch.setattr(search, "BLOCK_ROWS", 7)
    draw = np.random.default_rng(5)
    x, ids = draw.integers(-3, 4, (60, 2)), np.arange(60) * 2
    rows, found, scores = search.best_of(x[:9], ids[:9], x, ids, 4)
    for i in range(9):
        want = sorted((-int(x[i] @ x[j]), int(ids[j])) for j in range(60) if j != i)[:4]
        assert [(-s, o) for o, s in zip(found[rows == i], scores[rows == i])] == want
