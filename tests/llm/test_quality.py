import random

import numpy as np

from topicmix.llm import quality

BAD, POOR = ["awful", "vile"], ["!!", "%%%"]


def made_up(count, seed):
    """Texts of neutral words; grade 0 has bad words among them, grade 1 noise marks."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for doc_id in range(count):
        grade = draw.choice([0, 1, 2, 2, 2])
        text = draw.choices(words, k=draw.randrange(5, 200))
        for word in [BAD, POOR, []][grade] * 2:
            text.insert(draw.randrange(len(text)), word)
        rows.append((doc_id, " ".join(text), grade))
    return rows


def test_held_out_accuracy_and_order(spark):
    model = quality.fit_grades(spark.createDataFrame(made_up(1500, 1), "doc_id long, text string, grade int"))
    assert np.all(np.diff(model.thresholds) > 0)
    held = made_up(400, 2)
    rows = quality.grade(spark.createDataFrame(held, "doc_id long, text string, grade int"), model).collect()
    assert sum((r.p_good >= 0.5) == (r.grade == 2) for r in rows) / len(rows) > 0.98
    means = [np.mean([r.expected_grade for r in rows if r.grade == g]) for g in range(3)]
    assert means == sorted(means)


def test_job_returns_rejected_documents_too(spark, scratch):
    rows = made_up(600, 4)
    spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    labels = [(doc_id, int(grade == 2), int(grade == 0)) for doc_id, _, grade in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    got = quality.grade_job(spark, scratch).collect()
    assert len(got) == len(rows) and {r.selected for r in got} == {True, False}
    for r in got:
        assert r.selected == (r.p_good >= 0.5) and np.isclose(r.expected_grade, r.p_above_lowest + r.p_good)


def test_fit_reads_at_most_its_bound(spark):
    rows = spark.createDataFrame(made_up(300, 3), "doc_id long, text string, grade int")
    few, all_of_them = (quality.fit_grades(rows, n) for n in (20, 300))
    assert len(few.weights) < len(all_of_them.weights)


def test_labels_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a", 9.0), (2, None, 9.0), (3, "", 9.0), (None, "b", 9.0)], "doc_id long, text string, p_good double")
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 1), (2, 0, 0), (3, None, None), (None, 1, 0)], "doc_id long, quality int, toxic int")
    rated = quality.rated_documents(docs, labels)
    assert {r.doc_id: r.grade for r in rated.collect()} == {1: 0, 2: 1, 3: None}
    graded = quality.grade(docs, quality.fit_grades(rated)).collect()
    assert len(graded) == 4 and all(0 <= r.p_good <= 1 for r in graded)
    empty = quality.fit_grades(rated.limit(0))
    assert quality.grade(docs.limit(0), empty).collect() == []
    assert np.allclose(empty.tails(np.zeros(1)), [[2 / 3, 1 / 3]])
