import numpy as np
import pytest
from pyspark.sql import functions as F

from topicmix.sources.means import initial_means_report, read_initial_means
from topicmix.sources.models import collect_mixtures, model_json_lines, read_model


def test_initial_means_validation(spark):
    lines = spark.createDataFrame(
        [
            ("good", 1, '{"mean_0":[1.0,2.0]}'),
            ("good", 2, '{"mean_1":[3,4e1]}'),
            ("gap", 1, '{"mean_0":[1.0,2.0]}'),
            ("gap", 2, '{"mean_2":[1.0,2.0]}'),
            ("dims", 1, '{"mean_0":[1.0,2.0]}'),
            ("dims", 2, '{"mean_1":[1.0,2.0,0.0]}'),
            ("twice", 1, '{"mean_0":[1.0]}'),
            ("twice", 2, '{"mean_0":[2.0]}'),
        ],
        "seed_set string, line_no int, line string",
    )
    rows = read_initial_means(lines).orderBy("component").collect()
    assert [(r["seed_set"], r["component"], r["k"], r["d"], r["mean"]) for r in rows] == [
        ("good", 0, 2, 2, [1.0, 2.0]),
        ("good", 1, 2, 2, [3.0, 40.0]),
    ]
    report = {r["seed_set"]: r["valid"] for r in initial_means_report(lines).collect()}
    assert report == {"good": True, "gap": False, "dims": False, "twice": False}
    with pytest.raises(ValueError, match="gap"):
        read_initial_means(lines, on_invalid="fail")


def test_read_model_fills_ids_and_weights_and_round_trips(spark):
    files = spark.createDataFrame(
        [
            ("old", 0, 1, '{"mean":[1.0,2.0],"covariance":[[1.0,0.0],[0.0,1.0]]}'),
            ("old", 0, 2, '{"covariance":[[2.0,0.5],[0.5,2.0]],"mean":[3.0,4.0]}'),
            ("new", 0, 1, '{"component":1,"weight":0.25,"mean":[0.0],"covariance":[[1e-1]]}'),
            ("new", 0, 2, '{"weight":7.5e-01,"component":0,"mean":[1.0],"covariance":[[2.0]]}'),
        ],
        "run string, iteration int, line_no int, line string",
    )
    model = read_model(files)
    rows = {(r["run"], r["component"]): (r["weight"], r["k"], r["d"]) for r in model.collect()}
    assert rows == {("old", 0): (0.5, 2, 2), ("old", 1): (0.5, 2, 2), ("new", 0): (0.75, 2, 1), ("new", 1): (0.25, 2, 1)}
    written = model_json_lines(model.where(F.col("run") == "old")).select(
        F.lit("old").alias("run"), F.lit(0).alias("iteration"), (F.col("component") + 1).alias("line_no"), "line"
    )
    again = collect_mixtures(read_model(written), ["run"])[("old",)]
    first = collect_mixtures(model.where(F.col("run") == "old"), ["run"])[("old",)]
    np.testing.assert_array_equal(again.means, first.means)
    np.testing.assert_array_equal(again.covariances, first.covariances)
    np.testing.assert_array_equal(again.weights, first.weights)


def test_inconsistent_snapshot_fails(spark):
    files = spark.createDataFrame(
        [("r", 0, 1, '{"component":0,"mean":[1.0],"covariance":[[1.0]]}'), ("r", 0, 2, '{"component":0,"mean":[1.0],"covariance":[[1.0]]}')],
        "run string, iteration int, line_no int, line string",
    )
    with pytest.raises(Exception):
        read_model(files).collect()
