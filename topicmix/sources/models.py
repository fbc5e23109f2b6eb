"""Saved mixture models: one JSON line per component holding ``mean`` and ``covariance``.

Older files carry neither a component id nor a weight, so the line order gives the id and weights
default to 1/k.  Newer files carry ``component`` and ``weight``; key order and number spelling vary.
A snapshot is identified by its key columns (for example ``run, iteration``).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicmix.operators.gaussian import Mixture

COMPONENT_SCHEMA = T.StructType(
    [
        T.StructField("component", T.IntegerType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("mean", T.ArrayType(T.DoubleType())),
        T.StructField("covariance", T.ArrayType(T.ArrayType(T.DoubleType()))),
    ]
)

MODEL_COLUMNS = ["component", "weight", "mean", "covariance"]


def read_model(files: DataFrame, keys: Sequence[str] = ("run", "iteration"), line_col: str = "line") -> DataFrame:
    """Parse model lines into ``keys..., component, k, d, weight, mean, covariance``.

    A snapshot whose ids are not 0..k−1 each once, or whose dimensions disagree, fails the job.
    """
    keys = list(keys)
    snap = Window.partitionBy(*keys)
    parsed = (
        files.withColumn("_c", F.from_json(F.col(line_col), COMPONENT_SCHEMA))
        .withColumn("k", F.count(F.lit(1)).over(snap).cast("int"))
        .withColumn("component", F.coalesce(F.col("_c.component"), (F.col("line_no") - 1).cast("int")))
        .withColumn("weight", F.coalesce(F.col("_c.weight"), 1.0 / F.col("k")))
        .withColumn("mean", F.col("_c.mean"))
        .withColumn("covariance", F.col("_c.covariance"))
        .withColumn("d", F.size("mean"))
    )
    shape_ok = (
        F.col("mean").isNotNull()
        & (F.size("covariance") == F.col("d"))
        & F.forall("covariance", lambda row: F.size(row) == F.col("d"))
        & (F.col("d") >= 1)
    )
    checked = (
        parsed.withColumn("_ids", F.size(F.collect_set("component").over(snap)))
        .withColumn("_lo", F.min("component").over(snap))
        .withColumn("_hi", F.max("component").over(snap))
        .withColumn("_dlo", F.min("d").over(snap))
        .withColumn("_dhi", F.max("d").over(snap))
        .withColumn(
            "_ok",
            shape_ok
            & (F.col("_ids") == F.col("k"))
            & (F.col("_lo") == 0)
            & (F.col("_hi") == F.col("k") - 1)
            & (F.col("_dlo") == F.col("_dhi")),
        )
    )
    label = F.concat_ws("/", *[F.col(k).cast("string") for k in keys])
    guarded = checked.withColumn(
        "_fail",
        F.when(~F.col("_ok"), F.raise_error(F.concat(F.lit("inconsistent model snapshot "), label))),
    )
    return guarded.where(F.col("_fail").isNull()).select(*keys, "component", "k", "d", "weight", "mean", "covariance")


def model_json_lines(model: DataFrame) -> DataFrame:
    """``component, line``: each component as a JSON object with its id, weight, mean and covariance.

    Doubles are written in their shortest round-trip form, so reading the lines back gives the model.
    """
    return model.select(
        "component",
        F.to_json(F.struct(*[F.col(c) for c in MODEL_COLUMNS])).alias("line"),
    )


def write_model(model: DataFrame, path: str) -> None:
    """Save a model as JSON lines (text folder)."""
    model_json_lines(model).orderBy("component").select(F.col("line").alias("value")).write.mode("error").text(path)


def collect_mixtures(model: DataFrame, keys: Sequence[str] = ()) -> dict[tuple, Mixture]:
    """Bring model-sized snapshots to the driver as ``Mixture`` objects, keyed by their key values."""
    keys = list(keys)
    rows = model.select(*keys, "component", "weight", "mean", "covariance").collect()
    grouped: dict[tuple, list] = {}
    for r in rows:
        grouped.setdefault(tuple(r[k] for k in keys), []).append(r)
    out = {}
    for key, comps in grouped.items():
        comps.sort(key=lambda r: r["component"])
        out[key] = Mixture(
            np.array([r["weight"] for r in comps], dtype=np.float64),
            np.array([r["mean"] for r in comps], dtype=np.float64),
            np.array([r["covariance"] for r in comps], dtype=np.float64),
        )
    return dict(sorted(out.items()))


def mixture_rows(mix: Mixture) -> list[tuple]:
    """``(component, weight, mean, covariance)`` tuples of plain Python values."""
    return [
        (j, float(mix.weights[j]), [float(v) for v in mix.means[j]], [[float(v) for v in row] for row in mix.covariances[j]])
        for j in range(mix.k)
    ]


MIXTURE_SCHEMA = T.StructType(
    [
        T.StructField("component", T.IntegerType(), False),
        T.StructField("weight", T.DoubleType(), False),
        T.StructField("mean", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("covariance", T.ArrayType(T.ArrayType(T.DoubleType(), False), False), False),
    ]
)


def mixture_frame(spark: SparkSession, mix: Mixture) -> DataFrame:
    """A fitted model as a k-row DataFrame ``component, weight, mean, covariance``."""
    return spark.createDataFrame(mixture_rows(mix), MIXTURE_SCHEMA)


def mixtures_frame(spark: SparkSession, mixes: dict[tuple, Mixture], key_fields: Sequence[T.StructField]) -> DataFrame:
    """Several models in one DataFrame, with their key columns first."""
    schema = T.StructType(list(key_fields) + list(MIXTURE_SCHEMA.fields))
    rows = [tuple(key) + row for key, mix in mixes.items() for row in mixture_rows(mix)]
    return spark.createDataFrame(rows, schema)
