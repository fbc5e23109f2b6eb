"""Scoring points against mixture components with one Arrow pass.

The quadratic form behind every density is O(k·d²) per point; expressed with nested Spark array
lambdas it is interpreted row by row, so it runs here as NumPy matrix products over Arrow batches
(``mapInArrow``).  The factorised models travel to executors as one broadcast variable.  Everything
lighter — exponentials, argmax, normalisation, explode, aggregation — stays in built-in Spark
expressions on the arrays this kernel returns.

Several models can be scored in the same pass (for example every snapshot of a fit); each point then
yields one row per model, tagged with the model's identifying values.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicmix.operators.gaussian import Factors, Mixture

# Arrays the scoring kernel can return per point and model:
#   log_pdf        ln pdf_j(x)
#   maha2          squared Mahalanobis distance to component j
#   log_weighted   ln weight_j + ln pdf_j(x)
#   posterior      weight_j·pdf_j(x) / Σ_i weight_i·pdf_i(x), exact in log space
#   responsibility (floor + weight_j·pdf_j(x)) / Σ_i (floor + weight_i·pdf_i(x))
OUTPUTS = ("log_pdf", "maha2", "log_weighted", "posterior", "responsibility")
_SQL_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType()}


def vectors_of(batch, column: str, d: int) -> np.ndarray:
    """The fixed-length list column of an Arrow batch as an (n, d) float64 matrix."""
    import pyarrow as pa
    import pyarrow.compute as pc

    arr = batch.column(column)
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    if n == 0:
        return np.empty((0, d))
    if arr.null_count:
        raise ValueError(f"column {column} holds null vectors")
    lengths = pc.list_value_length(arr).to_numpy(zero_copy_only=False)
    if (lengths != d).any():
        raise ValueError(f"column {column} holds vectors whose length is not {d}")
    flat = arr.flatten().to_numpy(zero_copy_only=False)
    return np.asarray(flat, dtype=np.float64).reshape(n, d)


def list_column(mat: np.ndarray):
    """An (n, k) matrix as an Arrow list<double> column of n arrays."""
    import pyarrow as pa

    n, k = mat.shape
    offsets = pa.array(np.arange(0, (n + 1) * k, k, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(mat).ravel(), type=pa.float64()))


def constant_column(value, sql_type: str, n: int):
    import pyarrow as pa

    arrow_type = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "double": pa.float64()}[sql_type]
    return pa.array([value] * n, type=arrow_type)


def _output(name: str, fac: Factors, maha: np.ndarray, floor: float) -> np.ndarray:
    from topicmix.operators.gaussian import log_sum_exp, log_weighted

    if name == "maha2":
        return maha
    log_pdf = fac.log_const[None, :] - 0.5 * maha
    if name == "log_pdf":
        return log_pdf
    la = log_weighted(fac, log_pdf, floor if name == "responsibility" else 0.0)
    if name == "log_weighted":
        return la
    return np.exp(la - log_sum_exp(la)[:, None])


def broadcast_models(spark, payload):
    """Ship a model-sized payload to executors once."""
    return spark.sparkContext.broadcast(payload)


def score_models(
    points: DataFrame,
    models: Sequence[tuple[tuple, Mixture]],
    keep: Sequence[str],
    tags: Sequence[tuple[str, str]] = (),
    outputs: Sequence[str] = ("log_pdf",),
    vector_col: str = "vector",
    floor: float = 2.0 ** -23,
) -> DataFrame:
    """One row per point and model: ``keep..., tags..., <outputs as array<double> of k values>``.

    ``models`` pairs each mixture with its tag values (matching ``tags`` names and SQL types).
    """
    if not models:
        raise ValueError("no model to score against")
    for o in outputs:
        if o not in OUTPUTS:
            raise ValueError(f"unknown output {o}")
    d = models[0][1].d
    if any(m.d != d for _, m in models):
        raise ValueError("all models scored together must share one dimension")
    factors = [(tuple(tv), Factors.of(m)) for tv, m in models]
    spark = points.sparkSession
    shipped = broadcast_models(spark, factors)
    keep = list(keep)
    tags = list(tags)
    outputs = list(outputs)
    schema = T.StructType(
        [points.schema[c] for c in keep]
        + [T.StructField(name, _SQL_TYPES[t], False) for name, t in tags]
        + [T.StructField(o, T.ArrayType(T.DoubleType(), False), False) for o in outputs]
    )
    names = [f.name for f in schema.fields]

    def kernel(batches):
        import pyarrow as pa

        loaded = shipped.value
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            x = vectors_of(batch, vector_col, d)
            kept = [batch.column(c) for c in keep]
            for tag_values, fac in loaded:
                maha = fac.maha2(x)
                cols = list(kept)
                cols += [constant_column(v, t, n) for v, (_, t) in zip(tag_values, tags)]
                for o in outputs:
                    cols.append(list_column(_output(o, fac, maha, floor)))
                yield pa.RecordBatch.from_arrays(cols, names=names)

    return points.select(*dict.fromkeys([*keep, vector_col])).mapInArrow(kernel, schema)


def mixture_measures(
    points: DataFrame,
    models: Sequence[tuple[tuple, Mixture]],
    tags: Sequence[tuple[str, str]] = (),
    floor: float = 2.0 ** -23,
    vector_col: str = "vector",
) -> DataFrame:
    """Per model: ``tags…, n, loglik, loglik_floor, floored``.

    ``loglik`` = Σ ln Σ_j weight_j·pdf_j(x) with no floor (exact under underflow), ``loglik_floor``
    adds ``floor`` to every weighted density, and ``floored`` counts points where ``floor`` exceeds
    every weighted density.  Each task emits one partial row per model; Spark sums them.
    """
    import math

    from topicmix.operators.gaussian import log_sum_exp, log_weighted

    d = models[0][1].d
    factors = [(tuple(tv), Factors.of(m)) for tv, m in models]
    shipped = broadcast_models(points.sparkSession, factors)
    tags = list(tags)
    schema = T.StructType(
        [T.StructField(n, _SQL_TYPES[t], False) for n, t in tags]
        + [
            T.StructField("n", T.LongType(), False),
            T.StructField("loglik", T.DoubleType(), False),
            T.StructField("loglik_floor", T.DoubleType(), False),
            T.StructField("floored", T.LongType(), False),
        ]
    )
    names = [f.name for f in schema.fields]
    log_floor = math.log(floor)

    def kernel(batches):
        import pyarrow as pa

        loaded = shipped.value
        acc = np.zeros((len(loaded), 4))
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = vectors_of(batch, vector_col, d)
            for m, (_, fac) in enumerate(loaded):
                la = log_weighted(fac, fac.log_pdf(x), 0.0)
                lse = log_sum_exp(la)
                acc[m, 0] += x.shape[0]
                acc[m, 1] += float(lse.sum())
                # Each of the k densities has the floor added to it.
                acc[m, 2] += float(np.logaddexp(log_floor + math.log(fac.k), lse).sum())
                acc[m, 3] += int((la.max(axis=1) < log_floor).sum())
        if acc[:, 0].sum() == 0:
            return
        cols = []
        for i, (_, t) in enumerate(tags):
            cols.append(pa.array([tv[i] for tv, _ in loaded], type=constant_column(None, t, 0).type))
        cols += [
            pa.array(acc[:, 0].astype(np.int64)),
            pa.array(acc[:, 1]),
            pa.array(acc[:, 2]),
            pa.array(acc[:, 3].astype(np.int64)),
        ]
        yield pa.RecordBatch.from_arrays(cols, names=names)

    tag_names = [n for n, _ in tags]
    partial = points.select(vector_col).mapInArrow(kernel, schema)
    return partial.groupBy(*tag_names).agg(
        F.sum("n").alias("n"),
        F.sum("loglik").alias("loglik"),
        F.sum("loglik_floor").alias("loglik_floor"),
        F.sum("floored").alias("floored"),
    )
