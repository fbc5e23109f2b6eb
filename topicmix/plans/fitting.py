"""Fitting Gaussian mixtures by EM, and the jobs built on it.

The loop runs on the driver over model-sized state only: each iteration is one Spark job — an E-step
pass over the cached points that returns merged statistics — followed by a NumPy M-step on k rows.
Several models (for example every candidate k of a BIC search) are fitted in the same passes.

Iteration i evaluates the log-likelihood under the current model, then updates it; the fit stops
after iteration i when i is not its first iteration and the log-likelihood moved by less than
``tol``, or after ``max_iter`` iterations.  Snapshot 0 is the start and snapshot i+1 the model after
iteration i, the stopping one included.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicmix.config import PROJECT_FLOOR, PROJECT_START_VARIANCE, PROJECT_TOLERANCE, job_folder
from topicmix.operators.em import Stats, collect_stats, m_step, merge_partials, partial_stats
from topicmix.operators.gaussian import Mixture
from topicmix.operators.scoring import mixture_measures
from topicmix.plans import inputs
from topicmix.sources.fitlog import FitLog, Recorded
from topicmix.sources.models import MIXTURE_SCHEMA, mixture_frame, mixture_rows, mixtures_frame, write_model

FIT_SCHEMA = T.StructType(list(MIXTURE_SCHEMA.fields) + [T.StructField("iterations", T.IntegerType(), False)])


@dataclass
class Fit:
    model: Mixture
    iterations: int = 0
    snapshots: list[tuple[int, Mixture]] = field(default_factory=list)
    trace: list[tuple[int, float, bool]] = field(default_factory=list)


def fit_models(
    points: DataFrame,
    starts: dict[tuple, Mixture],
    max_iter: int = 10,
    tol: float = PROJECT_TOLERANCE,
    covariance: str = "full",
    floor: float = PROJECT_FLOOR,
    reg: float = 0.0,
    start_iteration: int = 0,
    tags: Sequence[tuple[str, str]] = (),
    vector_col: str = "vector",
    previous_loglik: float | None = None,
    record: Callable[[int, Mixture, float, bool], None] | None = None,
) -> dict[tuple, Fit]:
    """Fit every start model by EM over the same cached points; converged models drop out.

    ``record`` is called after each iteration with the snapshot's number, the new model, the iteration's
    log-likelihood and whether it converged.  ``previous_loglik`` is that of the iteration before the start.
    """
    cached = spread(points.select(vector_col)).persist(StorageLevel.MEMORY_AND_DISK)
    fits = {key: Fit(m, 0, [(start_iteration, m)], []) for key, m in starts.items()}
    active = dict(starts)
    previous: dict[tuple, float | None] = dict.fromkeys(starts, previous_loglik)
    try:
        for it in range(start_iteration, max_iter):
            if not active:
                break
            stats = collect_stats(cached, list(active.items()), floor, covariance, True, tags, vector_col)
            for key in list(active):
                s = stats[key]
                ll = s.total_loglik
                new = m_step(s, active[key], covariance, reg)
                converged = previous[key] is not None and abs(ll - previous[key]) < tol
                fit = fits[key]
                fit.trace.append((it, ll, converged))
                fit.snapshots.append((it + 1, new))
                fit.iterations += 1
                fit.model = new
                previous[key] = ll
                if record:
                    record(it + 1, new, ll, converged)
                if converged:
                    del active[key]
                else:
                    active[key] = new
    finally:
        cached.unpersist()
    return fits


def spread(points: DataFrame) -> DataFrame:
    """Points that are iterated over many times, spread over at least every core of the cluster.

    Inputs with fewer partitions than cores (one large file, say) are hash-repartitioned once before
    caching, so each EM pass runs on all cores; inputs that are already split are left as they are.
    """
    cores = points.sparkSession.sparkContext.defaultParallelism
    if points.rdd.getNumPartitions() < cores:
        return points.repartition(cores)
    return points


def fit_mixture(points: DataFrame, start: Mixture, **kwargs) -> Fit:
    """Fit one model (see ``fit_models`` for the parameters)."""
    return fit_models(points, {(): start}, **kwargs)[()]


def fit_in_folder(points: DataFrame, start: Mixture, folder: str, max_iter: int = 10, **kwargs) -> Fit:
    """Fit one model and save it in ``folder`` before the first and after every iteration.

    If ``folder`` has snapshots of an earlier run that was stopped, the fit goes on from the last complete one, and
    ends with the same model as without a stop.  The ``Fit`` returned covers all runs.
    """
    log = FitLog(points.sparkSession, folder)
    done = log.resume()
    if done is None:
        log.record(0, start)
        done = Recorded(1, 0, start, [], [(0, start)])
    if done.iteration >= max_iter or (done.trace and done.trace[-1][2]):
        return Fit(done.model, len(done.trace), done.snapshots, done.trace)
    known = done.trace and done.trace[-1][0] == done.iteration - 1
    fit = fit_mixture(
        points, done.model, max_iter=max_iter, start_iteration=done.iteration,
        previous_loglik=done.trace[-1][1] if known else None, record=log.record, **kwargs,
    )
    return Fit(fit.model, len(done.trace) + fit.iterations, done.snapshots + fit.snapshots[1:], done.trace + fit.trace)


def fit_frame(spark: SparkSession, fit: Fit, extra: dict | None = None) -> DataFrame:
    """The final model of a fit: ``component, weight, mean, covariance, iterations[, extra…]``."""
    extra = extra or {}
    fields = list(FIT_SCHEMA.fields) + [T.StructField(n, t, False) for n, (t, _) in extra.items()]
    rows = [r + (fit.iterations,) + tuple(v for _, v in extra.values()) for r in mixture_rows(fit.model)]
    return spark.createDataFrame(rows, T.StructType(fields))


def history_frame(spark: SparkSession, fit: Fit) -> DataFrame:
    """Every snapshot: ``iteration, component, weight, mean, covariance``."""
    return mixtures_frame(
        spark, {(i,): m for i, m in fit.snapshots}, [T.StructField("iteration", T.IntegerType(), False)]
    )


def trace_frame(spark: SparkSession, fit: Fit) -> DataFrame:
    """``iteration, loglik, converged`` for every iteration run."""
    schema = "iteration int, loglik double, converged boolean"
    return spark.createDataFrame([(int(i), float(ll), bool(c)) for i, ll, c in fit.trace], schema)


def write_trace(spark: SparkSession, fit: Fit, path: str, mode: str = "error") -> None:
    """The trace as text lines ``Iteration i log_likelihood:value``."""
    line = F.format_string("Iteration %d log_likelihood:%s", F.col("iteration"), F.col("loglik").cast("string"))
    trace_frame(spark, fit).orderBy("iteration").select(line.alias("value")).coalesce(1).write.mode(mode).text(path)


def stats_frame(merged: DataFrame, k: int, d: int) -> DataFrame:
    """Merged statistics with full second moments, by component: ``component, mass, s1, s2, loglik``."""
    width = 2 + d + d * d
    components = F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda j: F.slice("stats", j * width + 2, width))
    return merged.select(F.posexplode(components).alias("component", "s")).select(
        F.col("component").cast("int").alias("component"),
        F.col("s")[0].alias("mass"),
        F.slice("s", 3, d).alias("s1"),
        F.slice("s", 3 + d, d * d).alias("s2"),
        F.col("s")[1].alias("loglik"),
    )


def model_frame_with(spark: SparkSession, mix: Mixture, loglik: float | None = None) -> DataFrame:
    frame = mixture_frame(spark, mix)
    return frame if loglik is None else frame.withColumn("loglik", F.lit(float(loglik)))


# ---------------------------------------------------------------------------------------------
# Jobs over the project tables.


def sufficient_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw E-step statistics of the 2-D points under snapshot 3 of the 10-component run."""
    pts = inputs.projection_points(spark, tables_dir)
    mix = inputs.saved_mixture(spark, tables_dir, "proj2d_k10", 3)
    merged = merge_partials(partial_stats(pts, [((), mix)], PROJECT_FLOOR, "full", center=False))
    return stats_frame(merged, mix.k, mix.d)


def merge_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same statistics computed separately on odd and even line numbers, then merged."""
    pts = inputs.projection_points(spark, tables_dir)
    mix = inputs.saved_mixture(spark, tables_dir, "proj2d_k10", 3)
    odd = partial_stats(pts.where(F.col("line_no") % 2 == 1), [((), mix)], PROJECT_FLOOR, "full", center=False)
    even = partial_stats(pts.where(F.col("line_no") % 2 == 0), [((), mix)], PROJECT_FLOOR, "full", center=False)
    odd_merged = merge_partials(odd)
    even_merged = merge_partials(even)
    return stats_frame(merge_partials(odd_merged, even_merged), mix.k, mix.d)


def _em_step(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    pts = inputs.projection_points(spark, tables_dir)
    mix = inputs.saved_mixture(spark, tables_dir, "proj2d_k41", 5)
    stats = collect_stats(pts, [((), mix)], PROJECT_FLOOR, kind, True)[()]
    return mixture_frame(spark, m_step(stats, mix, kind, 0.0))


def em_step_full_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One full-covariance EM update of the 41-component 2-D model (snapshot 5)."""
    return _em_step(spark, tables_dir, "full")


def em_step_diag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One diagonal-covariance EM update of the 41-component 2-D model (snapshot 5)."""
    return _em_step(spark, tables_dir, "diag")


def em_step_tied_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One tied-covariance EM update of the 41-component 2-D model (snapshot 5)."""
    return _em_step(spark, tables_dir, "tied")


def em_step_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One exact (no floor) full-covariance EM update of the 8-component 100-D model, with 1e-6·I."""
    pts = inputs.word_vectors(spark, tables_dir)
    mix = inputs.saved_mixture(spark, tables_dir, "w2v100_k8", 0)
    stats = collect_stats(pts, [((), mix)], 0.0, "full", True)[()]
    return model_frame_with(spark, m_step(stats, mix, "full", 1e-6), stats.total_loglik)


def _project_fit(
    spark: SparkSession, tables_dir: str, covariance: str, seed_set: str = "kmeans41_2d", max_iter: int = 10, folder: str | None = None
) -> Fit:
    pts = inputs.projection_points(spark, tables_dir)
    start = inputs.seed_mixture(spark, tables_dir, seed_set, PROJECT_START_VARIANCE)
    if folder:
        return fit_in_folder(pts, start, folder, max_iter=max_iter, covariance=covariance)
    return fit_mixture(pts, start, max_iter=max_iter, covariance=covariance)


def fit_mixture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-covariance EM of the 2-D points from the 41 k-means seeds, at most 10 iterations."""
    return fit_frame(spark, _project_fit(spark, tables_dir, "full"))


def fit_mixture_diag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diagonal-covariance EM of the 2-D points from the 41 k-means seeds."""
    return fit_frame(spark, _project_fit(spark, tables_dir, "diag"))


def fit_mixture_tied_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tied-covariance EM of the 2-D points from the 41 k-means seeds."""
    return fit_frame(spark, _project_fit(spark, tables_dir, "tied"))


def sample_hash(seed: int, source: str = "source", line_no: str = "line_no") -> F.Column:
    """Lower-case hex MD5 of ``seed:source:line_no`` — a repeatable, layout-independent sort key."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(source), F.col(line_no).cast("string")))


def sampled_points(points: DataFrame, fraction: float, seed: int = 12345) -> DataFrame:
    """Points whose hash, read as a number in [0, 1), is below ``fraction`` (a Bernoulli-like sample
    that is the same on every run and every partitioning)."""
    head = F.conv(F.substring(sample_hash(seed), 1, 15), 16, 10).cast("decimal(20,0)")
    return points.where(head < F.lit(fraction) * F.lit(16 ** 15))


def fit_mixture_sampled_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EM on a repeatable 10% hash sample of the 2-D points."""
    pts = sampled_points(inputs.projection_points(spark, tables_dir), 0.1)
    pts = pts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = pts.count()
        start = inputs.seed_mixture(spark, tables_dir, "kmeans41_2d", PROJECT_START_VARIANCE)
        fit = fit_mixture(pts, start, max_iter=10)
    finally:
        pts.unpersist()
    return fit_frame(spark, fit, {"n_sample": (T.LongType(), int(n))})


def fit_history_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Snapshots of the 10-component fit; also written by iteration while the fit runs."""
    return history_frame(spark, _project_fit(spark, tables_dir, "full", "kmeans10_2d", 10, out_dir or job_folder(spark, "fit_history")))


def loglik_trace_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Log-likelihood per iteration of the 10-component fit; also written as text lines."""
    fit = _project_fit(spark, tables_dir, "full", "kmeans10_2d", 10)
    out_dir = out_dir or job_folder(spark, "loglik_trace")
    write_trace(spark, fit, os.path.join(out_dir, "log_likelihoods"))
    return trace_frame(spark, fit)


def resume_fit_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Continue the 41-component fit from its snapshot 3 with iterations 3 to 9, in the folder of its snapshots."""
    folder = out_dir or job_folder(spark, "resume_fit")
    saved = inputs.saved_mixtures(spark, tables_dir, ["proj2d_k41"])
    log = FitLog(spark, folder)
    for iteration in range(4):
        log.record(iteration, saved["proj2d_k41", iteration])
    fit = fit_in_folder(inputs.projection_points(spark, tables_dir), saved["proj2d_k41", 3], folder)
    write_trace(spark, fit, os.path.join(folder, "log_likelihoods"), mode="append")
    return fit_frame(spark, fit)


def restart_crashed_fit_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 41-component fit stopped after iteration 3 and finished from its own files: every iteration with its run."""
    folder = out_dir or job_folder(spark, "restart_crashed_fit")
    for most in (4, 50):
        fit = _project_fit(spark, tables_dir, "full", max_iter=most, folder=folder)
    write_model(mixture_frame(spark, fit.model), os.path.join(folder, "model"))
    return FitLog(spark, folder).trace()


# ---------------------------------------------------------------------------------------------
# Starting models.


def init_from_means(means: DataFrame, variance: float = PROJECT_START_VARIANCE, set_col: str = "seed_set") -> DataFrame:
    """Start models from means tables: weights 1/k, covariance variance·I (all in Spark)."""
    from topicmix.functions.arrays import identity_matrix

    return means.select(
        set_col,
        "component",
        (F.lit(1.0) / F.col("k")).alias("weight"),
        "mean",
        identity_matrix(F.col("d"), F.lit(float(variance))).alias("covariance"),
    )


def init_from_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start models for every valid seed set, with the project's variance of 10."""
    return init_from_means(inputs.seed_means(spark, tables_dir))


def random_sample_blocks(points: DataFrame, rows: int, seed: int = 12345) -> DataFrame:
    """The first ``rows`` points in hash order with their 0-based position ``pos``.

    The ordered limit runs as a per-partition top-n followed by a merge of those small lists.
    """
    head = points.withColumn("_h", sample_hash(seed)).orderBy("_h", "source", "line_no").limit(rows)
    return head.withColumn("pos", (F.row_number().over(Window.orderBy("_h", "source", "line_no")) - 1).cast("int"))


def block_models(blocks: DataFrame, k: int, per_component: int) -> DataFrame:
    """Mean and diagonal population variance of consecutive blocks of ``per_component`` sampled points."""
    exploded = blocks.where(F.col("pos") < k * per_component).select(
        (F.col("pos") / per_component).cast("int").alias("component"),
        F.posexplode("vector").alias("dim", "x"),
    )
    per_dim = exploded.groupBy("component", "dim").agg(F.avg("x").alias("m"), F.var_pop("x").alias("v"))
    rows = F.sort_array(F.collect_list(F.struct("dim", "m", "v")))
    return per_dim.groupBy("component").agg(rows.alias("r")).select(
        "component",
        F.lit(1.0 / k).alias("weight"),
        F.transform("r", lambda s: s["m"]).alias("mean"),
        F.transform(
            "r", lambda s: F.transform(F.col("r"), lambda t: F.when(t["dim"] == s["dim"], s["v"]).otherwise(F.lit(0.0)))
        ).alias("covariance"),
    )


def init_random_samples(points: DataFrame, k: int, per_component: int = 10, seed: int = 12345) -> DataFrame:
    """Start model from k blocks of ``per_component`` hash-ordered points; fails on too few points."""
    blocks = random_sample_blocks(points, k * per_component, seed).persist()
    try:
        got = blocks.count()
        if got < k * per_component:
            raise ValueError(f"need {k * per_component} points to seed {k} components, found {got}")
        return _materialise(block_models(blocks, k, per_component))
    finally:
        blocks.unpersist()


def _materialise(df: DataFrame) -> DataFrame:
    """Small, model-sized results brought back as a driver-built DataFrame (cuts their lineage)."""
    rows = df.collect()
    return df.sparkSession.createDataFrame(rows, df.schema)


def init_random_samples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten components from ten hash-ordered blocks of ten 2-D points (seed 12345)."""
    return init_random_samples(inputs.projection_points(spark, tables_dir), 10, 10, 12345)


def frame_to_mixture(frame: DataFrame) -> Mixture:
    rows = sorted(frame.collect(), key=lambda r: r["component"])
    return Mixture(
        np.array([r["weight"] for r in rows]),
        np.array([r["mean"] for r in rows]),
        np.array([r["covariance"] for r in rows]),
    )


def kmeans_centres(points: DataFrame, k: int, seed: int = 12345, max_iter: int = 300) -> np.ndarray:
    """A local optimum of k-means (squared Euclidean): MLlib's k-means|| and Lloyd iterations run to
    a fixed point; then exact cluster means are taken until they no longer move the centres."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    feats = points.select(array_to_vector("vector").alias("features")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, initMode="k-means||").fit(feats)
        centres = np.array([c for c in model.clusterCenters()], dtype=np.float64)
        while True:
            means, counts = _cluster_means(points, centres)
            if counts.min() == 0:
                raise ValueError("k-means left a cluster empty")
            if np.allclose(means, centres, rtol=1e-9, atol=1e-12):
                return means
            centres = means
    finally:
        feats.unpersist()


def _cluster_means(points: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact means of the nearest-centre clusters (lowest id on ties), as one Spark aggregate."""
    mix = Mixture.spherical(centres, 1.0)
    from topicmix.operators.scoring import score_models

    scored = score_models(points, [((), mix)], keep=["vector"], outputs=("maha2",))
    assigned = scored.select(
        (F.array_position(F.col("maha2"), F.array_min("maha2")) - 1).cast("int").alias("c"),
        F.posexplode("vector").alias("dim", "x"),
    )
    rows = assigned.groupBy("c", "dim").agg(F.avg("x").alias("m"), F.count(F.lit(1)).alias("n")).collect()
    k, d = centres.shape
    means = centres.copy()
    counts = np.zeros(k, dtype=np.int64)
    for r in rows:
        means[r["c"], r["dim"]] = r["m"]
        counts[r["c"]] = r["n"]
    return means, counts


def write_means_json(spark: SparkSession, centres: np.ndarray, path: str) -> None:
    """Means as JSON lines ``{"mean_i": [...]}``, line i for component i."""
    rows = [(i, [float(v) for v in c]) for i, c in enumerate(centres)]
    frame = spark.createDataFrame(rows, "component int, mean array<double>")
    line = F.to_json(F.create_map(F.concat(F.lit("mean_"), F.col("component").cast("string")), F.col("mean")))
    frame.orderBy("component").select(line.alias("value")).coalesce(1).write.mode("error").text(path)


def init_kmeans_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """41 k-means centres of the 2-D points as a start model (weights 1/41, covariance 10·I)."""
    pts = inputs.projection_points(spark, tables_dir)
    centres = kmeans_centres(pts, 41)
    out_dir = out_dir or job_folder(spark, "init_kmeans")
    write_means_json(spark, centres, os.path.join(out_dir, "initial_means"))
    return mixture_frame(spark, Mixture.spherical(centres, PROJECT_START_VARIANCE))


def fit_kmeans_seeded_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """k-means seeds, then full-covariance EM (at most 50 iterations); writes seeds, model and trace."""
    pts = inputs.projection_points(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centres = kmeans_centres(pts, 41)
        fit = fit_mixture(pts, Mixture.spherical(centres, PROJECT_START_VARIANCE), max_iter=50)
    finally:
        pts.unpersist()
    out_dir = out_dir or job_folder(spark, "fit_kmeans_seeded")
    write_means_json(spark, centres, os.path.join(out_dir, "initial_means"))
    model = mixture_frame(spark, fit.model)
    write_model(model, os.path.join(out_dir, "model"))
    write_trace(spark, fit, os.path.join(out_dir, "log_likelihoods"))
    return model


def bic(loglik: float, k: int, d: int, n: int, covariance: str = "full") -> tuple[int, float]:
    """Schwarz's criterion −2·loglik + p·ln N with p = (k−1) + k·d + covariance parameters."""
    cov = {"full": k * d * (d + 1) // 2, "diag": k * d, "tied": d * (d + 1) // 2}[covariance]
    p = (k - 1) + k * d + cov
    return p, -2.0 * loglik + p * math.log(n)


def select_k_bic(points: DataFrame, ks: Sequence[int], per_component: int = 10, seed: int = 12345, max_iter: int = 10) -> DataFrame:
    """Fit every k from random-sample starts in shared passes, score each by BIC (no floor).

    All candidate models are scored in the same E-step pass per iteration, so the search costs about
    ``max_iter`` + 2 Spark jobs whatever the number of candidates.
    """
    spark = points.sparkSession
    pts = points.select("source", "line_no", "vector").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = pts.count()
        usable = [k for k in ks if per_component * k <= n]
        if not usable:
            raise ValueError("too few points for any candidate k")
        top = max(usable) * per_component
        blocks = random_sample_blocks(pts, top, seed).select("pos", "vector").collect()
        sample = np.array([r["vector"] for r in sorted(blocks, key=lambda r: r["pos"])], dtype=np.float64)
        starts = {}
        for k in usable:
            chunk = sample[: k * per_component].reshape(k, per_component, -1)
            means = chunk.mean(axis=1)
            var = chunk.var(axis=1)
            covs = np.stack([np.diag(v) for v in var])
            starts[(k,)] = Mixture(np.full(k, 1.0 / k), means, covs)
        fits = fit_models(pts, starts, max_iter=max_iter, tags=[("k", "int")])
        finals = [((k,), fits[(k,)].model) for k in usable]
        measures = mixture_measures(pts, finals, tags=[("k", "int")]).select("k", "loglik").collect()
    finally:
        pts.unpersist()
    d = sample.shape[1]
    rows = []
    for r in measures:
        p, score = bic(r["loglik"], r["k"], d, n)
        rows.append((int(r["k"]), float(r["loglik"]), int(p), float(score)))
    best = min(rows, key=lambda t: (t[3], t[0]))[0] if rows else None
    out = [(k, ll, p, b, k == best) for k, ll, p, b in sorted(rows)]
    return spark.createDataFrame(out, "k int, loglik double, n_params bigint, bic double, is_best boolean")


def select_k_bic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BIC for every k from 2 to 100 (where 10·k points exist) on the 2-D points."""
    return select_k_bic(inputs.projection_points(spark, tables_dir), range(2, 101))
