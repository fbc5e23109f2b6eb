"""The files that a fit writes while it runs, and reading them back to finish it.

``snapshots/iteration=<i>/run-<r>.json`` holds the model after ``i`` iterations, one JSON line per component, with
the log-likelihood of the iteration before it.  Run 1 is the first start of the fit, and each restart is a run
of its own.  A file gets its name only when it is complete, and says how many lines it should have, so what was
left half written is never used.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmix.operators.gaussian import Mixture
from topicmix.sources.models import collect_mixtures, mixture_rows

_SCHEMA = (
    "component int, weight double, mean array<double>, covariance array<array<double>>, k int, run int, "
    "loglik double, converged boolean, iteration int"
)


def write_file(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a small file in one piece, in whatever store the folder lies."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    final, partial = path(folder, name), path(folder, f"_{name}.partial")
    files = final.getFileSystem(spark._jsc.hadoopConfiguration())
    out = files.create(partial, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    if not files.rename(partial, final):
        raise OSError(f"cannot write {folder}/{name}: it exists already")


@dataclass
class Recorded:
    """Where a fit stands: its last snapshot and what each iteration so far has recorded."""

    run: int
    iteration: int
    model: Mixture
    trace: list[tuple[int, float | None, bool]]
    snapshots: list[tuple[int, Mixture]]


class FitLog:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.run = spark, f"{folder}/snapshots", 1

    def record(self, iteration: int, model: Mixture, loglik: float | None = None, converged: bool = False) -> None:
        """Save the model after ``iteration`` iterations, with the log-likelihood of the last of them."""
        names = ("component", "weight", "mean", "covariance")
        more = {"k": model.k, "run": self.run, "loglik": loglik, "converged": converged}
        lines = [json.dumps(dict(zip(names, row)) | more) for row in mixture_rows(model)]
        write_file(self.spark, f"{self.folder}/iteration={iteration}", f"run-{self.run}.json", "\n".join(lines) + "\n")

    def table(self) -> DataFrame | None:
        """All complete snapshots, of each iteration the latest one; None if there are no files."""
        try:
            rows = self.spark.read.schema(_SCHEMA).json(self.folder)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        whole = (
            rows.where("component is not null and covariance is not null").groupBy("iteration", "run")
            .agg(F.count_distinct("component").alias("found"), F.max("k").alias("k")).where("found = k")
        )
        latest = whole.groupBy("iteration").agg(F.max("run").alias("run"))
        return rows.join(F.broadcast(latest), ["iteration", "run"])

    def trace(self) -> DataFrame:
        """``iteration, run, loglik, converged`` of every iteration that has ended."""
        return self.table().where("component = 0 and loglik is not null").select(
            (F.col("iteration") - 1).alias("iteration"), "run", "loglik", "converged"
        )

    def resume(self) -> Recorded | None:
        """What was recorded, up to the first snapshot that is missing; what is recorded from now on is a new run."""
        table = self.table()
        found = collect_mixtures(table, ["iteration"]) if table is not None else {}
        if not found:
            return None
        steps = {row.iteration: row for row in table.where("component = 0").select("iteration", "run", "loglik", "converged").collect()}
        first = last = min(steps)
        while last + 1 in steps:
            last += 1
        self.run = max(row.run for row in steps.values()) + 1
        kept = range(first, last + 1)
        trace = [(i - 1, steps[i].loglik, steps[i].converged) for i in kept if steps[i].loglik is not None]
        return Recorded(self.run, last, found[(last,)], trace, [(i, found[(i,)]) for i in kept])
