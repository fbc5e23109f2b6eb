"""Initial means given as JSON lines: line i of a set holds ``{"mean_i": [...]}``.

A set is valid when its keys are exactly ``mean_0`` to ``mean_(n-1)``, each once, every line holds one
key, all means have the same length d ≥ 1 and every number is finite.  Validation is one grouped
aggregate per set; sets are few and small, and the check never brings a set to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_PATTERN = r"^mean_(0|[1-9][0-9]*)$"


def _entries(lines: DataFrame, set_col: str, line_col: str) -> DataFrame:
    parsed = lines.withColumn(
        "_obj", F.from_json(F.col(line_col), T.MapType(T.StringType(), T.ArrayType(T.DoubleType())))
    )
    return (
        parsed.select(set_col, "line_no", F.coalesce(F.size("_obj"), F.lit(0)).alias("_keys"),
                      F.explode_outer("_obj").alias("key", "mean"))
        .withColumn("_id_ok", F.col("key").rlike(KEY_PATTERN))
        .withColumn("component", F.when(F.col("_id_ok"), F.regexp_extract("key", KEY_PATTERN, 1).try_cast("int")))
        .withColumn(
            "_finite",
            F.col("mean").isNotNull()
            & F.forall("mean", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))),
        )
    )


def initial_means_report(lines: DataFrame, set_col: str = "seed_set", line_col: str = "line") -> DataFrame:
    """One row per set: ``set, k, d, valid, problem`` (problem names the first rule broken)."""
    e = _entries(lines, set_col, line_col)
    agg = e.groupBy(set_col).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("line_no").alias("lines"),
        F.count_if(F.col("_keys") != 1).alias("bad_lines"),
        F.count_if(~F.coalesce(F.col("_id_ok"), F.lit(False))).alias("bad_keys"),
        F.count_distinct("component").alias("ids"),
        F.min("component").alias("min_id"),
        F.max("component").alias("max_id"),
        F.min(F.size("mean")).alias("min_d"),
        F.max(F.size("mean")).alias("max_d"),
        F.count_if(~F.col("_finite")).alias("not_finite"),
    )
    problem = (
        F.when(F.col("bad_lines") > 0, F.lit("a line does not hold exactly one mean"))
        .when(F.col("bad_keys") > 0, F.lit("a key is not of the form mean_<i>"))
        .when(
            (F.col("ids") != F.col("entries")) | (F.col("min_id") != 0) | (F.col("max_id") != F.col("entries") - 1),
            F.lit("component ids are missing, repeated or misnumbered"),
        )
        .when(F.col("min_d") != F.col("max_d"), F.lit("means differ in dimension"))
        .when(F.col("min_d") < 1, F.lit("a mean is empty"))
        .when(F.col("not_finite") > 0, F.lit("a mean holds a number that is not finite"))
    )
    return agg.select(
        set_col,
        F.col("entries").cast("int").alias("k"),
        F.col("max_d").cast("int").alias("d"),
        problem.isNull().alias("valid"),
        problem.alias("problem"),
    )


def read_initial_means(
    lines: DataFrame, on_invalid: str = "drop", set_col: str = "seed_set", line_col: str = "line"
) -> DataFrame:
    """Means of the valid sets: ``set, component, k, d, mean``.

    With ``on_invalid="fail"`` an invalid set fails the job with its name and problem; with
    ``"drop"`` it gives no rows.
    """
    report = initial_means_report(lines, set_col, line_col)
    if on_invalid == "fail":
        bad = report.where(~F.col("valid")).select(set_col, "problem").collect()
        if bad:
            detail = "; ".join(f"{r[set_col]}: {r['problem']}" for r in bad)
            raise ValueError(f"invalid initial means: {detail}")
    elif on_invalid != "drop":
        raise ValueError("on_invalid must be 'drop' or 'fail'")
    entries = _entries(lines, set_col, line_col).select(set_col, "component", "mean")
    good = report.where("valid").select(set_col, "k", "d")
    return entries.join(good, set_col).select(set_col, "component", "k", "d", "mean")
