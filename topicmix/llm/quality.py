"""Grade documents with an ordinal regression on hashed text, and keep the good ones.

Ratings are ordered grades.  One weight per hashed text feature is shared by all grades, and ordered
thresholds cut the summed weights into them (a cumulative-link model): P(grade <= j) is the logistic
function of threshold j minus the sum.  A rating one grade off so costs less than one two grades off.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmix.llm.common import hashed_sample, slices, utf8

# Most labelled documents that a fit reads.  More of them no longer change the weights much.
FIT_ROWS = 20_000
# A feature is fitted only if this many documents have it, and if its documents' grades differ from those
# of all documents by this chi-square statistic or more (chance alone gives 25 about once in 250,000).
LEAST_DOCUMENTS = 5
LEAST_DIFFERENCE = 25
PASSES = 150
STEP = 0.3
SPARSITY = 2e-5

GRADES = 3

_TOKENS = re.compile(rb"[a-z0-9\x80-\xff]+|[^\sa-z0-9\x80-\xff]+")
_NOT_CAPITALS = bytes(set(range(256)) - set(range(ord("A"), ord("Z") + 1)))


def features(text: bytes) -> list[int]:
    """Hashes of a text's distinct words and marks, and of its shares of capitals and repeated words."""
    words = _TOKENS.findall(text.lower())
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    shape = (
        b"capitals %d" % (10 * len(text.translate(None, _NOT_CAPITALS)) // max(1, len(text))),
        b"repeats %d" % (10 * repeats // max(1, len(words))),
    )
    return [*map(xxhash.xxh32_intdigest, {*words, *shape})]


@dataclass
class OrdinalModel:
    """``weights`` by feature hash, and one threshold below each grade but the first.

    ``fitted`` is false if there was nothing to fit on.
    """

    weights: dict[int, float]
    thresholds: np.ndarray
    fitted: bool = True

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= j) for j from 1, one row per score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))

    def score(self, text: bytes) -> float:
        return sum(map(self.weights.get, self.weights.keys() & features(text)))


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, n_grades: int = GRADES) -> OrdinalModel:
    """Fit weights and thresholds by proximal gradient steps, each scaled to its feature.

    ``rows`` holds the feature hashes of each document.  Weights that explain little are exactly zero.
    Without rows the model has no weights and gives every grade the same chance.
    """
    even = np.log(np.arange(1, n_grades) / np.arange(n_grades - 1, 0, -1))
    if not rows:
        return OrdinalModel({}, even, fitted=False)
    sizes = np.array([len(row) for row in rows])
    names, columns, counts = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    lines = np.repeat(np.arange(len(rows)), sizes)
    spread = np.bincount(columns * n_grades + grades[lines], minlength=len(names) * n_grades).reshape(-1, n_grades)
    expected = counts[:, None] * (np.bincount(grades, minlength=n_grades) + 1e-9) / len(rows)
    telling = (counts >= LEAST_DOCUMENTS) & (((spread - expected) ** 2 / expected).sum(axis=1) >= LEAST_DIFFERENCE)
    used = telling[columns]
    columns, lines, names = (np.cumsum(telling) - 1)[columns[used]], lines[used], names[telling]

    share = np.cumsum(np.bincount(grades, minlength=n_grades) + 1)[:-1] / (len(rows) + n_grades)
    cuts = np.log(share / (1 - share))
    weights, moved, cut_moved = np.zeros(len(names)), np.full(len(names), 1e-12), np.full(len(cuts), 1e-12)
    for _ in range(PASSES):
        scores = np.bincount(lines, weights[columns], len(rows))
        below = 1 / (1 + np.exp(np.clip(scores[:, None] - cuts[None, :], -50, 50)))
        below = np.hstack([np.zeros((len(rows), 1)), below, np.ones((len(rows), 1))])
        at = np.arange(len(rows))
        upper, lower = below[at, grades + 1], below[at, grades]
        chance = np.maximum(upper - lower, 1e-12)
        slope = np.bincount(columns, (1 - upper - lower)[lines], len(names)) / len(rows)
        cut_slope = np.array(
            [
                (np.where(grades == j + 1, 1, 0) - np.where(grades == j, 1, 0)) @ (below[:, j + 1] * (1 - below[:, j + 1]) / chance)
                for j in range(len(cuts))
            ]
        ) / len(rows)
        moved += slope**2
        cut_moved += cut_slope**2
        step = STEP / np.sqrt(moved)
        weights = weights - step * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * SPARSITY, 0)
        cuts = np.maximum.accumulate(cuts - STEP * cut_slope / np.sqrt(cut_moved) + 1e-6 * np.arange(len(cuts)))
    kept = np.nonzero(weights)[0]
    return OrdinalModel(dict(zip(names[kept].tolist(), weights[kept].tolist())), cuts)


def fit_grades(rated: DataFrame, fit_rows: int = FIT_ROWS, n_grades: int = GRADES) -> OrdinalModel:
    """Fit on ``fit_rows`` rows of ``rated(doc_id, text, grade)`` at most, chosen by a hash of the id.

    Rows that share an id count as one.  Rows with a null grade or one outside 0 to ``n_grades - 1`` are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashed = pa.array([features(text) for text in utf8(batch.column(1))], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), hashed], ["grade", "features"])

    known = rated.where(F.col("grade").between(0, n_grades - 1))
    chosen = hashed_sample(known, F.xxhash64("doc_id"), fit_rows).select(
        F.col("grade").cast("int"), F.col("text").cast("string")
    )
    held = chosen.mapInArrow(run, "grade int, features array<long>").toArrow()
    rows = [row.values.to_numpy() for row in held.column("features")]
    return fit_ordinal(rows, held.column("grade").to_numpy().astype(int), n_grades)


def grade(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """All rows and columns of ``docs`` with ``expected_grade``, ``p_above_lowest`` and ``p_good``.

    ``p_above_lowest`` is the probability of any grade but the lowest, ``p_good`` that of the highest.  Columns of those names are overwritten.  Null and
    empty texts are graded by the thresholds and the shape of an empty text.
    """
    name = "_text"
    while name in docs.columns:
        name += "_"

    @F.pandas_udf("struct<expected_grade:double,p_above_lowest:double,p_good:double>")
    def tails(texts):
        import pandas as pd

        scores = np.array([model.score((text or "").encode("utf-8", "replace")) for text in texts], float)
        above = model.tails(scores)
        return pd.DataFrame({"expected_grade": above.sum(axis=1), "p_above_lowest": above[:, 0], "p_good": above[:, -1]})

    graded = docs.withColumn(name, tails(F.col("text").cast("string")))
    return graded.withColumns({c: F.col(f"{name}.{c}") for c in ("expected_grade", "p_above_lowest", "p_good")}).drop(name)


def is_good(model: OrdinalModel) -> Column:
    """Which graded documents to train on: all of them if the model had no labels to learn from."""
    return F.col("p_good") >= 0.5 if model.fitted else F.lit(True)


def rated_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, text, grade`` of the labelled documents: 0 toxic, 1 of low quality, 2 good.

    A document with several labels takes the lowest; one without a known quality has no grade.
    """
    worth = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    ratings = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min(worth).alias("grade"))
    return docs.select("doc_id", "text").join(ratings, "doc_id")


def grade_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its expected grade, the chances behind it, and whether it is good enough to train on."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = fit_grades(rated_documents(docs, spark.read.parquet(f"{tables}/labels.parquet")))
    return grade(docs.select("doc_id", "text"), model).select(
        "doc_id", "expected_grade", "p_above_lowest", "p_good", is_good(model).alias("selected")
    )
