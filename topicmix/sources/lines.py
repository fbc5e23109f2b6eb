"""Word-vector and 2-D projection exports: ``word,v1,...,vd`` text lines.

Every line is judged once, in Arrow batches that handle each field once, into a word, its values and
a rejection reason.  The same judgement feeds the readers (valid rows), the quarantine (invalid rows
with their reason) and the per-file profile, so the three always agree.

Rules for a line:

* it splits on ``,`` into fields; field 0 is the word exactly as written and must be non-empty;
* every further field, after trimming spaces, tabs and carriage returns, must be a finite decimal
  number (optional sign, digits, optional fraction, optional exponent);
* a valid line has exactly ``dim`` values.

The first failing rule names the reason: ``blank``, ``no_values``, ``no_word``, ``bad_number``,
``wrong_dimension``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINES_AT_ONCE = 2048

# A finite decimal number: optional sign, digits with optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Characters trimmed from both ends of a value field before it is judged, and those that a blank line consists of.
VALUE_SPACE, LINE_SPACE = " \t\r", " \t\n\v\f\r"

REASONS = ("blank", "no_values", "no_word", "bad_number", "wrong_dimension")

_JUDGED = {
    "word": pa.string(), "n_values": pa.int32(), "values_ok": pa.bool_(), "reason": pa.string(), "vector": pa.list_(pa.float64()),
}


def _numbers(fields: pa.Array) -> np.ndarray:
    """Value fields as doubles, NaN where one isn't a finite decimal number."""
    fields = pc.utf8_trim(fields, VALUE_SPACE)
    numeric = pc.match_substring_regex(fields, NUMBER_PATTERN)
    plain = pc.utf8_ltrim(pc.if_else(numeric, fields, "nan"), "+")
    try:
        values = pc.cast(plain, pa.float64()).to_numpy(zero_copy_only=False)
    except pa.ArrowInvalid:  # an exponent beyond the range of doubles
        values = np.array([float(text) for text in plain.to_pylist()])
    return np.where(np.isfinite(values), values, np.nan)


def _judge(line: pa.Array, dim: int) -> list[pa.Array]:
    """``word, n_values, values_ok, reason, vector`` of every line."""
    fields = pc.split_pattern(line, ",")
    sizes = pc.fill_null(pc.list_value_length(fields), 1).to_numpy(zero_copy_only=False)
    flat = fields.flatten()
    starts = np.cumsum(sizes) - sizes
    is_value = np.ones(len(flat), bool)
    is_value[starts] = False
    word = flat.take(pa.array(starts))
    values = _numbers(flat.filter(pa.array(is_value)))
    counts = sizes - 1
    bad = np.concatenate([[0], np.cumsum(np.isnan(values))])
    ends = np.cumsum(counts)
    numeric = bad[ends] == bad[ends - counts]
    named = pc.not_equal(word, "").to_numpy(zero_copy_only=False)
    blank = pc.equal(pc.utf8_trim(line, LINE_SPACE), "").to_numpy(zero_copy_only=False)
    failed = np.select([blank, counts == 0, ~named, ~numeric, counts != dim], range(5), -1)
    valid = failed < 0
    reason = pa.array(REASONS).take(pa.array(failed, mask=valid))
    kept = pa.array(values[np.repeat(valid, counts)])
    vector = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts * valid)]), pa.int32()), kept, mask=pa.array(~valid))
    return [word, pa.array(counts, pa.int32()), pa.array(named & numeric & (counts > 0)), reason, vector]


def judged_lines(lines: DataFrame, dim: int, line_col: str = "line") -> DataFrame:
    """Add ``word``, ``vector`` (array<double>, null when invalid), ``n_values``,
    ``values_ok`` and ``reason`` (null when valid) to a table of export lines.  A null line is blank."""
    names = [name for name in lines.columns if name not in _JUDGED]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, LINES_AT_ONCE):
                part = batch.slice(start, LINES_AT_ONCE)
                columns = [part.column(name) for name in names]
                line = pc.fill_null(part.column(line_col), "")
                yield pa.RecordBatch.from_arrays(columns + _judge(line, dim), names + list(_JUDGED))

    schema = T.StructType([lines.schema[name] for name in names])
    kinds = (T.StringType(), T.IntegerType(), T.BooleanType(), T.StringType(), T.ArrayType(T.DoubleType()))
    for name, kind in zip(_JUDGED, kinds):
        schema = schema.add(name, kind)
    return lines.select(*names).mapInArrow(run, schema)


def _fail_on_reason(df: DataFrame, keys: list[str]) -> Column:
    label = F.concat_ws(":", *[F.col(k).cast("string") for k in keys])
    return F.when(
        F.col("reason").isNotNull(),
        F.raise_error(F.concat(F.lit("malformed export line "), label, F.lit(" ("), F.col("reason"), F.lit(")"))),
    )


def parse_vector_lines(
    lines: DataFrame,
    dim: int,
    on_bad: str = "fail",
    keys: tuple[str, ...] = ("source", "line_no"),
    line_col: str = "line",
    report: Observation | str | None = None,
) -> DataFrame:
    """Valid export lines as ``keys..., word, vector``.

    ``on_bad="fail"`` makes the job raise on the first malformed line; ``on_bad="drop"`` keeps only
    valid lines.  ``report`` receives the counts ``lines`` and ``dropped`` of the pass that reads them: an
    ``Observation``, or a name under which query listeners get them.  Parsing is row-local, so the result does not depend on file or partition layout.
    """
    if on_bad not in ("fail", "drop"):
        raise ValueError("on_bad must be 'fail' or 'drop'")
    judged = judged_lines(lines, dim, line_col)
    if report is not None:
        judged = judged.observe(report, F.count(F.lit(1)).alias("lines"), F.count("reason").alias("dropped"))
    if on_bad == "fail":
        judged = judged.withColumn("_check", _fail_on_reason(judged, list(keys)))
        checked = judged.where(F.col("_check").isNull())
        return checked.select(*keys, "word", "vector")
    return judged.where(F.col("reason").isNull()).select(*keys, "word", "vector")


def line_errors(lines: DataFrame, dim: int, keys: tuple[str, ...] = ("source", "line_no"), line_col: str = "line") -> DataFrame:
    """Invalid export lines with the first reason that applies: ``keys..., line, reason``."""
    judged = judged_lines(lines, dim, line_col)
    return judged.where(F.col("reason").isNotNull()).select(*keys, line_col, "reason")


def export_profile(lines: DataFrame, dim: int, by: str = "source", line_col: str = "line") -> DataFrame:
    """Per export file: line counts, valid and invalid lines, value-count range and distinct words.

    ``min_values``/``max_values`` range over lines with a non-empty word and value fields that are all
    finite numbers, whatever their count, so a file mixing dimensions shows it before any fit.
    """
    judged = judged_lines(lines, dim, line_col)
    valid = F.col("reason").isNull()
    return judged.groupBy(by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).alias("valid"),
        F.count_if(~valid).alias("invalid"),
        F.min(F.when(F.col("values_ok"), F.col("n_values"))).cast("int").alias("min_values"),
        F.max(F.when(F.col("values_ok"), F.col("n_values"))).cast("int").alias("max_values"),
        F.count_distinct(F.when(valid, F.col("word"))).alias("distinct_words"),
    )


def require_single_dimension(profile: DataFrame) -> int:
    """Refuse to fit when the profiled input mixes vector lengths; returns the common length."""
    row = profile.agg(F.min("min_values").alias("lo"), F.max("max_values").alias("hi")).first()
    if row is None or row["lo"] is None:
        raise ValueError("the export holds no usable vector line")
    if row["lo"] != row["hi"]:
        raise ValueError(f"vector lengths differ across the input: {row['lo']} to {row['hi']} values")
    return int(row["lo"])


def format_vector_lines(points: DataFrame, word_col: str = "word", vector_col: str = "vector") -> Column:
    """The ``word,v1,...,vd`` text of each row.

    Numbers are written with Java's shortest round-trip spelling of a double, so reading the line back
    gives the same doubles.  A word containing a comma cannot be represented and fails the job.
    """
    word = F.col(word_col)
    text = F.concat_ws(",", word, F.array_join(F.transform(F.col(vector_col), lambda x: x.cast("string")), ","))
    return F.when(
        word.contains(","),
        F.raise_error(F.concat(F.lit("word contains a comma and cannot be written: "), word)),
    ).otherwise(text)


def write_vector_lines(points: DataFrame, path: str, word_col: str = "word", vector_col: str = "vector") -> None:
    """Write rows as a text folder of ``word,v1,...,vd`` lines (no header, no quoting)."""
    points.select(format_vector_lines(points, word_col, vector_col).alias("value")).write.mode("error").text(path)
