import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from topicmix.sources.lines import export_profile, format_vector_lines, line_errors, parse_vector_lines

# Export lines made up for the test, including malformed ones of every kind.
LINES = [
    ("a.txt", 1, "river,1.5,-2"),
    ("a.txt", 2, ""),
    ("a.txt", 3, "   "),
    ("a.txt", 4, "wordonly"),
    ("a.txt", 5, ",1.0,2.0"),
    ("a.txt", 6, "bad,1.0,x"),
    ("a.txt", 7, "bad,1.0,"),
    ("a.txt", 8, "bad,nan,1"),
    ("a.txt", 9, "bad,inf,1"),
    ("a.txt", 10, "three,1,2,3"),
    ("b.txt", 1, "Río, 1.0e2 ,-3.25\r"),
    ("b.txt", 2, "river,1.5,-2"),
    ("b.txt", 3, "semi;1;2"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "source string, line_no bigint, line string")


def test_valid_rows_and_reasons(lines):
    rows = {(r["source"], r["line_no"]): (r["word"], r["vector"]) for r in parse_vector_lines(lines, 2, on_bad="drop").collect()}
    assert rows == {
        ("a.txt", 1): ("river", [1.5, -2.0]),
        ("b.txt", 1): ("Río", [100.0, -3.25]),
        ("b.txt", 2): ("river", [1.5, -2.0]),
    }
    reasons = {(r["source"], r["line_no"]): r["reason"] for r in line_errors(lines, 2).collect()}
    assert reasons == {
        ("a.txt", 2): "blank",
        ("a.txt", 3): "blank",
        ("a.txt", 4): "no_values",
        ("a.txt", 5): "no_word",
        ("a.txt", 6): "bad_number",
        ("a.txt", 7): "bad_number",
        ("a.txt", 8): "bad_number",
        ("a.txt", 9): "bad_number",
        ("a.txt", 10): "wrong_dimension",
        ("b.txt", 3): "no_values",
    }


def test_odd_numbers_and_the_count_of_dropped_lines(spark):
    # Lines made up for the test.
    texts = ["a,+1.5,.5", "b,1.,-0", "c,1e999,1", "d,1e-999,1", "e,1 2,3", "f,0x1,1", "g,1.0\n,2", "h,\t1,2 ", None, "i,1_0,2", " ,1,2"]
    table = spark.createDataFrame([("a", i, text) for i, text in enumerate(texts)], "source string, line_no long, line string")
    seen = Observation()
    got = {row.word: row.vector for row in parse_vector_lines(table, 2, on_bad="drop", report=seen).collect()}
    assert got == {"a": [1.5, 0.5], "b": [1.0, 0.0], "d": [0.0, 1.0], "h": [1.0, 2.0], " ": [1.0, 2.0]}
    assert seen.get == {"lines": 11, "dropped": 6}
    assert parse_vector_lines(table.limit(0), 2, on_bad="drop").count() == 0


def test_fail_mode_raises(lines):
    with pytest.raises(Exception):
        parse_vector_lines(lines, 2, on_bad="fail").collect()


def test_profile_counts(lines):
    prof = {r["source"]: r.asDict() for r in export_profile(lines, 2).collect()}
    assert prof["a.txt"]["lines"] == 10 and prof["a.txt"]["valid"] == 1 and prof["a.txt"]["invalid"] == 9
    assert (prof["a.txt"]["min_values"], prof["a.txt"]["max_values"]) == (2, 3)
    assert prof["b.txt"]["distinct_words"] == 2


def test_write_round_trip(spark):
    pts = spark.createDataFrame(
        [("w", [0.1, 1e-5]), ("x", [-123456.789, 3.0]), ("y", [1e300, -0.0])], "word string, vector array<double>"
    )
    text = pts.select(F.lit("f").alias("source"), F.lit(1).cast("bigint").alias("line_no"), format_vector_lines(pts).alias("line"))
    back = parse_vector_lines(text, 2, on_bad="fail").select("word", "vector").collect()
    assert sorted((r["word"], r["vector"]) for r in back) == sorted((r["word"], r["vector"]) for r in pts.collect())


def test_comma_in_word_fails(spark):
    pts = spark.createDataFrame([("a,b", [1.0, 2.0])], "word string, vector array<double>")
    with pytest.raises(Exception):
        pts.select(format_vector_lines(pts)).collect()
