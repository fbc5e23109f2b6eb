import datetime as dt

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from topicmix.functions.text import tokens
from topicmix.operators import bags
from topicmix.operators.bags import bag_average
from topicmix.plans.stories import ranked_topics, tag_changes, tags, topic_drift, topic_mix
from topicmix.sources.stories import STORY_COLUMNS, ingest_stories, story_quarantine

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def story(sid, url, body, fetched_hours=0, title="t"):
    return (sid, "site.example", url, "news", title, body, "en", T0, T0 + dt.timedelta(hours=fetched_hours))


SCHEMA = (
    "story_id bigint, site string, url string, section string, title string, body string, lang string, "
    "published_at timestamp, fetched_at timestamp"
)


def test_ingest_keeps_newest_good_version(spark):
    # Stories made up for the test: repeats, a re-scrape, a blank and a null body.
    rows = [
        story(1, "u1", "first text", 0),
        story(1, "u1", "first text", 0),
        story(2, "u1", "first text Correction: fixed", 5),
        story(3, "u1", "    \n", 9),
        story(4, "u2", None, 1),
        story(5, "u3", "same time a", 2),
        story(6, "u3", "same time b", 2),
    ]
    stories = spark.createDataFrame(rows, SCHEMA)
    clean = {r["url"]: (r["story_id"], r["versions"]) for r in ingest_stories(stories).collect()}
    assert clean == {"u1": (2, 2), "u3": (6, 2)}
    bad = {r["story_id"]: r["reason"] for r in story_quarantine(stories).collect()}
    assert bad == {3: "blank_body", 4: "null_body"}
    twice = ingest_stories(stories.unionByName(stories)).select(*STORY_COLUMNS, "versions")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, ingest_stories(stories).select(*STORY_COLUMNS, "versions").collect()))


def test_tokens_are_lower_cased_letter_runs(spark):
    # "cafe" with a decomposed accent splits in two; digits and markup end tokens.
    df = spark.createDataFrame([("Café café 42<p>ÉTÉ&amp;x cafés",)], "body string")
    got = df.select(tokens(F.col("body")).alias("t")).first()["t"]
    assert got == ["café", "café", "p", "été", "amp", "x", "cafe", "s"]


@pytest.mark.parametrize("max_bytes", [1000, 0])
def test_bag_average_worked_case_and_plans_agree(spark, max_bytes):
    docs = spark.createDataFrame(
        [(1, ["a", "a", "b", "z"]), (2, ["z"]), (3, [])], "story_id bigint, tokens array<string>"
    )
    vocab = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.25, 0.75])], "word string, probs array<double>")
    rows = {r["story_id"]: r for r in bag_average(docs, vocab, ["story_id"], max_bytes=max_bytes).collect()}
    assert (rows[1]["tokens"], rows[1]["known"]) == (4, 3)
    np.testing.assert_allclose(rows[1]["scores"], [0.75, 0.25])
    assert (rows[2]["tokens"], rows[2]["known"], rows[2]["scores"]) == (1, 0, None)
    assert (rows[3]["tokens"], rows[3]["known"]) == (0, 0)


@pytest.mark.parametrize("max_bytes", [1000, 0])
def test_bag_average_keeps_documents_with_missing_attributes(spark, max_bytes):
    docs = spark.createDataFrame(
        [(1, None, None, ["a", "z"]), (2, "t", None, ["a"]), (3, None, T0, ["b"]), (4, None, None, ["z"]), (5, None, None, [])],
        "story_id bigint, title string, published_at timestamp, tokens array<string>",
    )
    vocab = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.25, 0.75])], "word string, probs array<double>")
    got = bag_average(docs, vocab, ["story_id", "title", "published_at"], max_bytes=max_bytes).collect()
    assert {r["story_id"]: (r["title"], r["published_at"], r["tokens"], r["known"], r["scores"]) for r in got} == {
        1: (None, None, 2, 1, [1.0, 0.0]),
        2: ("t", None, 1, 1, [1.0, 0.0]),
        3: (None, T0, 1, 1, [0.25, 0.75]),
        4: (None, None, 1, 0, None),
        5: (None, None, 0, 0, None),
    }


def test_tags_rank_by_score_then_topic(spark):
    scores = spark.createDataFrame(
        [(1, "u", 3, [0.1, 0.3, 0.3, 0.2, 0.1])], "story_id bigint, url string, known bigint, scores array<double>"
    )
    got = [(r["rank"], r["topic"]) for r in tags(scores).orderBy("rank").collect()]
    assert got == [(1, 1), (2, 2), (3, 3)]
    assert topic_mix(scores).count() == 5
    lead = scores.select(ranked_topics(F.col("scores"), 1)[0]["topic"].alias("t")).first()["t"]
    assert lead == 1


def test_drift_compares_with_the_week_before(spark):
    day = lambda month, d: dt.datetime(2026, month, d, 12)
    rows = [
        ("www.A.example", day(3, 2), 1, [1.0, 0.0]),
        ("a.example", day(3, 8), 1, [0.5, 0.5]),
        ("a.example", day(3, 9), 1, [0.25, 0.75]),
        ("a.example", day(3, 23), 1, [1.0, 0.0]),
        ("a.example", None, 1, [0.0, 1.0]),
        ("b.example", day(3, 9), 0, None),
    ]
    scores = spark.createDataFrame(rows, "site string, published_at timestamp, known long, scores array<double>")
    got = sorted(tuple(r) for r in topic_drift(scores).collect())
    week = lambda d: dt.date(2026, 3, d)
    assert got == [("a.example", week(2), 2, None), ("a.example", week(9), 1, 0.5), ("a.example", week(23), 1, None)]


def test_tag_changes_list_moved_topics_only(spark):
    rows = [(1, 2, [0.4, 0.3, 0.2, 0.1], [0.4, 0.1, 0.2, 0.3]), (2, 1, [1.0, 0.0, 0.0, 0.0], [0.9, 0.1, 0.0, 0.0]), (3, 0, None, None)]
    scores = spark.createDataFrame(rows, "story_id long, known long, old_scores array<double>, new_scores array<double>")
    got = sorted(tuple(r) for r in tag_changes(scores).collect())
    assert got == [(1, 1, 2, None, None), (1, 3, None, 2, 0.3)]


def test_vocabulary_in_parts_gives_the_same_scores(spark, monkeypatch):
    draw = np.random.default_rng(9)
    words = [f"wörd{i}" for i in range(60)]
    vocab = spark.createDataFrame([(w, draw.uniform(size=3).tolist()) for w in words[:50]], "word string, probs array<double>")
    rows = [(i, None if i % 3 else f"t{i}", draw.choice(words, draw.integers(0, 30)).tolist()) for i in range(40)]
    docs = spark.createDataFrame(rows, "story_id bigint, title string, tokens array<string>").coalesce(1)
    whole = {r.story_id: r for r in bag_average(docs, vocab, ["story_id", "title"]).collect()}
    for name, value in (("PART_BYTES", 400), ("PART_DOCUMENTS", 4), ("ROWS_AT_ONCE", 7)):
        monkeypatch.setattr(bags, name, value)
    # Tokens never meet whole vectors in a join, and no task holds all of the vocabulary.
    parts = bag_average(docs, vocab, ["story_id", "title"], max_bytes=0)
    assert "Join" not in parts._jdf.queryExecution().optimizedPlan().toString()
    got = parts.collect()
    assert len(got) == len(whole) == 40
    for r in got:
        want = whole[r.story_id]
        assert (r.title, r.tokens, r.known) == (want.title, want.tokens, want.known)
        assert r.scores == want.scores or np.allclose(r.scores, want.scores, rtol=1e-12)


def test_documents_pass_a_part_of_the_vocabulary_in_batches(spark, monkeypatch):
    monkeypatch.setattr(bags, "ROWS_AT_ONCE", 50)
    vocab = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 1.0])], "word string, probs array<double>")
    docs = spark.range(3000).select("id", F.array(F.when(F.col("id") % 3 == 0, "a").otherwise("b"), F.lit("z")).alias("tokens"))
    summed = bag_average(docs, vocab, ["id"], max_bytes=0)
    # Documents aren't gathered by group in Python, where their number would set the memory of a task.
    plan = summed._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan and "FlatMap" not in plan
    got = summed.collect()
    assert len(got) == 3000 and all((r.tokens, r.known, r.scores) == (2, 1, [1.0, 0.0] if r.id % 3 == 0 else [0.0, 1.0]) for r in got)


def test_long_documents_are_looked_up_a_few_at_a_time(monkeypatch):
    monkeypatch.setattr(bags, "ROWS_AT_ONCE", 4)
    monkeypatch.setattr(bags, "TOKENS_AT_ONCE", 10)
    sizes = [3, 7, 1, 25, 0, 0, 2, 2, 2, 2]
    batch = pa.record_batch([pa.array([["a"] * n for n in sizes], pa.list_(pa.string()))], ["tokens"])
    for rows in (batch, batch.slice(2)):
        parts = list(bags.slices(rows))
        assert [row for part in parts for row in part["tokens"].to_pylist()] == rows["tokens"].to_pylist()
        assert [part.num_rows for part in parts] == [2, 1, 1, 4, 2][-len(parts) :]
