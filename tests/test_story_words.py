import datetime as dt
import math
import re

import pytest

from topicmix.plans import story_words

DAY = dt.datetime(2026, 3, 1)
PROBS = [("a", [1.0, 0.0]), ("b", [0.25, 0.75])]


def stories(spark, *bodies):
    """Clean stories with made-up bodies, numbered from 1."""
    rows = [(i, f"u{i}", "site.example", "t", DAY, body) for i, body in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, "story_id long, url string, site string, title string, published_at timestamp, body string")


def known(spark):
    return spark.createDataFrame(PROBS, "word string, probs array<double>")


def test_words_explain_tags_by_their_share(spark):
    got = story_words.explain_tags(stories(spark, "A a b z", "z only z", ""), known(spark)).collect()
    assert sorted(tuple(r) for r in got) == [(1, 0, 1, "a", 2, 0.666666667), (1, 0, 2, "b", 1, 0.083333333), (1, 1, 1, "b", 1, 0.25)]


def test_explanations_keep_the_best_words_and_settle_ties_by_word(spark):
    probs = spark.createDataFrame([(w, [1.0]) for w in "abcdefé"], "word string, probs array<double>")
    got = story_words.explain_tags(stories(spark, "g f é e d c b a é"), probs).orderBy("word_rank").collect()
    assert [r.word for r in got] == ["é", "a", "b", "c", "d"] and got[0]["count"] == 2


def test_coherence_by_hand(spark):
    clean = stories(spark, "a b", "B a a", "c", "other")
    words = [(0, "a"), (0, "b"), (1, "a"), (1, "c"), (2, "a"), (2, "A"), (3, "nowhere"), (4, "a"), (4, "b"), (4, "c")]
    top = spark.createDataFrame(words, "topic int, word string")
    want = {0: (2, 1.0), 1: (2, -1.0), 2: (1, None), 3: (0, None), 4: (3, -1 / 3)}
    for table in (clean, clean.unionByName(clean)):
        got = {r.topic: (r.words, r.coherence if r.coherence is None else round(r.coherence, 12)) for r in story_words.topic_coherence(table, top).collect()}
        assert got == {t: (n, c if c is None else round(c, 12)) for t, (n, c) in want.items()}
    assert {r.words for r in story_words.topic_coherence(clean.limit(0), top).collect()} == {0}


def test_coherence_of_partly_shared_words(spark):
    top = spark.createDataFrame([(0, "a"), (0, "b")], "topic int, word string")
    got = story_words.topic_coherence(stories(spark, "a b", "a", "b", "x", "x"), top).first()
    assert got.coherence == pytest.approx(math.log(0.2 / 0.16) / -math.log(0.2))
    assert story_words.topic_coherence(stories(spark, "a b", "b a"), top).first().coherence == 1.0


def test_unknown_words_take_the_mixture_of_their_stories(spark):
    probs = spark.createDataFrame([("x", [1.0, 0.0]), ("y", [0.0, 1.0])], "word string, probs array<double>")
    got = story_words.learn_words(stories(spark, "u U x u", "y u v", "u w without known words"), probs)
    assert {r.word: (r.occurrences, r.stories, list(r.probs)) for r in got.collect()} == {"u": (4, 2, [0.75, 0.25]), "v": (1, 1, [0.0, 1.0])}


def test_no_shuffle_carries_all_topics_of_a_word(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = story_words.explain_tags(stories(spark, "A a b z", "b"), known(spark))
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", got._jdf.queryExecution().explainString(mode))
        assert shuffled and not any("probs" in columns for columns in shuffled)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
