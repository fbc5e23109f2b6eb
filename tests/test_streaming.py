import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from topicmix.functions.text import tokens
from topicmix.operators import bags
from topicmix.plans.inputs import saved_mixture
from topicmix.plans.prediction import predict_hard_job, word_posteriors
from topicmix.plans.stories import tag_stories_job
from topicmix.sources.stories import STORY_COLUMNS, ingest_stories, rejection_reason, story_quarantine
from topicmix.streaming.changelog import write_batch
from topicmix.streaming.stories import clean_table, current_tags, run_ingest, run_tagging, run_topic_counts, story_stream, topic_counts
from topicmix.streaming.vectors import line_stream, rejected_lines, run_scoring, scored_lines


def test_stream_ingest_equals_batch_across_batches_repeats_and_restart(spark, small_tables, scratch):
    table = pq.read_table(os.path.join(small_tables, "stories.parquet"))
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    n = table.num_rows
    # Reversed order, overlapping slices (rows delivered twice) and three files.
    rev = table.take(list(range(n - 1, -1, -1)))
    parts = [rev.slice(0, n // 2), rev.slice(n // 3, n // 3), rev.slice(n // 2)]
    out = os.path.join(scratch, "out")
    for i, part in enumerate(parts[:2]):
        pq.write_table(part, os.path.join(inbox, f"stories-{i}.parquet"))
    run_ingest(story_stream(spark, inbox), out)
    pq.write_table(parts[2], os.path.join(inbox, "stories-2.parquet"))
    run_ingest(story_stream(spark, inbox), out)
    stories = spark.read.parquet(os.path.join(small_tables, "stories.parquet"))
    want = ingest_stories(stories).select(*STORY_COLUMNS, "versions")
    got = clean_table(spark, out).select(*STORY_COLUMNS, "versions")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    got_bad = {(r["story_id"], r["reason"]) for r in quarantine.collect()}
    want_bad = {(r["story_id"], r["reason"]) for r in story_quarantine(stories).collect()}
    assert got_bad == want_bad and quarantine.count() == len(want_bad)


@pytest.fixture(scope="module")
def folder_tables(spark, small_tables, tmp_path_factory):
    """The tables with stories and word vectors as folders of part files."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in os.listdir(small_tables):
        os.symlink(os.path.join(small_tables, name), os.path.join(folder, name))
    for name in ("stories", "vector_lines"):
        os.unlink(os.path.join(folder, f"{name}.parquet"))
        spark.read.parquet(os.path.join(small_tables, f"{name}.parquet")).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_streamed_tags_equal_batch_tags(spark, folder_tables, scratch):
    for files in (1, 1000):
        stream = story_stream(spark, folder_tables, files)
        run_tagging(stream, word_posteriors(spark, folder_tables), os.path.join(scratch, str(files)))
        got = current_tags(spark, os.path.join(scratch, str(files)))
        want = tag_stories_job(spark, folder_tables)
        key = lambda df: sorted((r["url"], r["story_id"], r["rank"], r["topic"], round(r["score"], 9)) for r in df.collect())
        assert key(got) == key(want)


def test_streamed_word_scores_survive_a_replayed_batch(spark, folder_tables, scratch):
    mix = saved_mixture(spark, folder_tables, "w2v100_k8", 0)
    run_scoring(line_stream(spark, folder_tables), mix, scratch)
    scores = os.path.join(scratch, "scores")
    want = scored_lines(spark, scratch).count()
    write_batch(spark.read.parquet(scores).drop("batch_id"), scores, 0)
    assert scored_lines(spark, scratch).count() == want == predict_hard_job(spark, folder_tables).count()
    lines = spark.read.parquet(os.path.join(folder_tables, "vector_lines.parquet"))
    assert want + rejected_lines(spark, scratch).count() == lines.count()


@pytest.mark.parametrize("broadcast_bytes", [1 << 28, 0])
def test_streamed_topic_counts_equal_a_count_over_all_versions(spark, folder_tables, scratch, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(bags, "MAX_BROADCAST_BYTES", broadcast_bytes)
    words = word_posteriors(spark, folder_tables)
    run_topic_counts(story_stream(spark, folder_tables, 2), words, scratch)
    # A second start finds nothing new, and a batch that is written again counts once.
    run_topic_counts(story_stream(spark, folder_tables, 2), words, scratch)
    log = os.path.join(scratch, "count_log")
    write_batch(spark.read.parquet(log).where("batch_id = 0").drop("batch_id"), log, 0)
    got = {(row.hour.isoformat(), row.topic): row.versions for row in topic_counts(spark, scratch).collect()}

    posterior = {row.word: row.probs for row in words.collect()}
    want = Counter()
    seen = set()
    stories = spark.read.parquet(os.path.join(folder_tables, "stories.parquet")).where(rejection_reason().isNull())
    for row in stories.select("story_id", "fetched_at", tokens(F.col("body")).alias("tokens")).collect():
        known = [posterior[word] for word in row.tokens if word in posterior]
        if known and row.story_id not in seen:
            seen.add(row.story_id)
            want[row.fetched_at.replace(minute=0, second=0, microsecond=0).isoformat(), int(np.sum(known, axis=0).argmax())] += 1
    assert got == want
