import hashlib
import random

from topicmix.llm import substrings


def by_hand(docs, length):
    """Spans and remaining bytes by looking up every string."""
    first = {}
    for doc_id, text in sorted(docs):
        for at in range(len(text) - length + 1):
            first.setdefault(text[at : at + length], doc_id)
    out = {}
    for doc_id, text in docs:
        gone = [False] * len(text)
        for at in range(len(text) - length + 1):
            if first[text[at : at + length]] < doc_id:
                gone[at : at + length] = [True] * length
        runs = sum(1 for before, now in zip([False, *gone], gone) if now and not before)
        out[doc_id] = (len(text), sum(gone), runs, bytes(b for b, g in zip(text, gone) if not g))
    return out


def result(df):
    return {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept)) for r in df.collect()}


def test_equals_lookup_of_every_string(spark, monkeypatch):
    # Small limits give many sheets and buckets.
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 2000)
    draw = random.Random(3)
    words = ["ab", "cde", "fghi", "é", "jk", "lmnop", "\n", "  "]
    passages = [" ".join(draw.choices(words, k=40)) for _ in range(4)]
    texts = {}
    for doc_id in range(60):
        parts = [" ".join(draw.choices(words, k=draw.randrange(30))) for _ in range(3)]
        texts[doc_id] = draw.choice(passages).join(parts)[draw.randrange(9) :]
    texts |= {60: texts[7], 61: "", 62: "a" * 3000, 63: "a" * 120, 64: texts[3][:49], 65: texts[3][-50:]}
    docs = [(doc_id, text) for doc_id, text in texts.items()]
    got = result(substrings.remove_repeated_strings(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)))
    assert got == by_hand([(doc_id, text.encode()) for doc_id, text in docs], 50)


def test_odd_rows(spark):
    text = "x".join(map(str, range(60)))
    rows = [(None, text, 1), (2, None, 1), (3, text, 1), (3, text, 1), (4, text, 1), (4, "other", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, id int")
    got = sorted((r.doc_id or -1, bytes(r.kept).decode()) for r in substrings.remove_repeated_strings(df).collect())
    assert got == [(-1, text), (2, ""), (3, text), (3, text), (4, ""), (4, "other")]
    assert substrings.remove_repeated_strings(df.limit(0)).collect() == []


def test_job_reports_checksums(spark, scratch):
    text = "one line that is a little longer than fifty bytes, twice"
    spark.createDataFrame([(1, text), (2, text + "!")], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in substrings.remove_repeated_strings_job(spark, scratch).collect()}
    assert rows[2].n_removed == len(text) and rows[2].n_spans == 1
    assert rows[2].kept_sha256 == hashlib.sha256(b"!").hexdigest()


def test_copies_of_one_text_go_without_the_sort(spark, monkeypatch):
    text = " ".join(f"word{i}" for i in range(90))
    rows = [(i, text) for i in range(5, 40)] + [(2, text[100:200]), (41, "own start " + text[:300]), (42, "short"), (43, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = by_hand([(i, t.encode()) for i, t in rows], 50)
    assert result(substrings.remove_repeated_strings(docs)) == want and want[39][1] == len(text)
