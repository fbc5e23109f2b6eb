import random

from topicmix.llm import contamination
from topicmix.llm.contamination import ItemIndex, words_of


def items(count, seed=1):
    """Made-up questions with an answer sentence each."""
    draw = random.Random(seed)
    words = [f"word{i}" for i in range(300)] + ["the", "and", "of"] * 40
    say = lambda n: " ".join(draw.choices(words, k=n)).capitalize() + "."
    return [(i, f"{say(draw.randrange(5, 40))} {say(draw.randrange(1, 12))}") for i in range(count)], draw, words


def test_retrieval_equals_scoring_every_item():
    rows, draw, words = items(90)
    index = ItemIndex(rows, threshold=0.5)
    for _ in range(200):
        passage = set(words_of(draw.choice(rows)[1].encode())[draw.randrange(9) :]) | {w.encode() for w in draw.choices(words, k=30)}
        every = {}
        for word in passage & index.postings.keys():
            for at, score in zip(*index.postings[word]):
                every[int(at)] = every.get(int(at), 0) + float(score)
        want = {at: round(score, 9) for at, score in every.items() if score >= 0.5 - 1e-9}
        assert {at: round(score, 9) for at, score in index.retrieve(passage)} == want and want is not None


def test_planted_items_are_found_and_others_are_not(spark, monkeypatch):
    monkeypatch.setattr(contamination, "INDEX_ITEMS", 25)  # several indexes
    rows, draw, words = items(60)
    docs, want = [], set()
    for doc_id in range(80):
        text = draw.choices(words, k=draw.randrange(400))
        if doc_id % 4 == 0:
            item_id, item = draw.choice(rows)
            text.insert(draw.randrange(len(text) + 1), item.upper() if doc_id % 8 else item)
            want.add((doc_id, item_id))
        docs.append((doc_id, " ".join(text)))
    # The question alone is no leak.
    docs.append((99, rows[0][1].split(". ")[0]))
    found = contamination.find_benchmark_items(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(rows, "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want


def test_odd_rows(spark):
    text = "What is it called? It is called a made up thing."
    docs = spark.createDataFrame([(1, text, 0), (1, text, 0), (None, text, 0), (2, None, 0), (3, "", 0)], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(7, text), (7, text), (None, text), (8, None), (9, ""), (10, "...")], "item_id long, text string")
    assert [r[:2] for r in contamination.find_benchmark_items(docs, bench).collect()] == [(1, 7), (1, 7)]
    assert contamination.find_benchmark_items(docs, bench.limit(0)).collect() == []
    assert contamination.find_benchmark_items(docs.limit(0), bench).collect() == []


def test_scores_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    rows, draw, words = items(60, seed=4)
    texts = [(i, " ".join(draw.choice(rows)[1].split()[draw.randrange(4) :] + draw.choices(words, k=draw.randrange(90)))) for i in range(60)]
    tables = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(rows, "item_id long, text string")
    find = lambda: sorted((r.doc_id, r.item_id, round(r.score, 9)) for r in contamination.find_benchmark_items(*tables).collect())
    one = find()
    monkeypatch.setattr(contamination, "INDEX_BYTES", 3000)
    assert find() == one and len(one) > 30
