import random
from itertools import combinations

import numpy as np

from topicmix.llm import minhash


def shingles(text):
    words = (text or "").encode().lower().split()
    size = min(4, len(words))
    return set(zip(*(words[i:] for i in range(size)))) if words else set()


def components_by_hand(texts):
    root = {doc: doc for doc in texts}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    sets = {doc: shingles(text) for doc, text in texts.items()}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {doc: (len(sets[doc]), find(doc)) for doc in texts}


def test_every_coordinate_is_filled_and_agreement_is_the_similarity():
    draw = np.random.default_rng(3)
    for size in (1, 2, 5, 200, 5000):
        hashes = draw.integers(0, 2**64, size, np.uint64)
        assert (minhash.sketch(hashes) != np.iinfo(np.uint64).max).all()
    agree = []
    for _ in range(40):
        hashes = draw.integers(0, 2**64, 900, np.uint64)
        agree.append((minhash.sketch(hashes[:800]) == minhash.sketch(hashes[100:])).mean())
    assert abs(np.mean(agree) - 700 / 900) < 0.02


def test_components_equal_those_of_all_pairs(spark):
    draw = random.Random(8)
    vocabulary = [f"w{i}" for i in range(300)]
    texts, doc = {}, 0
    # Families around one text: most members are close to it, but not to each other.
    for family in range(12):
        base = draw.choices(vocabulary, k=draw.choice([6, 40, 150]))
        for _ in range(draw.choice([1, 3, 25])):
            words = list(base)
            for _ in range(draw.choice([0, 1, 2, 4, 6])):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
            doc += 1
            texts[doc * 7 % 1000] = draw.choice([" ", "\n"]).join(words).title()
    texts |= {2000: None, 2001: "", 2002: " \n", 2003: "One two", 2004: "one  TWO", 2005: "two one", 2006: "a b c d " * 30_000, 2007: "a b c d " * 29_000}
    rows = spark.createDataFrame([(doc, text, 1) for doc, text in texts.items()], "doc_id long, text string, node int")
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in minhash.near_copies(rows).collect()}
    assert got == components_by_hand(texts)


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    rows = [(None, "a b c d e"), (5, "A b c d e"), (5, "A b c d e"), (None, "nothing like it here"), (6, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, minhash.near_copies(frame).collect()), key=str)
    assert got == sorted([(None, 2, 5), (5, 2, 5), (5, 2, 5), (None, 1, None), (6, 0, 6)], key=str)
    assert minhash.near_copies(frame.limit(0)).count() == 0
