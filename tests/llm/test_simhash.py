import random

import numpy as np
import pytest
import xxhash

from topicmix.llm import graph, simhash


def components_by_hand(pairs):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in list(root)}


def test_fingerprint_counts_every_shingle():
    words = "One two\tthree four one two three".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), seed=42) for i in range(5)]
    want = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) > 2.5)
    assert simhash.fingerprint(b"One two\tthree four one two three") == want
    assert simhash.fingerprint(b" One \n TWO") == xxhash.xxh64_intdigest(b"one two", seed=42)
    assert simhash.fingerprint(b" \n") == 0


def test_components_of_chains_stars_and_loops(spark):
    draw = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(999, i) for i in range(300, 340)]
    pairs = chain + star + [(7, 7), (8, 3), (3, 8)] + [(draw.randrange(400, 480), draw.randrange(400, 480)) for _ in range(60)]
    draw.shuffle(pairs)
    got = {r.node: r.component for r in graph.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {node: root for node, root in components_by_hand(pairs).items() if node != root}
    assert graph.connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


@pytest.mark.parametrize("tile", [20, 10_000])
def test_links_equal_all_pairs(spark, tile):
    draw = random.Random(2)
    codes = {0, 2**64 - 1}
    for _ in range(60):
        code = draw.getrandbits(64)
        codes.add(code)
        for _ in range(5):
            for bit in draw.sample(range(64), draw.randrange(1, 5)):
                code ^= 1 << bit
            codes.add(code)
    codes = sorted(codes)
    signed = np.array(codes, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(code, node) for node, code in enumerate(signed)], "code long, node long")
    links = [tuple(row) for row in simhash.link_codes(df, 3, tile).collect()]
    near = [(i, j) for i in range(len(codes)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= 3]
    assert components_by_hand(links) == components_by_hand(near)
    assert len(near) > 50


def test_odd_rows(spark):
    text = "a text of several words that stands twice"
    rows = [(5, text, 0), (3, text, 0), (3, text, 0), (None, text, 0), (8, None, 0), (9, "", 0), (None, "alone here", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, code int")
    got = sorted((r.doc_id or -1, r.component_id or -1) for r in simhash.near_duplicates(df).collect())
    assert got == [(-1, -1), (-1, 3), (3, 3), (3, 3), (5, 3), (8, 8), (9, 8)]
    assert simhash.near_duplicates(df.limit(0)).collect() == []
