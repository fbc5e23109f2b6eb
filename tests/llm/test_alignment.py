import hashlib
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from topicmix.llm import alignment


@pytest.fixture(scope="module")
def definitions():
    return alignment.read_tokenizers()


def groups_by_hand(text, definitions, aligner):
    """Groups of ids between shared ends, taken token by token."""
    first = Tokenizer.from_str(definitions.first)
    first.encode_special_tokens = True
    a = first.encode(" " + text, add_special_tokens=False).ids
    b = SentencePieceProcessor(model_proto=definitions.second).encode(text)
    groups, held, ends, place = [], ([], []), [0, 0], [0, 0]
    while place[0] < len(a) or place[1] < len(b):
        side = 0 if place[0] < len(a) and (ends[0] <= ends[1] or place[1] == len(b)) else 1
        i = (a, b)[side][place[side]]
        held[side].append(i)
        ends[side] += len((aligner.first_bytes, aligner.second_bytes)[side][i])
        place[side] += 1
        if ends[0] == ends[1]:
            groups.append(held)
            held = ([], [])
    return groups


def test_alignment_equals_a_walk_along_the_tokens(spark, definitions):
    texts = {
        1: "The misunderstanding of antidisestablishmentarianism, e.g. 12345 people's <|endoftext|> </s>",
        2: "Ünïcode ☃ \U0001d11e and\ttabs \n\n  spaces  ", 3: "The misunderstanding of antidisestablishmentarianism, e.g. 12345 people's <|endoftext|> </s>",
        4: "", 5: None, 6: "a piece▁mark is not a space", 7: "the the the people " * 2000, 8: "=" * 3001 + "x" * 70,
    }
    aligner = alignment.Aligner(definitions)
    found = {i: groups_by_hand(text, definitions, aligner) for i, text in texts.items() if text and i != 6}
    links = {i: Counter((p, q) for a, b in groups for p in a for q in b) for i, groups in found.items()}
    counts = Counter(pair for linked in links.values() for pair in linked)
    most = {p: max(n for (a, _), n in counts.items() if a == p) for p, _ in counts}
    want = {i: (0, 0, 0, 0, 0, 0, "") for i in texts}
    for i, groups in found.items():
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        want[i] = (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), links[i].total(),
            sum(n for pair, n in links[i].items() if counts[pair] == most[pair[0]]),
            sum(n * counts[pair] for pair, n in links[i].items()), hashlib.sha256(text.encode()).hexdigest(),
        )
    rows = spark.createDataFrame([(i, text, "x") for i, text in texts.items()], "doc_id long, text string, key string")
    got = {row.doc_id: tuple(row)[1:] for row in alignment.align_tokenizers(rows, definitions).collect()}
    assert got == want


def test_rare_pairs_are_joined_and_give_the_same(spark, definitions, monkeypatch):
    rows = spark.createDataFrame([(i, f"some common words and word{i % 7}") for i in range(30)] + [(None, "alone")], "doc_id long, text string")
    want = sorted(map(str, alignment.align_tokenizers(rows, definitions).collect()))
    for share in (0, 20):
        monkeypatch.setattr(alignment, "FREQUENT_SHARE", share)
        assert sorted(map(str, alignment.align_tokenizers(rows, definitions).collect())) == want
    assert alignment.align_tokenizers(rows.limit(0), definitions).count() == 0


def test_a_long_group_is_counted_by_distinct_ids(monkeypatch):
    import numpy as np

    a, b = np.array([1, 2, 1, 5]), np.array([7, 7, 8, 9])
    groups = np.array([0, 0, 0, 1]), np.array([0, 0, 0, 1])
    want = {(1, 7): 4, (1, 8): 2, (2, 7): 2, (2, 8): 1, (5, 9): 1}
    for limit in (100, 2, 0):
        monkeypatch.setattr(alignment, "LISTED_LINKS", limit)
        pairs, times = alignment.linked_pairs(a, b, *groups, 2)
        assert {(int(p) >> 32, int(p) & 0xFFFFFFFF): int(n) for p, n in zip(pairs, times)} == want
