import random

from topicmix.llm import lines


def removed(spark, rows, least_bytes=1):
    df = spark.createDataFrame(rows, "doc_id long, text string, removed_lines string")
    return {(r.doc_id, r.text): r.removed_lines for r in lines.remove_repeated_chunks(df, least_bytes).collect()}


def test_chunks_resist_shifts():
    draw = random.Random(1)
    shared = "\n".join(f"line {draw.random()}" for _ in range(60)).encode()
    assert b"".join(lines.cut_lines(shared)) == shared
    own = set(lines.cut_lines(shared))
    shifted = lines.cut_lines(b"new first line\nanother\n" + shared)
    assert len(own & set(shifted)) >= len(own) - 3
    assert lines.cut_lines(b"") == [b""] and lines.cut_lines(b"\n\n\r\n") and lines.chunk_key(b"\n\n\n") is None


def test_passage_stays_in_first_document(spark):
    passage = "\n".join(f"shared line {i}" for i in range(30))
    rows = [(i, f"own {i} a\nown {i} b\n{passage}\nown {i} c", None) for i in (4, 2, 9)]
    got = {doc_id: (text, count) for (doc_id, text), count in removed(spark, rows).items()}
    assert got[2] == (rows[1][1], 0)
    for doc_id in (4, 9):
        text, count = got[doc_id]
        assert text.startswith(f"own {doc_id} a") and f"own {doc_id} c" in text
        assert count >= 20 and text.count("\n") + count == rows[0][1].count("\n")


def test_short_passages_go_whole(spark):
    long_line = " ".join(f"word{i}" for i in range(lines.LONG_LINE_WORDS))
    shared = {n: [f"shared {n} line {i}" for i in range(n)] for n in (2, 3, 4, 5)} | {1: [long_line], 6: ["a para", "", "graph"]}
    rows, want = [], {}
    for n, passage in shared.items():
        for copy in range(8):
            doc_id = 10 * n + copy
            before = [f"own {doc_id} before {i}" for i in range(copy % 4)]
            after = [f"own {doc_id} after {i}" for i in range(1 + copy // 2)]
            rows.append((doc_id, "\n".join(before + passage + after), None))
            want[doc_id, "\n".join(before + passage * (copy == 0) + after)] = len(passage) * (copy > 0)
    assert removed(spark, rows) == want


def test_first_place_of_every_line_stays(spark):
    rows = [(1, "x\nb", None), (2, "x\nb\nc", None), (3, "b\nc\nd", None), (4, "e\ne\ne\ne\nf", None), (5, "b", None)]
    assert removed(spark, rows) == {(1, "x\nb"): 0, (2, "c"): 2, (3, "d"): 2, (4, "e\ne\nf"): 2, (5, "b"): 0}


def test_colliding_hashes_remove_nothing(spark, monkeypatch):
    monkeypatch.setattr(lines, "_keys", lambda docs, with_text: spark.createDataFrame(
        [(1, b"k", b"one"), (2, b"k", b"two"), (1, b"m", b"same"), (3, b"m", b"same")], "doc_id long, key binary, chunk binary"))
    assert [tuple(r) for r in lines.repeated_chunks(None).collect()] == [(b"m", 1, 2)]


def test_common_chunks_are_looked_up_in_shares(spark):
    places = [(i, b"common") for i in range(3, 90)] + [(4, b"rare"), (7, b"rare"), (8, b"single")]
    repeated = [(b"common", 3, 87), (b"rare", 4, 2)]
    args = spark.createDataFrame(places, "doc_id long, key binary"), spark.createDataFrame(repeated, "key binary, first_doc long, n long")
    expected = sorted([(i, b"common") for i in range(4, 90)] + [(7, b"rare")])
    for common_share in (1, 7, 10_000):
        assert sorted((r.doc_id, bytes(r.key)) for r in lines.later_places(*args, common_share).collect()) == expected


def test_odd_rows(spark):
    text = "a one\nb two\nc three\nd four\ne five\nf six"
    got = removed(spark, [(None, text, "x"), (1, text, "x"), (1, text, "x"), (2, None, "x"), (3, "", "x"), (4, "\n\n\n", "x"), (5, "\n\n\n", "x")])
    assert got == {(None, text): 0, (1, text): 0, (2, None): 0, (3, ""): 0, (4, "\n\n\n"): 0, (5, "\n\n\n"): 0}
    assert removed(spark, []) == {}


def test_columns_with_the_names_of_helpers_stay(spark):
    text = "one line here\nand a second\n"
    docs = spark.createDataFrame([(i, text, i, i + 1, i + 2) for i in (1, 2)], "doc_id long, text string, _id int, _going int, _done int")
    rows = {row.doc_id: tuple(row)[2:] for row in lines.remove_repeated_chunks(docs, 1).collect()}
    assert rows == {1: (1, 2, 3, 0), 2: (2, 3, 4, 2)}


def test_endings_that_all_code_shares_stay(spark):
    # Two made-up programs with nothing in common but their closing braces and a long notice.
    notice = "// This notice stands at the top of every file,\n// and it is longer than fifty bytes.\n"
    one = notice + "int main() {\n  if (a) {\n    run(1);\n  }\n}\n"
    two = notice + "void stop() {\n  for (;;) {\n    halt(2);\n  }\n}\n"
    got = removed(spark, [(1, one, None), (2, two, None)], lines.LEAST_BYTES)
    assert got == {(1, one): 0, (2, two.removeprefix(notice)): 2}


def test_equals_looking_up_every_pair_of_lines(spark):
    draw = random.Random(8)
    words = [f"line {i} of the made-up text" for i in range(40)] + ["", "  "]
    docs = [(i, "\n".join(draw.choices(words, k=draw.randrange(14)))) for i in range(40)]
    pairs, want = {}, {}
    for doc_id, text in docs:
        rows = text.split("\n")
        full = [at for at, row in enumerate(rows) if row.strip()]
        going = set()
        for a, b in zip(full, full[1:]):
            first_doc, first_end = pairs.setdefault((rows[a], rows[b]), (doc_id, b))
            if first_doc < doc_id or first_end < a:
                going.update(range(a, b + 1))
        size = lambda at: len("".join(rows[at].split()))
        for start in sorted(going):
            if start - 1 not in going:
                end = next(at for at in range(start, len(rows) + 1) if at not in going)
                if sum(map(size, range(start, end))) < 50:
                    going -= set(range(start, end))
        left = [row + "\n" * (at + 1 < len(rows)) for at, row in enumerate(rows) if at not in going]
        want[doc_id] = "".join(left)
    assert {doc_id: text for doc_id, text in removed(spark, [(*doc, None) for doc in docs], 50)} == want
