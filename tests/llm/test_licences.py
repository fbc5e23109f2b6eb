import re

from topicmix.llm import licences


def by_hand(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places, labels = [], set()
    for phrase, label in licences.PHRASES.items():
        for at in range(len(words)):
            if words[at : at + len(phrase.split())] == phrase.split():
                places.append(at)
                labels.add(label)
    return len(words), len(places), min(places, default=None), max(places, default=None), sorted(labels)


def notices_by_hand(text):
    found = set()
    for line in (text or "").split("\n"):
        words = set(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", line.lower()))
        found |= {label for label, notice in licences.NOTICES if len(words & set(notice.split())) >= 0.9 * len(set(notice.split()))}
    return found


TEXTS = [
    "MIT License",
    "mit license MIT-License; the Apache License",
    "Licensed under CC BY-NC 4.0.\nGNU General\nPublic License",
    "submit license, mit licenses, mİt license, Key",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software\nand more",
    "Redistribution and use, in source and binary forms, with or without modification, are allowed",
    "Released under the license. MIT",
    "released under\nthe mit license",
    "", None, " .,! ", "é" * 70000 + " cc by",
]


def test_places_and_notices(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)]
    got = licences.scan(spark.createDataFrame(rows, "doc_id long, text string, labels string")).collect()
    assert len(got) == len(TEXTS)
    for row in got:
        text = TEXTS[row.doc_id]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == by_hand(text), text
        assert set(row.labels) == set(row.base_labels) | notices_by_hand(text), text
        assert row.labels == sorted(row.labels) and 0 <= row.score <= 1


def test_wrapped_notices(spark):
    texts = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files",
        "bsd": "# Redistribution and use in source and binary forms, with or without\n#\n# modification, are permitted provided that",
        "mpl": "own\nThis Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy",
        "apache": "\n".join("you may not use this file except in compliance with the license".split()),
    }
    rows = [(i, text, label) for i, (label, text) in enumerate(texts.items())]
    rows.append((9, texts["mit"].replace("\n", "\n" + "other words here " * 20 + "\n"), None))
    got = {r.doc_id: r for r in licences.scan(spark.createDataFrame(rows, "doc_id long, text string, label string")).collect()}
    for doc_id, _, label in rows:
        assert got[doc_id].labels == ([label] if label else []) and (got[doc_id].score >= 0.9) == bool(label)
    assert [n.line for n in got[2].notices] == [1]


def test_repeated_rows_missing_ids_and_no_rows(spark):
    df = spark.createDataFrame([(None, "MIT License"), (1, "MIT License"), (1, "MIT License")], "doc_id long, text string")
    assert [row.labels for row in licences.scan(df).collect()] == [["mit"]] * 3
    assert licences.scan(df.limit(0)).collect() == []


def test_a_line_terminator_belongs_to_its_word(spark):
    docs = spark.createDataFrame([(1, "the mit license\u0085"), (2, "the mit license\n")], "doc_id long, text string")
    assert {row.doc_id: row.n_base for row in licences.scan(docs).collect()} == {1: 0, 2: 1}
