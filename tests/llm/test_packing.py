import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from topicmix.llm import packing

TEXTS = [
    "O'Neil's don't ÉCOLE é... a..b. c,d!! x.́ İ ΣΟΦΟΣ ß",
    "<|endoftext|> inside<|startoftext|>, and <|ENDOFTEXT|>",
    "12,5 ０１ a\x1fb\r\n\ttab  two spaces. 'S it'S.\n\n漢字。 Ǆ ﬁ étude",
    "",
    "word " * 9000,
    "x" * 5000,
]


@pytest.fixture(scope="module")
def definition():
    return packing.read_tokenizer()


def test_ids_equal_those_of_whole_texts(definition):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    encoder = packing.WordEncoder(definition)
    for text in TEXTS * 2:
        want = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == want


def test_piece_lengths():
    assert packing.piece_lengths(2 * 4096 + 5) == [4096, 4096, 4, 1]
    assert packing.piece_lengths(1) == [1]
    with pytest.raises(ValueError):
        packing.pack(None, "", max_length=100)


def test_pieces_give_the_documents_back(spark, definition):
    rows = [*enumerate(TEXTS), (50, None), (None, "no id"), (1, TEXTS[1])]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), definition).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert all(p.length == 1 << p.bucket <= 4096 and p.offset == 0 for p in pieces)
    encoder = packing.WordEncoder(definition)
    for doc_id, text in rows:
        own = sorted({(p.start, bytes(p.ids), p.doc_tokens) for p in pieces if p.doc_id == doc_id})
        ids = b"".join(ids for _, ids, _ in own)
        assert ids == encoder.encode((text or "").encode()) + b"\2\0\0\0"
        assert own[0][2] * 4 == len(ids)
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), definition).collect() == []


def test_job_checksums(spark, scratch, definition):
    spark.createDataFrame([(1, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert packing.pack_documents_job(spark, scratch).first().ids_crc32 == zlib.crc32(b"\2\0\0\0")
