"""Pack tokenised documents into training sequences that never mix documents.

A document of n tokens is cut into pieces whose lengths are powers of two: as many of the longest
length as fit, then one piece for each binary digit of the rest.  Every piece is a sequence of its own,
so nothing is padded and attention never crosses documents.  Batches are drawn from one length at a
time: ``bucket`` is the base-two logarithm of the length, the column to partition written files by.
"""

from __future__ import annotations

import os
import re
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from topicmix.llm.common import slices, utf8

MAX_LENGTH = 4096
END_OF_DOCUMENT = 2
TOKENIZER = "word_bpe_49k.json"

_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, bucket int"


def byte_symbols() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary, as a ``str.translate`` table.

    Visible Latin-1 characters stand for themselves; the other bytes follow from code point 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: byte for byte in visible} | {byte: 256 + i for i, byte in enumerate(hidden)}


class WordEncoder:
    """Encodes whole texts with a byte-level tokenizer that never joins characters across white space.

    Ids of short words are remembered, so a frequent word is tokenised once per Python worker.  Words of
    letters only go straight to the tokenizer's merge model; all others, and texts that may hold special
    tokens, go through the whole tokenizer.  The ids equal those of the text encoded at once.
    """

    KNOWN_WORDS = 1_000_000
    LONGEST_KNOWN = 48
    # Marks between a letter and white space are tokenised by themselves; apostrophes may join letters.
    _MARKS = re.compile(
        rb"([a-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])([!-&(-/:-@\[-`{-~]+)(?=[ \n]|\Z)"
    )

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.symbols = byte_symbols()
        self.known: dict[bytes, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        if b"<|" in text:
            return self._tokenise(text)
        words = self._MARKS.sub(rb"\1 \2", text.lower()).replace(b"\n", b" ").split(b" ")
        fresh = set(words).difference(self.known)
        if not fresh:
            return b"".join(map(self.known.__getitem__, words))
        self.known.update([(word, self._tokenise(word)) for word in fresh])
        ids = b"".join(map(self.known.__getitem__, words))
        if len(self.known) > self.KNOWN_WORDS:
            self.known.clear()
        for word in fresh:
            if len(word) > self.LONGEST_KNOWN:
                self.known.pop(word, None)
        return ids

    def _tokenise(self, raw: bytes) -> bytes:
        text = raw.decode("utf-8", "replace")
        # Two capitals have no lower-case form that holds in every context.
        if text.isalpha() and unicodedata.is_normalized("NFC", text) and not {"\u03a3", "\u0130"} & set(text):
            symbols = text.lower().encode().decode("latin-1").translate(self.symbols)
            ids = [token.id for token in self.model.tokenize(symbols)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


def piece_lengths(tokens: int, max_length: int = MAX_LENGTH) -> list[int]:
    """Lengths of a document's pieces, longest first."""
    whole, rest = divmod(tokens, max_length)
    return [max_length] * whole + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack(docs: DataFrame, tokenizer: str, max_length: int = MAX_LENGTH, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Cut every row of ``docs(doc_id, text)`` into power-of-two sequences of at most ``max_length``.

    ``tokenizer`` is the JSON definition itself.  Returns one row per piece: ``doc_id``, ``start`` (ids
    before it in its document), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``
    (with the end id), ``bucket``, ``sequence_id`` and ``offset`` (0: a piece fills its sequence).

    Null and empty texts give one piece that holds the end id.  Repeated rows and null ids are packed
    like any other row, each into sequences of its own.  No shuffle: documents are cut where they are read.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        for batch in slices(batches):
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                ids = encoder.encode(text) + end
                start = 0
                for length in piece_lengths(len(ids) // 4, max_length):
                    piece = ids[4 * start : 4 * (start + length)]
                    rows.append((doc_id, start, length, piece, len(ids) // 4, length.bit_length() - 1))
                    start += length
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), _ARROW)]
            yield pa.RecordBatch.from_arrays(columns, _NAMES)

    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, _PIECES)
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


_NAMES = ["doc_id", "start", "length", "ids", "doc_tokens", "bucket"]
_ARROW = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int32()]


def read_tokenizer(folder: str | None = None) -> str:
    """The definition of the default tokenizer, from ``folder`` or the folder TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def pack_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as sequences of at most 4096 tokens, with a checksum of each piece's ids."""
    pieces = pack(spark.read.parquet(f"{tables}/documents.parquet"), read_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket"
    )
