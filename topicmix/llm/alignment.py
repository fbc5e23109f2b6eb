"""Align the tokens of two tokenizers over a corpus.

Both tokenizers split the same bytes.  Where two of their tokens end at the same byte, the text is cut into
groups; every token of the first tokenizer is linked with every token of the second one in its group.  How
many documents link two ids shows which ids mean the same.

Documents are shuffled by their full text, and each distinct text is tokenised and aligned once; its links
count as often as it occurs.  Counts of frequent id pairs are looked up where the texts lie, those of rare
ones by a join.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from topicmix.llm.common import settle, slices, utf8
from topicmix.llm.packing import byte_symbols

FIRST_TOKENIZER, SECOND_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"

# How the first tokenizer cuts a text into words before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Groups with more links than this are counted by distinct ids, without listing each link.
LISTED_LINKS = 100_000

# A pair is frequent if it has at least this share of all counts, so there can't be more than 200,000.
FREQUENT_SHARE = 200_000


@dataclass(frozen=True)
class Tokenizers:
    """The definitions of a byte-level tokenizer (JSON) and of a piece tokenizer (model file)."""

    first: str
    second: bytes


def read_tokenizers(folder: str | None = None) -> Tokenizers:
    """The default tokenizers, from ``folder`` or the folder TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, FIRST_TOKENIZER), encoding="utf-8") as first:
        with open(os.path.join(folder, SECOND_TOKENIZER), "rb") as second:
            return Tokenizers(first.read(), second.read())


class Aligner:
    """Tokenises texts both ways and compares where the tokens end."""

    def __init__(self, definitions: Tokenizers):
        first = json.loads(definitions.first)
        special = {token["content"] for token in first["added_tokens"]}
        byte_of = {symbol: byte for byte, symbol in byte_symbols().items()}
        ranks = {
            bytes(byte_of[ord(symbol)] for symbol in entry): i
            for entry, i in first["model"]["vocab"].items() if entry not in special
        }
        # Ids of this kind of vocabulary are in the order of the merges, so they serve as ranks.
        self.first = Encoding("first", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=definitions.second)
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for entry, i in ranks.items():
            self.first_bytes[i] = entry
        self.second_bytes = [self._piece(i) for i in range(self.second.vocab_size())]
        self.first_length = np.array(list(map(len, self.first_bytes)))
        self.second_length = np.array(list(map(len, self.second_bytes)))
        # Ids as text with the sign that follows them: inside a list, and at its end.
        self.written = [f"{i}{sign}".encode() for sign in ",|" for i in range(len(self.first_bytes))]
        self.written += [f"{i}{sign}".encode() for sign in ",;" for i in range(len(self.second_bytes))]

    def _piece(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("\u2581", " ").encode()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids by both tokenizers, None if their bytes aren't a space and the text."""
        whole = b" " + text.encode()
        a, b = self.first.encode_ordinary(" " + text), self.second.encode(text)
        for table, ids in ((self.first_bytes, a), (self.second_bytes, b)):
            if b"".join(map(table.__getitem__, ids)) != whole:
                return None
        return np.array(a, np.int64), np.array(b, np.int64)

    def groups(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """The group of each token, from 0, and how many groups there are."""
        ends_a, ends_b = np.cumsum(self.first_length[a]), np.cumsum(self.second_length[b])
        shared = ends_a[ends_b[np.searchsorted(ends_b, ends_a)] == ends_a]
        return np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b), len(shared)

    def write(self, a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> bytes:
        """All groups as text: ``a1,a2|b1;a3|b2,b3``."""
        last_a, last_b = (np.append(in_x[1:] > in_x[:-1], True) for in_x in (in_a, in_b))
        places = np.empty(len(a) + len(b), np.int64)
        places[np.arange(len(a)) + np.searchsorted(in_b, in_a)] = a + len(self.first_bytes) * last_a
        places[np.arange(len(b)) + np.searchsorted(in_a, in_b, side="right")] = (
            2 * len(self.first_bytes) + b + len(self.second_bytes) * last_b
        )
        return b"".join(map(self.written.__getitem__, places.tolist()))[:-1]


def linked_pairs(a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct id pairs that share a group, as ``a << 32 | b``, and how many links each has."""
    size_a, size_b = np.bincount(in_a, minlength=groups), np.bincount(in_b, minlength=groups)
    large = size_a * size_b > LISTED_LINKS
    codes, times = [], []
    for group in np.nonzero(large)[0]:
        ids_a, times_a = np.unique(a[in_a == group], return_counts=True)
        ids_b, times_b = np.unique(b[in_b == group], return_counts=True)
        codes.append((ids_a[:, None] << 32 | ids_b[None, :]).ravel())
        times.append(np.outer(times_a, times_b).ravel())
    if codes:
        a, in_a = a[~large[in_a]], in_a[~large[in_a]]
    partners = size_b[in_a]
    from_b = (np.cumsum(size_b) - size_b)[in_a] - (np.cumsum(partners) - partners)
    listed, often = np.unique(
        np.repeat(a << 32, partners) | b[np.arange(partners.sum()) + np.repeat(from_b, partners)], return_counts=True
    )
    if not codes:
        return listed, often
    codes, place = np.unique(np.concatenate([listed, *codes]), return_inverse=True)
    total = np.zeros(len(codes), np.int64)
    np.add.at(total, place, np.concatenate([often, *times]))
    return codes, total


_ALIGNED = {
    "key": pa.binary(), "copies": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(),
    "groups_sha256": pa.string(), "pairs": pa.list_(pa.int64()), "times": pa.list_(pa.int64()),
}


def align_texts(texts: DataFrame, definitions: Tokenizers) -> DataFrame:
    """Align each row of ``texts(key binary, copies long, text string)``.

    Returns ``key, copies, n_a, n_b, n_groups, n_links, groups_sha256``, and the distinct linked id pairs with
    their numbers of links.  Texts that a tokenizer doesn't give back as they were are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(definitions)
        for batch in slices(batches):
            rows = []
            keys, copies = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for key, n, text in zip(keys, copies, utf8(batch.column(2))):
                ids = aligner.encode(text.decode("utf-8", "replace"))
                if ids:
                    *in_groups, groups = aligner.groups(*ids)
                    digest = hashlib.sha256(aligner.write(*ids, *in_groups)).hexdigest()
                    pairs, times = linked_pairs(*ids, *in_groups, groups)
                    rows.append((key, n, *map(len, ids), groups, int(times.sum()), digest, pairs, times))
            columns = zip(*rows) if rows else [[]] * len(_ALIGNED)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, _ALIGNED.values())], list(_ALIGNED))

    return texts.select("key", "copies", "text").mapInArrow(
        run,
        "key binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "pairs array<long>, times array<long>",
    )


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair, n, best``: the documents that link two ids, and whether no other pair of the first id has more."""
    counts = settle(
        aligned.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("n")), "pair-counts"
    )
    first = F.shiftright("pair", 32).alias("first")
    most = counts.groupBy(first).agg(F.max("n").alias("most"))
    return counts.select("*", first).join(most, "first").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def measure_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``key, n_best, count_sum`` of every aligned text: its links whose pair is the first id's best, and the sum
    of all its links' counts."""
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where(F.col("n") * FREQUENT_SHARE >= total).toArrow().sort_by("pair")
    table = [frequent[name].to_numpy() for name in ("pair", "n", "best")]
    shipped = aligned.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = shipped.value
        for batch in slices(batches):
            ends = np.concatenate([[0], np.cumsum(batch.column(1).value_lengths().to_numpy())])
            pairs, times = (batch.column(i).flatten().to_numpy() for i in (1, 2))
            place = np.minimum(np.searchsorted(pair, pairs), max(len(pair) - 1, 0))
            known = pair[place] == pairs if len(pair) else np.zeros(len(pairs), bool)
            values = [np.where(known, times * column[place], 0) if len(pair) else 0 * times for column in (best, n)]
            sums = [np.diff(np.concatenate([[0], np.cumsum(v)])[ends]) for v in values]
            left = np.concatenate([[0], np.cumsum(~known)])[ends].astype(np.int32)
            rest = [pa.ListArray.from_arrays(left, v[~known]) for v in (pairs, times)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, sums), *rest], ["key", "n_best", "count_sum", "pairs", "times"]
            )

    schema = "key binary, n_best long, count_sum long, pairs array<long>, times array<long>"
    common = settle(aligned.select("key", "pairs", "times").mapInArrow(run, schema), "frequent-links")
    rare = common.select("key", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    rare = rare.select("key", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")).join(counts, "pair")
    measured = rare.select(
        "key", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum")
    )
    return (
        common.select("key", "n_best", "count_sum").union(measured)
        .groupBy("key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    )


def align_tokenizers(docs: DataFrame, definitions: Tokenizers) -> DataFrame:
    """How the tokens of two tokenizers correspond in every row of ``docs(doc_id, text)``.

    Returns ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best`` and
    ``count_sum`` (see ``measure_links``), and a checksum of the groups.  Null and empty texts, and texts that
    a tokenizer doesn't give back byte by byte, have zeros and an empty checksum.  Repeated rows count as
    documents of their own.
    """
    key: Column = F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("key")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    distinct = docs.where("text != ''").groupBy("text").agg(F.count("*").alias("copies")).select(key, "copies", "text")
    aligned = settle(align_texts(distinct, definitions), "aligned-texts")
    measured = measure_links(aligned, settle(count_pairs(aligned), "best-pairs"))
    found = aligned.drop("copies", "pairs", "times").join(measured, "key")
    zero = [F.coalesce(name, F.lit(0)).alias(name) for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return docs.select("doc_id", key).join(found, "key", "left").select(
        "doc_id", *zero, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")
    )


def align_tokenizers_job(spark: SparkSession, tables: str) -> DataFrame:
    """The default tokenizers aligned over all documents."""
    return align_tokenizers(spark.read.parquet(f"{tables}/documents.parquet"), read_tokenizers())
