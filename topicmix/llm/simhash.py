"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Fingerprints are 64 bits.  Equal ones are merged first; the rest are sorted into tiles by their number
of set bits.  Two fingerprints within the radius differ by at most the radius in that number, so tile
pairs further apart are never formed.  The remaining pairs are compared with exclusive-or and bit
counts.  That part grows with the square of the number of distinct fingerprints; nothing is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmix.llm.common import settle, slices, utf8
from topicmix.llm.graph import connected_components

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
TILE = 32_768  # fingerprints per tile: 256 KB, and at most 2^30 comparisons per tile pair

_ROWS, _COLUMNS = 32, 8192  # comparisons done at once; the intermediate arrays stay in the processor's cache


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is set if it is set in more than half of the hashes of the word shingles; no words: zero."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digests = b"".join([xxhash.xxh64_digest(run, HASH_SEED) for run in runs])
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, code`` for every row of ``docs(doc_id, text)``; ``code`` is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes = np.array([fingerprint(text, shingle_words) for text in utf8(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, code long"
    )


def merge_sets(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the sets of each pair in ``root``, where every node points to the smallest node of its set."""
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return
        left, right = left[apart], right[apart]
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(up := root[root], root):
            root[:] = up


def tile_forest(left: np.ndarray, right: np.ndarray, same: bool, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all codes of two tiles lying within ``radius``, at most one per code.

    Ends are positions in ``left`` followed by ``right``; for ``same``, positions in ``left`` alone.
    """
    shift = 0 if same else len(left)
    root = np.arange(shift + len(right))
    ends: list[tuple[np.ndarray, np.ndarray]] = []
    held = 0
    for i in range(0, len(left), _ROWS):
        rows = left[i : i + _ROWS, None]
        for j in range(i // _COLUMNS * _COLUMNS if same else 0, len(right), _COLUMNS):
            near = np.bitwise_count(rows ^ right[None, j : j + _COLUMNS]) <= radius
            if near.any():
                r, c = np.nonzero(near)
                ends.append((r + i, c + j + shift))
                held += len(r)
        if held > 1_000_000:
            merge_sets(root, *map(np.concatenate, zip(*ends)))
            ends, held = [], 0
    if ends:
        merge_sets(root, *map(np.concatenate, zip(*ends)))
    moved = np.nonzero(root != np.arange(len(root)))[0]
    return moved, root[moved]


def link_codes(codes: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Edges ``a, b`` between the nodes of distinct codes within ``radius``; ``codes(code long, node long)``.

    The edges connect exactly the codes that chains of such pairs connect, with at most one edge per
    code and tile pair, so a large group of near copies doesn't give all its pairs.
    """
    ones = F.bit_count("code")
    sizes = {row.ones: row.n for row in codes.groupBy(ones.alias("ones")).agg(F.count("*").alias("n")).collect()}
    parts = F.array(*[F.lit(-(-sizes.get(n, 0) // tile)) for n in range(65 + radius)])
    tiles = (
        codes.withColumn("ones", ones)
        .withColumn("part", F.pmod(F.xxhash64("code"), parts[F.col("ones")]).cast("int"))
        .groupBy("ones", "part")
        .agg(F.sort_array(F.collect_list(F.struct("code", "node"))).alias("held"))
    )

    def partners(apart):
        count = parts[F.col("ones") + apart]
        others = F.slice(F.sequence(F.lit(0), count), 1, count)
        return F.transform(others, lambda part: F.struct((F.col("ones") + apart).alias("ones"), part.alias("part")))

    near = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(radius)), partners))
    left = tiles.select(F.struct("ones", "part").alias("own"), F.explode(near).alias("other"), F.col("held").alias("l"))
    pairs = left.where("own <= other").join(
        tiles.select(F.struct("ones", "part").alias("other"), F.col("held").alias("r")), "other"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            same = batch.column(0)[0].as_py()
            left, right = (batch.column(i)[0].values for i in (1, 2))
            codes = [side.field("code").to_numpy().view(np.uint64) for side in (left, right)]
            nodes = left.field("node").to_numpy()
            if not same:
                nodes = np.concatenate([nodes, right.field("node").to_numpy()])
            a, b = tile_forest(*codes, same, radius)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])

    return pairs.select((F.col("own") == F.col("other")).alias("same"), "l", "r").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, code, component_id`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that chains of fingerprints within ``radius`` bits reach,
    the document itself included.  Null and wordless texts have fingerprint zero and are linked like any
    other.  A row without an id keeps its fingerprint and gets the component of equal fingerprints, null
    if no row with an id has one; it links nothing.  Repeated rows come back as often as they are given.
    """
    prints = settle(fingerprints(docs, shingle_words), "fingerprints")
    codes = settle(
        prints.where("doc_id is not null").groupBy("code").agg(F.min("doc_id").alias("node")), "distinct-fingerprints"
    )
    components = connected_components(link_codes(codes, radius))
    named = codes.join(components, "node", "left").select(
        "code", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, "code", "left").select("doc_id", "code", "component_id")


def near_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """The fingerprint of every document, and the first document among its near copies."""
    found = near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")
