"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Each distinct text gets a similarity sketch of 128 coordinates.  Shingles are thrown into the coordinates
by a fresh hash function per round; a coordinate keeps the smallest hash of the first round that reaches
it, and from round 128 on, each round fills one given coordinate, so none stays empty however few shingles
a text has.  Two sketches agree in a share of coordinates that is close to the similarity of the sets.

Bands of four coordinates bring similar texts together: at the least similarity of 0.8 a pair misses all
32 bands with a chance of 5e-8.  Within a band's bucket the sketches choose the best links that connect its
texts, and whole shingle sets confirm or refute them.  Texts that chains of chosen links connect are a
family.  Where refuted links leave a family in several parts, a second pass compares its whole sets in
tiles.  Neither pass gives all pairs of a group as rows; the second one's arithmetic grows with the square of
such a family.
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

SHINGLE_WORDS = 4
LEAST_PERCENT = 80
COORDINATES = 128
BAND_WIDTH = 4
# Pairs whose sketches agree in a smaller share aren't checked: five standard deviations below 0.8.
LEAST_AGREEMENT = 0.62
TILE = 1024  # sketches of one bucket that are compared in one task
FAMILY_TILE, FAMILY_SHINGLES = 512, 262_144  # texts and shingles of half a tile in the second pass

_ROUNDS = 2 * COORDINATES
_SEEDS = np.array([xxhash.xxh64_intdigest(b"round", seed) for seed in range(_ROUNDS)], np.uint64)
_BAND_SEEDS = np.array([xxhash.xxh64_intdigest(b"band", seed) for seed in range(COORDINATES // BAND_WIDTH)], np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = xxhash.xxh64_intdigest(word)
        return code


def shingle_hashes(words: list[bytes], known: WordHashes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct hashes of the runs of ``size`` words; of the whole sequence if it is shorter."""
    codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = runs * _FACTOR + codes[i : len(codes) - size + 1 + i]
    return np.unique(mix(runs))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """128 coordinates of a set of hashes that isn't empty.

    Rounds run in batches of about a thousand placements until every coordinate is filled.  The round's
    number is the highest byte of what it places, so the minimum prefers earlier rounds.
    """
    empty = np.iinfo(np.uint64).max
    found = np.full(COORDINATES, empty)
    step = max(1, 1024 // len(hashes))
    for first in range(0, _ROUNDS, step):
        rounds = np.arange(first, min(first + step, _ROUNDS), dtype=np.uint64)[:, None]
        thrown = mix(hashes[None, :] ^ _SEEDS[first : first + step, None])
        place = np.where(rounds < COORDINATES, thrown % np.uint64(COORDINATES), rounds - np.uint64(COORDINATES))
        np.minimum.at(found, place.ravel().astype(np.int64), ((rounds << np.uint64(56)) | (thrown >> np.uint64(8))).ravel())
        if found.max() != empty:
            break
    return found


def band_hashes(coordinates: np.ndarray) -> np.ndarray:
    bands = coordinates.reshape(-1, BAND_WIDTH)
    codes = _BAND_SEEDS.copy()
    for i in range(BAND_WIDTH):
        codes = mix(codes * _FACTOR + bands[:, i])
    return codes


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, code, bands, marks`` for every row of ``docs(doc_id, text)``.

    ``code`` identifies the sequence of words, ``bands`` the buckets of the text, and ``marks`` is one byte
    of each coordinate.  All three are null for a text without words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in slices(batches):
            sizes, codes, bands, marks = [], [], [], []
            for text in utf8(batch.column(1)):
                words = text.lower().split()
                if not words:
                    sizes.append(0), codes.append(None), bands.append(None), marks.append(None)
                    continue
                hashes = shingle_hashes(words, known)
                coordinates = sketch(hashes)
                sizes.append(len(hashes))
                codes.append(xxhash.xxh3_128_digest(b" ".join(words)))
                bands.append(band_hashes(coordinates).view(np.int64))
                marks.append((coordinates & np.uint64(255)).astype(np.uint8).tobytes())
            if len(known) > 1_000_000:
                known.clear()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(sizes, pa.int64()), pa.array(codes, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())), pa.array(marks, pa.binary()),
                ],
                ["doc_id", "n_shingles", "code", "bands", "marks"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, code binary, bands array<long>, marks binary"
    )


def agreement(marks: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Share of equal coordinates of each pair; 0 where the sizes of the sets alone rule the pair out."""
    same = np.empty((len(marks), len(marks)), np.float32)
    for i in range(0, len(marks), 16):
        same[i : i + 16] = (marks[i : i + 16, None, :] == marks[None, :, :]).sum(axis=2, dtype=np.uint8)
    small, large = np.minimum.outer(sizes, sizes), np.maximum.outer(sizes, sizes)
    return np.where(100 * small >= LEAST_PERCENT * large, same / marks.shape[1], 0)


def best_links(shares: np.ndarray) -> list[tuple[int, int]]:
    """The links of the largest shares that connect whatever links of at least LEAST_AGREEMENT connect."""
    best, near = shares[0].copy(), np.zeros(len(shares), np.int64)
    best[0] = -1
    links = []
    for _ in range(len(shares) - 1):
        node = int(best.argmax())
        if best[node] >= LEAST_AGREEMENT:
            links.append((node, int(near[node])))
        better = (shares[node] > best) & (best >= 0)
        best[better], near[better] = shares[node][better], node
        best[node] = -1
    return links


def bucket_tiles(heads: DataFrame) -> DataFrame:
    """Buckets with several texts, as ``band, node, left, right``: a row for each tile the text belongs to.

    A bucket of more than TILE texts is dealt into parts, and each pair of parts is a tile.
    """
    rows = heads.select("node", F.explode("bands").alias("band"))
    parts = F.ceil(F.col("n") / TILE).cast("int")
    shared = rows.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band", parts.alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    return (
        rows.join(shared, "band")
        .select("band", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("band", "node", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))
    )


def best_pairs(tiles: DataFrame, heads: DataFrame) -> DataFrame:
    """Distinct pairs ``a, b``: the best links of each tile."""
    held = F.collect_list(F.struct("node", "n_shingles", "marks")).alias("held")
    groups = tiles.join(heads.select("node", "n_shingles", "marks"), "node").groupBy("band", "left", "right").agg(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = set()
            for held in batch.column(0):
                held = held.values
                nodes, sizes = held.field(0).to_numpy(), held.field(1).to_numpy()
                marks = np.frombuffer(b"".join(held.field(2).to_pylist()), np.uint8).reshape(-1, COORDINATES)
                for i, j in best_links(agreement(marks, sizes)):
                    found.add((int(min(nodes[i], nodes[j])), int(max(nodes[i], nodes[j]))))
            ends = np.array(sorted(found), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return groups.select("held").mapInArrow(run, "a long, b long").where("a < b").distinct()


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many hashes each pair of sets shares, as a matrix."""
    owners = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sets])
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = counts[codes] > 1
    owners, codes = owners[several], np.unique(codes[several], return_inverse=True)[1]
    order = np.argsort(codes, kind="stable")
    owners, codes = owners[order], codes[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(codes[-1]) + 1 if len(codes) else 0, 4096):
        part = slice(*np.searchsorted(codes, [first, first + 4096]))
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[owners[part], codes[part] - first] = 1
        common += holds @ holds.T
    return common


def other_links(families: DataFrame, components: DataFrame, heads: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a, b`` between similar texts of a family that lie in different components.

    Whole shingle sets are compared tile by tile, as in ``bucket_tiles``; a tile returns one link for each two
    components that it finds connected.  Families that are one component already are left out.
    """
    part = components.select("node", F.col("component").alias("joined"))
    members = (
        families.select("node", F.col("component").alias("family"))
        .union(families.select("component", "component").distinct())
        .join(part, "node", "left")
        .join(heads.select("node", "n_shingles").distinct(), "node")
        .select("node", "family", F.coalesce("joined", "node").alias("component"), "n_shingles")
    )
    parts = F.ceil(F.greatest(F.count("*") / FAMILY_TILE, F.sum("n_shingles") / FAMILY_SHINGLES)).cast("int").alias("parts")
    open_families = (
        members.groupBy("family").agg(parts, F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high").select("family", "parts")
    )
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    tiles = (
        members.join(open_families, "family")
        .select("family", "node", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("family", "node", "component", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))
        .join(texts.withColumnRenamed("doc_id", "node"), "node")
    )

    def run(held: pa.Table) -> pa.Table:
        known = WordHashes()
        nodes, parts = held["node"].to_numpy(), held["component"].to_numpy()
        sets = [shingle_hashes(text.lower().split(), known) for text in utf8(held["text"].combine_chunks())]
        sizes = np.array([len(hashes) for hashes in sets])
        common = common_shingles(sets)
        linked = 100 * common >= LEAST_PERCENT * (sizes[:, None] + sizes[None, :] - common)
        i, j = np.nonzero(linked & (parts[:, None] < parts[None, :]))
        _, one = np.unique(np.stack([parts[i], parts[j]], axis=1), axis=0, return_index=True)
        return pa.table({"a": nodes[i[one]], "b": nodes[j[one]]})

    return tiles.groupBy("family", "left", "right").applyInArrow(run, "a long, b long")


def similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs(a, b)`` whose whole shingle sets are similar enough; ``texts(doc_id, text)`` holds both."""
    other = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right"))
    both = pairs.join(other, "b").join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left")), "a")

    def shingles(text: bytes) -> set:
        words = text.lower().split()
        size = min(SHINGLE_WORDS, len(words))
        return set(zip(*(words[i:] for i in range(size))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first = None, set()
        for batch in slices(batches):
            keep = []
            for left, right in zip(utf8(batch.column(2)), utf8(batch.column(3))):
                if left != last:
                    last, first = left, shingles(left)
                second = shingles(right)
                common = len(first & second)
                keep.append(100 * common >= LEAST_PERCENT * (len(first) + len(second) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def only_ids(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is ``wanted``.

    Most other rows are left out before the shuffle: ids are hashed to a million places, so the places that are
    taken can be broadcast however many ids there are.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)).cast("int")
    taken = F.broadcast(wanted.select(place.alias("place")).distinct())
    return docs.withColumn("place", place).join(taken, "place", "left_semi").drop("place").join(wanted, "doc_id", "left_semi")


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that chains of similar texts reach, the document itself
    included.  A null text or one without words has no shingles and is linked with nothing; fewer than four
    words are one shingle.  Repeated rows come back as often as they are given; rows that share an id but not
    their text are one document with the links of both.  A row without an id links nothing and gets the
    component of an equal text, null if there is none.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = settle(sketches(docs), "sketches")
    first = F.min_by(F.struct("doc_id", "n_shingles", "bands", "marks"), "doc_id").alias("first")
    heads = settle(
        found.where("doc_id is not null and code is not null").groupBy("code").agg(first)
        .select("code", F.col("first.doc_id").alias("node"), "first.n_shingles", "first.bands", "first.marks"),
        "distinct-texts",
    )
    chosen = settle(best_pairs(bucket_tiles(heads), heads), "best-links")
    suspects = chosen.select(F.col("a").alias("doc_id")).union(chosen.select("b")).distinct()
    texts = settle(only_ids(docs, suspects), "similar-texts")
    confirmed = settle(similar(chosen, texts), "confirmed-links")
    components = connected_components(confirmed)
    more = other_links(connected_components(chosen), components, heads, texts)
    components = connected_components(components.toDF("a", "b").union(more))
    groups = heads.select("code", "node").join(components, "node", "left")
    return found.join(groups.select("code", F.coalesce("component", "node").alias("group")), "code", "left").select(
        "doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id")
    )


def near_copies_job(spark: SparkSession, tables: str) -> DataFrame:
    """The shingle count of every document, the first document among its near copies, and whether it is that one."""
    found = near_copies(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
