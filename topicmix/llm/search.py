"""Exact top-k search by inner product, in tiles of queries and candidates."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicmix.llm.common import slices

BLOCK_ROWS = 4096
SCALE = 256
# Vectors of one side that a tile compares, in bytes.
TILE_BYTES = 16 << 20


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``id, values``: each component x of ``vectors(vec_id, embedding)`` as floor(scale * x).

    Rows without an id, without a vector, or with a null or non-finite component are left out.  An id
    given more than once counts once, with the smallest of its vectors.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
        .select(F.col("vec_id").cast("long").alias("id"), values.alias("values"))
        .groupBy("id")
        .agg(F.min("values").alias("values"))
    )


def blocks(vectors: DataFrame, rows: int = BLOCK_ROWS) -> DataFrame:
    """``width, ids, matrix``: the vectors of ``vectors(id, values)`` packed into blocks of one width.

    Blocks are cut from sorted partitions, so a repeated task cuts the same ones.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, rows):
            ids, lists = batch.column(0).to_numpy(), batch.column(1)
            widths = lists.value_lengths().to_numpy()
            for width in np.unique(widths):
                kept = lists.filter(pa.array(widths == width)).flatten().to_numpy().astype("<i8")
                row = [[int(width)], [ids[widths == width].astype("<i8").tobytes()], [kept.tobytes()]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip(row, (pa.int32(), pa.binary(), pa.binary()))],
                    ["width", "ids", "matrix"],
                )

    return vectors.sortWithinPartitions("id").mapInArrow(cut, "width int, ids binary, matrix binary")


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Integer inner products: in floating point where every sum is exact there, else in whole numbers."""
    bound = np.abs(queries.astype(float)).max(initial=0) * np.abs(candidates.astype(float)).max(initial=0)
    if bound * max(1, queries.shape[1]) < 2**53:
        return (queries.astype(float) @ candidates.astype(float).T).astype(np.int64)
    exact = queries.astype(object) @ candidates.astype(object).T
    return np.clip(exact, -(2**63) + 1, 2**63 - 1).astype(np.int64)


def select_top(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` highest scores, ties to the smaller id, without its own id."""
    others = ids[None, :] != own[:, None]
    size = min(k, scores.shape[1])
    # The k-th best score of a row bounds what can be chosen; ties at the bound are settled by id.
    masked = np.where(others, scores, np.iinfo(np.int64).min)
    least = np.partition(masked, scores.shape[1] - size, axis=1)[:, scores.shape[1] - size]
    above = others & (scores > least[:, None])
    tied = others & (scores == least[:, None])
    order = np.argsort(ids, kind="stable")
    place = np.cumsum(tied[:, order], axis=1)
    free = size - above.sum(axis=1)
    above[:, order] |= tied[:, order] & (place <= free[:, None])
    return np.nonzero(above)


def best_of(queries: np.ndarray, own: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, candidate id and score of each query's ``k`` best among ``candidates``, whose ``ids`` ascend.

    Candidates are scored in slices.  As ids ascend, a later one must beat the k-th best so far to count.
    """
    rows, found, scores = (np.zeros(0, np.int64) for _ in range(3))
    bar, full = np.zeros(len(own), np.int64), np.zeros(len(own), bool)
    for start in range(0, len(ids), BLOCK_ROWS):
        part = ids[start : start + BLOCK_ROWS]
        held = products(queries, candidates[start : start + BLOCK_ROWS])
        if full.all():
            i, j = np.nonzero(held > bar[:, None])
            i, j = (side[part[j] != own[i]] for side in (i, j))
        else:
            i, j = select_top(held, part, own, k)
        rows, found, scores = (np.concatenate(pair) for pair in ((rows, i), (found, part[j]), (scores, held[i, j])))
        order = np.lexsort((found, -scores, rows))
        rows, found, scores = rows[order], found[order], scores[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        last = place == k - 1
        bar[rows[last]], full[rows[last]] = scores[last], True
        rows, found, scores = rows[place < k], found[place < k], scores[place < k]
    return rows, found, scores


def unpack(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids, ascending, and vectors of the blocks in a tile."""
    ids = np.concatenate([np.frombuffer(block, "<i8") for block in tile["ids"].to_pylist()])
    matrix = np.concatenate([np.frombuffer(block, "<i8") for block in tile["matrix"].to_pylist()]).reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    return ids[order], matrix[order]


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = 5, tile_bytes: int = TILE_BYTES) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` candidates with the highest inner product per query.

    Both tables are ``id, values`` as from :func:`whole_vectors`; a candidate with the query's id is the
    query itself and doesn't count.  Only vectors of one width are compared.  Fewer candidates than ``k``
    give fewer rows; ties go to the smaller id; scores beyond 64 bits are held at the limit.

    Either side is dealt to parts of about ``tile_bytes``, and each pair of parts is a tile.  A task holds the
    two parts of a tile once, however many blocks they have.  Tiles give ``k`` rows per query, which are merged.
    """
    parts = lambda side: math.ceil((side.agg(F.sum(F.size("values"))).first()[0] or 0) * 8 / tile_bytes) or 1
    asked_parts, cells = parts(queries), parts(candidates)
    dealt = lambda count: F.pmod(F.xxhash64("ids"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asked = blocks(queries).select("width", dealt(asked_parts).alias("part"), every(cells).alias("cell"), "ids", "matrix")
    shards = blocks(candidates).select("width", every(asked_parts).alias("part"), dealt(cells).alias("cell"), "ids", "matrix")

    def score(asked: pa.Table, shard: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        if asked.num_rows and shard.num_rows:
            (own, matrix), (ids, candidates) = unpack(asked), unpack(shard)
            for start in range(0, len(own), 512):
                some = own[start : start + 512]
                rows, others, scores = best_of(matrix[start : start + 512], some, candidates, ids, k)
                found.append(np.stack([some[rows], others, scores]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), np.concatenate(found, axis=1))))

    tile = ("width", "part", "cell")
    found = asked.groupBy(*tile).cogroup(shards.groupBy(*tile)).applyInArrow(score, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_matches_job(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all other vectors."""
    vectors = whole_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return top_matches(vectors.where("id % 50 = 0"), vectors, 5)
