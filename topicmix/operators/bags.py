"""Average a per-word vector over the words of each document (a bag-of-words product).

For every document with token array t and a vocabulary table V of ``word → vector`` (K values)::

    tokens = |t|,  known = |{i : t_i ∈ V}|,  scores = Σ_{t_i ∈ V} V[t_i] / known

Two plans compute the same rows:

* **broadcast** (vocabulary of at most ``max_bytes``): the vocabulary goes to every executor
  once; each task maps its tokens to vocabulary rows with Arrow's vectorised set lookup and sums
  them with ``bincount``.  Documents are never shuffled and tokens never become rows.
* **parts** (larger vocabularies): words are dealt to parts by their checksum, and each document's
  tokens follow them.  A task holds one part of the vocabulary while some of the documents pass by in batches,
  and returns one partial sum per document; these are added up.  No token gets a vector of its own in a shuffle.
  Documents are told apart by all of ``keep``; null attributes are equal to each other.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicmix.operators.scoring import broadcast_models, list_column

# Largest vocabulary shipped to executors whole: the bytes of its words, vectors and lookup table.  Every Python worker holds a copy.
MAX_BROADCAST_BYTES = 32 << 20
# Bytes of the lookup table for each word.
LOOKUP_BYTES = 64
# A larger one is held in parts of these bytes, each met by this many documents for each part there is.
PART_BYTES, PART_DOCUMENTS = 64 << 20, 20_000
# Documents whose tokens a task looks up at once, and how many tokens these may have unless it is a single document.
ROWS_AT_ONCE, TOKENS_AT_ONCE = 2048, 200_000


def slices(batch: pa.RecordBatch, tokens_col: str = "tokens") -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in slices of few tokens, so that long documents take no more memory than short ones."""
    sizes = pc.fill_null(pc.list_value_length(batch.column(tokens_col)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start] - sizes[start]
        end = max(start + 1, min(start + ROWS_AT_ONCE, int(np.searchsorted(ends, before + TOKENS_AT_ONCE, side="right"))))
        yield batch.slice(start, end - start)
        start = end


def joined(pieces: list[np.ndarray], width: int) -> np.ndarray:
    """All rows of ``pieces``, which is emptied on the way: no two copies of all rows are held."""
    end = sum(map(len, pieces))
    rows = np.empty((end, width))
    while pieces:
        piece = pieces.pop()
        rows[end - len(piece) : end] = piece
        end -= len(piece)
    return rows


def add_up(tokens: pa.Array, words: pa.Array, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token list: its tokens, how many of them are in ``words``, and the sum of their vectors."""
    n = len(tokens)
    parent = pc.list_parent_indices(tokens).to_numpy(zero_copy_only=False)
    idx = pc.fill_null(pc.index_in(pc.list_flatten(tokens), value_set=words), -1).to_numpy(zero_copy_only=False)
    hit = idx >= 0
    kp, ki = parent[hit], idx[hit]
    sums = np.empty((n, vectors.shape[1]))
    for j in range(vectors.shape[1]):
        sums[:, j] = np.bincount(kp, weights=vectors[ki, j], minlength=n)
    return np.bincount(parent, minlength=n), np.bincount(kp, minlength=n), sums


def matrix_of(vectors: pa.Array) -> np.ndarray:
    """The rows of a list column as a matrix."""
    k = int(vectors.value_lengths()[0].as_py()) if len(vectors) else 0
    return np.asarray(vectors.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(len(vectors), k)


def bag_average(
    docs: DataFrame,
    vocab: DataFrame,
    keep: list[str],
    tokens_col: str = "tokens",
    word_col: str = "word",
    vector_col: str = "probs",
    max_bytes: int | None = None,
) -> DataFrame:
    """``keep…, tokens, known, scores`` (scores null when no token is known)."""
    max_bytes = MAX_BROADCAST_BYTES if max_bytes is None else max_bytes
    size = F.octet_length(word_col) + 8 * F.size(vector_col) + LOOKUP_BYTES
    held = vocab.agg(F.sum(size)).first()[0] or 0
    if held <= max_bytes:
        return _broadcast_plan(docs, vocab, keep, tokens_col, word_col, vector_col)
    return _parts_plan(docs, vocab, keep, tokens_col, word_col, vector_col, math.ceil(held / PART_BYTES))


def _broadcast_plan(docs, vocab, keep, tokens_col, word_col, vector_col):
    table = vocab.select(word_col, vector_col).toArrow()
    words = table.column(word_col).combine_chunks()
    matrix = matrix_of(table.column(vector_col).combine_chunks())
    k = matrix.shape[1]
    shipped = broadcast_models(docs.sparkSession, (words, matrix))
    schema = T.StructType(
        [docs.schema[c] for c in keep]
        + [
            T.StructField("tokens", T.LongType(), False),
            T.StructField("known", T.LongType(), False),
            T.StructField("scores", T.ArrayType(T.DoubleType(), False), True),
        ]
    )
    names = [f.name for f in schema.fields]

    def kernel(batches):
        vocab_words, p = shipped.value
        for batch in (part for whole in batches for part in slices(whole, tokens_col)):
            n = batch.num_rows
            n_tokens, n_known, sums = add_up(batch.column(tokens_col), vocab_words, p)
            with np.errstate(invalid="ignore", divide="ignore"):
                scores = sums / n_known[:, None]
            offsets = pa.array(np.arange(0, (n + 1) * k, k, dtype=np.int32))
            lists = pa.ListArray.from_arrays(offsets, pa.array(scores.ravel()), mask=pa.array(n_known == 0))
            cols = [batch.column(c) for c in keep] + [
                pa.array(n_tokens.astype(np.int64)),
                pa.array(n_known.astype(np.int64)),
                lists,
            ]
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return docs.select(*keep, tokens_col).mapInArrow(kernel, schema)


def _parts_plan(docs, vocab, keep, tokens_col, word_col, vector_col, parts):
    groups = max(1, math.ceil(docs.count() / (PART_DOCUMENTS * parts)))
    kept = T.StructType([docs.schema[c] for c in keep])

    def deal(batches):
        for batch in batches:
            for some in slices(batch):
                tokens = some.column("tokens")
                coded = pc.list_flatten(tokens).dictionary_encode()
                part_of = np.array([zlib.crc32((word or "").encode()) % parts for word in coded.dictionary.to_pylist()], np.int64)
                # Every document has a row in part 0, if only for its attributes.
                owner = pc.list_parent_indices(tokens).to_numpy(zero_copy_only=False).astype(np.int64)
                place = owner * parts + part_of[pc.fill_null(coded.indices, 0).to_numpy(zero_copy_only=False)]
                sizes = np.bincount(place, minlength=some.num_rows * parts)
                rows = np.nonzero((sizes > 0) | (np.arange(len(sizes)) % parts == 0))[0]
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes[rows])]), pa.int32())
                dealt = coded.take(pa.array(np.argsort(place, kind="stable"))).dictionary_decode()
                document = some.column("document").take(pa.array(rows // parts))
                columns = [document, pa.array(rows % parts, pa.int32()), pa.ListArray.from_arrays(offsets, dealt)]
                yield pa.RecordBatch.from_arrays(columns, ["document", "part", "tokens"])

    def meet(batches):
        current, words, vectors = None, [], []
        for batch in batches:
            meeting, is_bag = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("meeting", "is_bag"))
            changes = np.nonzero((np.diff(meeting) != 0) | (is_bag[1:] != is_bag[:-1]))[0] + 1
            for start, end in zip([0, *changes], [*changes, batch.num_rows]):
                if start == end:
                    continue
                if meeting[start] != current:
                    current, words, vectors = meeting[start], [], []
                if not is_bag[start]:
                    some = batch.slice(start, end - start)
                    words.append(some.column("word"))
                    vectors.append(matrix_of(some.column("vector")))
                    continue
                if len(words) != 1:
                    words = [pa.concat_arrays(words) if words else pa.array([], pa.string())]
                    vectors = [joined(vectors, width)]
                for bags in slices(batch.slice(start, end - start)):
                    n_tokens, n_known, sums = add_up(bags.column("tokens"), words[0], vectors[0])
                    columns = [bags.column("document"), pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64()), list_column(sums)]
                    yield pa.RecordBatch.from_arrays(columns, ["document", "tokens", "known", "sums"])

    width = vocab.select(F.size(vector_col)).first()[0]
    document = T.StructField("document", kept, False)
    dealt = T.StructType([document, T.StructField("part", T.IntegerType()), T.StructField("tokens", T.ArrayType(T.StringType()))])
    bags = docs.select(F.struct(*keep).alias("document"), F.col(tokens_col).alias("tokens")).mapInArrow(deal, dealt)
    group = F.pmod(F.xxhash64("document"), F.lit(groups))
    bags = bags.select((F.col("part") * F.lit(groups) + group).alias("meeting"), F.lit(True).alias("is_bag"), "document", "tokens")
    part = F.pmod(F.crc32(F.col(word_col).cast("binary")), F.lit(parts))
    words = vocab.select(F.col(word_col).alias("word"), F.col(vector_col).alias("vector"), F.explode(F.sequence(part * groups, part * groups + groups - 1)).alias("meeting"))
    # The words of a meeting come before its documents, which pass by in batches: a task holds one part of the vocabulary only.
    dealt = bags.unionByName(words.withColumn("is_bag", F.lit(False)), allowMissingColumns=True).repartition("meeting")
    summed = T.StructType([document, *(T.StructField(name, T.LongType()) for name in ("tokens", "known")), T.StructField("sums", T.ArrayType(T.DoubleType()))])
    met = dealt.sortWithinPartitions("meeting", "is_bag").mapInArrow(meet, summed)
    total = met.groupBy("document").agg(
        F.sum("tokens").alias("tokens"), F.sum("known").alias("known"), vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")
    )
    scores = F.when(F.col("known") > 0, F.transform("sums", lambda x: x / F.col("known")))
    return total.select("document.*", "tokens", "known", scores.alias("scores"))
