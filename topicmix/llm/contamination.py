"""Find training documents that hold items of a benchmark.

The benchmark's items are indexed for BM25; every passage of every document is a query.  Scores are given
as shares of an item's score for its own text.  Block maxima tell which blocks of items can reach the
threshold, and only those are scored.  What is retrieved is confirmed by overlap of word sequences with
the item's question and with its answer.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmix.llm.common import settle, slices, utf8

THRESHOLD = 0.7  # least share of an item's own score
OVERLAP = 0.8  # least share of the word sequences of the question, and of the answer
SEQUENCE_WORDS = 5
BLOCK_ITEMS = 8
PASSAGES_AT_ONCE = 256
# Items per index, and bytes of their texts; a larger benchmark gets several, and a pass over the texts for each.
INDEX_ITEMS = 50_000
INDEX_BYTES = 64 << 20

K1, B = 1.2, 0.75

_WORDS = re.compile(rb"[a-z0-9\x80-\xff]+")
_SENTENCE_END = re.compile(r"(?<=[.?!])\s+")


def words_of(text: bytes) -> list[bytes]:
    return _WORDS.findall(text.decode("utf-8", "replace").lower().encode() if not text.isascii() else text.lower())


def sequences(words: list[bytes]) -> set[bytes]:
    """Runs of five words, or all of them if there are fewer, with a space at either end."""
    last = max(1, len(words) - SEQUENCE_WORDS + 1)
    return {b" " + b" ".join(words[i : i + SEQUENCE_WORDS]) + b" " for i in range(last if words else 0)}


@dataclass
class Benchmark:
    """Figures over all items with words: their number, mean and largest length, and how many items hold each word."""

    items: int
    mean_length: float
    longest: int
    holders: dict[bytes, int]

    @staticmethod
    def of(items: list[tuple[int, str]]) -> Benchmark:
        texts = [words for _, text in items if (words := words_of(text.encode()))]
        lengths = [len(words) for words in texts] or [1]
        return Benchmark(len(texts), sum(lengths) / len(lengths), max(lengths), Counter(word for words in texts for word in set(words)))


class ItemIndex:
    """An inverted index of some items of a benchmark with the highest score per word and block.

    Scores depend on the whole benchmark, not on which items share an index.
    """

    def __init__(self, items: list[tuple[int, str]], threshold: float = THRESHOLD, benchmark: Benchmark | None = None):
        benchmark = benchmark or Benchmark.of(items)
        self.threshold = threshold
        held = [(item_id, text, words_of(text.encode())) for item_id, text in items]
        held = sorted((x for x in held if x[2]), key=lambda x: (len(x[2]), x[0]))  # like lengths share blocks
        self.ids = [item_id for item_id, _, _ in held]
        self.parts = []
        for _, text, words in held:
            # The answer is the last sentence; an item of one sentence is both.
            sentences = _SENTENCE_END.split(text.strip())
            answer = words_of(sentences[-1].encode())
            question = words_of(" ".join(sentences[:-1]).encode()) or words
            self.parts.append((sequences(question), sequences(answer or words)))
        self.longest = benchmark.longest
        found: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for at, (_, _, words) in enumerate(held):
            for word, count in Counter(words).items():
                found[word].append((at, count))
        lengths = np.array([len(words) for _, _, words in held], float)
        norm = K1 * (1 - B + B * lengths / benchmark.mean_length)
        own = np.zeros(len(held))
        self.postings: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
        for word, pairs in found.items():
            at, count = np.array(pairs).T
            holders = benchmark.holders[word]
            rarity = np.log(1 + (benchmark.items - holders + 0.5) / (holders + 0.5))
            score = rarity * count * (K1 + 1) / (count + norm[at])
            own[at] += score
            self.postings[word] = at, score
        # One row per word: its items with their shares, and the highest share in each block of items.
        self.rows = {word: row for row, word in enumerate(self.postings)}
        self.n_blocks = -(-len(held) // BLOCK_ITEMS)
        items, tops = [], []
        for word, (at, score) in self.postings.items():
            share = score / own[at]
            self.postings[word] = at, share
            block, first = np.unique(at // BLOCK_ITEMS, return_index=True)
            items.append((at, share))
            tops.append((block, np.maximum.reduceat(share, first)))
        self.items, self.tops = _stack(items), _stack(tops)

    def retrieve_all(self, passage: np.ndarray, row: np.ndarray) -> list[tuple[int, int, float]]:
        """Passage, item position and score wherever an item reaches the threshold.

        ``passage`` and ``row`` name each passage's distinct words.  Only items in blocks whose highest
        shares add up to the threshold are scored.
        """
        least = self.threshold - 1e-9
        of, block, top = _look_up(self.tops, row)
        size = (int(passage.max(initial=-1)) + 1) * self.n_blocks
        is_open = np.bincount(passage[of] * self.n_blocks + block, top, size) >= least
        if not is_open.any():
            return []
        hopeful = is_open.reshape(-1, self.n_blocks).any(axis=1)[passage]
        passage, row = passage[hopeful], row[hopeful]
        of, item, share = _look_up(self.items, row)
        scored = is_open[passage[of] * self.n_blocks + item // BLOCK_ITEMS]
        pairs, place = np.unique(passage[of][scored] * len(self.ids) + item[scored], return_inverse=True)
        score = np.bincount(place, share[scored])
        found = np.nonzero(score >= least)[0]
        return [(*divmod(int(pairs[i]), len(self.ids)), float(score[i])) for i in found]

    def retrieve(self, passage: set[bytes]) -> list[tuple[int, float]]:
        """Positions and scores of all items that reach the threshold for the words of one passage."""
        row = np.array([self.rows[word] for word in self.rows.keys() & passage], np.int64)
        return [(at, score) for _, at, score in self.retrieve_all(np.zeros(len(row), np.int64), row)]

    def matches(self, text: bytes) -> dict[int, tuple[float, float, float]]:
        """Confirmed items of a text, with score and the overlaps of question and answer.

        Passages are twice as long as the longest item and start every item length, so each item that the
        text holds lies within one of them.
        """
        words, found, step = words_of(text), {}, self.longest
        row = np.array([self.rows.get(word, -1) for word in words], np.int64)
        for start in range(0, max(1, len(words) - step), step * PASSAGES_AT_ONCE):
            part = row[start : start + step * (PASSAGES_AT_ONCE + 1)]
            at = np.nonzero(part >= 0)[0]
            # Each word lies in the passage that starts in its own stretch and in the one before.
            passage = np.concatenate([at // step, at // step - 1])
            pairs = np.unique((passage * len(self.rows) + np.tile(part[at], 2))[(passage >= 0) & (passage < PASSAGES_AT_ONCE)])
            if not len(pairs):
                continue
            for number, item, score in self.retrieve_all(*np.divmod(pairs, len(self.rows))):
                begin = start + number * step
                written = b" " + b" ".join(words[begin : begin + 2 * step]) + b" "
                question, answer = (sum(run in written for run in part) / len(part) for part in self.parts[item])
                if question >= OVERLAP and answer >= OVERLAP:
                    known = found.get(self.ids[item], (0.0, 0.0, 0.0))
                    found[self.ids[item]] = max(known, (score, question, answer))
        return found


def _stack(rows: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of numbers and values end to end, and where each row starts."""
    starts = np.cumsum([0, *(len(numbers) for numbers, _ in rows)])
    if not rows:
        return starts, np.zeros(0, np.int64), np.zeros(0)
    return starts, *map(np.concatenate, zip(*rows))


def _look_up(stacked: tuple[np.ndarray, np.ndarray, np.ndarray], row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All entries of the rows asked for: which of ``row`` each belongs to, its number and its value."""
    starts, numbers, values = stacked
    size = starts[row + 1] - starts[row]
    of = np.repeat(np.arange(len(row)), size)
    at = np.arange(len(of)) + np.repeat(starts[row] - np.cumsum(size) + size, size)
    return of, numbers[at], values[at]


def _with_words(items: DataFrame) -> DataFrame:
    """``item_id, text, shard, length, words`` with each item's distinct words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = [words_of(text) for text in utf8(batch.column(1))]
            columns = [pa.array(map(len, words), pa.int64()), pa.array([list(set(w)) for w in words], pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], ["item_id", "text", "shard", "length", "words"])

    return items.mapInArrow(run, "item_id long, text string, shard int, length long, words array<binary>")


def find_benchmark_items(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, item_id, score, question_overlap, answer_overlap`` for every item that a document holds.

    Reads ``docs(doc_id, text)`` and ``items(item_id, text)``.  Documents and items without an id or without
    words match nothing.  Repeated rows of a document repeat its matches; repeated items match once.
    """
    named = items.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")
    ).distinct()
    size = named.agg(F.count("*").alias("items"), F.sum(F.octet_length("text")).alias("bytes")).first()
    shards = max(1, -(-size["items"] // INDEX_ITEMS), -(-(size["bytes"] or 0) // INDEX_BYTES))
    shard_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)).cast("int")
    held = settle(_with_words(named.withColumn("shard", shard_of)).where("length > 0"), "benchmark-items")
    whole = held.agg(F.count("*").alias("items"), F.avg("length").alias("mean"), F.max("length").alias("longest")).first()
    places = held.select("shard", F.explode("words").alias("word"))
    holders = places.groupBy("word").agg(F.count("*").alias("n"), F.collect_set("shard").alias("shards"))
    holders = settle(holders, "benchmark-words") if shards > 1 else holders
    asked = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
    types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
    found = None
    for shard in range(shards):
        part = held.where(F.col("shard") == shard).select("item_id", "text")
        known = {bytes(row.word): row.n for row in holders.where(F.array_contains("shards", shard)).select("word", "n").collect()}
        benchmark = Benchmark(whole["items"], whole["mean"] or 1.0, whole["longest"] or 1, known)
        index = ItemIndex([tuple(row) for row in part.collect()], threshold, benchmark)

        def run(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                rows = [
                    (doc_id, item_id, *figures)
                    for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)))
                    for item_id, figures in index.matches(text).items()
                ]
                columns = list(zip(*rows)) or [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        matches = asked.mapInArrow(
            run, "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
        )
        found = matches if found is None else found.union(matches)
    return found


def find_benchmark_items_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    return find_benchmark_items(
        spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet")
    )
