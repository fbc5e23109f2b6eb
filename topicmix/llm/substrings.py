"""Remove byte strings that an earlier document already has, whatever their place.

Every suffix that starts a string of ``length`` bytes takes part.  Its leading token is the 8-byte token
with the smallest hash among those within the string, so neighbouring suffixes mostly share it and travel
together as one piece of text.  Sampled splitters range-partition the pieces by leading token into buckets
of like size; each bucket sorts its suffixes by multikey quicksort, eight bytes at a time.  Equal strings
have equal leading tokens and splitters never part a token, so no bucket boundary runs between equals.
Pieces whose text around the leading token stands in one document alone are left out before the sort, and so
are whole copies of an earlier document: they go by their checksum alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmix.llm.common import hashed_sample, settle, slices, utf8
from topicmix.operators.joins import broadcast_if_small

LENGTH = 50
TOKEN = 8
BUCKET_BYTES = 6_000_000  # of text per bucket: what one task sorts at once
SHEET_BYTES = 8_000_000  # of text cut at once
SAMPLE_DOCUMENTS = 1000  # read to place the splitters; they only balance the buckets

_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes at every position of ``text``, as one number each."""
    return np.ndarray((max(0, len(text) - 7),), "<u8", text, 0, (1,))


def token_hashes(text: np.ndarray) -> np.ndarray:
    return ((words_at(text) * _MIX) >> np.uint64(32)).astype(np.uint32)


def leading_tokens(text: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For every string of ``length`` bytes, the smallest hash of its tokens."""
    low = token_hashes(text)
    width, span = length - TOKEN + 1, 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = width - span
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


def cut_pieces(texts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """The joined texts; and for every piece its start there, its size, its token and its text's number."""
    joined = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(text) for text in texts])
    ends = np.cumsum(sizes)
    if len(joined) < length:
        none = np.zeros(0, np.int64)
        return joined, none, none, none.astype(np.uint32), none
    low = leading_tokens(joined, length)
    inside = np.ones(len(joined) + 1, bool)
    for end, size in zip(ends.tolist(), sizes.tolist()):
        inside[end - min(size, length - 1) : end] = False
    inside = inside[: len(low)]
    same = inside[1:] & inside[:-1] & (low[1:] == low[:-1])
    first = np.nonzero(inside & ~np.concatenate([[False], same]))[0]
    last = np.nonzero(inside & ~np.concatenate([same, [False]]))[0]
    return joined, first, last - first + length, low[first], np.searchsorted(ends, first, "right")


def promising_pieces(text: np.ndarray, sizes: np.ndarray, owner: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which pieces can share a string of ``length`` bytes with another owner's piece.

    Such a string holds the leading token with at least half of its other bytes on one side of it.  A piece
    stays if its token, with whole words of that many bytes before or after it, has several owners.
    """
    words, ends = words_at(text), np.cumsum(sizes)
    starts = ends - sizes
    hashes = np.full(len(text), 0xFFFFFFFF, np.uint32)
    hashes[: len(words)] = token_hashes(text)
    hashes[(ends[:, None] - np.arange(1, TOKEN)).ravel()] = 0xFFFFFFFF
    hits = np.nonzero(hashes == np.repeat(np.minimum.reduceat(hashes, starts), sizes))[0]
    piece = np.searchsorted(starts, hits, "right") - 1
    reach = (length - TOKEN + 1) // 2 // TOKEN * TOKEN
    stays = np.zeros(len(sizes), bool)
    for side in (1, -1):
        whole = (hits + TOKEN + reach <= ends[piece]) if side > 0 else (hits - reach >= starts[piece])
        at, own = hits[whole], piece[whole]
        if not len(at):
            continue
        key = words[at]
        for offset in range(TOKEN, reach + 1, TOKEN):
            key = (key ^ (key >> np.uint64(31))) * _MIX + words[at + side * offset]
        order = np.argsort(key)
        key, own = key[order], own[order]
        groups = np.concatenate([[0], np.nonzero(key[1:] != key[:-1])[0] + 1])
        several = np.minimum.reduceat(owner[own], groups) < np.maximum.reduceat(owner[own], groups)
        stays[own[np.repeat(several, np.diff(np.append(groups, len(own))))]] = True
    # Strings too short for a whole word on either side are all compared.
    return stays if reach else np.ones(len(sizes), bool)


def repeated_starts(text: np.ndarray, at: np.ndarray, owner: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which suffixes start with ``length`` bytes that a smaller owner has too; as positions in ``at``.

    Multikey quicksort with eight bytes as one symbol: only suffixes whose bytes so far stand in several
    owners' texts are sorted by the next symbol.
    """
    words = words_at(text)
    live, group = np.arange(len(at)), None
    if not len(at):
        return live
    for offset in [*range(0, length - TOKEN, TOKEN), length - TOKEN]:
        symbol = words[at[live] + offset]
        order = np.argsort(symbol, kind="stable") if group is None else np.lexsort((symbol, group))
        live, symbol = live[order], symbol[order]
        differs = symbol[1:] != symbol[:-1]
        if group is not None:
            group = group[order]
            differs |= group[1:] != group[:-1]
        starts = np.concatenate([[0], np.nonzero(differs)[0] + 1])
        members = np.diff(np.append(starts, len(live)))
        owners = owner[live]
        least = np.minimum.reduceat(owners, starts)
        several = np.repeat(least < np.maximum.reduceat(owners, starts), members)
        group = np.repeat(np.arange(len(starts)), members)[several]
        smallest = np.repeat(least, members)[several]
        live = live[several]
        if not len(live):
            return live
    return live[owner[live] > smallest]


def _sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Ids, checksums and texts of some documents at a time."""
    rows: list[tuple] = []
    held = 0
    for batch in slices(batches):
        texts = utf8(batch.column(2))
        rows += zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts)
        held += sum(map(len, texts))
        if held >= SHEET_BYTES:
            ids, marks, texts = zip(*rows)
            yield np.array(ids), np.array(marks, np.uint32), list(texts)
            rows, held = [], 0
    if rows:
        ids, marks, texts = zip(*rows)
        yield np.array(ids), np.array(marks, np.uint32), list(texts)


def _splitters(docs: DataFrame, buckets: int, length: int) -> np.ndarray:
    """Token hashes that part a sample of the documents' pieces into buckets of like size."""
    sample = hashed_sample(docs, F.xxhash64("id", "mark"), SAMPLE_DOCUMENTS).select("text").collect()
    _, _, sizes, tokens, _ = cut_pieces([row.text.encode("utf-8", "replace") for row in sample], length)
    order = np.argsort(tokens)
    share = np.cumsum(sizes[order] - length + 1)
    if not len(share):
        return np.zeros(0, np.uint32)
    cuts = np.searchsorted(share, share[-1] * np.arange(1, buckets) / buckets)
    return np.unique(tokens[order][cuts])


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compress whole numbers as differences, with their first bytes together, then their second, and so on."""
    steps = np.diff(numbers.astype("<i8"), prepend=0)
    return zstandard.ZstdCompressor(level=9).compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes())


def unpack_numbers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<i8").ravel())


def later_copies(texts: DataFrame) -> DataFrame:
    """The rows of ``texts(id, mark, size, digest)`` whose whole text stands in a row with a smaller id."""
    groups = texts.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    return texts.join(broadcast_if_small(groups.where("first < last").select("digest", "first")), "digest").where("id > first").select("id", "mark", "size")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``id, mark, spans`` for ``docs(id, mark, text)``: spans packed as pairs of 64-bit numbers, start and end.

    A document may have several rows; together they cover every string of ``length`` bytes that also starts
    in a document with a smaller id.
    """
    docs = docs.where("id is not null")
    size, digest = F.octet_length("text").cast("long"), F.unhex(F.sha2("text", 256))
    texts = settle(docs.select("id", "mark", size.alias("size"), digest.alias("digest")), "text-digests")
    copies = settle(later_copies(texts.where(F.col("size") >= length)), "later-copies")
    docs = docs.join(broadcast_if_small(copies.select("id", "mark")), ["id", "mark"], "left_anti")
    total = (texts.agg(F.sum("size")).first()[0] or 0) - (copies.agg(F.sum("size")).first()[0] or 0)
    splitters = _splitters(docs, 1 + total // BUCKET_BYTES, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=9).compress
        for ids, marks, texts in _sheets(batches):
            joined, first, sizes, tokens, number = cut_pieces(texts, length)
            begins = np.cumsum([0, *map(len, texts)])
            bucket = np.searchsorted(splitters, tokens, "right")
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(len(splitters) + 2))
            for at in np.nonzero(np.diff(edges))[0].tolist():
                own = order[edges[at] : edges[at + 1]]
                size, start = sizes[own], first[own]
                into = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
                used, place = np.unique(number[own], return_inverse=True)
                numbers = map(pack_numbers, (ids[used], begins[used], place, start, size))
                row = [at, marks[used].tobytes(), *numbers, pack(joined[into].tobytes())]
                types = [pa.int32()] + [pa.binary()] * 7
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], _PIECE)

    def sort(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        ids, marks, owner, within, sizes, texts, known = [], [], [], [], [], [], 0
        for _, mark, *numbers, packed in zip(*(column.to_pylist() for column in table.columns)):
            id_, begins, place, start, size = map(unpack_numbers, numbers)
            ids.append(id_)
            marks.append(np.frombuffer(mark, np.uint32))
            owner.append(place + known)
            within.append(start - begins[place])
            sizes.append(size)
            texts.append(unpack(packed))
            known += len(id_)
        ids, marks, owner, within, sizes = map(np.concatenate, (ids, marks, owner, within, sizes))
        text = np.frombuffer(b"".join(texts), np.uint8)
        del texts
        begin = np.cumsum(sizes) - sizes
        kept = promising_pieces(text, sizes, ids[owner], length)
        begin, owner, within, sizes = begin[kept], owner[kept], within[kept], sizes[kept]
        count = sizes - length + 1
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        piece = np.repeat(np.arange(len(sizes), dtype=np.int32), count)
        found = repeated_starts(text, np.repeat(begin, count) + step, ids[owner][piece], length)
        documents, start = owner[piece[found]], within[piece[found]] + step[found]
        return _spans(ids, marks, documents, start, length)

    pieces = docs.select("id", "mark", "text").mapInArrow(
        cut, "bucket int, marks binary, ids binary, begins binary, place binary, starts binary, sizes binary, text binary"
    )
    whole = F.unhex(F.concat(F.lit("00" * 8), _little_endian(F.col("size"))))
    return pieces.groupBy("bucket").applyInArrow(sort, "id long, mark long, spans binary").union(
        copies.select("id", "mark", whole.alias("spans"))
    )


def _little_endian(number: Column) -> Column:
    """Hexadecimal digits of a whole number's eight bytes, the lowest first."""
    digits = F.lpad(F.hex(number), 16, "0")
    return F.concat(*[F.substring(digits, at, 2) for at in range(15, 0, -2)])


_PIECE = ["bucket", "marks", "ids", "begins", "place", "starts", "sizes", "text"]


def _spans(ids: np.ndarray, marks: np.ndarray, documents: np.ndarray, start: np.ndarray, length: int) -> pa.Table:
    """Join overlapping strings of each document to spans; one row per document."""
    order = np.lexsort((start, documents))
    documents, start = documents[order], start[order]
    apart = (documents[1:] != documents[:-1]) | (start[1:] > start[:-1] + length)
    first = np.concatenate([[0], np.nonzero(apart)[0] + 1])[: len(start)].astype(np.int64)
    last = np.concatenate([np.nonzero(apart)[0], [len(start) - 1]])[: len(start)].astype(np.int64)
    pairs = np.stack([start[first], start[last] + length], axis=1).astype("<i8")
    owners = documents[first]
    edges = np.nonzero(np.diff(owners, prepend=-1))[0].tolist()
    spans = [pairs[a:b].tobytes() for a, b in zip(edges, [*edges[1:], len(owners)])]
    used = owners[edges]
    return pa.table(
        {"id": pa.array(ids[used], pa.int64()), "mark": pa.array(marks[used].astype(np.int64)), "spans": pa.array(spans, pa.binary())}
    )


def join_spans(packed: list[bytes]) -> list[tuple[int, int]]:
    """Disjoint spans, in order, that cover what the packed ones cover; touching ones become one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(map(tuple, np.frombuffer(b"".join(packed), "<i8").reshape(-1, 2).tolist())):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` for every row of ``docs(doc_id, text)``.

    Texts are taken as UTF-8 bytes, null as empty.  ``removed`` are the spans (``start, end``) of bytes that
    lie in a string of ``length`` bytes which also starts in a document with a smaller id; ``kept`` are the
    other bytes, joined.  Strings are judged on the texts as given and never cross documents.  Rows without
    an id are kept whole and compared with nothing; rows that share an id aren't compared with each other.
    """
    if length < TOKEN:
        raise ValueError(f"length must be at least {TOKEN}")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.crc32(text).alias("mark"), text.alias("text"))
    spans = repeated_spans(rows, length).groupBy("id", "mark").agg(F.collect_list("spans").alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, removed, kept = [], [], []
            for text, packed in zip(utf8(batch.column(1)), batch.column(2).to_pylist()):
                gone = join_spans(packed or [])
                edges = [0, *(edge for span in gone for edge in span), len(text)]
                sizes.append(len(text))
                removed.append([{"start": start, "end": end} for start, end in gone])
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"],
            )

    return (
        rows.join(spans, ["id", "mark"], "left")
        .select("id", "text", "spans")
        .mapInArrow(remove, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
    )


def remove_repeated_strings_job(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones, as sizes and a checksum."""
    left = remove_repeated_strings(spark.read.parquet(f"{tables}/documents.parquet"))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
