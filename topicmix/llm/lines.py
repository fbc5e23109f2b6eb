"""Remove passages of several lines that stand in more than one document.

The shortest passages are two neighbouring lines, or one long line.  Every one of them is looked up, so a
shared run of lines is found from end to end, whatever stands around it.  Blank lines don't part neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmix.llm.common import free_name, settle, slices, utf8

LONG_LINE_WORDS = 50  # a line of so many words is a passage by itself
KEY_BYTES = 16  # per line
LEAST_BYTES = 50  # of a whole repeated run, white space apart; shorter ones, such as closing braces, stay

# A passage with more than one in so many of all places is looked up by several tasks.  So many passages at
# most are that common, and only they are broadcast.
COMMON_SHARE = 10_000


def cut_lines(text: bytes) -> list[bytes]:
    """The lines of ``text``, each with its line break; joined they give the text back."""
    lines = [line + b"\n" for line in text.split(b"\n")]
    lines[-1] = lines[-1][:-1]
    return lines if lines[-1] or len(lines) == 1 else lines[:-1]


def chunk_key(line: bytes) -> bytes | None:
    """A 128-bit hash of the line without its break; none if it is blank."""
    return xxhash.xxh3_128_digest(line.rstrip(b"\n")) if line.strip() else None


def passages(lines: list[bytes]) -> Iterator[tuple[int, int, bytes]]:
    """First line, last line and key of every shortest passage; the key joins those of its lines."""
    before, key_before = 0, None
    for at, line in enumerate(lines):
        key = chunk_key(line)
        if key is None:
            continue
        if key_before is not None:
            yield before, at, key_before + key
        if len(line.split()) >= LONG_LINE_WORDS:
            yield at, at, key
        before, key_before = at, key


def _keys(docs: DataFrame, with_text: bool) -> DataFrame:
    """``doc_id, key`` of every document's distinct passages; or with text, ``doc_id, key, chunk`` of its lines."""
    names = ["doc_id", "key", "chunk"][: 2 + with_text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                lines = cut_lines(text)
                if with_text:
                    rows += [(doc_id, key, line.rstrip(b"\n")) for line in set(lines) if (key := chunk_key(line))]
                else:
                    rows += [(doc_id, key) for key in {key for _, _, key in passages(lines)}]
            columns = list(zip(*rows)) or [()] * len(names)
            types = (pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    schema = "doc_id long, key binary" + ", chunk binary" * with_text
    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return known.mapInArrow(run, schema)


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """``key, first_doc, n`` of every passage that stands in several documents, ``n`` of them.

    Lines are compared by their bytes as well as their hash, so a hash that stands for different lines
    shows, and passages with it are left out.  Copies are merged before the shuffle.
    """
    texts = _keys(docs, with_text=True).select("key", "chunk").distinct().groupBy("key").count()
    mixed = [bytes(row.key) for row in texts.where("count > 1").select("key").collect()]  # hardly ever any
    found = (
        _keys(docs, with_text=False)
        .groupBy("key")
        .agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n"))
        .where("n > 1")
    )
    for start in (1, 1 + KEY_BYTES) if mixed else ():
        found = found.where(~F.substring("key", start, KEY_BYTES).isin(mixed))
    return found


def later_places(places: DataFrame, repeated: DataFrame, common_share: int = COMMON_SHARE) -> DataFrame:
    """The rows of ``places(doc_id, key)`` whose passage stands in an earlier document.

    The places of a very common passage are dealt to several tasks by document, each with a copy of the
    passage's row in ``repeated(key, first_doc, n)``.
    """
    total = repeated.agg(F.sum("n")).first()[0] or 0
    shares = repeated.withColumn("shares", F.ceil(F.col("n") * common_share / F.lit(max(1, total))).cast("int"))
    common = shares.where("shares > 1").select("key", "shares")
    share = F.pmod(F.xxhash64("doc_id"), F.coalesce("shares", F.lit(1))).cast("int")
    dealt = places.join(F.broadcast(common), "key", "left").select("doc_id", "key", share.alias("share"))
    copies = shares.select("key", "first_doc", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    return dealt.join(copies, ["key", "share"]).where("doc_id > first_doc").select("doc_id", "key")


def long_runs(lines: list[bytes], going: set[int], least_bytes: int) -> set[int]:
    """The numbers in ``going`` whose run of neighbours holds ``least_bytes`` or more besides white space."""
    kept: set[int] = set()
    run: list[int] = []
    for at in sorted(going):
        if run and at > run[-1] + 1:
            run = []
        run.append(at)
        if at + 1 not in going and sum(len(b"".join(lines[i].split())) for i in run) >= least_bytes:
            kept.update(run)
    return kept


def remove_repeated_chunks(docs: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """All rows and columns of ``docs`` with repeated passages taken out of ``text``.

    A passage of two or more lines, or of one line with ``LONG_LINE_WORDS`` words, stays in the document with
    the smallest ``doc_id`` that has it, at its first place there, and goes everywhere else.  Passages are
    judged on the texts as given; the first place of every line stays.  Neighbouring passages go together, and only
    if they hold ``least_bytes`` besides white space: lines that all code, tables or lists share stay.  ``removed_lines`` counts what went,
    blank lines within passages included; a column of that name is overwritten.  Null texts stay null.  Rows
    without an id lose only what they repeat themselves, and don't count as places.  Rows that share an id count
    as one document.
    """
    repeated = settle(repeated_chunks(docs), "repeated-chunks")
    places = later_places(_keys(docs, with_text=False), repeated)
    own_id, keys, done = (free_name(docs, name) for name in ("_id", "_going", "_done"))
    going = places.groupBy(F.col("doc_id").alias(own_id)).agg(F.collect_set("key").alias(keys))

    @F.pandas_udf("struct<text:string,removed_lines:long>")
    def rewrite(texts, keys):
        import pandas as pd

        out = []
        for text, repeated in zip(texts, keys):
            if text is None:
                out.append((None, 0))
                continue
            lines = cut_lines(text.encode("utf-8", "replace"))
            gone, seen, going = set(() if repeated is None else repeated), {}, set()
            for first, last, key in passages(lines):
                # Only a place after the first one's end repeats it.
                if key in gone or seen.setdefault(key, last) < first:
                    going.update(range(first, last + 1))
            going = long_runs(lines, going, least_bytes)
            kept = b"".join(line for at, line in enumerate(lines) if at not in going)
            out.append((kept.decode() if going else text, len(going)))
        return pd.DataFrame(out, columns=["text", "removed_lines"])

    names = [name for name in docs.columns if name != "removed_lines"]
    joined = docs.select(*[F.col(f"`{name}`") for name in names]).join(going, F.col("doc_id") == F.col(own_id), "left")
    joined = joined.withColumn(done, rewrite(F.col("text").cast("string"), keys))
    columns = [F.col(f"{done}.text") if name == "text" else F.col(f"`{name}`") for name in names]
    return joined.select(*columns, f"{done}.removed_lines")


def remove_repeated_chunks_job(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the passages of several lines that an earlier document has."""
    return remove_repeated_chunks(spark.read.parquet(f"{tables}/documents.parquet"))
