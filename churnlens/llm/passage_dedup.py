"""Find passages that repeat within or across documents, by content-defined chunks.

A rolling gear hash of the last bytes is taken at each place, and texts are cut where it is smallest
among its neighbours.  Cuts depend on nearby content alone, so a passage gives the same chunks
wherever it stands, and an insertion changes only the chunks it touches.  Chunks with equal digests
are repeats, and what they have in common with another place beyond their cuts is found by comparing
the texts there.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.batches import annotate
from churnlens.llm.words import encoded
from churnlens.session import run_folder

# A cut is where the hash of the last HASH_BYTES bytes is the smallest of CUT_WINDOW places in a row (a
# power of two).  A digest covers DIGEST_BYTES from the start of its chunk, so that short chunks don't
# repeat by chance.  A passage as long as the three together always has a digest in common with its
# repeats.
HASH_BYTES = 16
CUT_WINDOW = 64
DIGEST_BYTES = 40
LONGEST_CHUNK = 256
# Repeated characters in a row that make a passage.
PASSAGE_CHARS = HASH_BYTES + CUT_WINDOW + DIGEST_BYTES

# One random 32-bit number for each byte value, the same in every run.
GEAR = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 32, 256, dtype=np.uint32)

# ``covered`` counts the characters under the digest; 0 where the text ends before DIGEST_BYTES.
CHUNKS_SCHEMA = "chunks array<struct<digest:long,start:int,length:int,covered:int>>"


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the gear numbers of the last HASH_BYTES bytes, each shifted by its
    distance.  Sums over 2, 4, 8 and 16 bytes are built from each other."""
    total, width = GEAR[data], 1
    while width < HASH_BYTES:
        older = np.zeros_like(total)
        older[width:] = total[:-width] << np.uint32(width)
        total = total + older
        width *= 2
    return total


def _smallest_places(hashes: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """The places with the smallest hash of any CUT_WINDOW places in a row, the first if several.

    Of equal smallest hashes in close succession, as in a text that repeats a few letters, only the
    first counts.
    """
    keys = (hashes.astype(np.uint64) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    none = np.uint64(2**64 - 1)
    lowest = np.where(allowed, keys, none)
    width = 1
    while width < CUT_WINDOW and len(lowest) > width:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.unique(lowest[lowest != none])
    places = np.sort((lowest & np.uint64(2**32 - 1)).astype(np.int64))
    again = np.zeros(len(places), bool)
    again[1:] = (np.diff(places) < CUT_WINDOW) & (hashes[places[1:]] == hashes[places[:-1]])
    return places[~again]


def cut_texts(texts: list[str | None]) -> pa.Array:
    """The chunks of each text, with positions in code points.  Null and empty texts have none."""
    data = [encoded(t or "") for t in texts]
    # Zero bytes between the texts keep the cuts of each from depending on its neighbours.
    gap = bytes(CUT_WINDOW)
    whole = np.frombuffer(gap.join([*data, b""]), dtype=np.uint8)
    lengths = np.array([len(d) for d in data])
    starts = np.concatenate([[0], np.cumsum(lengths + CUT_WINDOW)[:-1]]).astype(np.int64)
    ends = starts + lengths
    leads = (whole & 0xC0) != 0x80  # first bytes of characters
    characters = np.concatenate([[0], np.cumsum(leads)])
    # A cut comes after its place, within a text and between two characters.
    allowed = np.zeros(len(whole), bool)
    for start, end in zip(starts.tolist(), ends.tolist()):
        allowed[start:max(start, end - 1)] = True
    allowed[:-1] &= leads[1:]
    cuts = np.unique(np.concatenate(
        [starts, _smallest_places(gear_hashes(whole), allowed) + 1, ends]))
    # Long stretches without a cut are divided at fixed steps from the last one.
    wide = np.flatnonzero(np.diff(cuts) > LONGEST_CHUNK)
    cuts = np.unique(np.concatenate(
        [cuts, *(np.arange(cuts[i], cuts[i + 1], LONGEST_CHUNK) for i in wide)]))
    cuts = cuts[leads[np.minimum(cuts, len(whole) - 1)] | np.isin(cuts, ends)]
    left, right = cuts[:-1], cuts[1:]
    owner = np.searchsorted(starts, left, side="right") - 1
    inside = (right <= ends[owner]) & (right > left)
    left, right, owner = left[inside], right[inside], owner[inside]
    raw = memoryview(whole)
    digests = np.fromiter((xxhash.xxh3_64_intdigest(raw[a:a + DIGEST_BYTES]) for a in left.tolist()),
                          np.uint64, len(left))
    first = characters[left] - characters[starts[owner]]
    sizes = characters[right] - characters[left]
    # The digest's last character counts only if it is covered whole.
    last = np.minimum(left + DIGEST_BYTES, ends[owner])
    split = (last < ends[owner]) & ~leads[np.minimum(last, len(whole) - 1)]
    covered = np.where(left + DIGEST_BYTES <= ends[owner], characters[last] - characters[left] - split, 0)
    chunks = pa.StructArray.from_arrays(
        [pa.array(digests.view(np.int64)),
         *(pa.array(v.astype(np.int32)) for v in (first, sizes, covered))],
        names=["digest", "start", "length", "covered"])
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), chunks)


def _contexts(places: DataFrame, texts: DataFrame) -> DataFrame:
    """The text next to each place (row, after, at): what follows it, or backwards what precedes it."""
    reach = LONGEST_CHUNK + HASH_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, asked in zip(*(c.to_pylist() for c in batch.columns)):
                found = [text[p["at"]:p["at"] + reach] if p["after"] else
                         text[max(0, p["at"] - reach):p["at"]][::-1] for p in asked]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row] * len(asked), pa.int64()),
                     pa.array([p["after"] for p in asked], pa.bool_()),
                     pa.array([p["at"] for p in asked], pa.int32()), pa.array(found, pa.string())],
                    names=["row", "after", "at", "context"])

    asked = places.distinct().groupBy("row").agg(F.collect_list(F.struct("after", "at")).alias("asked"))
    return texts.select("row", "text").join(asked, "row").select("row", "text", "asked").mapInArrow(
        run, "row long, after boolean, at int, context string")


def extended(runs: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """Move start and end of each run outwards as far as its text equals that at its other place.

    ``runs`` has id, row, head (start, other_row, shift) and tail (end, other_row, shift): each end may
    repeat elsewhere, and shift is the way there.  Adds ``start`` and ``end``.
    """
    spark = runs.sparkSession

    def place(side: str, at: str, after: bool) -> Column:
        return F.struct(F.lit(after).alias("after"), F.col(f"{side}.{at}").alias("at"),
                        F.col(f"{side}.other_row").alias("other_row"),
                        (F.col(f"{side}.{at}") + F.col(f"{side}.shift")).alias("other_at"))

    ends = runs.select("id", "row", F.explode(F.array(
        place("head", "start", False), place("tail", "end", True))).alias("place")).select(
        "id", "row", "place.*")
    ends = ends.where("other_at >= 0")
    _contexts(ends.select("row", "after", "at").union(ends.select("other_row", "after", "other_at")),
              texts).write.parquet(f"{folder}/contexts")
    here = spark.read.parquet(f"{folder}/contexts")
    there = here.toDF("other_row", "after", "other_at", "other_context")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common = [len(os.path.commonprefix(pair)) for pair in zip(
                batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(common, pa.int32())],
                                             names=["id", "after", "common"])

    more = (ends.join(here, ["row", "after", "at"]).join(there, ["other_row", "after", "other_at"])
            .select("id", "after", "context", "other_context")
            .mapInArrow(compare, "id long, after boolean, common int").groupBy("id")
            .agg(*(F.sum(F.when(F.col("after") == side, F.col("common")).otherwise(0)).cast("int")
                   .alias(name) for side, name in ((False, "left"), (True, "right")))))
    return (runs.join(more, "id", "left")
            .withColumn("start", F.col("head.start") - F.coalesce("left", F.lit(0)))
            .withColumn("end", F.col("tail.end") + F.coalesce("right", F.lit(0)))
            .drop("left", "right", "head", "tail"))


def _verdicts(whole: Column, seen: Column, passage_chars: int) -> Column:
    """The stretches seen earlier, and the parts of the whole run between them that stand here first."""
    def between(i: Column) -> Column:
        return F.struct(
            F.when(i == 0, whole["start"]).otherwise(F.get(seen, i - 1)["end"]).alias("start"),
            F.coalesce(F.get(seen, i)["start"], whole["end"]).alias("end"),
            whole["first_row"].alias("first_row"), F.lit(False).alias("repeats"))

    first = F.filter(F.transform(F.sequence(F.lit(0), F.size(seen)), between),
                     lambda p: p["end"] - p["start"] >= passage_chars)
    return F.concat(F.transform(seen, lambda p: F.struct(
        p["start"].alias("start"), p["end"].alias("end"), p["first_row"].alias("first_row"),
        F.lit(True).alias("repeats"))), first)


def repeated_passages(docs: DataFrame, id_column: str = "doc_id",
                      passage_chars: int = PASSAGE_CHARS) -> DataFrame:
    """Every passage that stands in several places, one row each.

    Returns doc_id, start and length in code points, first_doc_id (the document in which the
    passage's longest chunk stands first) and ``repeats``: whether it stands earlier, too.  A
    deduplicated corpus drops those and keeps the others, the first places.  Where a passage seen
    earlier touches one that stands here first, each has its own row; rows may overlap at their
    ends.  Texts and repeated digests are written once, so that Spark can split the many places of a
    very frequent chunk over tasks.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "passages")
    (annotate(docs, CHUNKS_SCHEMA, lambda: lambda texts: [cut_texts(texts)], keep=[id_column, "text"])
     .select(F.monotonically_increasing_id().alias("row"),
             F.col(f"document.{id_column}").alias("doc_id"), "document.text", "chunks")
     .write.parquet(f"{folder}/texts", compression="zstd"))
    texts = spark.read.parquet(f"{folder}/texts")
    chunks = (texts.select("row", F.explode("chunks").alias("chunk")).select("row", "chunk.*")
              .where("covered > 0"))
    place = F.struct("row", "start")
    (chunks.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
     .where("first <> last").write.parquet(f"{folder}/repeated"))
    in_text = Window.partitionBy("row").orderBy("start")
    touches = F.lag(F.col("start") + F.col("length")).over(in_text) == F.col("start")
    seen = (F.col("row") != F.col("first.row")) | (F.col("start") != F.col("first.start"))
    other = F.when(seen, F.col("first")).otherwise(F.col("last"))
    # The longest chunk is the least likely to repeat by chance, so it names the other place.
    longest = F.max(F.struct("length", "other_row", "shift"))
    stretches = (chunks.join(spark.read.parquet(f"{folder}/repeated"), "digest")
                 .select("row", "start", "length", "covered", seen.alias("seen"),
                         other["row"].alias("other_row"),
                         (other["start"] - F.col("start")).alias("shift"))
                 .withColumn("apart", F.when(touches, 0).otherwise(1))
                 .withColumn("turn", F.when(touches & (F.lag("seen").over(in_text) == F.col("seen")), 0)
                             .otherwise(1))
                 .withColumn("run", F.sum("apart").over(in_text))
                 .withColumn("stretch", F.sum("turn").over(in_text))
                 .groupBy("row", "run", "stretch")
                 .agg(F.first("seen").alias("seen"),
                      F.min(F.struct("start", "other_row", "shift")).alias("head"),
                      F.max(F.struct((F.col("start") + F.col("covered")).alias("end"), "other_row",
                                     "shift")).alias("tail"), longest.alias("longest")))
    run = Window.partitionBy("row", "run")
    (stretches.withColumn("run_head", F.min("head").over(run))
     .withColumn("run_tail", F.max("tail").over(run))
     .withColumn("run_longest", F.max(F.when(~F.col("seen"), F.col("longest"))).over(run))
     # One stretch speaks for all of the run that stands here first.
     .where(F.col("seen") | (F.col("longest") == F.col("run_longest")))
     .select(F.monotonically_increasing_id().alias("id"), "row", "run", "seen",
             F.when(F.col("seen"), F.col("head")).otherwise(F.col("run_head")).alias("head"),
             F.when(F.col("seen"), F.col("tail")).otherwise(F.col("run_tail")).alias("tail"),
             "longest.other_row")
     .write.parquet(f"{folder}/runs"))
    found = extended(spark.read.parquet(f"{folder}/runs"), texts, folder).where(
        F.col("end") - F.col("start") >= passage_chars)
    part = F.struct("start", "end", F.when(F.col("seen"), F.col("other_row")).otherwise(F.col("row"))
                    .alias("first_row"))
    names = texts.select("row", "doc_id")
    return (found.groupBy("row", "run")
            .agg(F.max(F.when(~F.col("seen"), part)).alias("whole"),
                 F.array_sort(F.collect_list(F.when(F.col("seen"), part))).alias("earlier"))
            .select("row", F.explode(_verdicts(F.col("whole"), F.col("earlier"), passage_chars))
                    .alias("p"))
            .select("row", "p.*")
            # A cut that only the text around a passage causes can divide it into runs; each of them
            # reaches the same ends.
            .groupBy("row", "start", "end", "repeats").agg(F.min("first_row").alias("first_row"))
            .join(names, "row")
            .join(names.toDF("first_row", "first_doc_id"), "first_row")
            .select("doc_id", "start", (F.col("end") - F.col("start")).alias("length"),
                    "first_doc_id", "repeats"))


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All passages that repeat in the documents, with the document that has each first."""
    return repeated_passages(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
