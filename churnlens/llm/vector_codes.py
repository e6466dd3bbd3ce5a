"""Compress vectors to short codes: each part of a vector becomes the number of the nearest entry of
a codebook that is learned for that part (product quantization)."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.vectors import matrix, whole_vectors
from churnlens.session import run_folder

PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Leaves whose distances are worked out at once; bounds the memory of a traversal.
LEAVES = 1024


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance; of equally near ones the first.

    The distinct parts, sorted, are the leaves of a trie with one level for each dimension.  It is
    walked depth first.  A node holds the distances of its prefix to all entries, which every leaf
    below it shares; ``path`` keeps those of the last leaf's nodes, where the walk goes on.
    """
    order = np.lexsort(parts.T[::-1])
    ranked = parts[order]
    differs = np.ones(ranked.shape, bool)
    differs[1:] = np.logical_or.accumulate(ranked[1:] != ranked[:-1], axis=1)
    is_leaf = differs[:, -1].copy()
    leaves, opens = ranked[is_leaf].astype(float), differs[is_leaf]
    entries = entries.astype(float)
    path = np.zeros((parts.shape[1] + 1, len(entries)))
    nearest, distances = np.empty(len(leaves), np.int64), np.empty(len(leaves), np.int64)
    for start in range(0, len(leaves), LEAVES):
        some, new = leaves[start:start + LEAVES], opens[start:start + LEAVES]
        above, parent = path[:1], np.zeros(len(some), np.int64)
        for depth in range(parts.shape[1]):
            opened = new[:, depth]
            nodes = above[parent[opened]]
            nodes += (some[opened, depth, None] - entries[None, :, depth]) ** 2
            if not opened[0]:
                nodes = np.concatenate([path[depth + 1:depth + 2], nodes])
            parent = np.cumsum(opened) - int(opened[0])
            above = nodes
            path[depth + 1] = nodes[-1]
        best = above.argmin(axis=1)
        nearest[start:start + LEAVES] = best[parent]
        distances[start:start + LEAVES] = above[np.arange(len(above)), best][parent]
    leaf = np.empty(len(parts), np.int64)
    leaf[order] = np.cumsum(is_leaf) - 1
    return nearest[leaf], distances[leaf]


def _cut(vectors: np.ndarray, parts: int) -> list[np.ndarray]:
    """Consecutive parts of all vectors, as equal as the length allows."""
    return np.array_split(vectors, parts, axis=1)


def _sums(rows: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """(part, entry, place, total, n): the sum of the parts nearest to each entry, by component.

    A task adds up all its rows, so only a few numbers for each entry are shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(b.shape, np.int64) for b in books]
        counts = [np.zeros(len(b), np.int64) for b in books]
        for batch in batches:
            if batch.num_rows:
                for k, part in enumerate(_cut(matrix(batch.column(0)), len(books))):
                    nearest, _ = nearest_entries(part, books[k])
                    np.add.at(totals[k], nearest, part)
                    counts[k] += np.bincount(nearest, minlength=len(books[k]))
        for k, total in enumerate(totals):
            entry, place = (i.ravel() for i in np.indices(total.shape))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(total.size, k)), pa.array(entry), pa.array(place),
                 pa.array(total.ravel()), pa.array(counts[k][entry])],
                names=["part", "entry", "place", "total", "n"])

    return (rows.select("vector")
            .mapInArrow(run, "part long, entry long, place long, total long, n long")
            .groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))


def learn_codebooks(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS) -> list[np.ndarray]:
    """One codebook for each part of the vectors that ``whole_vectors`` gives.

    They start as the parts of the ``entries`` rows with the smallest ids.  In each round, every entry
    becomes the mean, rounded down, of the parts nearest to it; an entry without any stays.  Fewer
    rows give fewer entries, shorter vectors fewer parts, and an empty table gives none.
    """
    first = rows.orderBy("vec_id", "vector").limit(entries).collect()
    if not first:
        return []
    vectors = matrix([bytes(r["vector"]) for r in first])
    books = [b.astype(np.int64) for b in _cut(vectors, min(parts, vectors.shape[1]))]
    for _ in range(rounds):
        # As many numbers as the codebooks hold, whatever the number of rows.
        for part, entry, place, total, n in _sums(rows, books).where("n > 0").collect():
            books[part][entry, place] = total // n
    return books


def encode_vectors(rows: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """(vec_id, label, code, error): two hex digits for each part, and the squared distances summed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.empty((batch.num_rows, len(books)), np.uint8)
            errors = np.zeros(batch.num_rows, np.int64)
            if batch.num_rows:
                for k, part in enumerate(_cut(matrix(batch.column(2)), len(books))):
                    codes[:, k], distances = nearest_entries(part, books[k])
                    errors += distances
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([c.tobytes().hex() for c in codes], pa.string()),
                 pa.array(errors)], names=["vec_id", "label", "code", "error"])

    return rows.select("vec_id", "label", "vector").mapInArrow(
        run, "vec_id long, label long, code string, error long")


def codebooks_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, with commas between."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()


def compress_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) of each usable vector.

    ``label_error`` is the error summed over all rows of the label; rows without one count together.
    Rows with a null or non-finite component are left out (see ``whole_vectors``), repeated rows are
    coded each, and an empty table gives no rows.
    """
    spark = embeddings.sparkSession
    folder = run_folder(spark, "vector-codes")

    def stored(name: str, frame: DataFrame) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = stored("vectors", whole_vectors(embeddings))
    books = learn_codebooks(rows)
    coded = stored("codes", encode_vectors(rows, books))
    # Stored, so that Spark knows its size before it chooses how to join.
    totals = stored("labels", coded.groupBy(F.col("label").alias("of"))
                    .agg(F.sum("error").alias("label_error")))
    return (coded.join(totals, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error",
                    F.lit(codebooks_digest(books)).alias("codebooks_sha256")))


def run_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes and errors of all embeddings."""
    return compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
