"""Embedding vectors as whole numbers, so that distances and products of them are exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.batches import quoted

# A component x becomes the whole number below SCALE * x.
SCALE = 256
# Larger components, either way, count as this one.  Sums of products then stay exact in doubles.
LARGEST = 2 ** 20


def whole_vectors(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                  label_column: str = "label") -> DataFrame:
    """(vec_id, label, vector): each usable vector as whole numbers, 32 bits each.

    Rows without an id or a vector (null or empty), and those with a null, NaN or infinite component, are left out,
    and so are vectors of another length than the one with the smallest id.  Repeated rows stay.
    """
    named = rows.select(F.col(quoted(id_column)).cast("long").alias("vec_id"),
                        F.col(quoted(label_column)).cast("long").alias("label"),
                        F.col(quoted(vector_column)).cast("array<double>").alias("vector"))
    length = named.where(F.size("vector") > 0).agg(F.min_by(F.size("vector"), "vec_id")).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
            usable = batch.column(0).is_valid().to_numpy(zero_copy_only=False)
            usable &= (sizes == length) & (sizes > 0)
            batch = batch.filter(pa.array(usable))
            values = (batch.column(2).flatten().to_numpy(zero_copy_only=False)
                      .astype(float).reshape(batch.num_rows, length))
            finite = np.isfinite(values).all(axis=1)
            whole = np.floor(np.clip(SCALE * values[finite], -LARGEST, LARGEST)).astype(np.int32)
            ids, labels = (batch.column(k).filter(pa.array(finite)) for k in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [ids, labels, pa.array([v.tobytes() for v in whole], pa.binary())],
                names=["vec_id", "label", "vector"])

    return named.mapInArrow(run, "vec_id long, label long, vector binary")


def matrix(vectors: pa.Array | list[bytes]) -> np.ndarray:
    """One row of 32-bit whole numbers for each vector."""
    values = vectors.to_pylist() if isinstance(vectors, pa.Array) else vectors
    return np.frombuffer(b"".join(values), np.int32).reshape(len(values), len(values[0]) // 4)
