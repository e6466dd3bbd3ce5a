"""Apply a function to the texts of a table, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Texts handed to a function at once; bounds the memory a batch needs besides its texts.
TEXTS_AT_ONCE = 1000

Scorer = Callable[[list[str | None]], list]


def quoted(name: str) -> str:
    """A column name that may hold dots or backticks, as Spark expressions need it."""
    return "`" + name.replace("`", "``") + "`"


def annotate(docs: DataFrame, schema: str, scorer: Callable[[], Scorer],
             text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add what a function finds in each text.

    ``scorer`` is called once in each task and returns a function from a list of texts (None
    for null) to one list of values, or Arrow array, for each field of ``schema``.  The result has a struct
    column ``document`` with the columns ``keep`` of the input row (all by default), then the
    fields of ``schema``; extra input columns therefore never clash with them.  Every input
    row gives one row.
    """
    keep = docs.columns if keep is None else keep
    columns = [F.struct(*(F.col(quoted(c)) for c in keep)).alias("document")]
    if text not in keep:
        columns.append(F.col(quoted(text)).alias("text"))
    source = docs.select(*columns)
    fields = StructType.fromDDL(schema)
    out = StructType([source.schema["document"], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        score = scorer()
        types = [to_arrow_type(f.dataType) for f in fields]
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                rows = part.column(0)
                texts = rows.field(text) if text in keep else part.column(1)
                found = score(texts.to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [rows, *(v if isinstance(v, pa.Array) else pa.array(v, t)
                             for v, t in zip(found, types))],
                    names=["document", *fields.names])

    return source.mapInArrow(run, out)
