"""Running Arrow-batched functions over the texts of a table.

:func:`annotate` keeps every input row as a struct beside the new values, so
columns of any name and type pass through untouched and nothing is joined
back afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Text handled at once by one task; larger single documents are taken alone.
SLICE_BYTES = 4 << 20
# Arrow data sent to a Python worker at once; the default of 64 MB costs each worker several times that.
BATCH_BYTES = 8 << 20


def text_slices(batch: pa.RecordBatch, texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Consecutive parts of a batch with at most ``limit`` bytes of text (or one row); null texts are empty."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        part = texts.slice(start, stop - start).cast(pa.binary())
        yield batch.slice(start, stop - start), [t or b"" for t in part.to_pylist()]
        start = stop


def annotate(
    docs: DataFrame,
    start: Callable[[], Callable[[list[bytes]], dict[str, Iterable]]],
    schema: str,
    text: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """``row`` (all input columns) and ``out`` (fields of ``schema``) for every input row.

    ``start`` runs once in each task and returns the function that maps the
    UTF-8 texts of a slice to one list per output field. ``text`` names the
    text column, or the path to it inside structs; ``slice_bytes`` bounds the
    text that the function gets at once.
    """
    fields = StructType.fromDDL(schema)
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    frame = docs.select(F.struct("*").alias("row"))
    whole = StructType([*frame.schema.fields]).add("out", fields)
    kinds = to_arrow_schema(fields)
    path = ["row", *text.split(".")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            column = pc.struct_field(pa.StructArray.from_arrays([batch.column(0)], ["row"]), path)
            for part, texts in text_slices(batch, column, slice_bytes):
                made = work(texts)
                out = pa.StructArray.from_arrays([pa.array(made[f.name], f.type) for f in kinds], fields=list(kinds))
                yield pa.RecordBatch.from_arrays([part.column(0), out], ["row", "out"])

    return frame.mapInArrow(run, whole)


def read_table(spark, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
