"""Documents packed into blocks, and keys that repeat anywhere in a corpus.

Operators that look for repeated passages read the corpus several times.
Packing a few hundred documents into one compressed row, stored once in the
checkpoint folder, keeps those reads and the joins back to the texts cheap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from paymart.llm.texts import BATCH_BYTES
from paymart.session import checkpoint_dir

BLOCK_BYTES = 2 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


class Block:
    """Some documents: ``ids`` (numbers or None) and ``texts`` (UTF-8)."""

    def __init__(self, number: int, ids: list, texts: list[bytes]):
        self.number, self.ids, self.texts = number, ids, texts


def pack_documents(docs: DataFrame, whole_rows: bool = False) -> DataFrame:
    """doc_id and text as stored blocks; a null text is an empty one.

    With ``whole_rows`` the other columns come along, as the structs ``rows``.
    """
    checkpoint_dir(docs.sparkSession)
    # A block is a large row; few at a time keep Python workers small.
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    schema = StructType.fromDDL("ids array<long>, sizes array<int>, texts binary")
    columns = [F.col("doc_id").cast("long"), F.col("text")]
    if whole_rows:
        columns.append(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("rows"))
        schema = schema.add("rows", ArrayType(docs.select(columns[2]).schema[0].dataType))
    kinds = to_arrow_schema(schema)

    def run(batches):
        packer = zstandard.ZstdCompressor(level=3)

        def block(ids, texts, rows):
            columns = [[ids], [[len(t) for t in texts]], [packer.compress(b"".join(texts))]]
            arrays = [pa.array(c, f.type) for c, f in zip(columns, kinds, strict=False)]
            if whole_rows:
                rows = pa.concat_arrays(rows)
                arrays.append(pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows, type=kinds.field(3).type))
            return pa.RecordBatch.from_arrays(arrays, schema=kinds)

        ids, texts, rows, size = [], [], [], 0
        for batch in batches:
            start = 0
            for i, (doc, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True)):
                ids.append(doc)
                texts.append(text or b"")
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield block(ids, texts, [*rows, batch.column(2).slice(start, i + 1 - start)] if whole_rows else None)
                    ids, texts, rows, size, start = [], [], [], 0, i + 1
            if whole_rows and start < batch.num_rows:
                rows.append(batch.column(2).slice(start))
        if ids:
            yield block(ids, texts, rows)

    packed = docs.select(columns).mapInArrow(run, schema)
    return packed.withColumn("block", F.monotonically_increasing_id()).checkpoint()


def map_blocks(blocks: DataFrame, work: Callable[[Iterator[tuple[Block, dict]]], Iterator[dict]], schema: str | StructType) -> DataFrame:
    """``work`` gets a task's blocks, each with its other columns, and yields columns of ``schema``."""
    kinds = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def read(batches):
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                data, ends = unpack(row.pop("texts").as_py()), np.cumsum(row.pop("sizes").values.to_numpy()).tolist()
                texts = [data[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
                yield Block(row.pop("block").as_py(), row.pop("ids").as_py(), texts), row

    def run(batches):
        for made in work(read(batches)):
            arrays = [made[f.name] if isinstance(made[f.name], pa.Array) else pa.array(made[f.name], f.type) for f in kinds]
            yield pa.RecordBatch.from_arrays(arrays, schema=kinds)

    return blocks.mapInArrow(run, schema)


def with_repeated(blocks: DataFrame, keys: DataFrame) -> DataFrame:
    """``blocks`` with ``found``: those of a block's keys that occur at least twice in all blocks.

    ``keys`` has a row for each distinct key of a block (key, block, n), so even
    a key found everywhere adds one row for each block, not one for each place.
    """
    total = F.sum("n").over(Window.partitionBy("key"))
    repeated = keys.withColumn("total", total).where("total > 1")
    return blocks.join(repeated.groupBy("block").agg(F.collect_list("key").alias("found")), "block", "left")


def found_keys(row: dict) -> np.ndarray:
    """The sorted ``found`` keys of a block."""
    values = row["found"].values
    return np.sort(values.to_numpy().view(np.uint64)) if values is not None else np.zeros(0, np.uint64)


def is_in(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_MULTIPLIER, -1, 1 << 64)
    made = []
    for factor in (_MULTIPLIER, inverse):
        row = np.full(n, factor, np.uint64)
        row[0] = 1
        made.append(np.multiply.accumulate(row))
    return tuple(made)


_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class RollingHash:
    """64-bit hashes of any substrings of a byte string, from prefix sums."""

    def __init__(self, data: bytes):
        size = 1 << max(21, len(data).bit_length())
        powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[np.frombuffer(data, np.uint8)] * powers[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return self._mixed((self.sums[stops] - self.sums[starts]) * self.inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all substrings of one length."""
        return self._mixed((self.sums[length:] - self.sums[:-length]) * self.inverse[: len(self.sums) - length])

    @staticmethod
    def _mixed(x: np.ndarray) -> np.ndarray:
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xD6E8FEB86659FD93)
        x ^= x >> np.uint64(32)
        return x
