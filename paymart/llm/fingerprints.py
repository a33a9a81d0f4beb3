"""Fingerprints of documents from their Lempel-Ziv phrases.

A text is cut into phrases, each the shortest string not seen before in it.
Texts that compress well together share many phrases, so the smallest hashes
of the phrase set, one byte for each of 128 coordinates, estimate how alike
two texts are without keeping either.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm.neardup import CirculantMinHash
from paymart.llm.texts import read_table

COORDINATES = 128


def cut_phrases(text: bytes, at: int, phrases: set[bytes], whole: bool = True) -> int:
    """Add the phrases of ``text`` from ``at`` on; returns where an unfinished last phrase starts.

    With ``whole``, that last phrase (seen before, cut off by the text's end) counts too.
    """
    size, add = len(text), phrases.add
    while at < size:
        end = at + 1
        while text[at:end] in phrases:
            end += 1
            if end > size:
                return size if whole else at
        add(text[at:end])
        at = end
    return at


class Fingerprinter:
    def __init__(self):
        self.minhash = CirculantMinHash(COORDINATES, seed=6)

    def of(self, phrases: set[bytes]) -> bytes:
        if not phrases:
            return bytes(COORDINATES)
        hashes = np.fromiter(map(crc32, phrases), np.uint64, len(phrases))
        return self.minhash(hashes).astype(np.uint8).tobytes()


def likeness(one: bytes, two: bytes) -> float:
    """Share of equal coordinates: 1 for equal phrase sets, near 0 for unrelated ones."""
    return float(np.mean(np.frombuffer(one, np.uint8) == np.frombuffer(two, np.uint8)))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint of each document, of its edited text, and how alike they and the next document are.

    The next document has the next smaller doc_id; after the smallest comes the
    largest again. The edited text replaces the last third of the code points by
    the first as many of the next document. Null texts are empty, null ids come
    last, and equal ids are ordered by text. Two empty texts are fully alike.

    Documents are dealt by ranges of doc_id and read in order. The first
    document of each range is also sent to the end of the range before it.
    """
    spark = docs.sparkSession
    source = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("order", F.coalesce("doc_id", F.lit(-(1 << 63))))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = 4 * partitions
    cuts = sorted(set(source.approxQuantile("order", [i / ranges for i in range(1, ranges)], 0.2 / ranges)))
    source = source.withColumn("range", _range_of(F.col("order"), [int(c) for c in cuts]))
    heads = sorted((r["range"], r["head"]) for r in source.groupBy("range").agg(F.max("order").alias("head")).collect())
    guests = [(head, heads[(i + 1) % len(heads)][0]) for i, (_, head) in enumerate(heads)]
    visits = spark.createDataFrame(guests, "order long, range int") if guests else spark.createDataFrame([], "order long, range int")
    visiting = source.drop("range").join(F.broadcast(visits), "order").select("doc_id", "text", "order", "range", F.lit(True).alias("guest"))
    dealt = source.select("doc_id", "text", "order", "range", F.lit(False).alias("guest")).union(visiting)
    ordered = dealt.repartition(partitions, "range").sortWithinPartitions("range", "guest", F.desc("order"), "text")
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return ordered.select("range", "guest", "doc_id", "text").mapInArrow(_read_in_order, schema)


def _range_of(value: Column, cuts: list[int]) -> Column:
    """How many of the sorted cuts lie below a value, by binary search."""
    if not cuts:
        return F.lit(0)
    steps = F.array(*[F.lit(1 << k) for k in range(len(cuts).bit_length() - 1, -1, -1)])
    known = F.array(*[F.lit(c).cast("long") for c in cuts])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.try_element_at(known, at + step) < value, at + step).otherwise(at))


def _read_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    printer = Fingerprinter()
    names = ("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
    last = None  # the document whose next one is still to come

    def prepared(doc, text):
        """Phrases are cut once up to the place where the edit begins, then to the end."""
        keep = text[: len(text) - len(text) // 3].encode()
        phrases: set[bytes] = set()
        at = cut_phrases(keep, 0, phrases, whole=False)
        start = phrases.copy()
        cut_phrases(text.encode(), at, phrases)
        return doc, text, keep, at, start, printer.of(phrases)

    for batch in batches:
        made = []
        for part, guest, doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if guest and last is None:
                continue  # a further document with the same id as the first guest
            current = prepared(doc, text)
            if last is not None:
                own, whole, keep, at, phrases, fingerprint = last
                edited = keep + text[: len(whole) // 3].encode()
                cut_phrases(edited, at, phrases)
                other = printer.of(phrases)
                made.append((own, len(whole), hashlib.sha256(edited).hexdigest(), fingerprint.hex(), other.hex(), likeness(fingerprint, other), likeness(fingerprint, current[5])))
            last = None if guest else current
        columns = list(zip(*made, strict=True)) if made else [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=list(names))


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of an edited text of each."""
    return fingerprint_edits(read_table(spark, data_dir, "documents"))
