"""Near-duplicate vectors, found through binary codes of 64 bits.

Iterative quantisation turns the principal axes of a sample until the signs of
the projections lose as little as possible; the signs are a vector's code. Codes
of similar vectors differ in few bits, so such vectors agree on all bits of some
of many bit subsets. Each subset is a hash table of its own, and vectors that
share a bucket are compared: first by the Hamming distance of their codes, then
by the cosine of the original vectors. Only the latter decides.

A pair is counted in the first table where both share a bucket. Buckets are cut
into parts of bounded size and compared part by part, so a bucket that holds a
large share of all vectors is spread over many tasks, and tasks return counts
and a spanning set of links, never the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, comb, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm.graph import components
from paymart.llm.groups import group_starts, whole_groups
from paymart.llm.texts import BATCH_BYTES, read_table
from paymart.session import checkpoint_dir

SIMILARITY = 0.95
CODE_BITS = 64
FIT_VECTORS = 20_000  # vectors from which the rotation is learned, drawn by a hash of their values
ROTATION_ROUNDS = 40
BUCKET_VECTORS = 32  # about how many evenly spread vectors share a bucket
MISSED = 0.005  # expected share of pairs at the similarity limit that share no bucket; closer pairs are missed less
COMPARED_TOGETHER = 1000  # vectors of a bucket in one part; a task compares two parts


class BinaryCodes:
    """Signs of the rotated principal axes."""

    def __init__(self, sample: np.ndarray, seed: int = 13):
        random = np.random.default_rng(seed)
        self.mean = sample.mean(axis=0)
        centred = sample - self.mean
        size = min(CODE_BITS, sample.shape[1])
        axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :size]
        reduced, turned = centred @ axes, []
        for _ in range(ceil(CODE_BITS / size)):  # short vectors get several rotations
            rotation = np.linalg.qr(random.normal(size=(size, size)))[0]
            for _ in range(ROTATION_ROUNDS):
                left, _, right = np.linalg.svd(reduced.T @ np.where(reduced @ rotation >= 0, 1.0, -1.0))
                rotation = left @ right
            turned.append(axes @ rotation)
        self.axes = np.hstack(turned)[:, :CODE_BITS]

    def __call__(self, units: np.ndarray) -> np.ndarray:
        return np.packbits((units - self.mean) @ self.axes >= 0, axis=1).view(np.uint64).ravel()


def bit_subsets(vectors: int, similarity: float = SIMILARITY, seed: int = 17) -> np.ndarray:
    """A bit mask for each hash table.

    Subsets grow with the logarithm of the number of vectors, and their number
    is set by the pairs that differ in each possible count of bits.
    """
    size = min(32, max(6, round(log2(max(2, vectors) / BUCKET_VECTORS))))
    differ = np.arccos(similarity) / np.pi
    chance = [comb(CODE_BITS, h) * differ**h * (1 - differ) ** (CODE_BITS - h) for h in range(CODE_BITS + 1)]
    agree = [comb(CODE_BITS - h, size) / comb(CODE_BITS, size) for h in range(CODE_BITS + 1)]
    tables = 1
    while sum(p * (1 - q) ** tables for p, q in zip(chance, agree, strict=True)) > MISSED:
        tables += 1
    random, masks = np.random.default_rng(seed), []
    while len(masks) < tables:  # the keys of one shuffle of the bits don't overlap
        order = random.permutation(CODE_BITS)
        masks += [sum(1 << int(b) for b in order[i : i + size]) for i in range(0, CODE_BITS - size + 1, size)]
    return np.array(masks[:tables], np.uint64)


def _most_differing_bits(similarity: float) -> int:
    """Code bits that a pair at the limit differs in less than once in ten thousand."""
    differ = np.arccos(similarity) / np.pi
    return ceil(CODE_BITS * differ + 4 * np.sqrt(CODE_BITS * differ * (1 - differ)))


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of one length in double precision, scaled to length 1."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _usable(name: str) -> F.Column:
    """Vectors with a direction: some component isn't zero, and none is null or not finite."""
    finite = F.forall(name, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(name).isNotNull() & finite & F.exists(name, lambda x: x != 0)


def _comparable(codes: np.ndarray, parts: np.ndarray, table: int, masks: np.ndarray, bits: int, across: bool) -> np.ndarray:
    """Which pairs of a tile differ in few bits, are compared in this tile and share no bucket of an earlier table."""
    differing = codes[:, None] ^ codes[None, :]
    pairs = np.bitwise_count(differing) <= bits
    pairs &= parts[:, None] != parts[None, :] if across else ~np.eye(len(codes), dtype=bool)
    x, y = np.nonzero(pairs)
    left = differing[x, y]
    for mask in masks[:table]:
        earlier = (left & mask) == 0
        pairs[x[earlier], y[earlier]] = False
        x, y, left = x[~earlier], y[~earlier], left[~earlier]
    return pairs


def _tile_rows(tiles: DataFrame, compare: Callable[[pa.Table, np.ndarray], dict[str, np.ndarray]], masks: np.ndarray, bits: int, schema: str) -> DataFrame:
    """Runs ``compare`` on each tile (rows of one ``tile``) and its comparable pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile"):
            starts = [*group_starts(table["tile"].combine_chunks()).tolist(), len(table)]
            codes, parts, numbers, across = (table[c].to_numpy() for c in ("code", "part", "number", "across"))
            for start, stop in zip(starts[:-1], starts[1:], strict=True):
                if stop - start < 2:
                    continue
                pairs = _comparable(codes[start:stop].view(np.uint64), parts[start:stop], int(numbers[start]), masks, bits, bool(across[start]))
                if pairs.any():
                    yield pa.RecordBatch.from_pydict(compare(table.slice(start, stop - start), pairs))

    return tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(run, schema)


def _with_partners(tile: pa.Table, pairs: np.ndarray) -> dict[str, np.ndarray]:
    kept = tile.filter(pa.array(pairs.any(axis=1)))
    return {name: kept[name].combine_chunks() for name in ("tile", "number", "across", "part", "node", "code")}


def _link(similarity: float) -> Callable[[pa.Table, np.ndarray], dict[str, np.ndarray]]:
    def link(tile: pa.Table, pairs: np.ndarray) -> dict[str, np.ndarray]:
        units = unit_rows(tile["vector"].combine_chunks())
        linked = pairs & (units @ units.T >= similarity)
        copies, nodes = tile["copies"].to_numpy(), tile["node"].to_numpy()
        label = nodes.copy()
        while True:  # the smallest node that each one reaches within the tile
            offered = np.where(linked, label[None, :], np.iinfo(np.int64).max).min(axis=1)
            if (offered >= label).all():
                break
            label = np.minimum(label, offered)
        found = linked.any(axis=1)
        return {"node": nodes[found], "n_links": (linked[found] @ copies).astype(np.int64), "label": label[found]}

    return link


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of (vec_id, embedding).

    Vectors with a cosine of at least ``similarity`` are linked; each row counts the
    other rows it is linked with. component_id is the smallest vec_id reachable over
    links, and only that row is ``kept`` (all rows with that id, if it is repeated).
    Links are never wrong; ``MISSED`` bounds the expected share of those not found.
    Vectors that are null, zero, not of the table's usual length, or that hold null
    or non-finite components are linked with nothing. A row without a vec_id names no
    component: a component of such rows alone is null, and they are kept.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"))
    usable = rows.where(_usable("vector")).withColumn("size", F.size("vector"))
    usual = usable.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if usual is None:
        return alone
    usable = usable.where(F.col("size") == usual["size"])
    nodes = usable.groupBy("vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first")).withColumn("node", F.monotonically_increasing_id()).checkpoint()
    total = nodes.count()

    place = F.pmod(F.xxhash64("vector"), F.lit(1 << 40)) / float(1 << 40)
    sample = nodes.where(place < FIT_VECTORS / total).select("vector").toArrow()["vector"].combine_chunks()
    codes = BinaryCodes(unit_rows(sample) if len(sample) else np.zeros((1, usual["size"])))
    masks, bits = bit_subsets(total, similarity), _most_differing_bits(similarity)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = codes(unit_rows(batch.column("vector")))
            keys = pa.FixedSizeListArray.from_arrays(pa.array((own[:, None] & masks[None, :]).ravel().view(np.int64)), len(masks))
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(own.view(np.int64)), keys.cast(pa.list_(pa.int64()))], names=["node", "code", "keys"])

    coded = nodes.select("node", "vector").mapInArrow(encode, "node long, code long, keys array<long>")
    members = coded.select("node", "code", F.posexplode("keys").alias("number", "key")).checkpoint()
    buckets = members.groupBy("number", "key").agg(F.count("*").alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") / COMPARED_TOGETHER).cast("int")
    parted = members.join(buckets, ["number", "key"]).withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    tiles = parted.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        F.concat_ws("/", "number", "key", F.least("part", "other"), F.greatest("part", "other")).alias("tile"),
        "number", (F.col("part") != F.col("other")).alias("across"), "part", "node", "code",
    )
    near = _tile_rows(tiles, _with_partners, masks, bits, "tile string, number int, across boolean, part int, node long, code long")
    compared = near.join(nodes.select("node", "vector", "copies"), "node")
    linked = _tile_rows(compared, _link(similarity), masks, bits, "node long, n_links long, label long").checkpoint()

    counts = linked.groupBy("node").agg(F.sum("n_links").alias("others"))
    labels = components(linked.select(F.col("node").alias("a"), F.col("label").alias("b")))
    grouped = nodes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = grouped.groupBy("label").agg(F.min("first").alias("smallest"))
    described = grouped.join(smallest, "label").join(counts, "node", "left").select("vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"), "smallest")
    found = usable.join(described, "vector").select("vec_id", F.col("links").alias("n_links"), F.col("smallest").alias("component_id"), F.coalesce(F.col("vec_id") == F.col("smallest"), F.col("smallest").isNull()).alias("kept"))
    unusable = ~_usable("embedding") | (F.size("embedding") != usual["size"])
    rest = vectors.where(F.coalesce(unusable, F.lit(True))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    return found.union(rest)


def near_duplicate_vector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component and number of links of every vector of ``embeddings``."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
