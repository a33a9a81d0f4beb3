"""Near-duplicate documents by circulant MinHash.

One permutation scatters a document's shingles over 2**64 places; a second one,
shifted by one slot for each coordinate, ranks them. It ranks the slots that the
places are divided into, and the places of one slot by their order, so texts with
more shingles than slots still get distinct minima. The smallest rank under each
shift is one coordinate, so two permutations give the whole signature. Signatures are cut into bands, documents that agree on a band
are compared, and only links confirmed on the full shingle sets count.

Documents with equal shingle sets are one node from the start. In each band
bucket the members are compared with one leader, not with each other. Where a
bucket still holds several components afterwards, its members are compared in
blocks of bounded size, and only links between components leave a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paymart.llm.graph import components
from paymart.llm.passages import Words
from paymart.llm.texts import annotate, read_table
from paymart.session import checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
SLOT_BITS = 20
PLACE_BITS = np.uint64(64 - SLOT_BITS)  # of a place within its slot
COMPARED_TOGETHER = 1000  # members of a bucket in one part; a task compares two parts
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text with fewer words is one shingle."""
    own = Words([t.translate(_LOWER) for t in texts])
    at = np.flatnonzero((own.left >= words) | ((own.place == 0) & (own.left < words)))
    hashes = own.hash(own.starts[at], own.starts[at + np.minimum(own.left[at], words)])
    cuts = np.searchsorted(at, np.append(own.first, len(own.place)))
    return [np.unique(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def set_digest(hashes: np.ndarray) -> tuple[int, int]:
    """128 bits that tell different shingle sets apart."""
    other = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    other ^= other >> np.uint64(32)
    return int(hashes.sum().view(np.int64)), int((other * other).sum().view(np.int64))


class CirculantMinHash:
    """Signatures of ``size`` coordinates from two permutations."""

    def __init__(self, size: int, seed: int = 7):
        random = np.random.default_rng(seed)
        ranks = random.permutation(1 << SLOT_BITS).astype(np.int32)
        self.scatter = np.uint64(int(random.integers(1, 1 << 62)) * 2 + 1)
        self.ranked = np.argsort(ranks).astype(np.int32)
        self.shifted = np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:size]]), size)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        places = np.sort(hashes * self.scatter)
        slots = (places >> PLACE_BITS).astype(np.int64)
        parts = [self.shifted[slots[i : i + 8192]].min(axis=0) for i in range(0, len(slots), 8192)]
        ranks = np.minimum.reduce(parts)
        best = (self.ranked[ranks] - np.arange(len(ranks))) % (1 << SLOT_BITS)
        # The slot's first place follows its rank; the bits of the slot itself are shifted out.
        within = (places[np.searchsorted(slots, best)] << np.uint64(SLOT_BITS)) >> np.uint64(SLOT_BITS)
        return (ranks.astype(np.uint64) << PLACE_BITS) | within


def _bands(percent: int) -> tuple[int, int]:
    """Bands and rows that miss a pair at the threshold less than once in a million."""
    rows = 5 if percent >= 85 else 4
    return int(np.ceil(np.log(1e-6) / np.log(1 - (percent / 100) ** rows))), rows


def _links_across(table: pa.Table, percent: int) -> pa.Table:
    """Pairs of components with a linked pair of members, from all set intersections of a block at once."""
    label = table.column("label").to_numpy()
    sets = [x.values.to_numpy() for x in table.column("shingles")]
    sizes = np.array([len(x) for x in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts[column] > 1
    row, (_, column) = row[common], np.unique(column[common], return_inverse=True)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, (start, start + 2048))
        held = np.zeros((len(sets), 2048), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        shared += held @ held.T
    linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    x, y = np.nonzero(linked & (label[:, None] < label[None, :]))
    pairs = np.unique(np.stack([label[x], label[y]]), axis=1)
    return pa.table({"a": pa.array(pairs[0], pa.int64()), "b": pa.array(pairs[1], pa.int64())})


def _linked(percent: int) -> Column:
    shared = F.size(F.array_intersect("x.shingles", "y.shingles"))
    return 100 * shared >= percent * (F.size("x.shingles") + F.size("y.shingles") - shared)


def text_hash(text: str) -> Column:
    """Tells texts with one doc_id apart."""
    return F.xxhash64(F.col(text).cast("string"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """doc_id, text_hash, n_shingles, component_id and kept for every document.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    Documents whose shingle sets have a Jaccard similarity of at least
    ``percent`` are linked; component_id is the smallest doc_id reachable over
    links, and only that document is ``kept``. If several texts have that doc_id,
    one of them is; doc_id and text_hash tell which. Null, empty and wordless texts
    have no shingles and are linked with nothing. Rows without a doc_id cannot
    name a component: theirs is null, and they are kept.
    """
    checkpoint_dir(docs.sparkSession)
    bands, rows = _bands(percent)

    def signatures():
        minhash = CirculantMinHash(bands * rows)
        salt = np.random.default_rng(11).integers(1, 1 << 62, (bands, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

        def work(texts):
            out = {"n_shingles": [], "one": [], "two": [], "keys": []}
            for hashes in shingle_sets(texts, shingle_words):
                one, two = set_digest(hashes) if len(hashes) else (0, 0)
                keys = None
                if len(hashes):
                    mixed = ((minhash(hashes).reshape(bands, rows) + np.uint64(1)) * salt).sum(axis=1)
                    keys = (mixed ^ (mixed >> np.uint64(31))).view(np.int64)
                for name, value in (("n_shingles", len(hashes)), ("one", one), ("two", two), ("keys", keys)):
                    out[name].append(value)
            return out

        return work

    texts = docs.select(F.col("doc_id").cast("long"), "text", text_hash("text").alias("text_hash"))
    signed = annotate(texts, signatures, "n_shingles long, one long, two long, keys array<long>").select("row.doc_id", "row.text_hash", "out.*").checkpoint()
    nodes = (
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("one", "two")
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("first"), F.first("keys").alias("keys"))
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )

    in_bucket = Window.partitionBy("key")
    buckets = (
        nodes.select("node", F.explode("keys").alias("key"))
        .withColumn("members", F.count("*").over(in_bucket))
        .where("members > 1")
        .checkpoint()
    )
    # The document in the fullest buckets has the fewest changes of its own: the best one to compare with.
    weight = buckets.groupBy("node").agg(F.sum("members").alias("weight"))
    leader = F.max(F.struct("weight", "node")).over(in_bucket)["node"]
    stars = buckets.join(weight, "node").select(F.col("node").alias("a"), leader.alias("b")).where("a <> b")
    stars = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    def sets():
        def work(part):
            found = shingle_sets(part, shingle_words)
            digests = [set_digest(h) if len(h) else (0, 0) for h in found]
            return {"one": [d[0] for d in digests], "two": [d[1] for d in digests], "shingles": [h.view(np.int64) for h in found]}

        return work

    wanted = nodes.join(weight, "node", "left_semi").select("node", "one", "two", "first.doc_id")
    shingles = (
        annotate(texts.join(wanted, "doc_id"), sets, "one long, two long, shingles array<long>")
        .where("row.one = out.one and row.two = out.two")
        .select("row.node", "out.shingles")
        .dropDuplicates(["node"])
        .checkpoint()
    )

    def confirmed(pairs: DataFrame) -> DataFrame:
        x, y = shingles.alias("x"), shingles.alias("y")
        return pairs.join(x, F.col("a") == F.col("x.node")).join(y, F.col("b") == F.col("y.node")).where(_linked(percent)).select("a", "b")

    links = confirmed(stars).checkpoint()
    labels = components(links)

    # Buckets of three or more that still hold several components are compared in full, in blocks.
    apart = buckets.where("members > 2").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    apart = apart.withColumn("several", F.min("label").over(in_bucket) < F.max("label").over(in_bucket)).where("several")
    parts = F.ceil(F.col("members") / COMPARED_TOGETHER).cast("int")
    apart = apart.withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int"))
    apart = apart.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    blocks = apart.select("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "node", "label").join(shingles, "node")

    def across(table):
        return _links_across(table, percent)

    more = blocks.groupBy("key", "low", "high").applyInArrow(across, "a long, b long").distinct().checkpoint()
    if not more.isEmpty():
        labels = components(links.union(more))

    grouped = nodes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = grouped.groupBy("label").agg(F.min("first").alias("best"))
    named = grouped.join(smallest, "label").select("one", "two", "best")
    found = signed.drop("keys").join(named, ["one", "two"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("best.doc_id", "doc_id"))
    kept = F.col("doc_id").isNull() | F.col("best").isNull() | (F.struct("doc_id", "text_hash") == F.col("best"))
    return found.select("doc_id", "text_hash", "n_shingles", component.alias("component_id"), kept.alias("kept"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document: three-word shingles, similarity of at least 0.85."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85).drop("text_hash")
