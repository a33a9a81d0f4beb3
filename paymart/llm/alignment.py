"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut the bytes of a space and the text. The start of each token
looks up the token of the other side that covers it, in both directions; the
two answers together are all overlaps. Where an overlapping pair also ends
together, both sides have a cut: such pairs are the links, and the cuts part the
text into the smallest groups of tokens that hold the same bytes.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paymart.llm.bpe import SPLIT_PATTERN, read_ranks
from paymart.llm.texts import annotate, read_table
from paymart.session import checkpoint_dir

PIECE_SPACE = "▁"
ALIGNED_BYTES = 1 << 20  # text aligned at once; its arrays take about a hundred times as much


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for: a byte piece is its byte, the others their text with real spaces."""
    sizes = range(model.get_piece_size())
    return [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace(PIECE_SPACE, " ").encode() for i, p in zip(sizes, map(model.id_to_piece, sizes), strict=True)]


def equal_ends(a_starts: np.ndarray, b_starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the tokens of both sides that end together, in order.

    Both sides cover the bytes 0 to ``size`` without gaps. Texts follow each other,
    and both sides begin a token with each text, so a start is a key of its
    document too: no token finds one of another document.
    """
    a = pd.DataFrame({"start": a_starts, "a": np.arange(len(a_starts), dtype=np.int32)})
    b = pd.DataFrame({"start": b_starts, "b": np.arange(len(b_starts), dtype=np.int32)})
    under_a, under_b = pd.merge_asof(a, b, on="start"), pd.merge_asof(b, a, on="start")
    # Tokens that start together cover each other; the second answer repeats that pair.
    other = under_b[a_starts[under_b["a"]] < b_starts]
    one, two = (np.concatenate([under_a[side].to_numpy(), other[side].to_numpy()]) for side in ("a", "b"))
    a_ends, b_ends = np.append(a_starts[1:], size), np.append(b_starts[1:], size)
    linked = a_ends[one] == b_ends[two]
    return np.sort(one[linked]), np.sort(two[linked])


@dataclass
class Aligned:
    """Tokens of some texts, one text after the other, and which of them end together."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_cuts: np.ndarray  # where the tokens of each text begin, and where the last end
    b_cuts: np.ndarray
    a_last: np.ndarray  # places of linked tokens: the last ones of each group
    b_last: np.ndarray

    @property
    def link_cuts(self) -> np.ndarray:
        return np.searchsorted(self.a_last, self.a_cuts)

    def linked_ids(self) -> np.ndarray:
        """The id pair of each link as one number, A's id in the upper half."""
        return (self.a_ids[self.a_last].astype(np.int64) << 32) | self.b_ids[self.b_last]


def _split(values: np.ndarray, cuts: np.ndarray) -> list[np.ndarray]:
    return [values[i:k] for i, k in zip(cuts[:-1], cuts[1:], strict=True)]


class Aligner:
    """Encodes texts with a byte-level BPE (A) and a sentence-piece model (B), and finds the tokens that end together."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.encode_a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = piece_bytes(self.b)
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int32)
        for token, rank in ranks.items():
            self.a_sizes[rank] = len(token)
        self.b_sizes = np.array([len(p) for p in self.pieces], np.int32)

    def __call__(self, texts: list[bytes]) -> Aligned:
        none = np.zeros(0, np.int32)
        a, b = [], []
        for text in texts:
            whole = text.decode()
            ids = self.b.encode(whole) if text else []
            same = text and b"".join(map(self.pieces.__getitem__, ids)) == b" " + text
            b.append(np.array(ids, np.int32) if same else none)
            a.append(np.array(self.encode_a(" " + whole), np.int32) if same else none)
        a_cuts, b_cuts = (np.append(0, np.cumsum([len(x) for x in ids], dtype=np.int64)) for ids in (a, b))
        a_ids, b_ids = np.concatenate([*a, none]), np.concatenate([*b, none])
        if not len(a_ids):
            return Aligned(a_ids, b_ids, a_cuts, b_cuts, none, none)
        a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        links = equal_ends(a_ends - self.a_sizes[a_ids], b_ends - self.b_sizes[b_ids], int(a_ends[-1]))
        return Aligned(a_ids, b_ids, a_cuts, b_cuts, *links)


def align_tokens(docs: DataFrame, ranks: dict[bytes, int], model: bytes) -> DataFrame:
    """``row`` and ``out`` for every row: token ids of both tokenizers and where they end together.

    a_last and b_last hold the positions, in a_ids and b_ids, of the last tokens of
    each group; their k-th tokens are linked. Neither tokenizer adds special
    tokens. Null and empty texts have no tokens, nor have texts that the
    sentence-piece model doesn't keep byte for byte.
    """

    def start():
        align = Aligner(ranks, model)

        def work(texts):
            found = align(texts)
            links = found.link_cuts
            return {
                "a_ids": _split(found.a_ids, found.a_cuts),
                "b_ids": _split(found.b_ids, found.b_cuts),
                "a_last": _split(found.a_last - np.repeat(found.a_cuts[:-1], np.diff(links)), links),
                "b_last": _split(found.b_last - np.repeat(found.b_cuts[:-1], np.diff(links)), links),
            }

        return work

    return annotate(docs, start, "a_ids array<int>, b_ids array<int>, a_last array<int>, b_last array<int>", slice_bytes=ALIGNED_BYTES)


def digit_table(size: int) -> np.ndarray:
    """Decimal digits of the numbers below ``size``, a row each, padded with zero bytes; the last column is free."""
    text = np.arange(size).astype("S")
    return np.pad(text.view(np.uint8).reshape(size, -1), ((0, 0), (0, 1)))


def group_texts(found: Aligned, digits: np.ndarray) -> list[bytes]:
    """The groups of each text: ids of A, a bar, ids of B, with commas within and semicolons between groups."""
    # Tokens of both sides in the order of the text: a group's A tokens, then its B tokens.
    a_place, b_place = np.arange(len(found.a_ids)), np.arange(len(found.b_ids))
    a_to = a_place + np.append(0, found.b_last + 1)[np.searchsorted(found.a_last, a_place)]
    b_to = b_place + (found.a_last + 1)[np.searchsorted(found.b_last, b_place)]
    written = np.empty((len(a_place) + len(b_place), digits.shape[1]), np.uint8)
    written[a_to], written[b_to] = digits[found.a_ids], digits[found.b_ids]
    written[:, -1] = ord(",")
    written[a_to[found.a_last], -1], written[b_to[found.b_last], -1] = ord("|"), ord(";")
    ends = found.a_cuts + found.b_cuts
    written[ends[1:][np.diff(ends) > 0] - 1, -1] = 0
    sizes = np.append(0, np.cumsum(np.count_nonzero(written, axis=1)))
    text = written[written > 0].tobytes()
    return [text[i:k] for i, k in zip(sizes[ends[:-1]].tolist(), sizes[ends[1:]].tolist(), strict=True)]


def describe_groups(docs: DataFrame, ranks: dict[bytes, int], model: bytes) -> DataFrame:
    """``row`` and ``out`` for every row: token counts, the linked id pairs and a digest of the groups.

    The digest is the SHA-256 of :func:`group_texts`; a text without tokens, as
    :func:`align_tokens` defines it, has an empty one.
    """

    def start():
        align = Aligner(ranks, model)
        digits = digit_table(max(len(align.a_sizes), len(align.b_sizes)))

        def work(texts):
            found = align(texts)
            return {
                "n_a": np.diff(found.a_cuts),
                "n_b": np.diff(found.b_cuts),
                "links": _split(found.linked_ids(), found.link_cuts),
                "groups_sha256": [hashlib.sha256(t).hexdigest() if t else "" for t in group_texts(found, digits)],
            }

        return work

    return annotate(docs, start, "n_a long, n_b long, links array<long>, groups_sha256 string", slice_bytes=ALIGNED_BYTES)


def _links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    column = batch.column("links")
    cuts = column.offsets.to_numpy()
    return column.values.to_numpy()[cuts[0] : cuts[-1]], cuts - cuts[0]


def pair_counts(linked: DataFrame) -> DataFrame:
    """pair and n: how many links of the whole table (column ``links``) hold each id pair.

    Of two tokens that end together one is the end of the other, so there are no
    more pairs than the bytes of all tokens of both vocabularies, whatever the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(_links(batch)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n.astype(np.int64))], names=["pair", "n"])

    return linked.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def with_link_frequencies(linked: DataFrame) -> DataFrame:
    """Replaces ``links`` by n_links, n_best and count_sum.

    n_best counts links whose pair is the most frequent one of its B id in the
    whole table, ties included; count_sum adds up the frequencies of a row's links.
    """
    # Bounded by the vocabularies: see pair_counts.
    counted = np.array([tuple(r) for r in pair_counts(linked).collect()], np.int64).reshape(-1, 2)
    pairs, n = counted[np.argsort(counted[:, 0])].T.copy()
    b_ids = pairs & 0xFFFFFFFF
    most = np.zeros(int(b_ids.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, b_ids, n)
    known = linked.sparkSession.sparkContext.broadcast((pairs, n, n == most[b_ids]))
    kept = [c for c in linked.columns if c != "links"]
    fields = [linked.schema[c] for c in kept]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = known.value
        for batch in batches:
            own, cuts = _links(batch)
            place = np.searchsorted(pairs, own)
            n_best, count_sum = (np.diff(np.append(0, np.cumsum(x[place]))[cuts]) for x in (best, n))
            added = [pa.array(x.astype(np.int64)) for x in (np.diff(cuts), n_best, count_sum)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *added], names=[*kept, "n_links", "n_best", "count_sum"])

    schema = StructType(fields).add("n_links", "long").add("n_best", "long").add("count_sum", "long")
    return linked.select(*kept, "links").mapInArrow(look_up, schema)


def alignment_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and a sentence-piece vocabulary align in every document.

    The links are stored in a new folder of the checkpoint directory, as they are
    read twice: to count the linked ids of the corpus, and to look the counts up.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = describe_groups(docs, read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")), model)
    stored = f"{checkpoint_dir(spark)}/alignment-{uuid.uuid4()}"
    found.select(F.col("row.doc_id").cast("long").alias("doc_id"), "out.*").write.parquet(stored)
    described = with_link_frequencies(spark.read.parquet(stored))
    return described.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
