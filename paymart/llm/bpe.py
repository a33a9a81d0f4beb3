"""Byte-level BPE: texts to token ids and back.

A text is cut by the vocabulary's split pattern. Every distinct piece starts
as single bytes; the adjacent pair with the lowest rank is merged (the
leftmost among equals) until no pair is in the vocabulary. A task keeps the
ids of pieces it has met, up to a bound, so frequent pieces are merged once.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from paymart.llm.texts import annotate, read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces whose ids a task remembers; the memory is emptied when it is full.
REMEMBERED_PIECES = 250_000
# Pairs of longer pieces are kept in a heap instead of being scanned for the lowest rank.
SCANNED_BYTES = 100


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token bytes, from a file of base64 tokens and ranks that the submitting process can read."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_ranked(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > SCANNED_BYTES:
        return _merge_long(piece, ranks)
    none, rank = len(ranks) + 1, ranks.get
    cuts = list(range(len(piece) + 1))
    pairs = [rank(piece[i : i + 2], none) for i in range(len(piece) - 1)]
    while pairs and (best := min(pairs)) < none:
        i = pairs.index(best)
        del cuts[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = rank(piece[cuts[i] : cuts[i + 2]], none)
        if i:
            pairs[i - 1] = rank(piece[cuts[i - 1] : cuts[i + 1]], none)
    return [ranks[piece[a:b]] for a, b in zip(cuts, cuts[1:])]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges with a heap of pairs, which keeps long pieces at n log n."""
    n = len(piece)
    end = list(range(1, n + 1))  # end[i]: where the token that starts at i ends; 0 once merged away
    before = list(range(-1, n))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue  # one side has grown since
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
            if (r := ranks.get(piece[i : end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
        if i:
            left = before[i]
            if (r := ranks.get(piece[left:stop])) is not None:
                heapq.heappush(heap, (r, left, stop))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


class Encoder:
    """Encodes whole texts with the ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.split, self.known = ranks, regex.compile(pattern).findall, {}

    def encode(self, text: str) -> np.ndarray:
        pieces, known = self.split(text), self.known
        try:
            found = [known[p] for p in pieces]
        except KeyError:
            if len(known) > REMEMBERED_PIECES:
                known.clear()
            for p in {p for p in pieces if p not in known}:
                known[p] = np.array(merge_ranked(p.encode(), self.ranks), np.int32).tobytes()
            found = [known[p] for p in pieces]
        return np.frombuffer(b"".join(found), np.int32)


class Decoder:
    """Turns ids back into bytes by joining the tokens' bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """``row`` and ``out`` for every document: its ``ids``, and whether they decode to the text again (``exact``).

    A null or empty text has no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # one vocabulary file, about 1 MB

    def start():
        encoder, decoder = Encoder(shared.value), Decoder(shared.value)

        def work(texts):
            ids = [encoder.encode(t.decode()) for t in texts]
            return {"ids": ids, "exact": [decoder.decode(i.tolist()) == t for i, t in zip(ids, texts, strict=True)]}

        return work

    return annotate(docs, start, "ids array<int>, exact boolean", text)


def round_trip(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Digest of each document's ids and of the bytes they decode to.

    ``out`` holds n_tokens, ids_sha256 (decimal ids joined by one space) and
    decoded_sha256. Ids never leave the task, so the result stays small. A
    null text counts as empty: no tokens, digests of the empty string.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def start():
        encoder, decoder = Encoder(shared.value), Decoder(shared.value)
        decimals = {rank: str(rank) for rank in decoder.tokens}

        def work(texts):
            out = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
            for t in texts:
                ids = encoder.encode(t.decode()).tolist()
                out["n_tokens"].append(len(ids))
                out["ids_sha256"].append(hashlib.sha256(" ".join(map(decimals.__getitem__, ids)).encode()).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(decoder.decode(ids)).hexdigest())
            return out

        return work

    return annotate(docs, start, "n_tokens long, ids_sha256 string, decoded_sha256 string", text)


def token_digests(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Token counts and round-trip digests of every document, with the 50k byte-level vocabulary."""
    ranks = read_ranks(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return round_trip(docs, ranks).select("row.doc_id", "out.*")
