"""Removal of word passages that occur more than once in a corpus.

A difference cover D of a period v holds, for any two positions, a common
shift below v that moves both onto positions of D modulo v. So two equal
windows of 35 words always share an equal, aligned anchor of 15 words although
only 5 of 21 positions are hashed. Anchors that repeat are then extended to
the full windows around them, and only windows that repeat in full count.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm.blocks import Block, RollingHash, found_keys, is_in, map_blocks, pack_documents, with_repeated
from paymart.llm.texts import read_table

WINDOW = 35
# Difference covers: period, then the positions whose differences give every number below it.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}


class Words:
    """The words of some texts in one buffer, joined by single spaces."""

    def __init__(self, texts: list[bytes]):
        words = [t.split() for t in texts]
        self.words = words
        self.counts = np.array([len(w) for w in words], np.int64)
        data = b"".join(b" ".join(w) + b" " for w in words if w)
        self.starts = np.concatenate([[0], np.flatnonzero(np.frombuffer(data, np.uint8) == 32) + 1])
        self.first = np.cumsum(self.counts) - self.counts
        self.hash = RollingHash(data)
        self.place = np.arange(self.counts.sum()) - np.repeat(self.first, self.counts)  # within the document
        self.left = np.repeat(self.counts, self.counts) - self.place  # words up to the document's end

    def windows(self, at: np.ndarray, length: int) -> np.ndarray:
        return self.hash(self.starts[at], self.starts[at + length])

    def anchors(self, window: int) -> tuple[np.ndarray, int]:
        period = max(v for v in COVERS if 3 * v <= 2 * window or v == 1)
        length = window - period + 1
        aligned = np.zeros(period, bool)
        aligned[list(COVERS[period])] = True
        return np.flatnonzero(aligned[self.place % period] & (self.left >= length)), length


def _counted(block: Block, keys: np.ndarray) -> dict:
    keys, counts = np.unique(keys, return_counts=True)
    return {"key": keys.view(np.int64), "block": np.full(len(keys), block.number), "n": np.minimum(counts, 2).astype(np.int32)}


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and the ``kept`` words joined by single spaces.

    Words are runs of bytes other than ASCII white space. Every word of a
    window that also starts elsewhere, in any document, is removed: all copies
    go. Rows with equal or null ids are separate documents; a null text has
    no words, and texts shorter than the window are kept.
    """
    blocks = pack_documents(docs)

    def anchors(rows):
        for block, _ in rows:
            words = Words(block.texts)
            yield _counted(block, words.windows(*words.anchors(window)))

    def extended(rows):
        for block, row in rows:
            known = found_keys(row)
            if len(known):
                words = Words(block.texts)
                at, length = words.anchors(window)
                at = at[is_in(words.windows(at, length), known)]
                near = np.zeros(len(words.place) + 1, np.int64)
                np.add.at(near, np.maximum(at - (window - length), 0), 1)
                np.add.at(near, at + 1, -1)
                starts = np.flatnonzero((np.cumsum(near[:-1]) > 0) & (words.left >= window))
                yield _counted(block, words.windows(starts, window))

    def removed(rows):
        for block, row in rows:
            known = found_keys(row)
            words = Words(block.texts)
            gone = np.zeros(len(words.place), bool)
            if len(known):
                starts = np.flatnonzero(words.left >= window)
                starts = starts[is_in(words.windows(starts, window), known)]
                edge = np.zeros(len(gone) + 1, np.int64)
                edge[starts] += 1
                edge[starts + window] -= 1
                gone = np.cumsum(edge[:-1]) > 0
            lost = np.concatenate([[0], np.cumsum(gone)])
            lost = lost[words.first + words.counts] - lost[words.first]
            kept = [
                b" ".join(compress(own, ~gone[a : a + len(own)]) if n else own)
                for own, a, n in zip(words.words, words.first.tolist(), lost.tolist(), strict=True)
            ]
            yield {"doc_id": block.ids, "n_words": words.counts, "n_removed": lost, "kept": [k.decode() for k in kept]}

    keys = "key long, block long, n int"
    first = with_repeated(blocks, map_blocks(blocks, anchors, keys))
    second = with_repeated(blocks, map_blocks(first, extended, keys))
    return map_blocks(second, removed, "doc_id long, n_words long, n_removed long, kept string")


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document in passages of 35 words that the corpus repeats, and a digest of the rest."""
    found = remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
