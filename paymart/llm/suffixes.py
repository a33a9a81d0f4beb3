"""Removal of byte strings that an earlier document already holds.

Suffixes that may repeat are sorted where they lie, and the sorted runs are
exchanged front-coded: each suffix carries only the bytes it does not share
with the one before. A loser tree merges the runs of a bucket. It keeps, for
every waiting suffix, the length of the prefix it shares with the last one
put out, so no prefix known to be equal is compared again.

Which suffixes may repeat: every window of 50 bytes is represented by the
20-byte string in it with the smallest hash, its anchor. Equal windows have
equal anchors, so only suffixes at anchors found in two or more documents are
sorted. Each comes with up to 30 bytes of left context, which together with
the suffix holds all windows of that anchor. Documents that equal an earlier
one as a whole are left out of the sort: all their bytes go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm.blocks import Block, RollingHash, found_keys, is_in, map_blocks, pack_documents, with_repeated
from paymart.llm.texts import read_table

WINDOW = 50
ANCHOR = 20
SHIFTS = WINDOW - ANCHOR  # the furthest an anchor lies behind the start of its window
WIDTH = WINDOW + SHIFTS + 2  # suffix, left context read backwards, and the lengths of both
RUN_ITEMS = 150_000
LAST = (1 << 63) - 1  # a null id comes after all others
KEY_BITS = np.uint64((1 << 48) - 1)  # keys only choose what is sorted, so a rare clash costs time, not exactness


def _slide(x: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` of every ``width`` neighbours, in steps of doubled width."""
    step = 1
    while 2 * step <= width:
        x, step = best(x[:-step], x[step:]), 2 * step
    rest = width - step
    return best(x[:-rest], x[rest:]) if rest else x


class Anchors:
    """Anchor positions of a block's documents and what surrounds them."""

    def __init__(self, block: Block):
        self.data = b"".join(block.texts)
        sizes = np.array([len(t) for t in block.texts], np.int64)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.ids = np.array([LAST if i is None else i for i in block.ids], np.int64)
        self.hash = RollingHash(self.data)
        n = len(self.data)
        self.at = np.zeros(0, np.int64)
        if n >= WINDOW:
            keys = self.hash.windows(ANCHOR) & KEY_BITS
            best = _slide(keys, SHIFTS + 1, np.minimum)
            whole = np.ones(n + 1, bool)
            for end in self.ends[:-1].tolist():
                whole[max(0, end - WINDOW + 1) : end] = False
            best[~whole[: len(best)]] = 0
            empty = np.zeros(SHIFTS, np.uint64)
            most = _slide(np.concatenate([empty, best, empty]), SHIFTS + 1, np.maximum)
            self.at = np.flatnonzero((keys == most) & (most > 0))
            self.keys = keys[self.at]
        else:
            self.keys = np.zeros(0, np.uint64)
        self.doc = np.searchsorted(self.ends, self.at, side="right")
        self.left = np.minimum(self.at - self.starts[self.doc], SHIFTS) if len(self.at) else self.at
        self.right = np.minimum(self.ends[self.doc] - self.at, WINDOW) if len(self.at) else self.at

    def without(self, row: dict) -> np.ndarray:
        """Which documents of the block are not copies of an earlier one."""
        own = np.ones(len(self.ids), bool)
        if row["whole"].values is not None:
            own[row["whole"].values.to_numpy()] = False
        return own

    def contexts(self) -> np.ndarray:
        """Hashes of everything around each anchor that its windows can hold."""
        return self.hash(self.at - self.left, self.at + self.right) + self.left.astype(np.uint64) * np.uint64(0xA24BAED4963EE407)

    def suffixes(self, chosen: np.ndarray) -> np.ndarray:
        """Fixed-width sort keys of the chosen anchors."""
        data = np.frombuffer(b"\0" * SHIFTS + self.data + b"\0" * WINDOW, np.uint8)
        view = np.lib.stride_tricks.sliding_window_view
        at, left, right = self.at[chosen], self.left[chosen], self.right[chosen]
        rows = np.empty((len(at), WIDTH), np.uint8)
        rows[:, :WINDOW] = view(data, WINDOW)[at + SHIFTS]
        rows[:, :WINDOW][np.arange(WINDOW) >= right[:, None]] = 0
        rows[:, WINDOW:-2] = view(data, SHIFTS)[at][:, ::-1]
        rows[:, WINDOW:-2][np.arange(SHIFTS) >= left[:, None]] = 0
        rows[:, -2], rows[:, -1] = right + 1, left + 1
        return rows.view(f"S{WIDTH}").ravel()


def _shared(block: Block) -> dict:
    """Distinct anchor strings of a block; n is 2 when two of its documents hold one."""
    anchors = Anchors(block)
    order = np.argsort(anchors.keys, kind="stable")
    keys, doc = anchors.keys[order], anchors.doc[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    last = np.append(first[1:], len(keys)) - 1 if len(keys) else first
    return {"key": keys[first].view(np.int64), "block": np.full(len(first), block.number), "n": (1 + (doc[first] != doc[last])).astype(np.int32)}


def front_coded(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Length of the prefix each sorted row shares with the one before, and the bytes after it."""
    grid = rows.view(np.uint8).reshape(len(rows), -1)
    differ = grid[1:] != grid[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), grid.shape[1])
    shared = np.concatenate([[0], shared]).astype(np.uint8)
    return shared, grid[np.arange(grid.shape[1]) >= shared[:, None]]


def pack_numbers(values: np.ndarray) -> bytes:
    """Compressed integers, equal bytes of all numbers side by side."""
    return zstandard.compress(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack_numbers(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def read_run(shared: bytes, tails: bytes, width: int = WIDTH) -> Iterator[tuple[bytes, int]]:
    row, at = b"", 0
    for n in shared:
        row = row[:n] + tails[at : at + width - n]
        at += width - n
        yield row, n


def merge_runs(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[int, bytes, int]]:
    """Merge sorted runs of equally long strings: (run, string, prefix shared with the string before)."""
    count = 1 << max(1, (len(runs) - 1).bit_length())
    done = (None, 0)
    heads, known = [None] * count, [0] * count
    for r, run in enumerate(runs):
        heads[r], _ = next(run, done)

    def lost(a: int, b: int) -> bool:
        """Whether a loses to b; the loser then knows the prefix it shares with the winner."""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return x is None
        if known[a] != known[b]:
            return known[a] < known[b]
        n = known[a]
        x, y = x[n:], y[n:]
        if x == y:
            known[b] = n + len(x)
            return False
        unlike = int.from_bytes(x) ^ int.from_bytes(y)
        n += len(x) - (unlike.bit_length() + 7) // 8
        known[a if x > y else b] = n
        return x > y

    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (b, a) if lost(a, b) else (a, b)
    best = winners[1]
    while heads[best] is not None:
        yield best, heads[best], known[best]
        heads[best], known[best] = next(runs[best], done) if best < len(runs) else done
        node = (best + count) // 2
        while node:
            if lost(best, losers[node]):
                best, losers[node] = losers[node], best
            node //= 2


def _earliest(group: list[tuple[bytes, int]]) -> list[list[tuple[int, int, int]]]:
    """For suffixes with one anchor string: by range of shifts, the first document that holds the window."""
    made = []
    firsts: list[dict] = []
    if len(group) > 1:
        for shift in range(SHIFTS + 1):
            stop, first = WINDOW - shift, {}
            for row, doc in group:
                if row[-2] > stop and row[-1] > shift:
                    window = row[:stop], row[WINDOW : WINDOW + shift]
                    if doc < first.get(window, LAST + 1):
                        first[window] = doc
            firsts.append(first)
    for row, doc in group:
        low, high = max(0, WINDOW + 1 - row[-2]), min(SHIFTS, row[-1] - 1)
        if not firsts:
            made.append([(doc, low, high)] if low <= high else [])
            continue
        ranges: list[tuple[int, int, int]] = []
        for shift in range(low, high + 1):
            doc = firsts[shift][row[: WINDOW - shift], row[WINDOW : WINDOW + shift]]
            if ranges and ranges[-1][0] == doc:
                ranges[-1] = (doc, ranges[-1][1], shift)
            else:
                ranges.append((doc, shift, shift))
        made.append(ranges)
    return made


def remove_earlier_copies(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the ``kept`` bytes of every document.

    A byte goes when a 50-byte string over it also starts in a document with a
    smaller doc_id, so the first document keeps its text. Copies inside one
    document, and in rows with equal ids, stay. Null ids come last; null texts
    are empty; texts under 50 bytes are kept whole.
    """
    blocks = pack_documents(docs)
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def runs(rows):
        parts, size = [], 0

        def run():
            suffix, bucket, anchor, doc, block = (np.concatenate(p) for p in zip(*parts, strict=True))
            order = np.argsort(suffix, kind="stable")
            order = order[np.argsort(bucket[order], kind="stable")]
            cuts = np.flatnonzero(np.diff(bucket[order])) + 1
            made: dict[str, list] = {k: [] for k in ("bucket", "shared", "tails", "anchor", "doc", "block")}
            for own in np.split(order, cuts):
                shared, tails = front_coded(suffix[own])
                made["bucket"].append(int(bucket[own[0]]))
                made["shared"].append(zstandard.compress(shared.tobytes(), 1))
                made["tails"].append(zstandard.compress(tails.tobytes(), 3))
                for name, values in (("anchor", anchor), ("doc", doc), ("block", block)):
                    made[name].append(pack_numbers(values[own]))
            return made

        for block, row in rows:
            known = found_keys(row)
            if not len(known):
                continue
            anchors = Anchors(block)
            chosen = np.flatnonzero(is_in(anchors.keys, known) & anchors.without(row)[anchors.doc])
            context, doc = anchors.contexts()[chosen].view(np.int64), anchors.ids[anchors.doc[chosen]]
            order = np.lexsort((doc, context))
            first = np.flatnonzero(np.concatenate([[True], np.diff(context[order]) != 0])) if len(order) else order
            last = np.append(first[1:], len(order)) - 1 if len(order) else order
            one = order[first]
            bucket = (anchors.keys[chosen[one]] % np.uint64(buckets)).astype(np.int32)
            # The lowest bit tells whether further documents of the block hold the same context.
            named = chosen[one] * 2 + (doc[one] != doc[order[last]])
            parts.append((anchors.suffixes(chosen[one]), bucket, named, doc[one], np.full(len(one), block.number)))
            size += len(one)
            if size >= RUN_ITEMS:
                yield run()
                parts, size = [], 0
        if size:
            yield run()

    def merged(table):
        columns = {name: [zstandard.decompress(x) for x in table.column(name).to_pylist()] for name in ("shared", "tails")}
        payload = [[unpack_numbers(x) for x in row] for row in zip(*(table.column(name).to_pylist() for name in ("anchor", "doc", "block")), strict=True)]
        taken = [0] * table.num_rows
        out: list[list] = [[], [], [], [], []]
        group: list[tuple[bytes, int]] = []
        members: list[list] = []

        def close():
            for ranges, own in zip(_earliest(group), members, strict=True):
                for anchor, doc, block in own:
                    for first, low, high in ranges:
                        if first < doc or anchor & 1:
                            for column, value in zip(out, (block, anchor >> 1, first, low, high), strict=True):
                                column.append(value)

        for r, row, shared in merge_runs([read_run(*x) for x in zip(columns["shared"], columns["tails"], strict=True)]):
            anchor, doc, block = (int(values[taken[r]]) for values in payload[r])
            taken[r] += 1
            if shared < ANCHOR and group:
                close()
                group, members = [], []
            if shared == WIDTH and group:
                group[-1] = (row, min(group[-1][1], doc))
                members[-1].append((anchor, doc, block))
            else:
                group.append((row, doc))
                members.append([(anchor, doc, block)])
        close()
        names = ("block", "anchor", "first", "low", "high")
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32())
        return pa.table([pa.array(c, k) for c, k in zip(out, kinds, strict=True)], names=list(names))

    def removed(rows):
        for block, row in rows:
            anchors = Anchors(block)
            edge = np.zeros(len(anchors.data) + 1, np.int64)
            if (copies := row["copies"].values) is not None and len(copies):
                known, first, low, high = (copies.field(i).to_numpy(zero_copy_only=False) for i in range(4))
                own = anchors.contexts()
                context = own[known]
                order = np.argsort(context, kind="stable")
                begin, end = (np.searchsorted(context[order], own, side=side) for side in ("left", "right"))
                n = end - begin
                anchor = np.repeat(np.arange(len(own)), n)
                match = order[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + begin[anchor]]
                later = first[match] < anchors.ids[anchors.doc[anchor]]
                anchor, match = anchor[later], match[later]
                np.add.at(edge, anchors.at[anchor] - high[match], 1)
                np.add.at(edge, anchors.at[anchor] - low[match] + WINDOW, -1)
            copied = np.flatnonzero(~anchors.without(row))
            np.add.at(edge, anchors.starts[copied], 1)
            np.add.at(edge, anchors.ends[copied], -1)
            gone = np.cumsum(edge[:-1]) > 0
            data = np.frombuffer(anchors.data, np.uint8)
            made: dict[str, list] = {"doc_id": block.ids, "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
            for a, b in zip(anchors.starts.tolist(), anchors.ends.tolist(), strict=True):
                own = gone[a:b]
                made["n_bytes"].append(b - a)
                made["n_removed"].append(int(own.sum()))
                made["n_spans"].append(int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()))
                made["kept"].append(data[a:b][~own].tobytes())
            yield made

    def digests(rows):
        for block, _ in rows:
            long = [i for i, t in enumerate(block.texts) if len(t) >= WINDOW]
            yield {
                "digest": [hashlib.blake2b(block.texts[i], digest_size=16).digest() for i in long],
                "doc": [LAST if block.ids[i] is None else block.ids[i] for i in long],
                "block": [block.number] * len(long),
                "place": long,
            }

    wholes = map_blocks(blocks, digests, "digest binary, doc long, block long, place int")
    earliest = wholes.groupBy("digest").agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1")
    whole = wholes.join(earliest, "digest").where("doc > first").groupBy("block").agg(F.collect_list("place").alias("whole"))
    candidates = with_repeated(blocks, map_blocks(blocks, lambda rows: (_shared(b) for b, _ in rows), "key long, block long, n int")).join(whole, "block", "left")
    sorted_runs = map_blocks(
        candidates, runs, "bucket int, shared binary, tails binary, anchor binary, doc binary, block binary"
    )
    copies = sorted_runs.groupBy("bucket").applyInArrow(merged, "block long, anchor long, first long, low int, high int")
    by_block = copies.groupBy("block").agg(F.collect_list(F.struct("anchor", "first", "low", "high")).alias("copies"))
    return map_blocks(blocks.join(by_block, "block", "left").join(whole, "block", "left"), removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def earlier_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that an earlier document already holds, and a digest of the rest."""
    found = remove_earlier_copies(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
