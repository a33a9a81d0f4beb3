"""Benchmark passages inside training documents, found with an FM-index.

Each shard of documents becomes one word-symbol sequence with a suffix array,
a Burrows-Wheeler transform in a wavelet matrix, and sampled suffix positions.
All test phrases of 13 words are searched backwards through the index at
once; occurrences are located from the samples and merged into word spans.

Words are runs of digits, letters and non-ASCII characters with A-Z lower-cased.
Words without a neighbour that a phrase also gives them fold into separators
before indexing, which shortens the index and changes no match.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm.texts import annotate, read_table

WINDOW = 13
# Benchmark text searched in one pass; larger benchmarks take several passes.
PASS_BYTES = 16 << 20
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions in suffix order, by prefix doubling."""
    n = len(symbols)
    _, rank = np.unique(symbols, return_inverse=True)
    rank, step = rank.astype(np.int64), 1
    while True:
        key = rank * (n + 1)
        key[: n - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        step *= 2
        if rank[order[-1]] == n - 1 or step >= n:
            return order


class FmIndex:
    """Backward search over a sequence of symbols; every symbol is at least 1."""

    def __init__(self, symbols: np.ndarray, sample: int = 8):
        self.text = np.append(symbols, 0).astype(np.int64)
        order = suffix_array(self.text)
        last = self.text[order - 1]
        self.sampled = order % sample == 0
        self.sample_rank = np.concatenate([[0], np.cumsum(self.sampled)])
        self.samples = order[self.sampled]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(self.text))])
        self.levels = []
        for bit in range(int(self.text.max()).bit_length() - 1, -1, -1):
            ones = (last >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(last) - int(ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each place."""
        low = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            high = (symbol >> bit & 1).astype(bool)
            at = np.where(high, zeros + ones[at], at - ones[at])
            low = np.where(high, zeros + ones[low], low - ones[low])
        return at - low

    def symbol(self, at: np.ndarray) -> np.ndarray:
        found = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            high = ones[at + 1] > ones[at]
            found |= high.astype(np.int64) << bit
            at = np.where(high, zeros + ones[at], at - ones[at])
        return found

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of all phrases (rows padded with 0 on the right)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.text), np.int64)
        for column in range(phrases.shape[1] - 1, -1, -1):
            live = np.flatnonzero((column < lengths) & (low < high))
            c = phrases[live, column]
            known = c < len(self.first) - 1
            high[live[~known]] = low[live[~known]]
            live, c = live[known], c[known]
            low[live] = self.first[c] + self.rank(c, low[live])
            high[live] = self.first[c] + self.rank(c, high[live])
        return low, high

    def locate(self, at: np.ndarray) -> np.ndarray:
        """Text positions of places in the suffix order, walking back to the nearest sample."""
        at, steps, found = at.copy(), np.zeros_like(at), np.empty_like(at)
        live = np.arange(len(at))
        while len(live):
            here = self.sampled[at[live]]
            done = live[here]
            found[done] = self.samples[self.sample_rank[at[done]]] + steps[done]
            live = live[~here]
            c = self.symbol(at[live])
            at[live] = self.first[c] + self.rank(c, at[live])
            steps[live] += 1
        return found


class Phrases:
    """The distinct windows of some benchmark items, as rows of word symbols."""

    def __init__(self, items: list[tuple[object, bytes]], window: int = WINDOW):
        self.symbols: dict[bytes, int] = {}
        rows: dict[tuple[int, ...], set] = {}
        for item, text in items:
            words = [self.symbols.setdefault(w, len(self.symbols) + 2) for w in words_of(text)]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                rows.setdefault(tuple(words[i : i + window]), set()).add(item)
        self.lengths = np.array([len(r) for r in rows], np.int64)
        self.rows = np.zeros((len(rows), window), np.int64)
        for i, r in enumerate(rows):
            self.rows[i, : len(r)] = r
        self.items = [sorted(x for x in found if x is not None) for found in rows.values()]
        self.size = len(self.symbols) + 2
        a, b = self.rows[:, :-1], self.rows[:, 1:]
        self.pairs = np.unique((a * self.size + b)[b > 0])
        self.alone = np.zeros(self.size, bool)
        self.alone[self.rows[self.lengths == 1, 0]] = True

    def find(self, texts: list[bytes]) -> Iterator[tuple[int, list[tuple[int, int]], set]]:
        """For each text: number of words, merged spans of matched words, matched items."""
        words = b" | ".join([t.translate(_FOLD) for t in texts] + [b""]).split()
        symbols = np.fromiter(map(self.symbols.get, words, repeat(1)), np.int64, len(words))
        ends = np.flatnonzero(symbols == 1)
        ends = ends[[words[i] == b"|" for i in ends]] if len(ends) else ends
        starts = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64)
        spans: list[list] = [[] for _ in texts]
        items: list[set] = [set() for _ in texts]
        both = np.flatnonzero((symbols[:-1] > 1) & (symbols[1:] > 1))
        pair = symbols[both] * self.size + symbols[both + 1]
        at = np.searchsorted(self.pairs, pair)
        both = both[self.pairs[np.minimum(at, len(self.pairs) - 1)] == pair] if len(self.pairs) else both[:0]
        keep = self.alone[symbols]
        keep[both] = keep[both + 1] = True
        places = np.flatnonzero(keep)
        if len(places) and len(self.rows):
            gaps = np.concatenate([[0], np.cumsum(np.diff(places) > 1)])
            short = np.ones(len(places) + gaps[-1], np.int64)
            back = np.zeros(len(short), np.int64)
            short[np.arange(len(places)) + gaps] = symbols[places]
            back[np.arange(len(places)) + gaps] = places
            index = FmIndex(short)
            low, high = index.search(self.rows, self.lengths)
            counts = high - low
            phrase = np.repeat(np.arange(len(low)), counts)
            rows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[phrase]
            found = back[index.locate(rows)]
            doc = np.searchsorted(ends, found)
            order = np.lexsort((found, doc))
            for d, begin, p in zip(doc[order].tolist(), (found - starts[doc])[order].tolist(), phrase[order].tolist(), strict=True):
                stop = begin + int(self.lengths[p])
                if spans[d] and begin <= spans[d][-1][1]:
                    spans[d][-1] = (spans[d][-1][0], max(stop, spans[d][-1][1]))
                else:
                    spans[d].append((begin, stop))
                items[d].update(self.items[p])
        yield from zip((ends - starts).tolist(), spans, items, strict=True)


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[object, bytes]]]:
    part, size = [], 0
    for item, text in benchmark.select("item_id", "text").toLocalIterator():
        text = (text or "").encode()
        if part and size + len(text) > PASS_BYTES:
            yield part
            part, size = [], 0
        part.append((item, text))
        size += len(text)
    yield part


def _merged(one: Column, two: Column) -> Column:
    """Union of two sorted span lists."""
    kind = "array<struct<start:int,stop:int>>"

    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"))
        grown = F.concat(F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))
        return F.when(span["start"] <= last["stop"], grown).otherwise(F.concat(done, F.array(span))).cast(kind)

    return F.aggregate(F.array_sort(F.concat(one, two)), F.array().cast(kind), add)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``row`` (the document) and ``out`` (its matches) for every document.

    ``out`` holds n_words, the merged ``spans`` (start, stop) of matched words,
    ``items`` (distinct matched item ids) and n_hit, the words in the spans.
    An item with fewer words than the window is one phrase. Null or wordless
    texts and items match nothing. Items without an id mark words but are not
    listed. Each pass broadcasts the phrases of at most ``PASS_BYTES`` of
    benchmark text; a larger benchmark adds passes to the same stage.
    """
    schema = f"n_words long, spans array<struct<start:int,stop:int>>, items array<{dict(benchmark.dtypes)['item_id']}>"
    found = None
    for part in _passes(benchmark):
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases(part, window))

        def start(phrases=phrases):
            def work(texts):
                n, spans, items = zip(*phrases.value.find(texts), strict=True)
                return {"n_words": n, "spans": [[{"start": a, "stop": b} for a, b in s] for s in spans], "items": [sorted(i) for i in items]}

            return work

        if found is None:
            found = annotate(docs, start, schema)
            continue
        both = annotate(found, start, schema, text="row.text")
        old, new = F.col("row.out"), F.col("out")
        found = both.select(
            F.col("row.row").alias("row"),
            F.struct(
                new["n_words"].alias("n_words"),
                _merged(old["spans"], new["spans"]).alias("spans"),
                F.array_union(old["items"], new["items"]).alias("items"),
            ).alias("out"),
        )
    hit = F.aggregate("out.spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.withColumn("out", F.col("out").withField("n_hit", hit))


def is_contaminated(found: Column) -> Column:
    """Whether matched words make up at least a twentieth of the document."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found, out = benchmark_hits(docs, read_table(spark, data_dir, "benchmark")), F.col("out")
    ids = F.array_join(F.array_sort(out["items"].cast("array<string>")), ",")
    return found.select(
        "row.doc_id",
        "out.n_words",
        "out.n_hit",
        F.size(out["items"]).cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        is_contaminated(out).alias("contaminated"),
    )
