"""Removal of line runs that an earlier place in the corpus already holds.

The corpus is one sequence of line ids. Prefix doubling names the run of 1, 2,
4, ... lines that starts at each line, so all suffixes with one name share that
many lines: they form an interval of the suffix array with at least that
longest common prefix. A round combines two names of the round before and
drops every suffix whose name occurs once, since no longer run of it repeats.
Names are hashes instead of sorted ranks: only the intervals are used, and
hashes need no global sort in each round.

A run counts when it holds at least ``MIN_BYTES`` bytes, so a short line
such as a bracket or a greeting goes only as part of a longer repeated run.
Every line of a repeated run that is long enough lies in a part of it that is
just long enough: one that would be too short without its last line, or without
its first. So only such parts are looked up. Two names of the largest
power of two that fits, one from each end, name a part of any length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paymart.llm.blocks import RollingHash, found_keys, is_in, map_blocks, pack_documents, with_repeated
from paymart.llm.texts import read_table

MIN_BYTES = 32  # line ends count, so a run of this many lines is always long enough
LAST = (1 << 63) - 1


def _line_runs(texts: list[bytes]) -> dict:
    """Names, lengths and room to the document's end of all lines of a block."""
    data = b"".join(t + b"\n" for t in texts)
    stops = np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1
    starts = np.concatenate([[0], stops[:-1]])
    ends = np.searchsorted(stops, np.cumsum([len(t) + 1 for t in texts]))
    counts = np.diff(ends, prepend=-1)
    return {"name": RollingHash(data)(starts, stops).view(np.int64), "bytes": (stops - starts).astype(np.int32), "counts": counts.astype(np.int32)}


def _joined(first: np.ndarray, second: np.ndarray, lines) -> np.ndarray:
    """Names of runs of ``lines`` lines that begin with one named run and end with another."""
    made = first.view(np.uint64) * np.uint64(0x9FB21C651E98DF25) + (second.view(np.uint64) ^ np.asarray(lines, np.uint64))
    made ^= made >> np.uint64(29)
    return made.view(np.int64)


def _just_long_enough(sizes: np.ndarray, counts: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and number of lines of the runs in one document that lose ``min_bytes`` without their last or first line."""
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    ends = np.repeat(np.cumsum(counts), counts)
    at = np.arange(len(sizes))
    stop = np.searchsorted(total, total[:-1] + min_bytes)
    start = np.searchsorted(total, total[1:] - min_bytes, side="right") - 1
    onward = stop <= ends
    back = (start >= ends - np.repeat(counts, counts)) & (stop[start] != at + 1)
    return np.concatenate([at[onward], start[back]]), np.concatenate([(stop - at)[onward], (at + 1 - start)[back]])


def remove_repeated_lines(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``row`` (all columns but text), ``text`` without later copies, n_lines and n_removed.

    A line is removed when it lies in a run of lines of one document, with
    ``min_bytes`` bytes or more, that also starts earlier: in a document with a
    smaller doc_id, or before it in the same one. Null ids come last; among rows with
    equal ids the order is arbitrary but one copy stays. A null text counts as empty,
    and an empty text is a single empty line.
    """
    blocks = pack_documents(docs, whole_rows=True)
    state_columns = "block long, ids array<long>, counts array<int>, name array<long>, bytes array<int>, live array<boolean>, start array<int>, lines array<int>, run array<long>"

    def first_round(rows):
        for block, _ in rows:
            runs = _line_runs(block.texts)
            made = {"block": block.number, "ids": block.ids, **runs, "live": np.ones(len(runs["name"]), bool), "start": [], "lines": [], "run": []}
            yield {k: [v] for k, v in made.items()}

    def each_row(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                yield batch.schema, row, {k: row[k].values.to_numpy(zero_copy_only=False) for k in ("counts", "name", "bytes", "live", "start", "lines", "run")}

    def owners(ids, counts):
        return np.repeat(np.array([LAST if i is None else i for i in ids], np.int64), counts)

    def live_names(batches):
        for _, row, own in each_row(batches):
            name, n = np.unique(own["name"][own["live"]], return_counts=True)
            values = (name, np.full(len(name), row["block"].as_py()), np.minimum(n, 2))
            yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in values], names=["key", "block", "n"])

    def doubled(step):
        def run(batches):
            for schema, row, own in each_row(batches):
                name, sizes, counts = own["name"], own["bytes"], own["counts"]
                live = own["live"] & is_in(name.view(np.uint64), found_keys(row))
                start, lines = _just_long_enough(sizes, counts, min_bytes)
                now = np.flatnonzero((lines >= step) & (lines < 2 * step))
                now = now[live[start[now]] & live[start[now] + lines[now] - step]]
                start, lines = start[now], lines[now]
                runs = _joined(name[start], name[start + lines - step], lines)
                # The run of twice the length: both halves repeat, in one document, and a part just long enough can hold it.
                at = np.arange(len(name))
                left = np.repeat(np.cumsum(counts), counts) - at
                later, last = (np.minimum(at + n, max(0, len(name) - 1)) for n in (step, 2 * step - 1))
                total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
                inner = total[last + 1] - total[:-1] - np.maximum(sizes, sizes[last])
                live = live & (left >= 2 * step) & live[later] & (inner < min_bytes)
                found = (np.concatenate([own[k], v]) for k, v in (("start", start), ("lines", lines), ("run", runs)))
                made = (row["block"].as_py(), row["ids"].as_py(), counts, _joined(name, name[later], 2 * step), sizes, live, *found)
                yield pa.RecordBatch.from_arrays([pa.array([v], schema.field(c).type) for c, v in zip(columns, made, strict=True)], names=columns)

        return run

    def offered(batches):
        for _, row, own in each_row(batches):
            run, place = own["run"], own["start"]
            doc = owners(row["ids"].as_py(), own["counts"])[place]
            order = np.lexsort((place, doc, run))
            run = run[order]
            first = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]])) if len(run) else order
            n = np.diff(np.append(first, len(run)))
            values = (run[first], np.full(len(first), row["block"].as_py()), doc[order][first], place[order][first], np.minimum(n, 2))
            yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in values], names=["run", "block", "doc", "place", "n"])

    state = map_blocks(blocks, first_round, state_columns).checkpoint()
    columns = state.columns
    step = 1
    while step <= min_bytes:
        names = state.mapInArrow(live_names, "key long, block long, n long")
        state = with_repeated(state, names).mapInArrow(doubled(step), state_columns).checkpoint()
        step *= 2

    same = Window.partitionBy("run")
    first = F.min(F.struct("doc", "block", "place")).over(same)
    repeated = state.mapInArrow(offered, "run long, block long, doc long, place long, n long").withColumn("total", F.sum("n").over(same)).withColumn("first", first).where("total > 1")
    found = repeated.groupBy("block").agg(F.collect_list(F.struct("run", "first.doc", F.col("first.block").alias("at"), "first.place")).alias("found"))

    def repeated_lines(block, row):
        """Which lines of a block lie in a run that also starts earlier."""
        counts, start, lines, run = (row[k].values.to_numpy() for k in ("counts", "start", "lines", "run"))
        edge = np.zeros(counts.sum() + 1, np.int64)
        if (firsts := row["found"].values) is not None and len(firsts):
            name, doc, at, place = (firsts.field(k).to_numpy() for k in range(4))
            order = np.argsort(name)
            hit = order[np.minimum(np.searchsorted(name, run, sorter=order), len(order) - 1)]
            here = (doc[hit] == owners(block.ids, counts)[start]) & (at[hit] == block.number) & (place[hit] == start)
            later = (name[hit] == run) & ~here
            np.add.at(edge, start[later], 1)
            np.add.at(edge, (start + lines)[later], -1)
        return np.cumsum(edge[:-1]) > 0

    rest = blocks.schema["rows"].dataType.elementType
    schema = StructType().add("row", rest).add("text", "string").add("n_lines", "long").add("n_removed", "long")

    def kept(rows):
        for block, row in rows:
            gone = repeated_lines(block, row)
            texts, lines, removed, at = [], [], [], 0
            for text in block.texts:
                own = text.split(b"\n")
                lost = gone[at : at + len(own)]
                at += len(own)
                lines.append(len(own))
                removed.append(int(lost.sum()))
                texts.append((b"\n".join(x for x, g in zip(own, lost.tolist(), strict=True) if not g) if removed[-1] else text).decode())
            yield {"row": row["rows"].values, "text": texts, "n_lines": lines, "n_removed": removed}

    runs = state.select("block", "counts", "start", "lines", "run").join(found, "block", "left")
    return map_blocks(blocks.join(runs, "block"), kept, schema)


def line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document that an earlier place already holds, and the text without them."""
    found = remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_lines", "n_removed", "text")
