"""Grouping the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Near words share everything before and after a short window of
letters, so words are grouped by what surrounds each window. Within a group the
windows form a sorted list. For each word the list is scanned with an edit
matrix of three cells a row: rows of the prefix shared with the entry before are
reused, and a range of entries whose shared prefix is already more than one edit
away is skipped.

A pair meets in the window that holds its first difference and is counted
there only. At most 59**3 + 59**2 words of up to 24 Latin letters can share a
group, whatever the corpus, so no group needs splitting.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.groups import group_starts, whole_groups
from paymart.session import checkpoint_dir

WORD = "[A-Za-z\\u00C0-\\u00FF]+"
MIN_LETTERS = 6
MIN_COUNT = 5
TIMES_AS_FREQUENT = 5
WINDOW_LETTERS = 3
MOST_WINDOWS = 8  # longer words get wider windows instead of more
_AFTER_ALL = chr(0x10FFFF)
_FAR = 2  # stands for every distance above one


def corpus_words(docs: DataFrame) -> DataFrame:
    """doc_id and word for every run of Latin letters, with only A-Z lower-cased. Null texts have none."""
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))).alias("word"))


def _next_row(row: tuple[int, int, int], word: str, letter: str, depth: int) -> tuple[int, int, int]:
    """Distances of an entry's first ``depth`` + 1 letters to prefixes of ``word`` one shorter, equal and one longer."""
    less, same, more = row
    size = len(word)
    shorter = min(same + 1, less + (word[depth - 1] != letter)) if depth and depth <= size else same + 1 if depth <= size else _FAR
    equal = min(same + (word[depth] != letter), more + 1, shorter + 1) if depth < size else _FAR
    longer = min(more + (word[depth + 1] != letter), equal + 1) if depth + 1 < size else _FAR
    return shorter, equal, longer


def one_edit_apart(entries: list[str]) -> Iterator[tuple[int, int]]:
    """Positions of the pairs of a sorted list that are exactly one edit apart, smaller position first."""
    shared = [0] * len(entries)
    for k in range(1, len(entries)):
        one, two = entries[k - 1], entries[k]
        while shared[k] < len(one) and shared[k] < len(two) and one[shared[k]] == two[shared[k]]:
            shared[k] += 1
    for i, word in enumerate(entries):
        rows = [(_FAR, 0, 1 if word else _FAR)]
        k, valid = i + 1, 0
        while k < len(entries):
            entry = entries[k]
            del rows[valid + 1 :]
            while len(rows) <= len(entry) and min(rows[-1]) <= 1:
                rows.append(_next_row(rows[-1], word, entry[len(rows) - 1], len(rows) - 1))
            depth = len(rows) - 1
            if min(rows[-1]) > 1:  # so is everything that begins with these letters
                k = bisect_right(entries, entry[:depth] + _AFTER_ALL, k)
                valid = min(depth - 1, shared[k]) if k < len(entries) else 0
                continue
            if -1 <= len(word) - len(entry) <= 1 and rows[-1][len(word) - len(entry) + 1] == 1:
                yield i, k
            k += 1
            valid = min(depth, shared[k]) if k < len(entries) else 0


def _scan_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the words of each group: how many near words it shows, and the most frequent of them."""
    for table in whole_groups(batches, "surroundings"):
        starts = [*group_starts(table["surroundings"].combine_chunks()).tolist(), len(table)]
        middles, words, counts, ends, longer = (table[c].to_pylist() for c in ("middle", "word", "n", "window_end", "longer"))
        found: list[tuple[str, int, int, str]] = []
        for start, stop in zip(starts[:-1], starts[1:], strict=True):
            if stop - start < 2:
                continue
            near: dict[int, list] = {}
            for i, j in one_edit_apart(middles[start:stop]):
                i, j = i + start, j + start
                one, two = words[i], words[j]
                # Two words below the group's length meet in a group of their own; so do words that first differ later.
                if max(len(one), len(two)) < longer[i] or one[: ends[i]] == two[: ends[i]]:
                    continue
                for own, other in ((i, j), (j, i)):
                    best = near.setdefault(own, [0, (1, "")])
                    best[0] += 1
                    best[1] = min(best[1], (-counts[other], words[other]))
            found += [(words[k], n, -less, form) for k, (n, (less, form)) in near.items()]
        columns = list(zip(*found, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)], names=["word", "n_near", "form_n", "form"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """word, n_near and the most frequent near word (form, form_n) of the words that have one.

    ``vocabulary`` holds distinct words and their counts (word, n). Of equally
    frequent near words, the first in code-point order is the form.
    """
    size = F.length("word")
    width = F.greatest(F.lit(WINDOW_LETTERS), F.ceil(F.col("longer") / MOST_WINDOWS)).cast("int")
    after = F.col("longer") - F.col("window_end")  # letters behind the window
    windows = (
        vocabulary.where(size > 0)
        .select("word", "n", F.explode(F.array(size, size + 1)).alias("longer"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("longer") - 1, width)).alias("begin"), width.alias("width"))
        .withColumn("window_end", F.least(F.col("begin") + F.col("width"), F.col("longer")))
        .select(
            F.concat_ws(".", "longer", "begin", F.concat(F.substring("word", F.lit(1), F.col("begin")), F.substring("word", size - after + 1, after))).alias("surroundings"),
            F.substring("word", F.col("begin") + 1, size - after - F.col("begin")).alias("middle"),
            "word", "n", "window_end", "longer",
        )
    )
    dealt = windows.repartition("surroundings").sortWithinPartitions("surroundings", "middle")
    shown = dealt.mapInArrow(_scan_groups, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return shown.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root: the end of each chain of forms (word, form). Chains must not be circular.

    Every round doubles the steps that a root has taken, so rounds grow with the
    logarithm of the longest chain.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("via"), F.col("root").alias("beyond"))
        stepped = roots.join(further, roots["root"] == further["via"], "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")).checkpoint()
        roots = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """word, form, root, n, n_near and form_n for the words of a corpus.

    ``words`` holds one row per occurrence (word). Only words of at least
    ``min_letters`` code points and ``min_count`` occurrences take part. A word's
    form is its most frequent near word, if that is ``TIMES_AS_FREQUENT`` times as
    frequent as the word or more; otherwise form and form_n are null. Forms are
    followed to the last one, the root; a word without a form is its own root.
    Null and empty words are left out; an empty table gives no rows.
    """
    checkpoint_dir(words.sparkSession)
    vocabulary = words.where(F.length("word") >= max(1, min_letters)).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count).checkpoint()
    near = vocabulary.join(near_words(vocabulary), "word", "left")
    accepted = F.col("form_n") >= TIMES_AS_FREQUENT * F.col("n")
    found = near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(accepted, F.col("form")).alias("form"), F.when(accepted, F.col("form_n")).alias("form_n")).checkpoint()
    rooted = found.join(last_forms(found.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
