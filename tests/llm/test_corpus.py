"""Each corpus operator against a brute-force version, on small built rows."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
import tiktoken

import corpus_pipeline
from paymart.llm import bpe, compression, contamination, fingerprints, lines, neardup, passages, suffixes, texts, warc

FILLER = " ".join(f"w{i * 7919 % 1000}" for i in range(150))
# Made-up rows: nulls, empty and very long texts, repeated rows and ids, shared passages.
ROWS = [
    (1, FILLER, "x"),
    (2, FILLER, "x"),
    (2, FILLER, "x"),
    (3, "new start " + FILLER + " new end", "y"),
    (4, None, None),
    (5, "", "y"),
    (6, "two words", "y"),
    (7, "a" * 30000 + " éß \U0001f600  tail\r\n", "z"),
    (None, "no id " + FILLER[:300], "z"),
    (9, "short\nline\n" + FILLER[:80] + "\nshort", "z"),
    (10, "other\n" + FILLER[:80] + "\nshort", "z"),
]
SCHEMA = "doc_id long, text string, row string"


@pytest.fixture(scope="module", params=["rows", "none"])
def case(request, spark):
    rows = ROWS if request.param == "rows" else []
    return spark.createDataFrame(rows, SCHEMA).repartition(3), rows


def test_encoding_matches_the_library(case):
    docs, rows = case
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = bpe.encode_texts(docs, ranks).select("row.doc_id", "out.*").collect()
    assert Counter((r.doc_id, tuple(r.ids)) for r in found) == Counter((i, tuple(library.encode_ordinary(t or ""))) for i, t, _ in rows)
    assert all(r.exact for r in found)


@pytest.mark.parametrize("pass_bytes", [1 << 20, 10])
def test_benchmark_hits(spark, case, monkeypatch, pass_bytes):
    docs, rows = case
    monkeypatch.setattr(contamination, "PASS_BYTES", pass_bytes)
    items = [(1, " ".join(FILLER.split()[10:30])), (2, "TWO words"), (3, None), (4, "never seen here"), (None, FILLER[:90])]
    found = contamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string")).select("row.doc_id", "out.*")
    want = Counter()
    for doc, text, _ in rows:
        words, hit, seen = contamination.words_of((text or "").encode()), set(), set()
        for item, phrase in items:
            own = contamination.words_of((phrase or "").encode())
            for k in range(max(1, len(own) - 12) if own else 0):
                window = own[k : k + 13]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        seen.add(item)
        want[doc, len(words), len(hit), tuple(sorted(seen - {None}))] += 1
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(sorted(r["items"]))) for r in found.collect()) == want


def test_repeated_passages(case):
    docs, rows = case
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t, _ in rows]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    want = Counter()
    for (doc, _, _), own in zip(rows, words, strict=True):
        gone = {k for i in range(len(own) - 34) if seen[tuple(own[i : i + 35])] > 1 for k in range(i, i + 35)}
        want[doc, len(own), " ".join(w for i, w in enumerate(own) if i not in gone)] += 1
    assert Counter((r.doc_id, r.n_words, r.kept) for r in passages.remove_repeated_passages(docs).collect()) == want


def test_earlier_copies(case):
    docs, rows = case
    data = [(suffixes.LAST if i is None else i, (t or "").encode()) for i, t, _ in rows]
    first: dict = {}
    for doc, text in data:
        for i in range(len(text) - 49):
            first[text[i : i + 50]] = min(doc, first.get(text[i : i + 50], doc))
    want = Counter()
    for (doc, _, _), (order, text) in zip(rows, data, strict=True):
        gone = {k for i in range(len(text) - 49) if first[text[i : i + 50]] < order for k in range(i, i + 50)}
        want[doc, bytes(c for i, c in enumerate(text) if i not in gone)] += 1
    assert Counter((r.doc_id, bytes(r.kept)) for r in suffixes.remove_earlier_copies(docs).collect()) == want


def test_repeated_lines_keep_other_columns(case):
    docs, rows = case
    found = {(r.row.doc_id, r.row.row): r.text for r in lines.remove_repeated_lines(docs).collect()}
    assert set(found) == {(i, x) for i, _, x in rows}
    if rows:
        assert found[9, "z"] == ROWS[9][1]
        assert found[10, "z"] == "other"  # the short last line goes with the long one before it


def test_repeated_lines_go_with_the_longest_run(spark):
    # Made-up texts: runs of 3 and 7 short lines, one line over the limit, random mixes of very short lines.
    menu = "Home\nNews\nShop\nHelp\nAbout\nLogin\nContacts"
    part = "a line of twenty-five byte\nten bytes.\nUnd das achberach."
    chance = random.Random(5)
    mixes = ["\n".join(chance.choice(["", "}", "ab", "word", "ten bytes.", "x" * 31]) for _ in range(60)) for _ in range(30)]
    rows = list(enumerate([f"{menu}\none", f"two\n{menu}", part, f"{part}\nend", "Home\nNews", *mixes, "\n" * 80, "\n" * 40]))
    places: dict = {}
    want = {}
    for doc, text in rows:
        own = [x + "\n" for x in text.split("\n")]
        gone: set = set()
        for i in range(len(own)):
            for j in range(i + 1, len(own) + 1):
                run = "".join(own[i:j])
                if places.setdefault(run, (doc, i)) < (doc, i) and len(run) >= lines.MIN_BYTES:
                    gone.update(range(i, j))
        want[doc] = len(gone), "".join(x for i, x in enumerate(own) if i not in gone)[:-1]
    assert want[1] == (7, "two") and want[3] == (3, "end") and want[4] == (0, "Home\nNews")
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert {r.row.doc_id: (r.n_removed, r.text) for r in found.collect()} == want


def test_near_duplicates(case):
    docs, rows = case
    found = Counter((r.doc_id, r.component_id, r.kept) for r in neardup.near_duplicates(docs).collect())
    same = {2: 1, 3: 1, 10: 9}  # 13 of 16 shingles are shared by the last two
    assert found == Counter((i, same.get(i, i), i not in same) for i, _, _ in rows)


def test_near_duplicates_with_one_id_are_told_apart(spark):
    other = " ".join(reversed(FILLER.split()))
    rows = [(1, FILLER), (2, FILLER + " end"), (2, "a text of its own"), (3, other), (3, other + " end"), (3, other.upper()), (4, other), (None, other), (5, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    third = [r for r in kept if r[0] == 3]
    assert len(third) == 1 and third[0] in rows
    assert Counter(r for r in kept if r[0] != 3) == Counter([rows[0], rows[2], *rows[7:]])


def test_fingerprints(case):
    docs, rows = case
    found = fingerprints.fingerprint_edits(docs).collect()
    order = sorted(((-1 if i is None else i, t or "") for i, t, _ in rows), key=lambda r: (-r[0], r[1]))
    want = Counter()
    for k, (doc, text) in enumerate(order):
        cut = len(text) // 3
        edited = text[: len(text) - cut] + order[(k + 1) % len(order)][1][:cut]
        want[None if doc < 0 else doc, len(text), hashlib.sha256(edited.encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in found) == want


def test_long_unrelated_texts_are_not_alike():
    printer, chance = fingerprints.Fingerprinter(), random.Random(3)
    one, two, both = ({chance.randbytes(6) for _ in range(400_000)} for _ in range(3))
    assert fingerprints.likeness(printer.of(one), printer.of(two)) < 0.05
    assert 0.35 < fingerprints.likeness(printer.of(one | both), printer.of(both)) < 0.65


def test_classifiers_learn_from_other_rows(spark):
    # Made-up texts: calm sentences are good, shouting is bad.
    rows = [(i, (" ".join(f"the {w}ing of a {w}" for w in FILLER.split()[i % 90 : i % 90 + 30])) if i % 2 else f"BUY {i} NOW!! " * 20, i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = compression.score_quality(docs, compression.fit_quality(docs.drop("quality"), docs.drop("text"))).select("row.quality", "out.score")
    assert all((r.score >= 0.5) == (r.quality == 1) for r in scored.collect())
    unsure = compression.identify_language(spark.createDataFrame([(1, None), (2, "12 !")], "doc_id long, text string"), {"en": b"the", "de": b"der"})
    assert [r.out.lang_pred for r in unsure.collect()] == ["und", "und"]


def test_archives_round_trip(spark, tmp_path):
    page = "<p>" + "long page é " * 9000
    rows = [(1, "u", page), (2, "u", page), (3, None, None), (4, "u", "small"), (5, "u", "small")]
    folder = f"file://{tmp_path}/warc"
    found = warc.read_archives(warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder), folder)
    got = {r.page_id: (r.record_type, r.refers_to, r.payload and r.payload.decode()) for r in found.collect()}
    assert got[1] == ("revisit", 2, None) and got[2] == ("response", None, page)
    assert got[4] == got[5] == ("response", None, "small") and got[3][0] == "response"


def test_columns_of_any_name_pass_through(spark):
    docs = spark.createDataFrame([("t", 1, 2)], "text string, out int, row int")
    found = texts.annotate(docs, lambda: lambda t: {"n": [len(x) for x in t]}, "n int").select("row.*", "out.n")
    assert found.collect() == [("t", 1, 2, 1)]
