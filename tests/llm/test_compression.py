"""The classifiers on documents that they didn't learn from."""

import pytest
from pyspark.sql import functions as F

from paymart.llm import compression
from paymart.llm.texts import read_table

# Made-up sentences in two languages, and shouting as the bad quality.
WORDS = {"en": "the house and a garden with old trees near water".split(), "de": "das haus und ein garten mit alten baum am wasser".split()}


def sentence(words, i):
    return " ".join(words[(i * k + k) % len(words)] for k in range(1, 30))


def test_pieces_come_from_all_parts_of_a_text(spark):
    text = "".join(chr(97 + i % 26) + str(i) for i in range(3000))
    found = compression.spread(text, 600)
    assert found.startswith(text[:150]) and found.endswith(text[-150:]) and len(found) == 603
    docs = spark.createDataFrame([(1, text), (2, "short"), (3, ""), (4, None)], "doc_id long, text string")
    labels = docs.select("doc_id", F.lit("x").alias("label"))
    assert sorted(compression.sampled_texts(docs, labels, 10, 600)[1]["x"]) == sorted([found.encode(), b"short"])


def test_quality_of_held_out_rows(spark):
    rows = [(i, sentence(WORDS["en"], i) if i % 2 else f"BUY {i} NOW!! " * 20, i % 2, "x", 1.0) for i in range(600)]
    rows += [(600, None, 1, "x", 1.0), (601, "", 0, "x", 1.0), (602, sentence(WORDS["en"], 7) + " " + "tree " * 50_000, 1, "x", 1.0), rows[3], rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, label string, order double").repartition(3)
    model = compression.fit_quality(docs.drop("quality"), docs.select("doc_id", "quality"))
    scored = compression.score_quality(docs, model).select("row.*", "out.score", compression.in_held_out_fold(F.col("row.doc_id")).alias("held_out")).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    judged = [(r.score >= 0.5) == (r.quality == 1) for r in scored if r.held_out and r.text]
    assert len(judged) > 150 and sum(judged) > 0.95 * len(judged)
    assert len({r.score for r in scored if r.doc_id == 3}) == 1 and len({r.score for r in scored if not r.text}) == 1


def test_language_of_held_out_rows(spark):
    rows = [(i, sentence(WORDS[lang], i), lang) for i in range(300) for lang in [("en", "de")[i % 2]]]
    odd = [(900, "² ½ Ⅷ 12 !", None), (901, None, "en"), (902, "", None), (903, "x", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, label string").withColumn("lang", F.col("label")).repartition(3)
    found = {r.row.doc_id: (r.row.lang, r.out, r.held_out) for r in compression.identify_language(docs, compression.fit_languages(docs)).withColumn("held_out", compression.in_held_out_fold(F.col("row.doc_id"))).collect()}
    judged = [lang == out.lang_pred for i, (lang, out, held_out) in found.items() if held_out and i < 900]
    assert len(judged) > 60 and all(judged)
    assert all(found[i][1].lang_pred == "und" and found[i][1].score == 0 and found[i][1].rejected for i in (900, 901, 902))
    same = compression.identify_language(docs.where("doc_id = 1"), {"a": b"the same", "b": b"the same"}).first().out
    assert same.lang_pred == "a" and same.rejected and same.score == pytest.approx(0.5)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    model = compression.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert 0 <= compression.score_quality(docs, model).first().out.score <= 1
    assert compression.identify_language(docs, compression.fit_languages(docs)).first().out.lang_pred == "und"
    assert compression.score_quality(docs.limit(0), model).collect() == []


def test_accuracy_on_the_stored_corpus(spark, sf01):
    docs = read_table(spark, sf01, "documents").select("doc_id", "lang")
    languages = compression.language_report(spark, sf01).join(docs, "doc_id").where("held_out and lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in languages) > 0.9 * len(languages)
    labels = read_table(spark, sf01, "labels")
    scored = compression.quality_scores(spark, sf01).join(labels, "doc_id").where("held_out and quality is not null").collect()
    good, bad = ([r.score for r in scored if r.quality == q] for q in (1, 0))
    ranked = sum((g > b) + 0.5 * (g == b) for g in good for b in bad)
    assert ranked > 0.75 * len(good) * len(bad)
