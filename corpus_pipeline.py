"""Prepares a corpus for training: from raw documents to token ids.

Each stage gets the documents that the one before it kept and returns a table
with the same columns; the last one returns token ids. ``run`` stores every
stage's result as Parquet, so a stage that fails can be repeated on its own.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm.bpe import encode_texts, read_ranks
from paymart.llm.compression import fit_quality, score_quality
from paymart.llm.contamination import benchmark_hits, is_contaminated
from paymart.llm.lines import remove_repeated_lines
from paymart.llm.neardup import near_duplicates, text_hash
from paymart.llm.texts import read_table
from paymart.session import checkpoint_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality model finds more likely bad than good.

    Null and empty texts get the score of no evidence, which depends on the labels.
    """
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).where("out.score >= 0.5").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deletes later copies of line runs; every document stays, though perhaps with an empty text."""
    found = remove_repeated_lines(docs).select("row.*", "text")
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near copies, and one of repeated rows.

    Texts that share a doc_id are documents of their own: only those that are near copies go.
    """
    copies = near_duplicates(docs).where("not kept").select("doc_id", "text_hash").distinct().alias("copy")
    same = (F.col("own.doc_id") == F.col("copy.doc_id")) & (text_hash("own.text") == F.col("copy.text_hash"))
    return docs.alias("own").join(copies, same, "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which benchmark passages make up a twentieth or more. Null and empty texts stay."""
    found = benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(~is_contaminated(F.col("out"))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again. Null and empty texts have none."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return encode_texts(docs.select("doc_id", "text"), ranks).select("row.doc_id", F.size("out.ids").cast("long").alias("n_tokens"), "out.*")


STAGES = [
    ("quality", keep_good_quality),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; results lie in a new folder of the checkpoint directory."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
