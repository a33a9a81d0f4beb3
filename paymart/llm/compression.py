"""Classifying texts by how well each class's own texts compress them.

Every class gets a zstandard raw-content dictionary: a sample of its texts. A
text comes out smaller with the dictionary of its own class, so compressed
bytes per byte of text tell the classes apart. Texts are compressed in chunks,
since a long text would otherwise become its own dictionary.
"""

from __future__ import annotations

import numpy as np
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm.texts import annotate, read_table

DICTIONARY_TEXTS = 450  # rows of each class whose texts fill its dictionary
DICTIONARY_CHARS = 600  # taken from each of them, in pieces from all parts of the text
CALIBRATION_TEXTS = 1500  # further rows of each class that calibrate the quality score
CALIBRATION_CHARS = 3000
PIECE_CHARS = 150
CHUNK_BYTES = 1000
LEVEL = 3
NARROW_MARGIN = 0.01  # of the text's size
_LETTER = regex.compile(r"\p{L}")


class ClassSizes:
    """Compressed size of texts under each class's dictionary. Made inside a task: compressors cannot be sent."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.compress = []
        for content in dictionaries.values():
            samples = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            samples.precompute_compress(level=LEVEL)
            self.compress.append(zstandard.ZstdCompressor(dict_data=samples, write_content_size=False).compress)

    def __call__(self, text: bytes) -> list[float]:
        chunks = [text[i : i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES)]
        return [sum(len(compress(c)) for c in chunks) / max(1, len(text)) for compress in self.compress]


def in_held_out_fold(key: Column) -> Column:
    """Whether a row stays out of training: a third of all keys, by checksum. A null key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def spread(text: str, chars: int) -> str:
    """Pieces of ``text`` from its beginning to its end, evenly spaced, ``chars`` code points in all; or all of it."""
    if len(text) <= chars:
        return text
    pieces = chars // PIECE_CHARS
    return "\n".join(text[at : at + PIECE_CHARS] for at in (i * (len(text) - PIECE_CHARS) // (pieces - 1) for i in range(pieces)))


def sampled_texts(docs: DataFrame, labels: DataFrame, texts: int, chars: int) -> tuple[dict[str, int], dict[str, list[bytes]]]:
    """Rows of each label, and about ``texts`` texts of each in an order set by a hash.

    Of texts longer than ``chars``, evenly spaced pieces are taken, as :func:`spread` does.

    ``labels`` holds doc_id and label. Only chosen ids are broadcast and only
    their texts reach the driver, so both stay bounded at any table size.
    """
    known = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull())
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    if not counts:
        return {}, {}
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    shares = F.create_map(*[F.lit(x) for label, n in counts.items() for x in (label, min(1.0, texts / n))])
    chosen = known.withColumn("order", order).where(F.col("order") < F.element_at(shares, F.col("label"))).distinct()
    pieces, size = chars // PIECE_CHARS, F.length("text")
    spaced = F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), lambda i: F.substring("text", F.floor(i * (size - PIECE_CHARS) / (pieces - 1)).cast("int") + 1, F.lit(PIECE_CHARS)))
    part = F.when(size <= chars, F.col("text")).otherwise(F.array_join(spaced, "\n"))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(size > 0).select("label", "order", part.alias("text"))
    found: dict[str, list[bytes]] = {label: [] for label in sorted(counts)}
    for r in sorted(rows.collect()):
        found[r.label].append(r.text.encode())
    return counts, found


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Coefficients of a weighted, slightly damped logistic regression (Newton steps)."""
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        pull = x.T @ (weight * (y - p)) - 1e-3 * beta
        beta += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(beta)), pull)
    return beta


def _evidence(sizes: list[float], length: int) -> list[float]:
    """Size with the bad dictionary less that with the good one; short texts are judged apart."""
    short = 1 / (1 + length / 50)
    return [1.0, 10 * (sizes[0] - sizes[1]), short, 10 * short * (sizes[0] - sizes[1])]


class QualityModel:
    """Dictionaries of bad (0) and good (1) texts and the calibration of their size difference."""

    def __init__(self, counts: dict[str, int], texts: dict[str, list[bytes]], dictionary_texts: int = DICTIONARY_TEXTS):
        self.dictionaries, rows, y, weight = {}, [], [], []
        for label in ("0", "1"):
            own = texts.get(label, [])
            part = min(dictionary_texts, (len(own) + 1) // 2)
            cut = [spread(t.decode(), DICTIONARY_CHARS).encode() for t in own[:part]]
            self.dictionaries[label] = b"\n".join(cut) or b"no text"
        sizes = ClassSizes(self.dictionaries)
        for label in ("0", "1"):
            own = texts.get(label, [])
            rest = own[min(dictionary_texts, (len(own) + 1) // 2) :]
            rows += [_evidence(sizes(t), len(t)) for t in rest]
            y += [int(label)] * len(rest)
            weight += [counts.get(label, 0) / max(1, len(rest))] * len(rest)
        scale = np.array(weight) * (len(rows) / max(1e-9, sum(weight))) if rows else np.zeros(0)
        self.beta = _logistic(np.array(rows).reshape(-1, 4), np.array(y), scale)


def fit_quality(docs: DataFrame, labels: DataFrame, dictionary_texts: int = DICTIONARY_TEXTS, calibration_texts: int = CALIBRATION_TEXTS) -> QualityModel:
    """Learn from labelled documents outside the held-out fold; ``labels`` holds doc_id and quality (0 or 1).

    ``dictionary_texts`` and ``calibration_texts`` bound the rows of each class that
    are learned from, whatever the size of the table. Null and empty texts teach nothing.
    """
    keys = labels.where(~in_held_out_fold(F.col("doc_id"))).select("doc_id", F.col("quality").cast("string").alias("label"))
    return QualityModel(*sampled_texts(docs, keys, dictionary_texts + calibration_texts, CALIBRATION_CHARS), dictionary_texts)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``row`` and ``out.score``, the probability of good text. Null and empty texts get the score of no evidence."""

    def start():
        sizes, beta = ClassSizes(model.dictionaries), model.beta

        def work(texts):
            x = np.array([_evidence(sizes(t), len(t)) for t in texts]).reshape(-1, 4)
            return {"score": 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))}

        return work

    return annotate(docs, start, "score double")


def fit_languages(docs: DataFrame, dictionary_texts: int = DICTIONARY_TEXTS) -> dict[str, bytes]:
    """A dictionary of lower-cased texts for each language labelled outside the held-out fold.

    ``dictionary_texts`` bounds the rows of each language that are learned from.
    """
    keys = docs.where(~in_held_out_fold(F.col("doc_id"))).select("doc_id", F.col("lang").alias("label"))
    _, texts = sampled_texts(docs, keys, dictionary_texts, DICTIONARY_CHARS)
    return {lang: b"\n".join(t.decode().lower().encode() for t in own) or b"no text" for lang, own in texts.items()}


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``row`` and ``out``: lang_pred, score and rejected for every document.

    The language whose dictionary compresses the text best wins; a tie goes to
    the first by name. ``rejected`` marks wins by less than ``NARROW_MARGIN``
    of the text's size. Null texts and texts without a letter are ``und``,
    with score 0, and rejected; so is everything when no language was learned.
    """

    def start():
        sizes, names = ClassSizes(dictionaries), list(dictionaries)

        def work(texts):
            out = {"lang_pred": [], "score": [], "rejected": []}
            for t in texts:
                lower = t.decode().lower()
                lang, score, margin = "und", 0.0, 0.0
                if names and _LETTER.search(lower):
                    found = np.array(sizes(lower.encode()))
                    best = int(found.argmin())
                    lang, score = names[best], float(1 / np.exp((found[best] - found) * 40).sum())
                    margin = float(np.partition(found, 1)[1] - found[best]) if len(names) > 1 else 1.0
                for name, value in (("lang_pred", lang), ("score", score), ("rejected", margin < NARROW_MARGIN)):
                    out[name].append(value)
            return out

        return work

    return annotate(docs, start, "lang_pred string, score double, rejected boolean")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, read_table(spark, data_dir, "labels")))
    return scored.select(
        "row.doc_id",
        in_held_out_fold(F.col("row.doc_id")).alias("held_out"),
        "out.score",
        (F.col("out.score") >= 0.5).cast("int").alias("predicted"),
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_language(docs.select("doc_id", "text"), fit_languages(docs))
    return found.select("row.doc_id", in_held_out_fold(F.col("row.doc_id")).alias("held_out"), "out.*")
