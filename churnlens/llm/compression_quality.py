"""Score text quality by how well two trained dictionaries compress a text.

A dictionary built from good texts shortens good texts more, one built from bad texts shortens bad
ones more.  The difference in compressed size per byte of text, with the compressed size itself
(repeated junk shrinks under either dictionary), is calibrated to a probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.batches import annotate
from churnlens.llm.words import encoded

# Labelled texts of each class that a fit reads at most, taken in the order of a hash of the id.
SAMPLE_PER_CLASS = 1500
DICTIONARY_BYTES = 110 * 1024
# Texts are compressed in pieces of this size, so that a long text's own history doesn't
# outweigh the dictionaries.
PIECE_BYTES = 512
LEVEL = 3
# Score at and above which a text counts as good.
GOOD_SCORE = 0.3


def _pieces(text: str | None) -> list[bytes]:
    data = encoded(text or "")
    return [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def _dictionary(texts: list[str]) -> bytes:
    """A zstandard dictionary of what the texts share; their plain start if they are too few."""
    pieces = [p for t in texts for p in _pieces(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, k=64, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(pieces)[:DICTIONARY_BYTES].ljust(8, b"\n")


@dataclass(frozen=True)
class CompressionModel:
    """Two dictionaries, and weights for the size difference, the size and a constant."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        found = []
        for data in (self.good, self.bad):
            words = zstandard.ZstdCompressionDict(data)
            words.precompute_compress(level=LEVEL)
            found.append(zstandard.ZstdCompressor(
                dict_data=words, write_checksum=False, write_content_size=False,
                write_dict_id=False))
        return found

    def sizes(self, text: str | None) -> tuple[float, float]:
        """Compressed bytes per byte of text: those the bad dictionary takes beyond the good one,
        and those of the good one.  Both are 0 for an empty or null text."""
        pieces = _pieces(text)
        if not pieces:
            return 0.0, 0.0
        good, bad = (sum(len(c.compress(p)) for p in pieces) for c in self._compressors)
        length = sum(map(len, pieces))
        return (bad - good) / length, good / length

    def score(self, text: str | None) -> float:
        """Probability that the text is good."""
        difference, size = self.sizes(text)
        a, b, c = self.weights
        return float(1 / (1 + np.exp(-np.clip(a * difference + b * size + c, -40, 40))))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights of a lightly damped logistic fit by Newton's method, the constant last."""
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    design = np.column_stack([(x - centre) / scale, np.ones(len(x))])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -40, 40)))
        gradient = design.T @ (y - p) - 0.01 * weights
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    slopes = weights[:-1] / scale
    return (*map(float, slopes), float(weights[-1] - slopes @ centre))


def fit_compression_model(good: list[str], bad: list[str]) -> CompressionModel:
    """Build dictionaries from half of the labelled texts and calibrate on the other half.

    With no text to calibrate on, every text scores one half.
    """
    model = CompressionModel(_dictionary(good[::2]), _dictionary(bad[::2]))
    held = [(t, 1.0) for t in good[1::2]] + [(t, 0.0) for t in bad[1::2]]
    if not held:
        return model
    x = np.array([model.sizes(t) for t, _ in held])
    return CompressionModel(model.good, model.bad, _logistic(x, np.array([y for _, y in held])))


def held_out(doc_id: str = "doc_id"):
    """A fixed fifth of the documents, which no model learns from; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame,
                  sample: int = SAMPLE_PER_CLASS) -> CompressionModel:
    """Fit a model on at most ``sample`` labelled texts of each class, outside the held-out fifth."""
    known = labels.where(~held_out()).select("doc_id", "quality")
    chosen = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(sample) for q in (1, 0)]
    rows = (docs.select("doc_id", "text").where("text <> ''")
            .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "text").select("quality", "text").collect())
    return fit_compression_model([r.text for r in rows if r.quality == 1],
                                 [r.text for r in rows if r.quality == 0])


def score_quality(docs: DataFrame, model: CompressionModel,
                  keep: list[str] | None = None) -> DataFrame:
    """``document`` (the columns ``keep``) and its ``score`` from 0 to 1, higher for better text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(docs, "score double",
                    lambda: lambda texts: [[shared.value.score(t) for t in texts]], keep=keep)


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learnt from the labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model, keep=["doc_id"]).select(
        "document.doc_id", held_out("document.doc_id").alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
