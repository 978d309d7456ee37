"""Text quality by regularized quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics.  Both classes of the
labeled texts are modeled as Gaussians with their own covariance, shrunk toward a
diagonal one, and a text's score comes from the difference of the two log
densities: the Mahalanobis distances, taken through Cholesky factors that are
computed once per class, and the determinants.

Fitting needs only the sums of each class, which Spark adds up over all labeled
rows; the driver holds two small matrices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.storage import keep, rows_with
from basketry.llm.words import NOT_SPACE, hashed_windows, hashed_words, slices, text_bytes
from basketry.sources.tables import read_table

THRESHOLD = 0.3
SHRINKAGE = 0.1
# Log-density differences are divided by this; statistics of one text are not independent.
TEMPERATURE = 4.0

# Characters counted per text, beside its words.
COUNTED = {"symbols": "#*$%&|<>", "exclamations": "!", "stops": ".?", "commas": ",;:", "lines": "\n",
           "digits": "0123456789", "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
STATISTICS = ["words", "word_length", "word_spread", "distinct_words", "repeated_pairs", *COUNTED]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text; zeros for a text without words."""
    words = hashed_words(texts, NOT_SPACE)
    raw, offsets = text_bytes(texts)
    rows, n = len(texts), words.counts()
    per_word = 1.0 / np.maximum(n, 1)
    row = np.repeat(np.arange(rows), n)
    length = (words.ends - words.starts).astype(float)
    mean = np.bincount(row, length, rows) * per_word
    spread = np.sqrt(np.maximum(np.bincount(row, length**2, rows) * per_word - mean**2, 0))

    def distinct(hashes: np.ndarray, own: np.ndarray) -> np.ndarray:
        order = np.lexsort((hashes, own))
        hashes, own = hashes[order], own[order]
        new = np.ones(len(own), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (own[1:] != own[:-1])
        return np.bincount(own[new], minlength=rows)

    pairs = hashed_windows(words.hashes, 2)
    same = row[1:] == row[:-1]
    number = np.maximum(n - 1, 1)
    repeated = 1 - distinct(pairs[same], row[1:][same]) / number
    columns = [np.log1p(n), np.log1p(mean), np.log1p(spread), distinct(words.hashes, row) * per_word,
               np.sqrt(np.where(n > 1, repeated, 0))]
    for characters in COUNTED.values():
        wanted = np.zeros(256, bool)
        wanted[list(characters.encode())] = True
        total = np.concatenate(([0], np.cumsum(wanted[raw])))
        columns.append(np.sqrt((total[offsets[1:]] - total[offsets[:-1]]) * per_word))
    return np.where(n[:, None] > 0, np.stack(columns, axis=1), 0.0)


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            found = text_statistics(part.column("text"))
            ends = np.arange(part.num_rows + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(ends, found.ravel())], ["doc_id", "statistics"]
            )


@dataclass
class QuadraticDiscriminant:
    """Log prior, mean and inverse Cholesky factor of classes 0 and 1."""

    log_priors: list[float]
    means: list[np.ndarray]
    factors: list[np.ndarray]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Likelihood of class 1, from 0 to 1."""
        density = []
        for log_prior, mean, factor in zip(self.log_priors, self.means, self.factors):
            distance = (((rows - mean) @ factor.T) ** 2).sum(axis=1)
            density.append(log_prior - distance / 2 + np.log(np.diag(factor)).sum())
        return 1 / (1 + np.exp(np.clip((density[0] - density[1]) / TEMPERATURE, -500, 500)))


def fit_discriminant(labeled: DataFrame) -> QuadraticDiscriminant | None:
    """Fit on rows of ``statistics`` and ``label``, 0 or 1; None if not both occur."""
    size = len(STATISTICS)
    upper = [(i, j) for i in range(size) for j in range(i, size)]
    x = [F.col("statistics")[i] for i in range(size)]
    sums = {
        row["label"]: row
        for row in labeled.groupBy("label").agg(
            F.count("*").alias("n"), F.array(*map(F.sum, x)).alias("first"),
            F.array(*(F.sum(x[i] * x[j]) for i, j in upper)).alias("second"),
        ).collect()
    }
    if set(sums) != {0, 1}:
        return None
    total = sum(row["n"] for row in sums.values())
    priors, means, covariances = [], [], []
    for label in (0, 1):
        n, mean = sums[label]["n"], np.array(sums[label]["first"]) / sums[label]["n"]
        second = np.zeros((size, size))
        for (i, j), value in zip(upper, sums[label]["second"]):
            second[i, j] = second[j, i] = value / n
        priors.append(float(np.log(n / total)))
        means.append(mean)
        covariances.append(second - np.outer(mean, mean))
    pooled = np.diag(sum(covariances)) / 2
    factors = []
    for covariance in covariances:
        shrunk = (1 - SHRINKAGE) * covariance + SHRINKAGE * np.diag(pooled) + 1e-6 * np.eye(size)
        factors.append(np.linalg.inv(np.linalg.cholesky(shrunk)))
    return QuadraticDiscriminant(priors, means, factors)


def fold(doc_id: str | Column) -> Column:
    """Fold 0 to 4 of a document, from its id alone."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score each text, having learned from the labels outside fold 0.

    Returns ``doc_id, held_out, score, predicted`` for each input row; a higher
    score means that label 1 is likelier, and 0.3 or more predicts it.  Null,
    empty and wordless texts get a score too.  A null id is held out.  Labels
    that are null are left out, repeated ones count as often as they occur.
    Without labels of both classes nothing can be learned, and every score is 0.5.
    Only ``text`` decides a score.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = keep(texts.mapInArrow(_statistics, "doc_id long, statistics array<double>"))
    known = labels.filter("quality in (0, 1)").select("doc_id", F.col("quality").alias("label"))
    model = fit_discriminant(found.join(known, "doc_id").filter(fold("doc_id") != 0))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("statistics").flatten().to_numpy().reshape(batch.num_rows, len(STATISTICS))
            found = model.scores(rows) if model else np.full(len(rows), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return found.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", F.coalesce(fold("doc_id") == 0, F.lit(True)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def without_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier doesn't reject."""
    return rows_with(docs, quality_scores(docs, labels).filter("predicted = 0"), keep_them=False)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents of a data folder."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
