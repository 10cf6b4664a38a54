"""Document quality by quadratic discriminant analysis with regularised covariances.

Each text becomes a few statistics of its characters and words, none of which depends on its
language.  Counts enter as log-odds, which makes them roughly normal for both classes.  Spark
sums these statistics, and their products, over all labelled documents; the means and the
covariance of each class follow from the sums, so nothing is sampled and training needs no
second pass.  A class covariance is shrunk towards the covariance that both classes share,
and that towards its diagonal, so that rare kinds of documents cannot make it singular.

A score is the probability of label 1: the difference of both log-densities (from Mahalanobis
distances, with Cholesky factors computed once) and of the classes' frequencies, through the
logistic function.  Texts are read once; only their statistics are stored.

Defined results: NULL and empty texts have the statistics of no words and get the score of
such a text; rows without a label are scored and not learned from; a repeated document or
label counts each time; extra columns are ignored; an empty table gives no rows.  Labels of
one class only, or none, are an error, unless there are no documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apiary.llm.storage import stored
from apiary.sources.tables import read_table

#: Kinds of characters that are counted, as ASCII characters; all bytes above 127 are letters.
KINDS = {
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": "0123456789",
    "stop": ".,;:?",
    "symbol": "!\"#$%&'()*+-/<=>@[\\]^_`{|}~",
    "line": "\n",
}
STATISTICS = (*KINDS, "words", "word_length", "different", "most_frequent", "repeats", "short")
CLASS_SHRINKAGE = 0.5
DIAGONAL_SHRINKAGE = 0.1
MIN_SCORE = 0.7
SHORT = 3


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """A row of ``STATISTICS`` for each text in UTF-8."""
    kind = np.zeros((256, len(KINDS)))
    for k, characters in enumerate(KINDS.values()):
        kind[list(characters.encode()), k] = 1
    counts = np.array([np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]).reshape(-1, 256) @ kind
    rows = []
    for text in texts:
        words = text.split()
        n, seen = len(words), {}
        for w in words:
            seen[w] = seen.get(w, 0) + 1
        repeats = sum(map(bytes.__eq__, words, words[1:]))
        rows.append((len(text), n, len(seen), max(seen.values(), default=0), repeats, sum(len(w) <= SHORT for w in words)))
    size, n, different, most, repeats, short = np.array(rows, float).reshape(-1, 6).T
    odds = lambda part, whole: np.log((part + 0.5) / (whole - part + 0.5))
    return np.column_stack([
        odds(counts, size[:, None]), np.log1p(n), np.log1p(size / np.maximum(n, 1)),
        np.log1p(different) / np.log(n + 2), odds(most, n), odds(repeats, n), odds(short, n)])


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, x): the statistics of every document (doc_id, text)."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(text_statistics(texts)), pa.list_(pa.float64()))], ["doc_id", "x"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measured, f"doc_id {kind}, x array<double>")


@dataclass
class Discriminant:
    """Frequency, mean and inverse Cholesky factor of the covariance of classes 0 and 1."""

    share: np.ndarray
    mean: np.ndarray
    inverse: np.ndarray
    log_volume: np.ndarray

    @classmethod
    def from_sums(cls, count: np.ndarray, total: np.ndarray, products: np.ndarray, class_shrinkage: float, diagonal_shrinkage: float) -> Discriminant:
        """From each class's number of rows, sums of statistics and sums of their products."""
        mean = total / count[:, None]
        scatter = products - count[:, None, None] * mean[:, :, None] * mean[:, None, :]
        pooled = scatter.sum(0) / count.sum()
        diagonal = np.diag(np.diag(pooled) + 1e-6)
        pooled = (1 - diagonal_shrinkage) * pooled + diagonal_shrinkage * diagonal
        covariance = (1 - class_shrinkage) * scatter / count[:, None, None] + class_shrinkage * pooled
        factor = np.linalg.cholesky(covariance)
        return cls(count / count.sum(), mean, np.linalg.inv(factor), np.log(np.diagonal(factor, axis1=1, axis2=2)).sum(1))

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of statistics."""
        distance = [(((x - self.mean[k]) @ self.inverse[k].T) ** 2).sum(1) for k in (0, 1)]
        log_density = [np.log(self.share[k]) - self.log_volume[k] - distance[k] / 2 for k in (0, 1)]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -700, 700)))


def fit(rows: DataFrame, class_shrinkage: float = CLASS_SHRINKAGE, diagonal_shrinkage: float = DIAGONAL_SHRINKAGE) -> Discriminant:
    """Learn from rows of (x, label) with labels 0 and 1; Spark adds up sums of a fixed size."""
    size = len(STATISTICS)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 1 + size + size * size))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            for k in (0, 1):
                some = x[batch.column(1).to_numpy(zero_copy_only=False) == k]
                sums[k] += np.concatenate([[len(some)], some.sum(0), (some.T @ some).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([0, 1], pa.int32()), pa.array(list(sums), pa.list_(pa.float64()))], ["label", "sums"])

    rows = rows.where("label is not null").select("x", F.col("label").cast("int").alias("label"))
    places = rows.mapInArrow(added, "label int, sums array<double>").select("label", F.posexplode("sums"))
    sums = np.zeros((2, 1 + size + size * size))
    for label, place, value in places.groupBy("label", "pos").agg(F.sum("col")).collect():
        sums[label, place] = value
    if not sums[:, 0].all():
        raise ValueError("both labels 0 and 1 are needed to learn from")
    return Discriminant.from_sums(sums[:, 0], sums[:, 1 : 1 + size], sums[:, 1 + size :].reshape(2, size, size), class_shrinkage, diagonal_shrinkage)


def scored_documents(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """One row per document (doc_id, text): doc_id, score and predicted (1 from ``min_score`` on).

    ``labels`` (doc_id, label) are what is learned from.
    """
    measured = stored(document_statistics(docs), "text-statistics")
    kind = docs.schema["doc_id"].dataType.simpleString()
    if measured.isEmpty():
        return measured.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    model = fit(measured.join(labels.select("doc_id", "label"), "doc_id"))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], ["doc_id", "score"])

    scores = measured.mapInArrow(judged, f"doc_id {kind}, score double")
    return scores.select("doc_id", "score", (F.col("score") >= min_score).cast("int").alias("predicted"))


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, which is never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labels."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    scores = scored_documents(read_table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
