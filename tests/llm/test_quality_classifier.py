import numpy as np
import pytest

from apiary.llm.quality_classifier import STATISTICS, Discriminant, document_scores, document_statistics, fit, held_out, scored_documents, text_statistics


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scores = document_scores(spark, folder)
    assert scores.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert scores.where("score is null or not score between 0 and 1 or predicted <> int(score >= 0.7)").count() == 0
    rows = scores.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows) > 50


def test_sums_give_the_densities_of_the_definition(spark):
    draw = np.random.default_rng(1)
    texts = [(i, " ".join("".join(draw.choice(list("abcde.A1#\n"), size=draw.integers(1, 9 - 4 * (i % 3 == 0)))) for _ in range(draw.integers(5, 60)))) for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    rows = document_statistics(docs).selectExpr("x", "int(doc_id % 3 = 0) label", "doc_id")
    model = fit(rows, 0.3, 0.2)
    x = text_statistics([t.encode() for _, t in texts])
    label = np.arange(300) % 3 == 0
    classes = [x[~label], x[label]]
    covariance = [np.cov(c.T, bias=True) for c in classes]
    pooled = sum(len(c) * v for c, v in zip(classes, covariance)) / 300
    pooled = 0.8 * pooled + 0.2 * np.diag(np.diag(pooled) + 1e-6)
    density = []
    for c, v in zip(classes, covariance):
        v, far = 0.7 * v + 0.3 * pooled, x - c.mean(0)
        density.append(len(c) / 300 * np.exp(-np.einsum("ij,jk,ik->i", far, np.linalg.inv(v), far) / 2) / np.sqrt(np.linalg.det(v)))
    assert np.allclose(model.score(x), density[1] / (density[0] + density[1]), atol=1e-6)
    assert isinstance(model, Discriminant) and x.shape[1] == len(STATISTICS)


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1, "x"), (2, 1, "x"), (4, 0, "x"), (5, 0, "x"), (5, 0, "x"), (7, None, "x"), (99, 0, "x"), (None, 1, "x")], "doc_id long, label int, text string")
    rows = scored_documents(odd_docs, labels).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    score = {r.doc_id: r.score for r in rows}
    assert score[3] == score[4] < 0.5 < score[1]
    assert scored_documents(no_docs, labels).collect() == []
    with pytest.raises(ValueError):
        scored_documents(odd_docs, labels.where("label = 1")).collect()
