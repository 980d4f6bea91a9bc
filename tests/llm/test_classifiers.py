"""Quality and toxicity scores: accuracy on documents whose labels the models did not see, and odd rows."""

import zlib

import pytest

from feedpulse.llm import queries
from feedpulse.llm.quality import fit_quality
from feedpulse.llm.toxicity import fit_toxicity


def ranking(rows):
    """The share of pairs of unlike labels that the scores put in the right order."""
    good, bad = ([s for s, y in rows if y == label] for label in (1, 0))
    return sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))


@pytest.mark.parametrize(("query", "column", "folds", "fold", "least"), [
    (queries.document_quality, "quality", 5, 0, 0.98),
    (queries.document_toxicity, "toxic", 4, 2, 0.95),
])
def test_held_out_accuracy(spark, data_root, query, column, folds, fold, least):
    path = f"{data_root}/sf0.1"
    found = {r.doc_id: r for r in query(spark, path).collect()}
    assert len(found) == spark.read.parquet(f"{path}/documents.parquet").count()
    labels = [(r.doc_id, r[column]) for r in spark.read.parquet(f"{path}/labels.parquet").collect()]
    for doc_id, r in found.items():
        assert r.held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
    held = [(found[k].score, y) for k, y in labels if found[k].held_out]
    assert ranking(held) > least
    assert sum((s >= 0.3) == (y == 1) for s, y in held) / len(held) > 0.95


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_odd_rows(spark, fit):
    texts = ["fine words in a row", "bad !!! *** bad", None, "", " \n", "fine " * 50000, "é", "fine words in a row"]
    documents = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, label string")
    schema = "doc_id long, label int, text string"
    for labels in ([], [(0, 1, "a")], [(0, 1, "a"), (1, 0, "b"), (2, None, None), (None, 1, ""), (0, 0, "a"), (3, 7, "")]):
        score = fit(documents, spark.createDataFrame(labels, schema))
        scores = [r[0] for r in documents.select(score("text")).collect()]
        assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores)
        assert scores[2] == scores[3] and scores[0] == scores[7]
        assert documents.limit(0).select(score("text")).count() == 0
    fit(documents.limit(0), spark.createDataFrame([], schema))
