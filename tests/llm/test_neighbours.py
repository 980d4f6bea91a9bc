"""Nearest vectors, against brute force."""

import numpy as np

from feedpulse.llm import queries
from feedpulse.llm.neighbours import nearest


def brute(vectors, asked, k):
    ids = np.array(sorted(vectors))
    data = np.array([vectors[i] for i in ids], float)
    result = {}
    for query, vector in asked.items():
        scores = (data * np.array(vector, float)).sum(axis=1)
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != query][:k]
        result[query] = [(int(ids[j]), scores[j]) for j in order]
    return result


def found(frame):
    result = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r["rank"])):
        result.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert len(result[r.query_id]) == r["rank"]
    return result


def test_recall_on_shared_tables(spark, data_root):
    for size in ("odd", "sf0.1"):
        path = f"{data_root}/{size}"
        rows = spark.read.parquet(f"{path}/embeddings.parquet").collect()
        good = {r.vec_id: r.embedding for r in rows if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)}
        expected = brute(good, {i: v for i, v in good.items() if i % 20 == 0}, 20)
        result = found(queries.nearest_vectors(spark, path))
        assert set(result) == set(expected)
        hits = [len({i for i, _ in result[q]} & {i for i, _ in expected[q]}) / len(expected[q]) for q in expected]
        assert np.mean(hits) > 0.92
        for query, near in result.items():
            assert len(near) == len(expected[query])
            for i, score in near:
                assert abs(score - np.dot(np.array(good[i], float), np.array(good[query], float))) < 1e-12


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(k, [float(k % 3), 1.0]) for k in range(9)] + [(9, None), (10, [0.0, 0.0]), (11, [nan, 1.0]), (12, [inf, 1.0]), (13, [None, 1.0]), (14, [1.0]), (15, []), (1, [1.0, 1.0])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, bucket string")
    asked = frame.selectExpr("vec_id AS query_id", "embedding")
    good = {k: v for k, v in rows[:9]}
    assert found(nearest(frame, asked)) == brute(good, good, 20)
    assert found(nearest(frame, asked, k=3)) == brute(good, good, 3)
    assert nearest(frame.limit(0), asked).count() == 0
    assert nearest(frame, asked.limit(0)).count() == 0
