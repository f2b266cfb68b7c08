"""Permutation index: recall and scores against brute force."""

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.neighbours import nearest


def brute_force(rows, query, k=5):
    x = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    if query not in x:
        return []
    cos = lambda a, b: float(a @ b / np.linalg.norm(a) / np.linalg.norm(b))
    return sorted(((-round(cos(x[query], v), 12), i) for i, v in x.items() if i != query))[:k]


def test_recall_and_exact_scores(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet")
    rows = [(r[0], r[1]) for r in table.select("vec_id", "embedding").collect()]
    got = nearest(table, F.col("vec_id") % 50 == 0).collect()
    right = total = 0
    for q in {i for i, _ in rows if i % 50 == 0}:
        want = brute_force(rows, q)
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q)
        assert [r[0] for r in own] == [1, 2, 3, 4, 5]
        right += len({i for _, i in want} & {r[1] for r in own})
        total += len(want)
        vec = dict(rows)
        for _, i, score in own:
            a, b = np.array(vec[q], float), np.array(vec[i], float)
            assert abs(score - a @ b / np.linalg.norm(a) / np.linalg.norm(b)) < 1e-12
    assert right / total >= 0.9


def test_ties_copies_and_unusable_vectors(spark):
    rows = [(i, [1.0, 2.0]) for i in range(40, 0, -1)] + [(50, None), (100, [0.0, 0.0]), (101, [1.0, None]), (102, [float("nan"), 1.0])]
    rows += [(103, [float("inf"), 1.0]), (150, [2.0, -1.0]), (0, [2.0, 4.0]), (7, [1.0, 2.0])]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    assert [r["vec_id"] for r in got if r["query_id"] == 0] == [1, 2, 3, 4, 5]
    assert {r["query_id"] for r in got} == {0, 150}
    assert nearest(spark.createDataFrame([(50, None)], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def test_truncated_vectors_do_not_push_out_the_others(spark):
    rows = [(i, [1.0, float(i), 2.0]) for i in range(1, 51)] + [(100 + i, [1.0, float(i)]) for i in range(20)]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).collect()
    assert {r["query_id"] for r in got} == {50} and {r["vec_id"] for r in got} == {45, 46, 47, 48, 49}


def test_vectors_that_differ_in_few_directions_lose_no_neighbour(spark):
    spread = np.r_[1, 1, 1, np.full(45, 0.02)]
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(5).normal(size=(3000, 48)) * spread)]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    found = {q: [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] for q in range(0, 3000, 50)}
    assert found == {q: [i for _, i in brute_force(rows, q)] for q in found}
