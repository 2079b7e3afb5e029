from pyspark.sql import functions as F
import pytest

from barsmith.llm.mixing import mix_sources


def fill(sizes, weights, cap=3):
    """Share by weight, clamp what is above its cap, and share the rest again."""
    target, free, left = {}, set(sizes), float(sum(sizes.values()))
    while free:
        total = sum(weights[s] for s in free)
        over = {s for s in free if left * weights[s] / total >= cap * sizes[s]}
        if not over:
            return target | {s: left * weights[s] / total for s in free}
        target |= {s: float(cap * sizes[s]) for s in over}
        left -= sum(cap * sizes[s] for s in over)
        free -= over
    return target


WEIGHTS = {"a": 1, "b": 5, "c": 2, None: 9, "empty": 1}


def rows():
    sized = [(i, "a", 1 + i % 7) for i in range(3000)] + [(5000 + i, "b", 2) for i in range(200)]
    return [*sized, *((7000 + i, "c", 10) for i in range(500)), *((9000 + i, None, 3) for i in range(40)), (1, "empty", 0), (2, "a", None)]


def test_targets_and_draws(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, source string, size long")
    weights = spark.createDataFrame(list(WEIGHTS.items()), "source string, weight int")
    mixed = mix_sources(docs, weights)
    by_source = mixed.groupBy("row.source").agg(
        F.max("target").alias("target"), F.sum(F.col("row.size") * F.col("repeats")).alias("taken"), F.max("repeats").alias("most")
    )
    sizes = {s: sum(size or 0 for _, own, size in rows() if own == s) for s in WEIGHTS}
    want = fill(sizes, WEIGHTS)
    for r in by_source.collect():
        assert r.target == pytest.approx(want[r.source])
        assert abs(r.taken - r.target) <= 10
        assert r.most <= 3
    assert sorted(mixed.collect(), key=str) == sorted(mix_sources(docs, weights).collect(), key=str)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mix_sources(docs, spark.createDataFrame([("a", 1)], "source string, weight int")).collect() == []
