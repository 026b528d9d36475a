"""Generic operators: equal to their plain definitions, whatever the partitioning."""
import random

import pytest
from pyspark.sql import functions as F

from hitlex.operators.joins import split_hot_key_join
from hitlex.operators.rows import complete_grid, keep_first, null_last_key, top_k, top_k_per_group


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("rows_per_task", [1, 7, 10_000])
def test_split_hot_key_join_equals_plain_join(spark, how, rows_per_task):
    rnd = random.Random(7)
    keys = ["hot"] * 60 + ["warm"] * 10 + [f"k{i}" for i in range(20)] + [None] * 5
    left = spark.createDataFrame([(i, rnd.choice(keys), i % 3) for i in range(300)] + [(0, "hot", 0)] * 3,
                                 "id long, k string, v int")
    right = spark.createDataFrame([(rnd.choice(keys + ["only_right"]), j) for j in range(80)], "k string, w int")
    got = split_hot_key_join(left, right, "k", how, rows_per_task=rows_per_task, partitions=5)
    exp = left.join(right, "k", how)
    assert _rows(got.select("k", "id", "v", "w")) == _rows(exp.select("k", "id", "v", "w"))


def test_keep_first_ignores_partitioning(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("abc"), rnd.randint(1, 5), rnd.choice([None, "x", "y"]), i) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, o int, p string, i int")
    a = keep_first(df, ["k"], ["o", *null_last_key("p"), "i"], ["o", "p", "i"], count_as="n")
    b = keep_first(df.repartition(7, "i"), ["k"], ["o", *null_last_key("p"), "i"], ["o", "p", "i"], count_as="n")
    assert _rows(a) == _rows(b)
    exp = {}
    for k, o, p, i in rows:
        key = (o, p is None, p or "", i)
        if k not in exp or key < exp[k][0]:
            exp[k] = (key, (o, p, i))
    counts = {k: sum(1 for r in rows if r[0] == k) for k in exp}
    assert _rows(a) == sorted(((k, *v[1], counts[k]) for k, v in exp.items()), key=repr)


def test_top_k_and_per_group(spark):
    df = spark.createDataFrame([(g, f"n{i}", i % 4) for g in "ab" for i in range(10)], "g string, name string, n int")
    got = top_k(df.repartition(3), [F.desc("n"), F.asc("name"), F.asc("g")], 3, position="pos").collect()
    assert [(r.pos, r.g, r.name) for r in got] == [(1, "a", "n3"), (2, "b", "n3"), (3, "a", "n7")]
    per = top_k_per_group(df.repartition(4), ["g"], [F.desc("n"), F.asc("name")], 2, "pos")
    assert sorted((r.g, r.pos, r.name) for r in per.collect()) == [
        ("a", 1, "n3"), ("a", 2, "n7"), ("b", 1, "n3"), ("b", 2, "n7")]


def test_complete_grid(spark):
    counts = spark.createDataFrame([("a", 2000, 2), ("b", 2001, 1), (None, 2002, 4)], "r string, c int, v long")
    grid = complete_grid(counts, "r", "c", "v")
    got = _rows(grid)
    assert len(got) == 9
    assert sum(r[2] for r in got) == 7
    assert (None, 2000, 0) in got and (None, 2002, 4) in got


def test_hot_keys_are_spread_whether_matched_unmatched_or_null(spark):
    left = spark.range(12_000).selectExpr("id AS v", "CASE id % 3 WHEN 0 THEN 'matched' WHEN 1 THEN 'alone' END AS k")
    right = spark.createDataFrame([("matched", 1), ("other", 2)], "k string, w int")
    got = split_hot_key_join(left, right, "k", "left", partitions=8)
    tasks = got.selectExpr("k", "spark_partition_id() AS task").distinct().groupBy("k").count().collect()
    assert all(r["count"] > 1 for r in tasks) and len(tasks) == 3
    assert got.count() == 12_000 and got.filter("w = 1").count() == 4_000
