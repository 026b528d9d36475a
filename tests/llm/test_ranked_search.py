"""Ranked search against scores of every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from hitlex.llm import ranked_search

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")


def words(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def every_score(docs, items, k):
    found = [(doc, Counter(words(text))) for doc, text in docs]
    found = [(doc, tf, sum(tf.values())) for doc, tf in found if tf]
    count, length = len(found), sum(n for *_, n in found)
    df = Counter(t for _, tf, _ in found for t in tf)
    weight = {t: math.floor(1000 * math.log((2 * count + 2) / (2 * d + 1))) for t, d in df.items()}
    rows = []
    for item, text in items:
        scores = []
        for doc, tf, n in found:
            m = 100 - 25 + (25 * n * count) // length
            score = sum(weight[t] * ((1000000000 * tf[t]) // (1000 * tf[t] + 12 * m)) for t in words(text) if t in tf)
            if score > 0:
                scores.append((-score, -math.inf if doc is None else doc, doc))
        rows += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores, key=lambda s: s[:2])[:k], 1)]
    return sorted(rows)


def searched(spark, docs, items, k=20):
    got = ranked_search.ranked_documents(
        spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, score int").repartition(3),
        spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, rank string"), k)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, got.collect()))


def invented(seed, count):
    """Invented texts of frequent and rare words, some of them holding part of an item."""
    rnd = random.Random(seed)
    pool = [f"w{i}" for i in range(400)]
    def text(n):
        return " ".join(pool[min(int(rnd.expovariate(0.02)), 399)] for _ in range(n))
    items = [(i, text(rnd.randint(3, 30))) for i in range(15)]
    return [(i, text(rnd.randint(0, 60)) + (" " + rnd.choice(items)[1] if rnd.random() < 0.1 else "")) for i in range(count)], items


@pytest.mark.parametrize("seed, k", [(1, 20), (2, 3)])
def test_ranks_equal_scores_of_every_document(spark, seed, k):
    docs, items = invented(seed, 6000)  # more than the vectors searched first
    assert searched(spark, docs, items, k) == every_score(docs, items, k)


def test_items_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEMS", 4)
    docs, items = invented(3, 300)
    assert searched(spark, docs, items) == every_score(docs, items, 20)


def test_odd_rows(spark):
    # Invented: nulls, texts without terms, other scripts, equal texts, a repeated row and a very long text.
    docs = [(1, None), (2, ""), (3, "?!"), (4, "Öö ja PÄEV"), (5, "Öö ja PÄEV"), (5, "Öö ja PÄEV"), (None, "öö ÖÖ"),
            (6, "x " * 3_000_000 + "ja"), (7, "漢字, ja-ja")]
    items = [(1, "ja Öö"), (2, "漢字"), (3, ""), (4, "absent"), (5, "x x ja")]
    assert searched(spark, docs, items) == every_score(docs, items, 20)
    assert searched(spark, docs[:3], items) == []
    assert searched(spark, [], []) == []
    twice = searched(spark, docs, [(1, "ja"), (1, "Öö"), (1, "ja"), (2, None)])
    assert twice == every_score(docs, [(1, "ja\nÖö")], 20)


def test_buckets_that_cannot_reach_the_best_scores_are_skipped(monkeypatch):
    import numpy as np
    import pyarrow as pa

    best = ranked_search.Best([(np.array([0, 1]), np.array([30, 4]))], np.array([100]), 2)
    def bucket(*rows):
        ids, terms, impacts = zip(*rows)
        size = [math.sqrt(sum(x * x for x in i)) for i in impacts]
        return pa.RecordBatch.from_pydict({"doc_id": pa.array(ids), "terms": pa.array(terms, pa.list_(pa.int32())),
                                           "impacts": pa.array(impacts, pa.list_(pa.int64())), "size": pa.array(size)})
    best.add(bucket((1, [0, 1], [5, 5]), (2, [0], [4]), (3, [1], [9])))
    assert best.rows().to_pylist() == [{"item": 0, "doc_id": 1, "score": 170}, {"item": 0, "doc_id": 2, "score": 120}]
    assert best.beat.tolist() == [120]
    monkeypatch.setattr(best, "_keep", None)  # the next bucket's vectors are too short to be looked at
    best.add(bucket((4, [0], [3]), (5, [1], [3])))
