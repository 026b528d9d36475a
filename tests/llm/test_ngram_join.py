"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from hitlex.llm.ngram_join import _least_apart, _sketch, near_duplicate_groups, one_of_each_group

SCHEMA = "doc_id long, text string, token string"


def all_pairs(rows):
    """Set sizes and smallest reachable document, comparing every pair."""
    sets = {}
    for doc, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {doc: doc for doc in sets}

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return sorted((doc, len(sets[doc]), top(doc)) for doc, _, _ in rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_a_comparison_of_all_pairs(spark, seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\n", "One", "one ", "a b c", "A  B\nc", "a b c d", "é É", "x" * 70_000, "x " * 3_000]
    passage = rng.choices(vocabulary, k=60)
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([8, 40, 90, 250]))
        if rng.random() < 0.4:
            base = passage + base
        for _ in range(rng.choice([1, 2, 14])):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 25))):
                at = rng.randrange(len(copy))
                copy[at:at + rng.choice([0, 1, 1])] = [f"new{rng.random()}"] * rng.choice([0, 1, 1])
            texts.append(" ".join(copy))
    texts += rng.sample(texts, 10)
    rows = [(1000 - 7 * k, text, "other column") for k, text in enumerate(texts)]
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, found.collect())) == all_pairs(rows)


def test_links_inside_a_group_are_found_without_its_head(spark):
    starts, ends = (["one p q r s", "two p q r s"], ["u v w x one", "u v w x two", "u v w x three"])
    common = (starts + ends) * 10
    texts = [f"{starts[s]} c1 c2 c3 c4 {ends[e]}" for s, e in ((0, 0), (1, 1), (1, 2))] + common
    rows = [(k, text, "") for k, text in enumerate(texts)]
    found = sorted(map(tuple, near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert found == all_pairs(rows)
    assert [row[2] for row in found[:3]] == [0, 1, 1]


def test_odd_rows_have_a_defined_result(spark):
    rows = [(None, "a b c", ""), (5, "a b c", ""), (5, "a b c", ""), (3, "a b c", ""), (4, None, "")]
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == [(3, 1, 3), (4, 0, 4), (5, 1, 3), (5, 1, 3), (None, 1, None)]
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_row_of_each_id_and_text_stays(spark):
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (2, "A b c", "x"), (3, "d e f", "x"), (3, "g h i", "x"), (4, None, "x"), (4, None, "x"),
            (None, "j", "x"), (None, "j", "x"), (None, "k", "x"), (5, "l", "x")]
    found = one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(map(tuple, found), key=str) == sorted(set(rows) - {rows[2]}, key=str)


def test_sketches_never_overstate_how_far_sets_are_apart():
    rng = np.random.default_rng(3)
    for size, other in ((1, 1), (5, 70), (300, 310), (4000, 5200)):
        pool = rng.integers(0, 2**63, 2 * other, dtype=np.uint64)
        x, y = np.unique(pool[:size]), np.unique(pool[size // 3:size // 3 + other])
        sketches = pa.array([_sketch(x), _sketch(y)], pa.binary())
        assert _least_apart(*sketches) <= len(np.setxor1d(x, y))
        assert _least_apart(sketches[0], sketches[0]) == 0
