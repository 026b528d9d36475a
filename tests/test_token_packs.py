"""Tokens packed by fetch, and the plans that move them so."""

import random
from hitlex.plans import lexical
from hitlex.sources import tables as st


def test_one_copy_of_each_token_from_scattered_rows(spark):
    # Made-up tokens: copies, several readings of one position, and missing values, in any order over many tasks.
    rnd = random.Random(5)
    rows = [(rnd.choice([None, *range(30)]), rnd.choice([None, *range(12)]), rnd.choice(["öö on", "Ma"]), rnd.choice(["öö", "a", None]),
             rnd.choice(["z", "õ", None]), rnd.choice(["noun", "verb"])) for _ in range(3000)]
    best, copies = {}, {}
    for row in rows:
        fetch, pos, prefix, *reading = row
        order = [(value is None, (value or "").encode()) for value in (*reading, prefix)]
        best[fetch, pos] = min(best.get((fetch, pos), (order, row)), (order, row), key=lambda x: x[0])
        copies[fetch, pos] = copies.get((fetch, pos), 0) + 1
    got = lexical.dedupe_tokens(spark.createDataFrame(rows, st.LYRIC_TOKENS).repartition(7))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(repr((*row, copies[key])) for key, (_, row) in best.items())


def test_tokens_are_not_sorted_or_moved_one_by_one(spark, sf001):
    plan = lexical.dedupe_tokens(st.read_table(spark, sf001, "lyric_tokens"))._jdf.queryExecution().executedPlan().toString()
    before_exchange = plan[plan.index("Exchange"):]
    assert "MapInArrow" in before_exchange and "Sort" not in before_exchange
