"""Lemmas moved as lists, and the word reports built on them."""

import random

import pytest

from hitlex import jobs
from hitlex.plans import lexical
from hitlex.sources import tables as st


@pytest.mark.parametrize("name", ["content_terms", "vocabulary_report", "artist_vocabulary", "corpus_top_lemmas"])
def test_no_row_for_each_lemma_of_a_fetch_is_moved(spark, sf001, name):
    jobs_plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(fetch_id" in jobs_plan
    assert not [line for line in jobs_plan.splitlines() if "hashpartitioning(fetch_id" in line and "lemma" in line]


def test_songs_with_one_or_several_fetches_keep_their_terms(spark):
    # Made-up songs and tokens: repeated rows, missing titles and lemmas, songs with several fetches and fetches with several songs.
    rnd = random.Random(8)
    songs = [(rnd.choice([1, 2]), rnd.choice([2001, 2002]), rnd.choice([1, 2]), None, f"entry {i % 9}", [None, "A", "B", "C"][i % 9 % 4], "x", "y", "s", "u",
              rnd.choice([None, *range(8)]), 0, "", rnd.choice(["et", "et", "en"])) for i in range(30)]
    tokens = [(rnd.choice([None, *range(10)]), rnd.choice([None, *range(6)]), "p", "w", rnd.choice(["a", "b", "c", "4", None]),
               rnd.choice(["noun", "verb", "adj", "punct"])) for _ in range(300)]
    songs = spark.createDataFrame(songs + songs[:5], st.SONGS)
    tokens = spark.createDataFrame(tokens, st.LYRIC_TOKENS).repartition(5)
    linked = lexical.link_tokens(tokens, songs)
    for got, wanted in ((lexical.content_terms_from(tokens, songs), lexical.content_terms(linked)),
                        (lexical.vocabulary_sizes_from(tokens, songs), lexical.vocabulary_sizes(lexical.vocabulary_tokens(linked)))):
        assert sorted(map(str, got.collect())) == sorted(map(str, wanted.select(got.columns).collect())) != []
