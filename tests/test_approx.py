"""Approximate jobs stay within their error bounds of the exact answers."""
import bisect

from pyspark.sql import functions as F

from hitlex import jobs
from hitlex.sources.tables import read_table


def test_approx_lemma_songs_within_five_percent(spark, sf001):
    tok = read_table(spark, sf001, "lyric_tokens").filter("lemma is not null and pos_tag != 'punct'")
    pages = read_table(spark, sf001, "lyric_pages").select("fetch_id", "page_url")
    exact = {r.lemma: r.n for r in tok.join(pages, "fetch_id").groupBy("lemma")
             .agg(F.countDistinct("page_url").alias("n")).collect()}
    got = {r.lemma: r.songs for r in jobs.approx_lemma_songs(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for lemma, n in exact.items():
        assert got[lemma] >= 1 and abs(got[lemma] - n) <= 0.05 * n, lemma


def test_approx_yearly_vocabulary_within_five_percent(spark, sf001):
    st = jobs.load_song_tokens(spark, sf001).filter(
        "year is not null and lang is not null and lemma is not null and pos_tag != 'punct'")
    exact = {(r.year, r.lang): (r.l, r.t) for r in st.groupBy("year", "lang")
             .agg(F.countDistinct("lemma").alias("l"), F.count("*").alias("t")).collect()}
    got = {(r.year, r.lang): (r.lemmas, r.tokens) for r in jobs.approx_yearly_vocabulary(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, (lemmas, tokens) in exact.items():
        assert got[k][1] == tokens and abs(got[k][0] - lemmas) <= 0.05 * lemmas


def test_approx_vote_quantiles_rank_error(spark, sf001):
    votes = {}
    for r in jobs.load_entries(spark, sf001).filter("votes is not null").select("year", "votes").collect():
        votes.setdefault(r.year, []).append(r.votes)
    for r in jobs.approx_vote_quantiles(spark, sf001).collect():
        vs = sorted(votes[r.year])
        n = len(vs)
        assert r.voted == n
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo, hi = bisect.bisect_left(vs, v), bisect.bisect_right(vs, v)
            assert hi > lo, "an actual vote value"
            target = q * n
            # Some rank held by the value lies within 1 % of n of the exact rank.
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
