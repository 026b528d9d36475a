"""Spark jobs against plain pandas re-computations on the sf0.01 tables."""
import math

import pandas as pd
import pytest

from hitlex import jobs
from hitlex.plans import charts

import reference_impl as ref


def _canon(df, cols):
    out = []
    for row in df[cols].itertuples(index=False):
        vals = []
        for v in row:
            if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA:
                vals.append(None)
            elif isinstance(v, float) and v.is_integer():
                vals.append(int(v))
            elif isinstance(v, float):
                vals.append(round(v, 9))
            elif hasattr(v, "item"):
                vals.append(v.item())
            else:
                vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    def read(name):
        return pd.read_parquet(f"{sf001}/{name}.parquet")

    chart_pages, lyric_pages = read("chart_pages"), read("lyric_pages")
    ent = ref.entries(chart_pages, read("stations"))
    txt = ref.texts(lyric_pages)
    sng = ref.songs(ent, txt)
    st = ref.song_tokens(read("lyric_tokens"), sng)
    return dict(entries=ent, texts=txt, songs=sng, song_tokens=st, terms=ref.content_terms(st))


def test_chart_entries(spark, sf001, inputs):
    got = jobs.chart_entries(spark, sf001).toPandas()
    cols = list(inputs["entries"].columns)
    assert _canon(got, cols) == _canon(inputs["entries"], cols)


def test_lyric_texts(spark, sf001, inputs):
    got = jobs.lyric_texts(spark, sf001).toPandas()
    cols = list(inputs["texts"].columns)
    assert _canon(got, cols) == _canon(inputs["texts"], cols)


def test_songs(spark, sf001, inputs):
    got = jobs.songs(spark, sf001).toPandas()
    cols = list(got.columns)
    assert _canon(got, cols) == _canon(inputs["songs"], cols)


def test_content_terms(spark, sf001, inputs):
    got = jobs.content_terms(spark, sf001).toPandas()
    cols = ["raw_entry", "lemma", "pos_tag", "year", "period", "title"]
    assert _canon(got, cols) == _canon(inputs["terms"], cols)


def test_top_terms(spark, sf001, inputs):
    t = inputs["terms"]
    counts = t[t.pos_tag != "verb"].groupby("lemma").size().reset_index(name="n")
    exp = counts.sort_values(["n", "lemma"], ascending=[False, True]).head(20).reset_index(drop=True)
    exp["pos"] = range(1, len(exp) + 1)
    got = jobs.top_terms(spark, sf001).toPandas()
    assert _canon(got, ["pos", "lemma", "n"]) == _canon(exp, ["pos", "lemma", "n"])


def test_vocabulary_report(spark, sf001, inputs):
    st = inputs["song_tokens"]
    keep = ((st.lang == "et") & (st.pos_tag != "punct") & st.lemma.notna()
            & ~st.lemma.fillna("").str.contains("[0-9]"))
    sizes = st[keep].groupby(["year", "title"]).lemma.nunique().reset_index(name="vocab_size")
    sizes = sizes.sort_values(["vocab_size", "year", "title"], ascending=[False, True, True]).reset_index(drop=True)
    sizes["extreme"] = "other"
    sizes.loc[len(sizes) - 1, "extreme"] = "min"
    sizes.loc[:2, "extreme"] = "max"
    got = jobs.vocabulary_report(spark, sf001).toPandas()
    cols = ["year", "title", "vocab_size", "extreme"]
    assert _canon(got, cols) == _canon(sizes, cols)


def test_artist_heatmap(spark, sf001, inputs):
    s = inputs["songs"].copy()
    s["tk"] = s.track.str.lower().fillna("\0null")
    counts = s.groupby("artist", dropna=False).tk.nunique().reset_index(name="n")
    counts["null_last"] = counts.artist.isna()
    top = counts.sort_values(["n", "null_last", "artist"], ascending=[False, True, True]).head(25)
    theirs = s[s.artist.isin(top.artist.dropna()) | (s.artist.isna() & top.artist.isna().any())]
    first = (theirs.sort_values(["year", "rank", "station_id"])
             .drop_duplicates(["artist", "track"], keep="first"))
    n = first.groupby(["artist", "year"], dropna=False).size()
    years = sorted(first.year.unique())
    rows = [(a, y, int(n.get((a, y), 0))) for a in top.artist for y in years]
    exp = pd.DataFrame(rows, columns=["artist", "year", "n"])
    exp["total"] = exp.groupby("artist", dropna=False).n.transform("sum")
    got = jobs.artist_heatmap(spark, sf001).toPandas()
    cols = ["artist", "year", "n", "total"]
    assert _canon(got, cols) == _canon(exp, cols)


def test_vote_leaderboard(spark, sf001, inputs):
    once = inputs["songs"][["station_id", "year", "rank", "artist", "votes"]].drop_duplicates()
    tot = once.groupby("artist", dropna=False).votes.sum(min_count=0).reset_index()
    tot["null_last"] = tot.artist.isna()
    exp = tot.sort_values(["votes", "null_last", "artist"], ascending=[False, True, True]).head(20)
    got = jobs.vote_leaderboard(spark, sf001).toPandas()
    assert _canon(got, ["artist", "votes"]) == _canon(exp, ["artist", "votes"])
    assert got.highlight.sum() == min(5, len(got))


def test_station_and_chart_reports(spark, sf001, inputs):
    e = inputs["entries"]
    # returning entries
    e2 = e[e.slug.notna()].copy()
    e2["first"] = e2.groupby(["station_id", "slug"]).year.transform("min")
    e2["ret"] = e2.year > e2["first"]
    exp = e2.groupby(["station_id", "year"]).agg(entries=("ret", "size"), returning=("ret", "sum")).reset_index()
    exp["new_songs"] = exp.entries - exp.returning
    got = jobs.returning_entries(spark, sf001).toPandas()
    cols = ["station_id", "year", "entries", "new_songs", "returning"]
    assert _canon(got, cols) == _canon(exp, cols)
    # chart size check
    rows = []
    for (sid, y), g in e.groupby(["station_id", "year"]):
        v = dict(zip(g["rank"], g.votes))
        inv = sum(1 for r in v if r + 1 in v and pd.notna(v[r]) and pd.notna(v[r + 1]) and v[r + 1] > v[r])
        rows.append((sid, y, len(g), int(g.votes.notna().sum()), inv, inv == 0))
    exp = pd.DataFrame(rows, columns=["station_id", "year", "entries", "voted", "inversions", "ok"])
    got = jobs.chart_size_check(spark, sf001).toPandas()
    assert _canon(got, list(exp.columns)) == _canon(exp, list(exp.columns))
    # artist year grid
    a = e[e.artist.notna()]
    n = a.groupby(["artist", "year"]).size()
    exp = pd.DataFrame([(x, y, int(n.get((x, y), 0))) for x in a.artist.unique() for y in a.year.unique()],
                       columns=["artist", "year", "n"])
    got = jobs.artist_year_grid(spark, sf001).toPandas()
    assert _canon(got, ["artist", "year", "n"]) == _canon(exp, ["artist", "year", "n"])
    assert got.n.sum() == len(a)


def test_station_pair_overlap_matches_pairwise_sets(spark, data_root):
    # The sf0.1 tables hold several stations, so pairs exist there.
    folder = data_root + "/sf0.1"
    e = jobs.load_entries(spark, folder).select("station_id", "year", "slug").toPandas()
    e = e[e.slug.notna()]
    sets = {k: set(g.slug) for k, g in e.groupby(["station_id", "year"])}
    rows = []
    for (sa, ya), a in sets.items():
        for (sb, yb), b in sets.items():
            if ya == yb and sa < sb and a & b:
                rows.append((ya, sa, sb, len(a & b), len(a & b) / len(a | b)))
    exp = pd.DataFrame(rows, columns=["year", "station_a", "station_b", "shared", "jaccard"])
    got = charts.station_pair_overlap(jobs.load_entries(spark, folder)).toPandas()
    assert len(exp) > 0
    assert _canon(got, list(exp.columns)) == _canon(exp, list(exp.columns))


def test_lemma_year_trend(spark, sf001, inputs):
    t = inputs["terms"]
    counts = t[t.pos_tag != "verb"].groupby("lemma").size().reset_index(name="n")
    top = counts.sort_values(["n", "lemma"], ascending=[False, True]).head(20).lemma
    n = t.groupby(["lemma", "year"]).size()
    exp = pd.DataFrame([(lem, y, int(n.get((lem, y), 0))) for lem in top for y in t.year.unique()],
                       columns=["lemma", "year", "n"])
    got = jobs.lemma_year_trend(spark, sf001).toPandas()
    assert _canon(got, ["lemma", "year", "n"]) == _canon(exp, ["lemma", "year", "n"])


def test_artist_vocabulary(spark, sf001, inputs):
    st = inputs["song_tokens"]
    keep = ((st.lang == "et") & (st.pos_tag != "punct") & st.lemma.notna()
            & ~st.lemma.fillna("").str.contains("[0-9]") & st.artist.notna())
    per_song = st[keep].groupby(["artist", "title"]).lemma.nunique().reset_index(name="vocab")
    exp = per_song.groupby("artist").agg(songs=("vocab", "size"), mean_vocab=("vocab", "mean"),
                                         max_vocab=("vocab", "max")).reset_index()
    got = jobs.artist_vocabulary(spark, sf001).toPandas()
    cols = ["artist", "songs", "mean_vocab", "max_vocab"]
    assert _canon(got, cols) == _canon(exp, cols)


def test_content_terms_shortcut_equals_definition(spark, sf001):
    from hitlex.plans import lexical
    from hitlex.sources.tables import read_table

    tokens = read_table(spark, sf001, "lyric_tokens")
    songs = jobs.load_songs(spark, sf001)
    a = lexical.content_terms(lexical.link_tokens(tokens, songs))
    b = lexical.content_terms_from(tokens, songs)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
