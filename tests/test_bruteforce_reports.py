"""Chart and crawl reports against pandas re-computations on the sf0.1 tables,
which hold several stations."""
import pandas as pd
import pytest

from hitlex import jobs

import reference_impl as ref
from test_bruteforce import _canon


@pytest.fixture(scope="module")
def sf01(data_root):
    return data_root + "/sf0.1"


@pytest.fixture(scope="module")
def data(sf01):
    def read(name):
        return pd.read_parquet(f"{sf01}/{name}.parquet")

    ent = ref.entries(read("chart_pages"), read("stations"))
    txt = ref.texts(read("lyric_pages"))
    return dict(entries=ent, songs=ref.songs(ent, txt), texts=txt, lyric_pages=read("lyric_pages"),
                tokens=read("lyric_tokens"))


def _check(got_df, exp, cols):
    assert _canon(got_df.toPandas(), cols) == _canon(exp, cols)


def _votes_sum(s):
    return int(s.sum()) if s.notna().any() else 0


def test_cross_station_hits(spark, sf01, data):
    e = data["entries"]
    g = e.groupby(["year", "slug"]).agg(stations=("station_id", "nunique"), best_rank=("rank", "min"),
                                        votes=("votes", _votes_sum)).reset_index()
    exp = g[g.stations >= 2]
    assert len(exp) > 0
    _check(jobs.cross_station_hits(spark, sf01), exp, ["year", "slug", "stations", "best_rank", "votes"])


def test_song_chart_runs(spark, sf01, data):
    e = data["entries"]
    exp = e.groupby("slug").agg(first_year=("year", "min"), last_year=("year", "max"), years=("year", "nunique"),
                                appearances=("year", "size"), stations=("station_id", "nunique"),
                                best_rank=("rank", "min"), votes=("votes", _votes_sum)).reset_index()
    _check(jobs.song_chart_runs(spark, sf01), exp, list(exp.columns))


def test_station_vote_leaders(spark, sf01, data):
    e = data["entries"][data["entries"].artist.notna()]
    per = e.groupby(["station_id", "year", "artist"]).votes.apply(_votes_sum).reset_index()
    rows = []
    for (sid, y), g in per.groupby(["station_id", "year"]):
        best = g.sort_values(["votes", "artist"], ascending=[False, True]).iloc[0]
        total = g.votes.sum()
        rows.append((sid, y, best.artist, best.votes, best.votes / total if total else None))
    exp = pd.DataFrame(rows, columns=["station_id", "year", "artist", "votes", "share"])
    _check(jobs.station_vote_leaders(spark, sf01), exp, list(exp.columns))


def test_top_artists_per_station(spark, sf01, data):
    e = data["entries"][data["entries"].artist.notna()]
    n = e.groupby(["station_id", "artist"]).size().reset_index(name="n")
    n = n.sort_values(["station_id", "n", "artist"], ascending=[True, False, True])
    n["pos"] = n.groupby("station_id").cumcount() + 1
    _check(jobs.top_artists_per_station(spark, sf01), n[n.pos <= 10], ["station_id", "pos", "artist", "n"])


def test_artist_debut_cohorts(spark, sf01, data):
    e = data["entries"][data["entries"].artist.notna()].copy()
    e["debut"] = e.groupby("artist").year.transform("min")
    exp = e.groupby(["debut", "year"]).agg(artists=("artist", "nunique"), entries=("artist", "size")).reset_index()
    _check(jobs.artist_debut_cohorts(spark, sf01), exp, ["debut", "year", "artists", "entries"])


def test_first_appearances(spark, sf01, data):
    e = data["entries"].copy()
    e["appearances"] = e.groupby(["artist", "track"], dropna=False).year.transform("size")
    first = e.sort_values(["year", "rank", "station_id"]).drop_duplicates(["artist", "track"])
    cols = ["artist", "track", "station_id", "year", "rank", "votes", "appearances"]
    _check(jobs.first_appearances(spark, sf01), first, cols)


def test_hot_artist_profile(spark, sf01, data):
    e = data["entries"]
    h = e[e.artist == "Põhjatäht"]
    assert len(h) > 0
    exp = h.groupby("year").agg(entries=("rank", "size"), stations=("station_id", "nunique"),
                                best_rank=("rank", "min"), votes=("votes", _votes_sum),
                                tracks=("track", lambda s: s.dropna().str.lower().nunique())).reset_index()
    _check(jobs.hot_artist_profile(spark, sf01), exp, list(exp.columns))


def test_period_song_counts_and_languages(spark, sf01, data):
    s = data["songs"].copy()
    s["period"] = s.year.map(ref.period)
    per = s.groupby(["station_id", "year", "rank"], dropna=False).agg(
        period=("period", "first"), has_text=("text", lambda x: x.notna().any()),
        is_et=("lang", lambda x: (x == "et").any())).reset_index()
    exp = per.groupby("period", dropna=False).agg(entries=("rank", "size"), with_text=("has_text", "sum"),
                                                  estonian=("is_et", "sum")).reset_index()
    _check(jobs.period_song_counts(spark, sf01), exp, ["period", "entries", "with_text", "estonian"])
    d = s[s.text.notna()][["year", "text_url", "lang"]].drop_duplicates()
    langs = d.groupby(["year", "lang"]).size().reset_index(name="songs")
    langs["share"] = langs.songs / langs.groupby("year").songs.transform("sum")
    _check(jobs.text_languages(spark, sf01), langs, ["year", "lang", "songs", "share"])


def test_missing_lyrics(spark, sf01, data):
    e, lp = data["entries"], data["lyric_pages"]
    usable = set(lp[(lp.http_status == 200) & lp.html.notna()].page_url)
    attempts = lp.groupby("page_url").size()
    need = e.groupby("text_url").size().reset_index(name="entries")
    need = need[~need.text_url.isin(usable)].copy()
    need["attempts"] = need.text_url.map(lambda u: int(attempts.get(u, 0)))
    _check(jobs.missing_lyrics(spark, sf01), need, ["text_url", "entries", "attempts"])


def test_texts_without_tokens(spark, sf01, data):
    lp, tok, txt = data["lyric_pages"], data["tokens"], data["texts"]
    current = set(ref.current(lp).fetch_id)
    known = set(lp.fetch_id)
    counts = tok.groupby("fetch_id").size()
    rows = [(f, "no_tokens", 0) for f in set(txt.fetch_id) if f not in counts.index]
    for f, n in counts.items():
        if f not in known:
            rows.append((f, "orphan_tokens", n))
        elif f not in current:
            rows.append((f, "stale_tokens", n))
    exp = pd.DataFrame(rows, columns=["fetch_id", "issue", "tokens"])
    _check(jobs.texts_without_tokens(spark, sf01), exp, ["fetch_id", "issue", "tokens"])
