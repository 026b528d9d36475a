"""Analysis checks: analysed text prefixes against current lyrics, and analysed share per chart year."""
import pandas as pd
import pytest

from hitlex import jobs
from hitlex.plans import lexical
from hitlex.sources import tables as st

TOKEN_COLS = ["fetch_id", "token_pos", "text_prefix", "word", "lemma", "pos_tag"]
TEXT_COLS = ["page_url", "fetch_id", "node_pos", "text", "lang"]


def test_statuses_on_built_rows(spark):
    # Invented fetches: page a refetched with new lyrics, page b unchanged,
    # page c without a current text, fetch 9 unknown to the page table.
    pages = spark.createDataFrame(
        [(1, "a", None, 200, None), (2, "a", None, 200, None), (3, "b", None, 200, None),
         (4, "c", None, 404, None)], st.LYRIC_PAGES)
    tokens = spark.createDataFrame(
        [(1, 0, "Vana laul ", "Vana", "vana", "adj"), (1, 1, "Vana laul ", "laul", "laul", "noun"),
         (1, 1, "Vana laul ", "laul", "laul", "noun"),          # a row written twice
         (2, 0, "Uus laul k", "Uus", "uus", "adj"),
         (3, 0, "Ööd ja päe", "Ööd", "öö", "noun"), (3, 1, "Ööd ja päX", "ja", "ja", "conj"),
         (4, 0, "Kadunud  ", "Kadunud", None, "other"),
         (9, 0, "Keegi ei t", "Keegi", "keegi", "other")], TOKEN_COLS)
    texts = spark.createDataFrame(
        [("a", 2, 0, "Uus laul kõlab", "et"), ("a", 2, 1, "kommentaar", "et"),
         ("b", 3, 0, "Ööd ja päevad", "et")], TEXT_COLS)
    got = {(r.fetch_id, r.text_prefix): r for r in lexical.text_prefix_drift(tokens, pages, texts).collect()}
    assert len(got) == 6
    old = got[(1, "Vana laul ")]
    assert (old.status, old.tokens, old.current_fetch_id, old.analysed_current, old.current_prefix) == \
        ("drifted", 3, 2, False, "Uus laul k")
    assert got[(2, "Uus laul k")].status == "match" and got[(2, "Uus laul k")].analysed_current
    assert got[(3, "Ööd ja päe")].status == "match"
    assert got[(3, "Ööd ja päX")].status == "drifted"
    assert got[(4, "Kadunud  ")].status == "no_current_text"
    assert got[(4, "Kadunud  ")].analysed_current is None
    unknown = got[(9, "Keegi ei t")]
    assert (unknown.status, unknown.page_url) == ("unknown_fetch", None)


def _expected(folder, spark):
    tokens = pd.read_parquet(f"{folder}/lyric_tokens.parquet")
    pages = pd.read_parquet(f"{folder}/lyric_pages.parquet", columns=["fetch_id", "page_url"])
    texts = jobs.load_texts(spark, folder).toPandas()
    first = texts[texts.node_pos == 0].set_index("page_url")
    page_of = dict(zip(pages.fetch_id, pages.page_url))
    rows = []
    for (fid, prefix), n in tokens.groupby(["fetch_id", "text_prefix"]).size().items():
        url = page_of.get(fid)
        if url is None:
            rows.append((fid, prefix, n, "unknown_fetch"))
        elif url not in first.index:
            rows.append((fid, prefix, n, "no_current_text"))
        else:
            cur = first.loc[url, "text"][:10]
            rows.append((fid, prefix, n, "match" if cur == prefix else "drifted"))
    return sorted(rows)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_matches_plain_python(spark, data_root, name):
    folder = f"{data_root}/{name}"
    got = sorted((r.fetch_id, r.text_prefix, r.tokens, r.status)
                 for r in jobs.text_prefix_drift(spark, folder).collect())
    assert got == _expected(folder, spark)


def test_analysis_coverage_on_built_rows(spark):
    songs = spark.createDataFrame(
        [(1, 2000, 1, 10), (1, 2000, 1, 10), (1, 2000, 2, 11), (2, 2000, 1, None),
         (1, 2001, 1, 12), (1, 2001, 2, None)],
        "station_id long, year int, rank int, doc_id long")
    tokens = spark.createDataFrame(
        [(10, 0, "Aa", "Aa", "aa", "noun"), (10, 0, "Aa", "Aa", "aa", "noun"), (99, 0, "Bb", "Bb", "bb", "noun")],
        TOKEN_COLS)
    got = {r.year: (r.entries, r.with_text, r.analysed, r.analysed_share)
           for r in lexical.analysis_coverage(songs, tokens).collect()}
    assert got == {2000: (3, 2, 1, 0.5), 2001: (2, 1, 0, 0.0)}


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_analysis_coverage_matches_plain_python(spark, data_root, name):
    folder = f"{data_root}/{name}"
    songs = jobs.load_songs(spark, folder).select("station_id", "year", "rank", "doc_id").toPandas()
    fetches = set(pd.read_parquet(f"{folder}/lyric_tokens.parquet", columns=["fetch_id"]).fetch_id)
    songs["has_text"] = songs.doc_id.notna()
    songs["analysed"] = songs.doc_id.isin(fetches)
    per_entry = songs.groupby(["station_id", "year", "rank"], dropna=False)[["has_text", "analysed"]].max()
    exp = per_entry.groupby(level="year").agg(entries=("has_text", "size"), with_text=("has_text", "sum"),
                                              analysed=("analysed", "sum"))
    expected = sorted((int(y), int(r.entries), int(r.with_text), int(r.analysed)) for y, r in exp.iterrows())
    got = sorted((r.year, r.entries, r.with_text, r.analysed)
                 for r in jobs.analysis_coverage(spark, folder).collect())
    assert got == expected
