"""A six-entry chart with three lyrics texts, run through every report.

The rows are invented for the test; expected values were worked out by hand.
"""
import pytest
from pyspark.sql import functions as F

from hitlex.plans import charts, ingest, lexical

BASE = "http://lyrics.example/"
ENTRIES = [(2005, 1, "Mari - Öö (100)"), (2005, 2, "Jaan - Sun (50)"), (2005, 3, "Kati - Kadunud"),
           (2006, 1, "Jaan - Süda (70)"), (2006, 2, "Mari - Öö (30)"), (2006, 3, "Jaan - SUN (20)")]
TEXTS = [(1, "mari-oo", "Ilus öö ja öö tuleb."), (2, "jaan-sun", "Sun is up"),
         (3, "jaan-suda", "Süda ja südamed, 2 ööd")]
LEXICON = [("ilus", "ilus", "adj"), ("öö", "öö", "noun"), ("ööd", "öö", "noun"),
           ("süda", "süda", "noun"), ("südamed", "süda", "noun"), ("tuleb", "tulema", "verb"),
           ("ja", "ja", "conj")]


@pytest.fixture(scope="module")
def tables(spark):
    cells = spark.createDataFrame(
        [(f"http://chart.example/{y}", 1, 10 + y, y, r - 1, raw) for y, r, raw in ENTRIES],
        "page_url string, station_id long, fetch_id long, year int, node_pos int, raw_entry string")
    stations = spark.createDataFrame([(1, BASE)], "station_id long, lyrics_url_base string")
    entries = ingest.parse_entries(cells, stations)
    blocks = spark.createDataFrame(
        [(BASE + slug, doc, [text]) for doc, slug, text in TEXTS],
        "page_url string, fetch_id long, blocks array<string>")
    texts = ingest.explode_blocks(blocks)
    songs = ingest.attach_texts(entries, texts)
    lexicon = spark.createDataFrame(LEXICON, "form string, lemma string, pos_tag string")
    tokens = lexical.lemmatize_tokens(lexical.tokenize_texts(texts), lexicon).drop("node_pos")
    song_tokens = lexical.link_tokens(tokens, songs, extra=("artist",))
    terms = lexical.content_terms(song_tokens)
    return dict(entries=entries, texts=texts, songs=songs, tokens=tokens, song_tokens=song_tokens,
                terms=terms)


def test_songs(tables):
    assert tables["songs"].count() == 6
    assert tables["songs"].filter(F.col("text").isNull()).select("raw_entry").collect()[0][0] == "Kati - Kadunud"


def test_tokens_per_text(tables):
    got = {r.fetch_id: r["count"] for r in tables["tokens"].groupBy("fetch_id").count().collect()}
    assert got == {1: 6, 2: 3, 3: 6}


def test_content_terms(tables):
    assert tables["terms"].count() == 8
    got = {(r.lemma, r.pos_tag): r.n for r in lexical.term_pos_frequency(tables["terms"]).collect()}
    assert got == {("öö", "noun"): 3, ("süda", "noun"): 1, ("ilus", "adj"): 2, ("tulema", "verb"): 2}


def test_top_terms(tables):
    got = [(r.pos, r.lemma, r.n) for r in lexical.top_terms(tables["terms"]).orderBy("pos").collect()]
    assert got == [(1, "öö", 3), (2, "ilus", 2), (3, "süda", 1)]


def test_word_clouds(tables):
    empty = lexical.word_clouds(tables["terms"])
    assert empty.count() == 0
    got = {(r.kind, r.lemma): round(r.weight, 4)
           for r in lexical.word_clouds(tables["terms"], min_freq=1).collect()}
    assert got == {("noun", "öö"): 4.0, ("noun", "süda"): 1.4667, ("adj", "ilus"): 4.0}


def test_rank_shift(tables):
    got = sorted((r.period, r.lemma, r.n, r.rank_asc, r.rank)
                 for r in lexical.rank_shift(tables["terms"]).collect())
    assert got == [("1994-2005", "ilus", 1, 1, 2), ("1994-2005", "öö", 1, 2, 1),
                   ("2006-2015", "ilus", 1, 1, 3), ("2006-2015", "süda", 1, 2, 2),
                   ("2006-2015", "öö", 2, 3, 1)]


def test_vocabulary_report(tables):
    vt = lexical.vocabulary_tokens(tables["song_tokens"])
    rep = {(r.year, r.title): (r.vocab_size, r.extreme, r.label)
           for r in lexical.vocabulary_report(vt).collect()}
    assert rep == {(2005, "Mari - Öö"): (4, "max", "Mari - Öö (4 sõna)"),
                   (2006, "Mari - Öö"): (4, "max", "Mari - Öö (4 sõna)"),
                   (2006, "Jaan - Süda"): (3, "max", "Jaan - Süda (3 sõna)")}
    one = {(r.year, r.title): r.extreme for r in lexical.vocabulary_report(vt, top=1).collect()}
    assert one == {(2005, "Mari - Öö"): "max", (2006, "Mari - Öö"): "other",
                   (2006, "Jaan - Süda"): "min"}
    ext = lexical.vocabulary_extremes(lexical.vocabulary_report(vt))
    titles = sorted(r.title for r in ext.collect())
    assert titles == ["Jaan - Süda", "Jaan - Süda", "Mari - Öö", "Mari - Öö"]


def test_vocabulary_excluded_titles(tables):
    vt = lexical.vocabulary_tokens(tables["song_tokens"], excluded_titles=["Jaan - Süda"])
    assert {r.title for r in lexical.vocabulary_report(vt).collect()} == {"Mari - Öö"}


def test_artist_track_counts(tables):
    got = {r.artist: r.n for r in charts.artist_track_counts(tables["songs"]).collect()}
    assert got == {"Jaan": 2, "Kati": 1, "Mari": 1}


def test_artist_heatmap(tables):
    rows = charts.artist_heatmap(tables["songs"]).collect()
    got = {(r.artist, r.year): (r.n, r.total) for r in rows}
    assert got == {("Jaan", 2005): (1, 3), ("Jaan", 2006): (2, 3), ("Kati", 2005): (1, 1),
                   ("Kati", 2006): (0, 1), ("Mari", 2005): (1, 1), ("Mari", 2006): (0, 1)}
    order = {r.artist: (r.label, r.label_order) for r in rows}
    assert order == {"Jaan": ("Jaan (3)", 3), "Kati": ("Kati (1)", 1), "Mari": ("Mari (1)", 2)}


def test_vote_leaderboard(tables):
    got = [(r.artist, r.votes, r.highlight, r.label_order)
           for r in charts.vote_leaderboard(tables["songs"]).orderBy(F.desc("votes")).collect()]
    assert got == [("Jaan", 140, True, 3), ("Mari", 130, True, 2), ("Kati", 0, True, 1)]


def test_period_song_counts(tables):
    got = {r.period: (r.entries, r.with_text, r.estonian)
           for r in charts.period_song_counts(tables["songs"]).collect()}
    assert got == {"1994-2005": (3, 2, 1), "2006-2015": (3, 3, 2)}
