"""Runnable jobs: each takes a session and the folder of input tables and
returns the job's result as a DataFrame.

The input folder holds ``stations``, ``chart_pages``, ``lyric_pages``,
``lyric_tokens`` and ``lexicon`` as Parquet (see :mod:`hitlex.sources.tables`).
Jobs that store tables write below :func:`hitlex.session.output_folder`
unless given an explicit folder, replace earlier output, and return what they
stored, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlex.functions import entry as fe
from hitlex.functions import text as ft
from hitlex.operators.rows import compare_rows
from hitlex.plans import analysis, charts, ingest, lexical, recrawl, study, votes
from hitlex.session import output_folder, saved
from hitlex.sources import files
from hitlex.sources import pages as sp
from hitlex.sources import tables as st


def _read(spark: SparkSession, source: str, name: str) -> DataFrame:
    return st.read_table(spark, source, name)


# -- shared inputs -----------------------------------------------------------------

def load_entries(spark: SparkSession, source: str, aliases=fe.TITLE_ALIASES,
                 canonical=fe.CANONICAL_ARTISTS) -> DataFrame:
    cells = ingest.chart_cells(_read(spark, source, "chart_pages"))
    pairs = [alias.partition("=")[::2] if isinstance(alias, str) else alias for alias in aliases]
    return ingest.parse_entries(cells, _read(spark, source, "stations"), pairs, canonical)


def load_texts(spark: SparkSession, source: str) -> DataFrame:
    return ingest.lyric_texts(_read(spark, source, "lyric_pages"))


def load_songs(spark: SparkSession, source: str) -> DataFrame:
    return ingest.attach_texts(load_entries(spark, source), load_texts(spark, source))


def load_song_tokens(spark: SparkSession, source: str, extra=()) -> DataFrame:
    return lexical.link_tokens(_read(spark, source, "lyric_tokens"), load_songs(spark, source), extra)


def load_content_terms(spark: SparkSession, source: str) -> DataFrame:
    return lexical.content_terms_from(_read(spark, source, "lyric_tokens"), load_songs(spark, source))


def _folder(spark, source, folder, *parts) -> str:
    return folder.rstrip("/") if folder else output_folder(spark, source, *parts)


def _store(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    files.write_table(df, path)
    return files.read_stored(spark, path)


# -- ingest ------------------------------------------------------------------------

def chart_manifest(spark, source):
    return ingest.chart_manifest(_read(spark, source, "stations"))


def chart_fetch_check(spark, source, strict: bool = False):
    """Manifest chart pages without a usable fetch; in strict mode any such page fails the job."""
    missing = ingest.chart_fetch_check(_read(spark, source, "stations"),
                                       _read(spark, source, "chart_pages"))
    if strict:
        n = missing.count()
        if n:
            raise RuntimeError(f"{n} chart pages have no usable fetch")
    return missing


def chart_cells(spark, source):
    return ingest.chart_cells(_read(spark, source, "chart_pages"))


def chart_entries(spark, source, folder: str | None = None, aliases=fe.TITLE_ALIASES, canonical=fe.CANONICAL_ARTISTS):
    """Parse the current chart pages into entries and store them as ``entries``.

    ``aliases`` holds ``(old, new)`` pairs or ``old=new`` texts to rewrite in titles;
    an artist containing a ``canonical`` name becomes that name.
    """
    return _store(spark, load_entries(spark, source, aliases, canonical), _folder(spark, source, folder, "entries"))


def chart_entry_quarantine(spark, source, folder: str | None = None):
    """Store entries lacking an artist-track split or votes apart from clean entries.

    The pages are parsed once into a checked table that both outputs read.
    """
    base = _folder(spark, source, folder, "quarantine_run")
    checked = load_entries(spark, source).withColumn("reason", ingest.quarantine_reason())
    stored = _store(spark, checked, base + "/entries_checked")
    files.write_table(stored.filter(F.col("reason").isNull()).drop("reason"), base + "/entries_clean")
    quarantined = stored.filter(F.col("reason").isNotNull()).select(
        "station_id", "year", "rank", "raw_entry", "reason")
    return _store(spark, quarantined, base + "/entries_quarantined")


def lyric_texts(spark, source, folder: str | None = None):
    """Extract and clean lyrics texts and store them as ``texts``."""
    return _store(spark, load_texts(spark, source), _folder(spark, source, folder, "texts"))


def missing_lyrics(spark, source):
    return ingest.missing_lyrics(load_entries(spark, source), _read(spark, source, "lyric_pages"))


def songs(spark, source, folder: str | None = None):
    """Attach texts to entries and store the result as ``songs``."""
    return _store(spark, load_songs(spark, source), _folder(spark, source, folder, "songs"))


def ingest_all(spark, source, folder: str | None = None, strict: bool = False):
    """Whole ingest into ``folder``: entries, texts and songs, with a report of
    chart pages lacking a usable fetch (``_reports/missing_chart_pages``).

    Songs are built from the stored entries and texts, so pages are parsed
    once.  A rerun over the same input rewrites identical tables.
    """
    out = _folder(spark, source, folder, "ingest")
    missing = _store(spark, ingest.chart_fetch_check(_read(spark, source, "stations"),
                                                     _read(spark, source, "chart_pages")),
                     out + "/_reports/missing_chart_pages")
    if strict:
        n = missing.count()
        if n:
            raise RuntimeError(f"{n} chart pages have no usable fetch")
    entries = _store(spark, load_entries(spark, source), out + "/entries")
    texts = _store(spark, load_texts(spark, source), out + "/texts")
    songs_df = _store(spark, ingest.attach_texts(entries, texts), out + "/songs")
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in (("entries", entries), ("texts", texts), ("songs", songs_df))]
    return reduce(DataFrame.unionAll, counts)


def repair_page_encoding(spark, source):
    return ingest.repair_page_encoding(_read(spark, source, "chart_pages"),
                                       _read(spark, source, "lyric_pages"))


def fetch_health(spark, source):
    return ingest.fetch_health(_read(spark, source, "chart_pages"), _read(spark, source, "lyric_pages"))


def refetch_changes(spark, source):
    return ingest.refetch_changes(_read(spark, source, "chart_pages"), _read(spark, source, "lyric_pages"))


# -- storage round trips -----------------------------------------------------------

def snapshot_tables(spark, source, folder: str | None = None):
    """Store entries, texts and songs under ``folder`` by name, load them back and compare.

    Songs are built from the stored entries and texts.  Nothing is cached: stored rows are
    held against the rows of the plan that wrote them by signed counts, in one pass per table.
    """
    out = _folder(spark, source, folder, "snapshot")
    written = {"entries": load_entries(spark, source), "texts": load_texts(spark, source)}
    files.save_snapshot(written, out)
    written["songs"] = ingest.attach_texts(*files.load_snapshot(spark, out, list(written)).values())
    files.save_snapshot({"songs": written["songs"]}, out)
    loaded = files.load_snapshot(spark, out, list(written))
    compared = [compare_rows(df, loaded[name]).select(F.lit(name).alias("table_name"), "*") for name, df in written.items()]
    return reduce(DataFrame.unionAll, compared)


def songs_csv_export(spark, source, folder: str | None = None):
    """Write the song table as semicolon CSV and read it back with the song schema."""
    path = _folder(spark, source, folder, "songs_csv")
    location = files.write_songs_csv(load_songs(spark, source), path)
    return files.read_songs_csv(spark, location, st.SONGS)


def tokens_csv_export(spark, source, folder: str | None = None):
    """Write the token table as comma CSV and read it back with the token schema."""
    path = _folder(spark, source, folder, "tokens_csv")
    location = files.write_tokens_csv(_read(spark, source, "lyric_tokens"), path)
    return files.read_tokens_csv(spark, location, st.LYRIC_TOKENS)


def dedupe_tokens(spark, source, folder: str | None = None):
    """Drop token rows written twice and store the de-duplicated token table."""
    return _store(spark, lexical.dedupe_tokens(_read(spark, source, "lyric_tokens")),
                  _folder(spark, source, folder, "tokens_deduplicated"))


# -- chart reports -------------------------------------------------------------------

def artist_track_counts(spark, source):
    return charts.artist_track_counts(load_entries(spark, source))


def first_appearances(spark, source):
    return charts.first_appearances(load_entries(spark, source))


def artist_year_grid(spark, source):
    return charts.artist_year_grid(load_entries(spark, source))


def artist_vote_totals(spark, source):
    return charts.artist_vote_totals(load_entries(spark, source))


def artist_heatmap(spark, source, k: int = 25):
    return charts.artist_heatmap(load_songs(spark, source), k)


def vote_leaderboard(spark, source, k: int = 20, highlight: int = 5):
    return charts.vote_leaderboard(load_songs(spark, source), k, highlight)


def station_vote_leaders(spark, source):
    return charts.station_vote_leaders(load_entries(spark, source))


def song_chart_runs(spark, source):
    return charts.song_chart_runs(load_entries(spark, source))


def top_artists_per_station(spark, source, k: int = 10):
    return charts.top_artists_per_station(load_entries(spark, source), k)


def cross_station_hits(spark, source, min_stations: int = 2):
    return charts.cross_station_hits(load_entries(spark, source), min_stations)


def returning_entries(spark, source):
    return charts.returning_entries(load_entries(spark, source))


def station_pair_overlap(spark, source):
    return charts.station_pair_overlap(load_entries(spark, source))


def artist_debut_cohorts(spark, source):
    return charts.artist_debut_cohorts(load_entries(spark, source))


def hot_artist_profile(spark, source, artist: str = charts.DEFAULT_HOT_ARTIST):
    return charts.hot_artist_profile(load_entries(spark, source), artist)


def chart_size_check(spark, source):
    return charts.chart_size_check(load_entries(spark, source))


def approx_vote_quantiles(spark, source):
    return charts.approx_vote_quantiles(load_entries(spark, source))


def period_song_counts(spark, source):
    return charts.period_song_counts(load_songs(spark, source))


def text_languages(spark, source):
    return charts.text_languages(load_songs(spark, source))


# -- token and word reports ------------------------------------------------------------

def song_tokens(spark, source):
    return load_song_tokens(spark, source)


def song_tokens_by_prefix(spark, source):
    return lexical.link_tokens_by_prefix(_read(spark, source, "lyric_tokens"), load_songs(spark, source))


def prefix_collisions(spark, source):
    return lexical.prefix_collisions(_read(spark, source, "lyric_tokens"), _read(spark, source, "lyric_pages"))


def content_terms(spark, source):
    return load_content_terms(spark, source)


def term_pos_frequency(spark, source):
    return lexical.term_pos_frequency(load_content_terms(spark, source))


def term_period_frequency(spark, source):
    return lexical.term_period_frequency(load_content_terms(spark, source))


def top_terms(spark, source, k: int = 20):
    return lexical.top_terms(load_content_terms(spark, source), k)


def word_clouds(spark, source, min_freq: int = 5, max_words: int = 200):
    return lexical.word_clouds(load_content_terms(spark, source), min_freq, max_words)


def rank_shift(spark, source, k: int = 20):
    return lexical.rank_shift(load_content_terms(spark, source), k)


def lemma_year_trend(spark, source, k: int = 20):
    return lexical.lemma_year_trend(load_content_terms(spark, source), k)


def period_vocabulary_shift(spark, source, min_n: int = 5, k: int = 50):
    return lexical.period_vocabulary_shift(load_content_terms(spark, source), min_n, k)


def vocabulary_report(spark, source, excluded_titles=(), top: int = 3, bottom: int = 1):
    sizes = lexical.vocabulary_sizes_from(_read(spark, source, "lyric_tokens"), load_songs(spark, source),
                                          excluded_titles=excluded_titles)
    return lexical.labelled_sizes(sizes, top, bottom)


def vocabulary_extremes(spark, source, excluded_titles=(), top: int = 3, bottom: int = 1):
    report = vocabulary_report(spark, source, excluded_titles, top, bottom)
    return lexical.vocabulary_extremes(report, top, bottom)


def artist_vocabulary(spark, source, excluded_titles=()):
    songs = load_songs(spark, source).filter(F.col("artist").isNotNull())
    return lexical.artist_vocabulary(lexical.vocabulary_sizes_from(
        _read(spark, source, "lyric_tokens"), songs, excluded_titles=excluded_titles, keys=("artist", "title")))


def corpus_top_lemmas(spark, source, k: int = 100):
    return lexical.corpus_top_lemmas(_read(spark, source, "lyric_tokens"),
                                     _read(spark, source, "lyric_pages"), k)


def approx_lemma_songs(spark, source):
    return lexical.approx_lemma_songs(_read(spark, source, "lyric_tokens"),
                                      _read(spark, source, "lyric_pages"))


def approx_yearly_vocabulary(spark, source):
    return lexical.approx_yearly_vocabulary_from(_read(spark, source, "lyric_tokens"), load_songs(spark, source))


def lexicon_ambiguity(spark, source):
    return lexical.lexicon_ambiguity(_read(spark, source, "lexicon"))


def lexicon_coverage(spark, source):
    return lexical.lexicon_coverage(_read(spark, source, "lyric_tokens"), _read(spark, source, "lexicon"))


def unknown_words(spark, source, k: int = 1000):
    return lexical.unknown_words(_read(spark, source, "lyric_tokens"), _read(spark, source, "lexicon"), k)


def tokenize_texts(spark, source):
    return lexical.tokenize_texts(load_texts(spark, source))


def lemmatize_tokens(spark, source):
    tok = lexical.tokenize_texts(load_texts(spark, source))
    return lexical.lemmatize_tokens(tok, _read(spark, source, "lexicon"))


def texts_without_tokens(spark, source):
    pages = _read(spark, source, "lyric_pages")
    current = sp.current_fetches(pages.select("fetch_id", "page_url", "fetched_at", "http_status", "html"))
    return lexical.texts_without_tokens(load_texts(spark, source), pages, current.select("fetch_id"),
                                        _read(spark, source, "lyric_tokens"))


def text_prefix_drift(spark, source):
    """Analysed text prefixes compared with the current lyrics text of their page."""
    return lexical.text_prefix_drift(_read(spark, source, "lyric_tokens"), _read(spark, source, "lyric_pages"),
                                     load_texts(spark, source))


def analysis_coverage(spark, source):
    """Per chart year, how many entries have lyrics and how many of those were analysed."""
    return lexical.analysis_coverage(load_songs(spark, source), _read(spark, source, "lyric_tokens"))


def morphological_analysis(spark, source):
    """Analyse every current lyrics text in context with readings learned from
    the analyser's earlier token rows, backed by the lexicon."""
    context, forms = analysis.learn_readings(_read(spark, source, "lyric_tokens"))
    return analysis.analyse_texts(load_texts(spark, source), context, forms,
                                  _read(spark, source, "lexicon"))


def lyrics_cleanup_report(spark, source):
    return ingest.lyrics_cleanup_report(_read(spark, source, "lyric_pages"))


def analysis_disagreement(spark, source):
    return lexical.analysis_disagreement(_read(spark, source, "lyric_tokens"), _read(spark, source, "lexicon"))


def chart_entry_changes(spark, source):
    return ingest.chart_entry_changes(_read(spark, source, "chart_pages"))


# -- after a new crawl -------------------------------------------------------------------

def load_current_lyrics(spark: SparkSession, source: str) -> DataFrame:
    return recrawl.current_lyrics(_read(spark, source, "lyric_pages"), _read(spark, source, "lyric_recrawl"))


def _compared_lyrics(spark: SparkSession, source: str) -> DataFrame:
    return recrawl.compared_lyrics(_read(spark, source, "lyric_pages"), _read(spark, source, "lyric_recrawl"),
                                   _read(spark, source, "lyric_tokens"))


def same_lyrics_pages(spark, source, percent: int = 80):
    """Groups of lyrics pages that carry nearly the same lyrics under different addresses."""
    return recrawl.same_lyrics_pages(load_current_lyrics(spark, source), percent)


def reanalysis_queue(spark, source):
    """Lyrics pages whose current lyrics differ from the analysed ones, with the text to analyse."""
    return recrawl.reanalysis_queue(_compared_lyrics(spark, source))


def current_tokens(spark, source, folder: str | None = None):
    """Store the tokens of all pages with unchanged lyrics under their current fetch, as ``current_tokens``."""
    return _store(spark, recrawl.current_tokens(_compared_lyrics(spark, source), _read(spark, source, "lyric_tokens")),
                  _folder(spark, source, folder, "current_tokens"))


def artist_name_variants(spark, source):
    """Pairs of charted artists of which one name holds the other, for the lists of known spellings."""
    return charts.artist_name_variants(load_entries(spark, source))


# -- the whole study -----------------------------------------------------------------------

def report_all(spark, source, folder: str | None = None, aliases=fe.TITLE_ALIASES, canonical=fe.CANONICAL_ARTISTS,
               excluded_titles=(), min_freq: int = 5, max_words: int = 200, terms: int = 20, largest: int = 3,
               smallest: int = 1, artists: int = 25, leaders: int = 20, highlight: int = 5):
    """Run the study from stored pages and tokens to the tables behind its plots, stored in ``folder``.

    Writes ``word_clouds``, ``rank_shift``, ``vocabulary_report``, ``artist_heatmap`` and
    ``vote_leaderboard`` in the place of earlier ones, and returns the rows stored of each.  Pages
    are parsed once.  ``excluded_titles`` are left out of the vocabulary report.
    """
    songs = saved(ingest.attach_texts(load_entries(spark, source, aliases, canonical), load_texts(spark, source)).drop("text"))
    tables = study.report_tables(songs, _read(spark, source, "lyric_tokens"), min_freq, max_words, terms, excluded_titles,
                                 largest, smallest, artists, leaders, highlight)
    return _stored_counts(spark, tables, _folder(spark, source, folder, "reports"))


def refresh_study(spark, source, folder: str | None = None, aliases=fe.TITLE_ALIASES, canonical=fe.CANONICAL_ARTISTS,
                  excluded_titles=(), min_freq: int = 5, max_words: int = 200, terms: int = 20, largest: int = 3,
                  smallest: int = 1, artists: int = 25, leaders: int = 20, highlight: int = 5):
    """Bring the whole study up to date after a new crawl; returns the token table.

    Stores ``tokens`` (the words of every page's current lyrics, analysed anew only where they
    changed), ``songs`` with these lyrics as the only text of their address, and the tables of
    :func:`report_all` built from both.
    """
    out = _folder(spark, source, folder, "refreshed")
    tokens = _store(spark, recrawl.refreshed_tokens(saved(_compared_lyrics(spark, source)), _read(spark, source, "lyric_tokens"),
                                                    _read(spark, source, "lexicon")), out + "/tokens")
    texts = load_current_lyrics(spark, source).select(
        "page_url", "fetch_id", F.lit(0).alias("node_pos"), "text", ft.language_tag("text").alias("lang"))
    songs_df = _store(spark, ingest.attach_texts(load_entries(spark, source, aliases, canonical), texts), out + "/songs")
    for name, df in study.report_tables(songs_df, tokens, min_freq, max_words, terms, excluded_titles, largest, smallest,
                                        artists, leaders, highlight).items():
        files.write_table(df, f"{out}/{name}")
    return tokens


def _stored_counts(spark, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Store tables by name and count the rows stored."""
    counts = [_store(spark, df, f"{folder}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionAll, counts)


def song_themes(spark, source, k: int = 12, folder: str | None = None):
    """Group the Estonian songs into themes by their words, and store each theme's ``theme_lemmas``."""
    out = _folder(spark, source, folder, "themes")
    themes, means = study.song_themes(load_content_terms(spark, source), k)
    files.write_table(study.leading_lemmas(means), out + "/theme_lemmas")
    return _store(spark, themes, out + "/song_themes")


def repaired_votes(spark, source, folder: str | None = None):
    """Estimate missing and misread votes from the rest of their chart, and store each artist's total.

    Stores the entries as ``repaired_votes`` and the totals as ``artist_fixed_votes``.
    """
    out = _folder(spark, source, folder, "votes")
    repaired = _store(spark, votes.repaired_votes(load_entries(spark, source)), out + "/repaired_votes")
    files.write_table(votes.artist_totals(repaired), out + "/artist_fixed_votes")
    return repaired
