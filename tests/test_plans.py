"""Physical plan shape: no pair-producing joins, Python only for page parsing,
column pruning into the scans."""
import contextlib
import io
import re

import pytest

from hitlex import jobs

PAGE_PARSING = {"chart_cells", "missing_lyrics", "tokenize_texts", "lemmatize_tokens", "texts_without_tokens",
                "song_tokens", "song_tokens_by_prefix", "text_prefix_drift",
                "analysis_coverage"}
NO_PAGES = ["chart_manifest", "chart_fetch_check", "fetch_health", "refetch_changes", "repair_page_encoding",
            "prefix_collisions", "corpus_top_lemmas", "approx_lemma_songs", "lexicon_ambiguity",
            "lexicon_coverage", "unknown_words"]
REPORTS = ["artist_track_counts", "first_appearances", "artist_year_grid", "artist_vote_totals",
           "artist_heatmap", "vote_leaderboard", "station_vote_leaders", "song_chart_runs",
           "top_artists_per_station", "cross_station_hits", "returning_entries", "station_pair_overlap",
           "artist_debut_cohorts", "hot_artist_profile", "chart_size_check", "approx_vote_quantiles",
           "period_song_counts", "text_languages", "content_terms", "term_pos_frequency",
           "term_period_frequency", "top_terms", "word_clouds", "rank_shift", "lemma_year_trend",
           "period_vocabulary_shift", "vocabulary_report", "vocabulary_extremes", "artist_vocabulary",
           "approx_yearly_vocabulary"]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", NO_PAGES + REPORTS + sorted(PAGE_PARSING))
def test_no_pair_producing_join_and_no_row_udf(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize("name", NO_PAGES)
def test_python_runs_only_where_pages_are_parsed(spark, sf001, name):
    assert "ArrowEvalPython" not in _plan(getattr(jobs, name)(spark, sf001))


@pytest.mark.parametrize("name", ["chart_cells", "content_terms", "vocabulary_report", "first_appearances",
                                  "rank_shift"])
def test_each_page_is_parsed_once_per_table(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    df.collect()
    # After execution adaptive planning reuses repeated stages; the final plan
    # parses each page table (charts, lyrics) once and never in a filter copy.
    plan = _plan(df)
    tree = plan.split("== Initial Plan ==")[0]
    parses = set(re.findall(r"ArrowEvalPython \((\d+)\)", tree))
    scans = set(re.findall(r"Scan parquet\s+\((\d+)\)", tree))
    bodies = {k for k in scans if re.search(rf"^\({k}\) Scan parquet.*?ReadSchema: [^\n]*html", plan, flags=re.M | re.S)
              and "html" in re.search(rf"^\({k}\) Scan parquet.*?ReadSchema: ([^\n]*)", plan, flags=re.M | re.S)[1]}
    tables = 1 if name in ("chart_cells", "first_appearances") else 2
    assert len(parses) == tables
    assert len(bodies) == tables


def test_token_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.corpus_top_lemmas(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    token_scan = [s for s in schemas if "pos_tag" in s][0]
    assert "word" not in token_scan and "text_prefix" not in token_scan
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters:")]
    assert any("IsNotNull(lemma)" in line and "punct" in line for line in pushed)


def test_page_bodies_not_read_for_manifest_checks(spark, sf001):
    plan = _plan(jobs.fetch_health(spark, sf001))
    assert "html" not in "".join(re.findall(r"ReadSchema: [^\n]*", plan))


@pytest.mark.parametrize("name", ["chart_cells", "load_texts", "load_songs", "lyrics_cleanup_report",
                                  "content_terms", "text_prefix_drift"])
def test_no_shuffle_carries_page_bodies(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    sections = re.split(r"\n(?=\(\d+\) )", plan)
    moved = [s for s in sections if re.match(r"\(\d+\) (Exchange|BroadcastExchange)", s)]
    assert moved
    for s in moved:
        inputs = re.search(r"Input \[\d+\]: \[([^\]]*)\]", s).group(1)
        assert not re.search(r"\bhtml#", inputs), s
