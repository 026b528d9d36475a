"""CSV and snapshot round trips, stream restarts and the resumable ingest."""

import os
import pathlib

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hitlex import jobs
from hitlex.plans import lexical
from hitlex.sources import files
from hitlex.sources import tables as st
from hitlex.streaming import ingest as streams

# Invented lyrics lines with the characters that break naive CSV handling.
ODD_TEXTS = ["  outer spaces  ", "semi;colon", 'say "hi"', "back\\slash", "two\nlines", "crlf\r\nline",
             "", None, "NA", "comma, here", "tab\tinside", "#hash first"]


def _songs_rows(spark):
    rows = [(1, 2000 + i, i + 1, None if i % 3 == 0 else 10 * i, f"raw {i}", f"T {i}", "A", "x", "s", "u",
             100 + i, 0, t, "en") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, st.SONGS)


def test_songs_csv_round_trip(spark, scratch):
    df = _songs_rows(spark)
    location = files.write_songs_csv(df, scratch + "/songs_csv")
    back = files.read_songs_csv(spark, location, st.SONGS)
    got = sorted(back.collect(), key=lambda r: r["rank"])
    exp = sorted(df.collect(), key=lambda r: r["rank"])
    for g, e in zip(got, exp):
        want = e.asDict()
        if want["text"] == "NA":
            want["text"] = None
        assert g.asDict() == want
    assert len(got) == len(exp)


def test_tokens_csv_round_trip(spark, scratch):
    rows = [(1, i, t, w, None if i == 2 else "lemma", "punct") for i, (t, w) in
            enumerate([(" Ilus öö\n", ","), ("a;b", '"'), ("x", "'"), ("  y", "\\")])]
    df = spark.createDataFrame(rows, st.LYRIC_TOKENS)
    location = files.write_tokens_csv(df, scratch + "/tok")
    back = files.read_tokens_csv(spark, location, st.LYRIC_TOKENS)
    assert sorted(back.collect()) == sorted(df.collect())


def test_snapshot_tables(spark, sf001, scratch):
    out = jobs.snapshot_tables(spark, sf001, folder=scratch + "/snap").collect()
    assert {r.table_name for r in out} == {"entries", "texts", "songs"}
    assert all(r.equal and r.rows_written == r.rows_loaded > 0 for r in out)
    again = jobs.snapshot_tables(spark, sf001, folder=scratch + "/snap").collect()
    assert sorted(again) == sorted(out)


def _split_folder(spark, src, dst, keep):
    """Copy the input tables into ``dst``; fetch tables keep only rows passing ``keep``."""
    os.makedirs(dst, exist_ok=True)
    for name in ("stations", "lexicon", "lyric_tokens"):
        pd.read_parquet(f"{src}/{name}.parquet").to_parquet(f"{dst}/{name}.parquet")
    for name in ("chart_pages", "lyric_pages"):
        df = pd.read_parquet(f"{src}/{name}.parquet")
        df[keep(df)].to_parquet(f"{dst}/{name}.parquet")


def test_ingest_resume_over_growing_input(spark, sf001, scratch):
    first, full, state = scratch + "/first", scratch + "/full", scratch + "/state"
    # The first run sees odd fetch ids only, so older refetches arrive after newer ones.
    _split_folder(spark, sf001, first, lambda d: d.fetch_id % 2 == 1)
    _split_folder(spark, sf001, full, lambda d: d.fetch_id > -1)
    one = streams.ingest_resume(spark, first, folder=state)
    assert one.count() > 0
    streams.ingest_resume(spark, full, folder=state)
    got = streams.ingest_resume(spark, full, folder=state)  # a repeated run changes nothing
    exp = jobs.load_entries(spark, sf001)
    assert got.exceptAll(exp).isEmpty() and exp.exceptAll(got).isEmpty()
    texts = files.read_stored(spark, state + "/texts")
    exp_texts = jobs.load_texts(spark, sf001)
    assert texts.exceptAll(exp_texts).isEmpty() and exp_texts.exceptAll(texts).isEmpty()
    applied = spark.read.parquet(state + "/applied")
    assert applied.count() == applied.distinct().count()


def _stream_folder(src, dst, name, parts):
    """Write ``name`` as a folder of part files, one per row filter in ``parts``."""
    df = pd.read_parquet(f"{src}/{name}.parquet")
    os.makedirs(f"{dst}/{name}.parquet", exist_ok=True)
    for i, keep in enumerate(parts):
        df[keep(df)].to_parquet(f"{dst}/{name}.parquet/part-{i}.parquet")


def test_token_stream_restarts_without_loss_or_duplicates(spark, sf001, scratch):
    src, out = scratch + "/in", scratch + "/out"
    _stream_folder(sf001, src, "lyric_tokens", [lambda d: d.fetch_id % 2 == 0])
    first = streams.token_stream_ingest(spark, src, folder=out).count()
    _stream_folder(sf001, src, "lyric_tokens", [lambda d: d.fetch_id % 2 == 0, lambda d: d.fetch_id > -1])
    got = streams.token_stream_ingest(spark, src, folder=out)
    exp = jobs.dedupe_tokens(spark, sf001, folder=scratch + "/dedup").drop("copies")
    assert 0 < first < got.count()
    assert got.exceptAll(exp).isEmpty() and exp.exceptAll(got).isEmpty()


def test_chart_stream_with_late_refetch(spark, sf001, scratch):
    src, out = scratch + "/in", scratch + "/out"
    os.makedirs(src, exist_ok=True)
    pd.read_parquet(f"{sf001}/stations.parquet").to_parquet(f"{src}/stations.parquet")
    # Newer fetches first, the older ones of refetched pages in a later batch.
    _stream_folder(sf001, src, "chart_pages", [lambda d: d.fetch_id % 2 == 1])
    streams.chart_stream_ingest(spark, src, folder=out)
    _stream_folder(sf001, src, "chart_pages", [lambda d: d.fetch_id % 2 == 1, lambda d: d.fetch_id % 2 == 0])
    got = streams.chart_stream_ingest(spark, src, folder=out)
    exp = jobs.load_entries(spark, sf001)
    assert got.exceptAll(exp).isEmpty() and exp.exceptAll(got).isEmpty()


def test_lyrics_stream(spark, sf001, scratch):
    src, out = scratch + "/in", scratch + "/out"
    _stream_folder(sf001, src, "lyric_pages", [lambda d: d.fetch_id % 3 != 0, lambda d: d.fetch_id % 3 == 0])
    got = streams.lyrics_stream_ingest(spark, src, folder=out)
    exp = jobs.load_texts(spark, sf001)
    assert got.exceptAll(exp).isEmpty() and exp.exceptAll(got).isEmpty()


def test_quarantine_splits_entries(spark, sf001, scratch):
    q = jobs.chart_entry_quarantine(spark, sf001, folder=scratch + "/q")
    clean = files.read_stored(spark, scratch + "/q/entries_clean")
    allx = jobs.load_entries(spark, sf001)
    assert q.count() + clean.count() == allx.count()
    assert clean.filter(F.col("artist").isNull() | F.col("votes").isNull()).count() == 0
    assert {r.reason for r in q.select("reason").distinct().collect()} <= {"no_split", "no_votes"}


def test_strict_fetch_check_fails_on_missing_page(spark, sf001, scratch):
    src = scratch + "/src"
    _split_folder(spark, sf001, src, lambda d: d.fetch_id != d.fetch_id.min())
    assert jobs.chart_fetch_check(spark, src).count() == 1
    with pytest.raises(RuntimeError, match="1 chart pages"):
        jobs.chart_fetch_check(spark, src, strict=True)


def test_newer_empty_chart_page_replaces_older_entries(spark, scratch):
    # Invented crawl: the 2001 page was refetched and the newer copy lost its table.
    import datetime as dt

    t = dt.datetime(2016, 5, 1)
    full = ("<table><tr><td><table><tr><td>1.</td><td>Mari - Öö (10)</td></tr>"
            "<tr><td>2.</td><td>Jaan - Sun (5)</td></tr></table></td></tr></table>")
    src = scratch + "/src"
    spark.createDataFrame([(1, "s", None, "http://c/?y=", "http://l/", 2000, 2001)], st.STATIONS) \
        .write.parquet(src + "/stations.parquet")
    spark.createDataFrame([(1, "http://c/?y=2000", 1, t, 200, full), (2, "http://c/?y=2001", 1, t, 200, full),
                           (3, "http://c/?y=2001", 1, t + dt.timedelta(days=30), 200, "<p>moved</p>")],
                          st.CHART_PAGES).write.parquet(src + "/chart_pages.parquet")
    spark.createDataFrame([], st.LYRIC_PAGES).write.parquet(src + "/lyric_pages.parquet")
    batch = jobs.load_entries(spark, src)
    resumed = streams.ingest_resume(spark, src, folder=scratch + "/state")
    streamed = streams.chart_stream_ingest(spark, src, folder=scratch + "/stream")
    for df in (batch, resumed, streamed):
        assert sorted((r.year, r["rank"], r.artist) for r in df.collect()) == [(2000, 1, "Mari"), (2000, 2, "Jaan")]


def test_rewriting_a_table_replaces_its_rows_for_any_reader(spark, scratch):
    path = scratch + "/table"
    files.write_table(spark.createDataFrame([(1,)], "x int"), path)
    files.write_table(spark.createDataFrame([(2,), (3,)], "x int"), path)
    assert sorted(r.x for r in spark.read.parquet(path).collect()) == [2, 3]
    files.write_table(spark.read.parquet(path).selectExpr("x + 1 AS x"), path)
    assert sorted(r.x for r in spark.read.parquet(path).collect()) == [3, 4]
    for value in ("a", "b"):
        files.write_csv(spark.createDataFrame([(value,)], "x string"), scratch + "/csv", ";")
        assert [r.x for r in spark.read.csv(scratch + "/csv", header=True).collect()] == [value]


def test_streamed_tokens_keep_the_same_copy_as_the_batch_job(spark, scratch):
    # Invented tokens: copies of one position differ, and the smaller one arrives in a later file.
    table = scratch + "/src/lyric_tokens.parquet"
    for word in ("b", "a"):
        spark.createDataFrame([(1, 0, "p", word, word, "noun"), (1, 1, "p", "x", None, "noun")], st.LYRIC_TOKENS) \
            .write.mode("append").parquet(table)
        streamed = streams.token_stream_ingest(spark, scratch + "/src", folder=scratch + "/tokens")
        wanted = lexical.dedupe_tokens(spark.read.parquet(table)).drop("copies")
        assert sorted(map(str, streamed.collect())) == sorted(map(str, wanted.select(streamed.columns).collect()))
    assert streamed.filter("token_pos = 0").first().word == "a"


def test_streamed_tokens_move_once(spark, scratch, monkeypatch):
    # Invented tokens: copies and missing values, spread over two runs, of which the second repeats some of the first.
    rows = [(fetch, pos, "p", word, None, "noun") for fetch in (None, 1, 2, 3) for pos in (None, 0, 1) for word in ("b", None, "b")]
    replace, moves = files._replace, []
    def counted(df, *rest):
        moves.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange"))
        replace(df, *rest)
    monkeypatch.setattr(files, "_replace", counted)
    for part in (rows[:20], rows[10:]):
        spark.createDataFrame(part, st.LYRIC_TOKENS).repartition(3).write.mode("append").parquet(scratch + "/src/lyric_tokens.parquet")
        streamed = streams.token_stream_ingest(spark, scratch + "/src", folder=scratch + "/tokens")
    assert moves == [1, 1]
    wanted = lexical.dedupe_tokens(spark.createDataFrame(rows, st.LYRIC_TOKENS)).select(streamed.columns)
    assert sorted(map(str, streamed.collect())) == sorted(map(str, wanted.collect()))


def _bucket_files(path):
    return {str(f.relative_to(path)) for f in pathlib.Path(path).glob("_bucket=*/part-*")}


def test_one_new_page_rewrites_one_bucket_and_parses_no_old_page(spark, sf001, scratch):
    first, second, state = scratch + "/first", scratch + "/second", scratch + "/state"
    new = pd.read_parquet(f"{sf001}/lyric_pages.parquet").query("http_status == 200").fetch_id.max()
    _split_folder(spark, sf001, first, lambda d: d.fetch_id != new)
    _split_folder(spark, sf001, second, lambda d: d.fetch_id > -1)
    streams.ingest_resume(spark, first, folder=state)
    before = {name: _bucket_files(f"{state}/{name}") for name in ("texts", "lyric_fetches", "entries", "chart_fetches")}
    # Made up to show that they aren't read again: all old pages of the second input hold other text.
    pages = pd.read_parquet(second + "/lyric_pages.parquet")
    pages.loc[(pages.fetch_id != new) & pages.html.notna(), "html"] = "<style></style><table><tr><td>other</td></tr></table>"
    pages.to_parquet(second + "/lyric_pages.parquet")
    streams.ingest_resume(spark, second, folder=state)
    for name, earlier in before.items():
        changed = {file.split("/")[0] for file in earlier ^ _bucket_files(f"{state}/{name}")}
        assert len(changed) == (name in ("texts", "lyric_fetches")), name
    texts, exp = files.read_stored(spark, state + "/texts"), jobs.load_texts(spark, sf001)
    assert texts.exceptAll(exp).isEmpty() and exp.exceptAll(texts).isEmpty()


@pytest.mark.parametrize("moved", [0, 1, 2, 3])
def test_a_stopped_replacement_is_finished_by_the_next_reader(spark, scratch, monkeypatch, moved):
    path, keys = scratch + "/table", ["k"]
    def latest(rows):
        return rows.groupBy("k").agg(F.max("v").alias("v"))
    files.merge_rows(spark.createDataFrame([(i, 1) for i in range(20)], "k int, v int"), path, keys, latest, 4)
    rename, left = files._rename, [moved]
    def stops(storage, source, target):
        if left[0] == 0:
            raise OSError("stopped")
        left[0] -= 1
        rename(storage, source, target)
    monkeypatch.setattr(files, "_rename", stops)
    with pytest.raises(OSError, match="stopped"):
        files.merge_rows(spark.createDataFrame([(3, 2), (4, 2)], "k int, v int"), path, keys, latest, 4)
    monkeypatch.setattr(files, "_rename", rename)
    got = {r.k: r.v for r in files.read_stored(spark, path).collect()}
    assert got == {i: 2 if moved and i in (3, 4) else 1 for i in range(20)}  # all or nothing
