"""Crawl checks on invented fetch histories, against plain Python."""
import datetime as dt
import random

import pytest

from hitlex.plans import ingest
from hitlex.sources import tables as st


def _history(seed, n=400):
    rnd = random.Random(seed)
    t0 = dt.datetime(2016, 1, 1)
    rows = []
    for i in range(n):
        url = rnd.choice(["http://a.example/x", "http://a.example/y", "http://B.example/z"])
        at = t0 + dt.timedelta(seconds=rnd.randrange(0, 200))  # repeated times give ties
        status = rnd.choice([200, 200, 200, 404])
        html = None if status != 200 or rnd.random() < 0.05 else rnd.choice(["<p>a</p>", "<p>b</p>", "<p>a </p>"])
        rows.append((i, url, 1, at, status, html))
    return rows


def _expected_changes(rows, kind):
    by_url = {}
    for fid, url, _, at, status, html in rows:
        if status == 200 and html is not None:
            by_url.setdefault(url, []).append((at, fid, html))
    out = []
    for url, fs in by_url.items():
        fs.sort()
        for (pa, pf, ph), (a, f, h) in zip(fs, fs[1:]):
            if ph != h:
                out.append((kind, url, pf, f, a))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("bucket_seconds", [7, 86400])
def test_refetch_changes_matches_sequential_scan(spark, seed, bucket_seconds):
    rows = _history(seed)
    chart = spark.createDataFrame(rows, st.CHART_PAGES)
    lyrics = spark.createDataFrame([r[:2] + r[3:] for r in rows[:150]], st.LYRIC_PAGES)
    got = sorted(tuple(r) for r in ingest.refetch_changes(chart, lyrics, bucket_seconds).collect())
    exp = sorted(_expected_changes(rows, "chart") + _expected_changes(rows[:150], "lyrics"))
    assert got == exp


def test_fetch_health_counts(spark):
    rows = _history(5)
    chart = spark.createDataFrame(rows, st.CHART_PAGES)
    lyrics = spark.createDataFrame([], st.LYRIC_PAGES)
    got = {(r.host, r.http_status): (r.fetches, r.urls, r.refetched)
           for r in ingest.fetch_health(chart, lyrics).collect()}
    per_url = {}
    for _, url, _, _, status, _ in rows:
        per_url.setdefault(url, []).append(status)
    exp = {}
    for url, statuses in per_url.items():
        host = url.split("://")[1].split("/")[0].lower()
        for s in set(statuses):
            f, u, r = exp.get((host, s), (0, 0, 0))
            exp[(host, s)] = (f + statuses.count(s), u + 1, r + (len(statuses) > 1))
    assert got == exp


def test_current_fetch_prefers_latest_then_larger_id(spark):
    from hitlex.sources.pages import current_fetches

    t = dt.datetime(2016, 5, 1)
    rows = [(1, "u", 1, t, 200, "a"), (2, "u", 1, t, 200, "b"), (3, "u", 1, t + dt.timedelta(1), 500, None),
            (4, "u", 1, t + dt.timedelta(2), 200, None), (5, "v", 1, t, 404, None)]
    df = spark.createDataFrame(rows, st.CHART_PAGES)
    assert [r.fetch_id for r in current_fetches(df).collect()] == [2]


def _chart(*entries):
    rows = "".join(f"<tr><td>{i + 1}.</td><td>{e}</td></tr>" for i, e in enumerate(entries))
    return f"<table><tr><td><table>{rows}</table></td></tr></table>"


def test_chart_entry_changes(spark):
    t = dt.datetime(2016, 1, 1)
    rows = [(1, "http://c/2001", 7, t, 200, _chart("X - A (10)", "Y - B (5)")),
            (2, "http://c/2001", 7, t + dt.timedelta(days=40), 200, _chart("X - A (10)", "Z - C (7)", "W - D (1)")),
            (3, "http://c/2001", 7, t + dt.timedelta(days=80), 500, None),
            (4, "http://c/2001", 7, t + dt.timedelta(days=90), 200, _chart("X - A (10)", "Z - C (7)", "W - D (1)")),
            (5, "http://c/2002", 7, t, 200, _chart("Q - R (3)"))]
    got = sorted(tuple(r) for r in ingest.chart_entry_changes(spark.createDataFrame(rows, st.CHART_PAGES)).collect())
    assert got == [("http://c/2001", 7, 2001, 2, 1, 2, "Y - B (5)", "Z - C (7)"),
                   ("http://c/2001", 7, 2001, 3, 1, 2, None, "W - D (1)")]
