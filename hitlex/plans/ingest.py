"""Ingest plans: from stations and stored page fetches to chart entries, lyrics
texts and the song table, plus the crawl checks around them.

Data flow::

    stations ──► chart_manifest ──► chart_fetch_check
    chart_pages ─► current fetch ─► repair ─► entry cells ─► parse ─► entries ─┐
    lyric_pages ─► current fetch ─► repair ─► styled tables ─► clean ─► texts ──┴► songs

Only the node selection of a page runs in Python (a pandas UDF over whole
Arrow batches); encoding repair, clean-up and every parsing rule are built-in
expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlex.functions import entry as fe
from hitlex.functions import text as ft
from hitlex.operators.rows import consecutive_pairs
from hitlex.sources import pages as sp


def chart_manifest(stations: DataFrame) -> DataFrame:
    """One chart page address per station and crawled year, both ends included.

    ``sequence`` runs backwards when the bounds are reversed, so such stations
    are given no years at all.
    """
    years = F.when(F.col("first_year") <= F.col("last_year"),
                   F.sequence("first_year", "last_year"))
    return (stations
            .select("station_id", "chart_url_base", F.explode(years).alias("year"))
            .select("station_id", "year",
                    F.concat("chart_url_base", F.lpad(F.col("year").cast("string"), 4, "0"))
                    .alias("page_url")))


def chart_cell_arrays(fetches: DataFrame) -> DataFrame:
    """One row per chart fetch with the texts of its entry cells, in page order."""
    return fetches.select(
        "page_url", "station_id", "fetch_id", "fetched_at",
        fe.year_from_url("page_url").alias("year"),
        sp.chart_cell_texts(sp.repaired_html("html")).alias("cells"))


def explode_cells(cell_arrays: DataFrame) -> DataFrame:
    # The outer explode keeps the optimizer from inferring a filter on the
    # array and pushing a second evaluation of the page parser below joins.
    return (cell_arrays.select("page_url", "station_id", "fetch_id", "year",
                               F.posexplode_outer("cells").alias("node_pos", "raw_entry"))
            .filter(F.col("node_pos").isNotNull()))


def chart_cells(chart_pages: DataFrame) -> DataFrame:
    """Raw text of every entry cell of the current fetch of each chart page."""
    pages = chart_pages.select("fetch_id", "page_url", "station_id", "fetched_at", "http_status", "html")
    parsed = chart_cell_arrays(pages.filter(sp.usable(pages)))
    return explode_cells(sp.keep_current(parsed))


def parse_entries(cells: DataFrame, stations: DataFrame, aliases=fe.TITLE_ALIASES,
                  canonical=fe.CANONICAL_ARTISTS) -> DataFrame:
    """Chart cells to ranked entries with votes, title, artist, track, slug and lyrics URL.

    ``aliases`` are title rewrites applied once each and ``canonical`` artist
    names absorb any artist containing them.
    """
    title = fe.entry_title("raw_entry", aliases)
    parsed = (cells
              .select("station_id", "year", (F.col("node_pos") + 1).alias("rank"),
                      fe.parse_votes("raw_entry").alias("votes"), "raw_entry",
                      title.alias("title"))
              .withColumn("artist", fe.extract_artist("title", canonical))
              .withColumn("track", fe.extract_track("title"))
              .withColumn("slug", fe.slugify("title")))
    bases = stations.select("station_id", "lyrics_url_base")
    return (parsed.join(bases, "station_id", "left")
            .select("station_id", "year", "rank", "votes", "raw_entry", "title", "artist",
                    "track", "slug", fe.text_url("slug", "lyrics_url_base").alias("text_url")))


def quarantine_reason():
    """``no_split`` for an entry without artist and track, else ``no_votes``
    without votes, else NULL."""
    return (F.when(F.col("artist").isNull(), F.lit("no_split"))
            .when(F.col("votes").isNull(), F.lit("no_votes")))


def lyric_block_arrays(fetches: DataFrame) -> DataFrame:
    """One row per lyrics fetch with its cleaned text blocks, in page order."""
    blocks = F.transform(sp.styled_table_texts(sp.repaired_html("html")), ft.strip_page_boilerplate)
    return fetches.select("page_url", "fetch_id", "fetched_at", blocks.alias("blocks"))


def explode_blocks(block_arrays: DataFrame, markers: str = ft.ESTONIAN_MARKERS) -> DataFrame:
    """Text rows of block arrays: one per distinct text of a page, at its first position.

    The de-duplication works on the array of one page inside its row, so it
    needs no shuffle.
    """
    exploded = (block_arrays.select("page_url", "fetch_id", "blocks",
                                    F.posexplode_outer("blocks").alias("node_pos", "text"))
                .filter(F.col("node_pos").isNotNull()))
    # coalesce keeps the optimizer from inferring a NOT NULL filter on the
    # parsed array, which it would push below joins as a second parse.
    first = F.coalesce(F.array_position("blocks", F.col("text")), F.lit(0)) == F.col("node_pos") + 1
    return (exploded.filter(first)
            .select("page_url", "fetch_id", "node_pos", "text",
                    ft.language_tag("text", markers).alias("lang")))


def lyric_texts(lyric_pages: DataFrame, markers: str = ft.ESTONIAN_MARKERS) -> DataFrame:
    """Cleaned lyrics text blocks of the current fetch of every lyrics page."""
    pages = lyric_pages.select("fetch_id", "page_url", "fetched_at", "http_status", "html")
    parsed = lyric_block_arrays(pages.filter(sp.usable(pages)))
    return explode_blocks(sp.keep_current(parsed), markers)


def lyrics_cleanup_report(lyric_pages: DataFrame) -> DataFrame:
    """Characters each clean-up cut removes from every text block of the current
    lyrics fetches, with a flag for cuts that look like lost lyrics.

    The asterisk cut deletes everything before the last ``*``; an asterisk in
    the lyrics themselves therefore drops text.  ``suspect`` marks blocks where
    that cut removed more than half of the text left by the comment cut while
    the indentation cut found nothing.
    """
    pages = lyric_pages.select("fetch_id", "page_url", "fetched_at", "http_status", "html")
    parsed = (pages.filter(sp.usable(pages))
              .select("page_url", "fetch_id", "fetched_at", sp.styled_table_texts(sp.repaired_html("html")).alias("b")))
    raw = (sp.keep_current(parsed)
           .select("page_url", "fetch_id", F.posexplode_outer("b").alias("node_pos", "raw"))
           .filter(F.col("node_pos").isNotNull()))
    step1 = F.substring_index("raw", "/*", 1)
    step2 = F.substring_index(step1, "*", -1)
    step3 = F.regexp_replace(step2, ft.INDENT_PATTERN, "")
    out = raw.select("page_url", "fetch_id", "node_pos", F.length("raw").alias("raw_chars"),
                     F.length(step1).alias("_l1"), F.length(step2).alias("_l2"), F.length(step3).alias("text_chars"))
    return out.select(
        "page_url", "fetch_id", "node_pos", "raw_chars",
        (F.col("raw_chars") - F.col("_l1")).alias("comment_cut"),
        (F.col("_l1") - F.col("_l2")).alias("asterisk_cut"),
        (F.col("_l2") - F.col("text_chars")).alias("indent_cut"),
        "text_chars",
        ((F.col("_l1") - F.col("_l2") > F.col("_l1") / 2) & (F.col("_l2") == F.col("text_chars")))
        .alias("suspect"))


def attach_texts(entries: DataFrame, texts: DataFrame) -> DataFrame:
    """Songs: every entry with each of its lyrics texts, or once with NULLs.

    Whole-row duplicates can only come from repeated entry rows, because texts
    are unique per page and position, so the entries are de-duplicated before
    the join and the lyrics never enter that shuffle.
    """
    t = texts.select(F.col("page_url").alias("text_url"), F.col("fetch_id").alias("doc_id"),
                     "node_pos", "text", "lang")
    return (entries.distinct().join(t, "text_url", "left")
            .select("station_id", "year", "rank", "votes", "raw_entry", "title", "artist",
                    "track", "slug", "text_url", "doc_id", "node_pos", "text", "lang"))


def fetch_stats(pages: DataFrame) -> DataFrame:
    """Per page URL: attempts, whether a usable fetch exists, and the latest fetch."""
    return pages.groupBy("page_url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(sp.usable(pages).cast("int")).alias("has_usable"),
        F.max(F.struct("fetched_at", "fetch_id", "http_status")).alias("latest"))


def chart_fetch_check(stations: DataFrame, chart_pages: DataFrame) -> DataFrame:
    """Manifest chart pages without a usable fetch of exactly their URL."""
    stats = fetch_stats(chart_pages.select("page_url", "fetched_at", "fetch_id", "http_status", "html"))
    return (chart_manifest(stations).join(stats, "page_url", "left")
            .filter(F.coalesce("has_usable", F.lit(0)) == 0)
            .select("station_id", "year", "page_url",
                    F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
                    F.col("latest.http_status").alias("last_status")))


def missing_lyrics(entries: DataFrame, lyric_pages: DataFrame) -> DataFrame:
    """Lyrics addresses of chart entries that have no usable fetch."""
    need = (entries.filter(F.col("text_url").isNotNull())
            .groupBy("text_url").agg(F.count(F.lit(1)).alias("entries")))
    stats = (fetch_stats(lyric_pages.select("page_url", "fetched_at", "fetch_id", "http_status", "html"))
             .withColumnRenamed("page_url", "text_url"))
    return (need.join(stats, "text_url", "left")
            .filter(F.coalesce("has_usable", F.lit(0)) == 0)
            .select("text_url", "entries",
                    F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts")))


def _both_kinds(chart_pages: DataFrame, lyric_pages: DataFrame, *cols) -> DataFrame:
    return (chart_pages.select(F.lit("chart").alias("kind"), *cols)
            .unionByName(lyric_pages.select(F.lit("lyrics").alias("kind"), *cols)))


def fetch_health(chart_pages: DataFrame, lyric_pages: DataFrame) -> DataFrame:
    """Crawl outcomes per page kind, host and HTTP status.

    Fetches are first reduced per URL and status, so the window that finds
    refetched URLs sees at most one row per status of a URL.
    """
    both = _both_kinds(chart_pages, lyric_pages, "page_url", "http_status", "fetched_at")
    per_url = (both.withColumn("host", ft.url_host("page_url"))
               .groupBy("kind", "host", "page_url", "http_status")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.min("fetched_at").alias("first_at"),
                    F.max("fetched_at").alias("last_at")))
    url_rows = F.sum("n").over(Window.partitionBy("kind", "host", "page_url"))
    return (per_url.withColumn("url_rows", url_rows)
            .groupBy("kind", "host", "http_status")
            .agg(F.sum("n").alias("fetches"),
                 F.count(F.lit(1)).alias("urls"),
                 F.count(F.when(F.col("url_rows") > 1, F.lit(1))).alias("refetched"),
                 F.min("first_at").alias("first_at"),
                 F.max("last_at").alias("last_at")))


def refetch_changes(chart_pages: DataFrame, lyric_pages: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Consecutive usable fetches of a page whose bodies differ.

    Bodies are compared by SHA-256 digest and length, so no page body is
    shuffled; fetches of a URL are paired per day and across days
    (:func:`~hitlex.operators.rows.consecutive_pairs`).
    """
    both = _both_kinds(chart_pages, lyric_pages,
                       "page_url", "fetched_at", "fetch_id", "http_status", "html")
    body = F.struct(F.sha2("html", 256).alias("digest"), F.length("html").alias("size"))
    pairs = consecutive_pairs(both.filter(sp.usable(both)), ["kind", "page_url"], "fetched_at", "fetch_id",
                              body, bucket_seconds)
    changed = (F.col("prev.p.digest") != F.col("cur.p.digest")) | (F.col("prev.p.size") != F.col("cur.p.size"))
    return pairs.filter(changed).select(
        "kind", "page_url", F.col("prev.id").alias("prev_fetch_id"), F.col("cur.id").alias("fetch_id"),
        F.col("cur.t").alias("fetched_at"))


def chart_entry_changes(chart_pages: DataFrame) -> DataFrame:
    """Entries that differ between consecutive usable fetches of a chart page.

    One row per page, fetch pair and rank whose raw entry differs, including
    ranks present in only one of the two fetches.  Pages are parsed where they
    are read; only the fetch pairs and their parsed cells are joined.
    """
    pages = chart_pages.select("fetch_id", "page_url", "station_id", "fetched_at", "http_status", "html")
    good = pages.filter(sp.usable(pages))
    pairs = consecutive_pairs(good, ["page_url"], "fetched_at", "fetch_id", F.col("station_id"))
    pairs = pairs.select("page_url", F.col("cur.p").alias("station_id"),
                         F.col("prev.id").alias("prev_fetch_id"), F.col("cur.id").alias("fetch_id"))
    cells = explode_cells(chart_cell_arrays(good)).select("fetch_id", "node_pos", "raw_entry")
    before = cells.select(F.col("fetch_id").alias("prev_fetch_id"), "node_pos",
                          F.col("raw_entry").alias("prev_raw_entry"))
    old = pairs.join(before, "prev_fetch_id")
    new = pairs.join(cells, "fetch_id")
    keys = ["page_url", "station_id", "prev_fetch_id", "fetch_id", "node_pos"]
    both = old.join(new, keys, "full")
    return (both.filter(~F.col("prev_raw_entry").eqNullSafe(F.col("raw_entry")))
            .select("page_url", "station_id", fe.year_from_url("page_url").alias("year"),
                    (F.col("node_pos") + 1).alias("rank"), "prev_fetch_id", "fetch_id",
                    "prev_raw_entry", "raw_entry"))


def repair_page_encoding(chart_pages: DataFrame, lyric_pages: DataFrame) -> DataFrame:
    """Every stored page body with its Latin-1 mis-decoding undone, where there is one."""
    both = _both_kinds(chart_pages, lyric_pages, "fetch_id", "html").filter(F.col("html").isNotNull())
    return (both.select("kind", "fetch_id", "html", sp.repaired_html("html").alias("fixed_html"))
            .select("kind", "fetch_id", (F.col("fixed_html") != F.col("html")).alias("repaired"),
                    "fixed_html"))


# -- DuckDB statements of the same results over the input tables, used as test oracles --

MANIFEST_SQL = """
WITH s AS (
  SELECT station_id, chart_url_base, unnest(generate_series(first_year, last_year)) AS y
  FROM stations WHERE first_year <= last_year)
SELECT station_id, CAST(y AS INTEGER) AS year,
       chart_url_base || lpad(CAST(y AS VARCHAR), 4, '0') AS page_url
FROM s
"""

CHART_PAGES_WITHOUT_USABLE_FETCH_SQL = """
WITH m AS (""" + MANIFEST_SQL + """),
st AS (
  SELECT page_url, count(*) AS attempts,
         max(CASE WHEN http_status = 200 AND html IS NOT NULL THEN 1 ELSE 0 END) AS has_usable,
         first(http_status ORDER BY fetched_at DESC, fetch_id DESC) AS last_status
  FROM chart_pages GROUP BY page_url)
SELECT m.station_id, m.year, m.page_url, coalesce(st.attempts, 0) AS attempts, st.last_status
FROM m LEFT JOIN st ON m.page_url = st.page_url
WHERE coalesce(st.has_usable, 0) = 0
"""

FETCH_OUTCOMES_SQL = """
WITH b AS (
  SELECT 'chart' AS kind, page_url, http_status, fetched_at FROM chart_pages
  UNION ALL
  SELECT 'lyrics' AS kind, page_url, http_status, fetched_at FROM lyric_pages),
h AS (
  SELECT *, CASE WHEN contains(page_url, '://')
                 THEN lower(regexp_extract(page_url, '://([^/]*)', 1)) END AS host
  FROM b),
u AS (SELECT kind, host, page_url, count(*) AS n FROM h GROUP BY kind, host, page_url)
SELECT h.kind, h.host, h.http_status, count(*) AS fetches, count(DISTINCT h.page_url) AS urls,
       count(DISTINCT CASE WHEN u.n > 1 THEN h.page_url END) AS refetched,
       min(h.fetched_at) AS first_at, max(h.fetched_at) AS last_at
FROM h JOIN u ON h.kind = u.kind AND h.host IS NOT DISTINCT FROM u.host AND h.page_url = u.page_url
GROUP BY h.kind, h.host, h.http_status
"""

CHANGED_REFETCHES_SQL = """
WITH b AS (
  SELECT 'chart' AS kind, page_url, fetched_at, fetch_id, html FROM chart_pages
  WHERE http_status = 200 AND html IS NOT NULL
  UNION ALL
  SELECT 'lyrics' AS kind, page_url, fetched_at, fetch_id, html FROM lyric_pages
  WHERE http_status = 200 AND html IS NOT NULL),
l AS (
  SELECT *, lag(fetch_id) OVER w AS prev_fetch_id, lag(html) OVER w AS prev_html
  FROM b WINDOW w AS (PARTITION BY kind, page_url ORDER BY fetched_at, fetch_id))
SELECT kind, page_url, prev_fetch_id, fetch_id, fetched_at
FROM l WHERE prev_fetch_id IS NOT NULL AND html <> prev_html
"""
