"""Chart reports over parsed entries (``station_id, year, rank, votes, raw_entry,
title, artist, track, slug, text_url``) and over songs (entries with texts).

Every report is a lazy plan of built-in aggregates, joins and windows.  Sides
joined by broadcast are cut to ``k`` rows first; windows are partitioned by a
chart (bounded by one page) or run over ``k`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlex.functions import text as ft
from hitlex.operators.rows import (complete_grid, dense_order, keep_first, sum_or_zero, top_k,
                                   top_k_per_group)
from hitlex.session import saved

# Artist profiled by default: the artist holding the most entries of the charts.
DEFAULT_HOT_ARTIST = "Põhjatäht"


def _track_key():
    # NULL tracks form one value: a struct holding NULL is itself not NULL.
    return F.struct(F.lower("track"))


def artist_track_counts(entries: DataFrame) -> DataFrame:
    """Distinct lower-cased tracks per artist; NULL artist and NULL track are values."""
    return entries.groupBy("artist").agg(F.count_distinct(_track_key()).alias("n"))


def first_appearances(entries: DataFrame) -> DataFrame:
    """Each song's (case-sensitive artist and track) first entry, with its appearances."""
    return keep_first(entries, ["artist", "track"], ["year", "rank", "station_id"],
                      ["station_id", "year", "rank", "votes"], count_as="appearances")


def artist_year_grid(entries: DataFrame) -> DataFrame:
    """Entries per artist and year over the full artist × year grid, 0 where absent."""
    counts = (entries.filter(F.col("artist").isNotNull())
              .groupBy("artist", "year").agg(F.count(F.lit(1)).alias("n")))
    return complete_grid(counts, "artist", "year", "n")


def artist_vote_totals(entries: DataFrame) -> DataFrame:
    return entries.groupBy("artist").agg(
        sum_or_zero("votes").alias("votes"),
        F.count(F.lit(1)).alias("entries"),
        F.count("votes").alias("voted"))


def top_artists_by_tracks(songs: DataFrame, k: int = 25) -> DataFrame:
    counts = artist_track_counts(songs)
    return top_k(counts, [F.desc("n"), F.asc_nulls_last("artist")], k)


def artist_heatmap(songs: DataFrame, k: int = 25) -> DataFrame:
    """Dense year grid of songs per artist for the ``k`` artists with most distinct tracks.

    A song (case-sensitive artist and track) counts once, in its first year, so
    an artist's grid total can exceed its case-insensitive track count.
    """
    top = top_artists_by_tracks(songs, k).select("artist")
    theirs = songs.join(F.broadcast(top), songs["artist"].eqNullSafe(top["artist"]), "left_semi")
    first = keep_first(theirs, ["artist", "track"], ["year", "rank", "station_id"], ["year"])
    counts = first.groupBy("artist", "year").agg(F.count(F.lit(1)).alias("n"))
    grid = complete_grid(counts, "artist", "year", "n")
    grid = grid.withColumn("total", F.sum("n").over(Window.partitionBy("artist")))
    grid = grid.withColumn("label", ft.count_label("artist", "total"))
    # The grid holds at most k artists, so the display order is built on <= k rows.
    totals = grid.groupBy("artist").agg(F.max("total").alias("total"))
    ranked = dense_order(totals, [F.asc("total"), F.asc_nulls_last("artist")], "label_order")
    return (grid.join(F.broadcast(ranked.select(F.col("artist").alias("_a"), "label_order")),
                      grid["artist"].eqNullSafe(F.col("_a")), "left")
            .select("artist", "year", "n", "total", "label", "label_order"))


def vote_leaderboard(songs: DataFrame, k: int = 20, highlight: int = 5) -> DataFrame:
    """The ``k`` artists with most votes; an entry counts once even with two texts."""
    once = songs.select("station_id", "year", "rank", "artist", "votes").distinct()
    totals = once.groupBy("artist").agg(sum_or_zero("votes").alias("votes"))
    order = [F.desc("votes"), F.asc_nulls_last("artist")]
    head = top_k(totals, order, k, position="_pos")
    head = head.withColumn("highlight", F.col("_pos") <= highlight)
    head = dense_order(head, [F.asc("votes"), F.asc_nulls_last("artist")], "label_order")
    return head.select("artist", "votes", "highlight", "label_order")


def station_vote_leaders(entries: DataFrame) -> DataFrame:
    """Per chart, the artist with most votes (ties by artist) and its share of the chart's votes."""
    per_artist = (entries.filter(F.col("artist").isNotNull())
                  .groupBy("station_id", "year", "artist")
                  .agg(sum_or_zero("votes").alias("votes")))
    best = per_artist.groupBy("station_id", "year").agg(
        F.min(F.struct((-F.col("votes")).alias("neg"), "artist", "votes")).alias("b"),
        F.sum("votes").alias("total"))
    share = F.when(F.col("total") != 0, F.col("b.votes") / F.col("total"))
    return best.select("station_id", "year", F.col("b.artist").alias("artist"),
                       F.col("b.votes").alias("votes"), share.alias("share"))


def song_chart_runs(entries: DataFrame) -> DataFrame:
    """Chart career of each slug: years, appearances, stations, best rank and votes."""
    return (entries.filter(F.col("slug").isNotNull()).groupBy("slug").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count_distinct("year").alias("years"), F.count(F.lit(1)).alias("appearances"),
        F.count_distinct("station_id").alias("stations"), F.min("rank").alias("best_rank"),
        sum_or_zero("votes").alias("votes")))


def top_artists_per_station(entries: DataFrame, k: int = 10) -> DataFrame:
    counts = (entries.filter(F.col("artist").isNotNull())
              .groupBy("station_id", "artist").agg(F.count(F.lit(1)).alias("n")))
    return (top_k_per_group(counts, ["station_id"], [F.desc("n"), F.asc("artist")], k, "pos")
            .select("station_id", "pos", "artist", "n"))


def cross_station_hits(entries: DataFrame, min_stations: int = 2) -> DataFrame:
    """Songs (slugs) charting on at least ``min_stations`` stations in one year."""
    return (entries.filter(F.col("slug").isNotNull()).groupBy("year", "slug").agg(
        F.count_distinct("station_id").alias("stations"), F.min("rank").alias("best_rank"),
        sum_or_zero("votes").alias("votes"))
        .filter(F.col("stations") >= min_stations))


def returning_entries(entries: DataFrame) -> DataFrame:
    """New and returning entries per chart; returning means the station charted
    the slug in an earlier year.  The first year per station and slug is an
    aggregate joined back, so a hot slug is split by adaptive skew handling."""
    e = entries.filter(F.col("slug").isNotNull())
    first = e.groupBy("station_id", "slug").agg(F.min("year").alias("first_year"))
    tagged = e.join(first, ["station_id", "slug"])
    ret = F.col("year") > F.col("first_year")
    return tagged.groupBy("station_id", "year").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(~ret, F.lit(1))).alias("new_songs"),
        F.count(F.when(ret, F.lit(1))).alias("returning"))


def station_pair_overlap(entries: DataFrame) -> DataFrame:
    """Shared slugs and Jaccard similarity of two stations' charts in one year.

    Each chart (one station and year, bounded by one page) becomes one row with
    its set of slugs; charts of a year are paired once per station pair, and
    the shared count is a set intersection.  Work grows with station pairs, the
    size of the answer, never with pairs of rows sharing a popular slug.
    """
    charts = (entries.filter(F.col("slug").isNotNull())
              .groupBy("station_id", "year").agg(F.collect_set("slug").alias("slugs")))
    a = charts.select(F.col("station_id").alias("station_a"), "year", F.col("slugs").alias("sa"))
    b = charts.select(F.col("station_id").alias("station_b"), "year", F.col("slugs").alias("sb"))
    pairs = a.join(b, "year").filter(F.col("station_a") < F.col("station_b"))
    shared = F.size(F.array_intersect("sa", "sb"))
    union = F.size("sa") + F.size("sb") - shared
    return (pairs.select("year", "station_a", "station_b", shared.cast("long").alias("shared"),
                         union.alias("_union"))
            .filter(F.col("shared") > 0)
            .select("year", "station_a", "station_b", "shared",
                    (F.col("shared") / F.col("_union")).alias("jaccard")))


def artist_debut_cohorts(entries: DataFrame) -> DataFrame:
    """Artists grouped by their first chart year, followed over later years."""
    e = entries.filter(F.col("artist").isNotNull())
    debut = e.groupBy("artist").agg(F.min("year").alias("debut"))
    return (e.join(debut, "artist").groupBy("debut", "year").agg(
        F.count_distinct("artist").alias("artists"), F.count(F.lit(1)).alias("entries")))


def hot_artist_profile(entries: DataFrame, artist: str = DEFAULT_HOT_ARTIST) -> DataFrame:
    """Year-by-year chart presence of one artist across all stations."""
    return (entries.filter(F.col("artist") == artist).groupBy("year").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("station_id").alias("stations"),
        F.min("rank").alias("best_rank"), sum_or_zero("votes").alias("votes"),
        F.count_distinct(F.lower("track")).alias("tracks")))


def chart_size_check(entries: DataFrame) -> DataFrame:
    """Per chart: entries, voted entries and vote inversions between adjacent ranks."""
    cur = entries.select("station_id", "year", "rank", "votes")
    nxt = entries.select("station_id", "year", (F.col("rank") - 1).alias("rank"),
                         F.col("votes").alias("next_votes"))
    inv = (cur.join(nxt, ["station_id", "year", "rank"])
           .filter(F.col("next_votes") > F.col("votes"))
           .groupBy("station_id", "year").agg(F.count(F.lit(1)).alias("inversions")))
    sizes = entries.groupBy("station_id", "year").agg(
        F.count(F.lit(1)).alias("entries"), F.count("votes").alias("voted"))
    out = sizes.join(inv, ["station_id", "year"], "left").withColumn(
        "inversions", F.coalesce("inversions", F.lit(0)).cast("long"))
    return out.select("station_id", "year", "entries", "voted", "inversions",
                      ((F.col("entries") > 0) & (F.col("inversions") == 0)).alias("ok"))


def approx_vote_quantiles(entries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Vote quartiles per year; each is an actual vote value within ``1/accuracy``
    of the exact rank."""
    q = F.percentile_approx("votes", [0.25, 0.5, 0.75], accuracy)
    return (entries.filter(F.col("votes").isNotNull()).groupBy("year")
            .agg(F.count(F.lit(1)).alias("voted"), q.alias("q"))
            .select("year", "voted", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75")))


def period_song_counts(songs: DataFrame) -> DataFrame:
    """Entries, entries with lyrics and Estonian entries per study period."""
    per_entry = songs.groupBy("station_id", "year", "rank").agg(
        F.max(F.col("text").isNotNull().cast("int")).alias("has_text"),
        F.max((F.col("text").isNotNull() & (F.col("lang") == "et")).cast("int")).alias("is_et"))
    return (per_entry.withColumn("period", ft.study_period("year")).groupBy("period").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("has_text").cast("long").alias("with_text"),
        F.sum(F.coalesce("is_et", F.lit(0))).cast("long").alias("estonian")))


def text_languages(songs: DataFrame) -> DataFrame:
    """Share of lyrics texts per language and chart year."""
    counts = (songs.filter(F.col("text").isNotNull()).select("year", "text_url", "lang").distinct()
              .groupBy("year", "lang").agg(F.count(F.lit(1)).alias("songs")))
    # At most one row per language of a year reaches this window.
    total = F.sum("songs").over(Window.partitionBy("year"))
    return counts.select("year", "lang", "songs", (F.col("songs") / total).alias("share"))


def artist_name_variants(entries: DataFrame) -> DataFrame:
    """Pairs of artists where all words of ``base_artist`` stand side by side in ``artist``.

    Words are parts between white space, whatever their case.  Every run of adjacent words of a
    name is looked up among the whole names, so no two names are compared that don't contain
    each other.  Of two spellings of the same words the one with more entries is the base,
    ties going to the smaller.
    """
    named = saved(entries.filter(F.col("artist").isNotNull()).groupBy("artist", F.lower("track").alias("track"))
                  .agg(F.count(F.lit(1)).alias("n")))
    names = saved(named.groupBy("artist").agg(F.sum("n").alias("entries")).select(
        "artist", "entries", F.filter(F.split(F.lower("artist"), r"(?U)\s+"), lambda w: w != "").alias("words"))
        .filter(F.size("words") > 0))
    start = names.select("artist", "entries", "words", F.explode(F.sequence(F.lit(1), F.size("words"))).alias("start"))
    runs = start.select("artist", "entries", F.size("words").alias("size"), F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - F.col("start") + 1),
        lambda n: F.slice("words", F.col("start"), n))).alias("words")).distinct()
    bases = names.select("words", F.col("artist").alias("base_artist"), F.col("entries").alias("base_entries"))
    order = F.struct(-F.col("base_entries"), "base_artist") < F.struct(-F.col("entries"), "artist")
    pairs = saved(runs.join(bases, "words").filter(F.col("artist") != F.col("base_artist"))
                  .filter((F.size("words") < F.col("size")) | order)
                  .select("artist", "base_artist", "entries", "base_entries"))
    theirs = named.select("artist", "track").join(pairs.select("artist", "base_artist"), "artist")
    shared = (theirs.join(named.select(F.col("artist").alias("base_artist"), "track"), ["base_artist", "track"])
              .groupBy("artist", "base_artist").agg(F.count(F.lit(1)).alias("shared_tracks")))
    return pairs.join(shared, ["artist", "base_artist"], "left").select(
        "artist", "base_artist", "entries", "base_entries", F.coalesce("shared_tracks", F.lit(0)).cast("long").alias("shared_tracks"))
