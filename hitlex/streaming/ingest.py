"""Incremental ingest: Structured Streaming over arriving fetches and a
resumable batch ingest.

Both keep keyed tables (see :mod:`hitlex.sources.files`).  New fetches are parsed once and
merged by key: of a chart's station and year, and of a lyrics page, the latest fetch by
``fetched_at`` stays, ties going to the larger ``fetch_id``; of a token's copies the same
one stays as in :func:`hitlex.plans.lexical.dedupe_tokens`.  The merge gives the same
whatever order rows arrive in and however often, so a late, older fetch never wins and a
stopped batch is simply applied again.  Only buckets with new rows are rewritten, so the
work of a run grows with what has arrived, not with what is stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitlex.operators.joins import small_side
from hitlex.operators.token_packs import gathered_parts, packed_tokens, token_rows
from hitlex.plans import ingest
from hitlex.session import output_folder, saved
from hitlex.sources import files
from hitlex.sources import pages as sp
from hitlex.sources import tables as st

APPLIED = T.StructType([T.StructField("kind", T.StringType()), T.StructField("fetch_id", T.LongType())])
CHART_KEY, PAGE_KEY = ("station_id", "year"), ("page_url",)
CHART_FETCH = T.StructType([
    T.StructField("page_url", T.StringType()), T.StructField("station_id", T.LongType()),
    T.StructField("fetch_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("year", T.IntegerType()), T.StructField("cells", T.ArrayType(T.StringType()))])
LYRIC_FETCH = T.StructType([
    T.StructField("page_url", T.StringType()), T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("blocks", T.ArrayType(T.StringType()))])


def latest_per_key(fetches: DataFrame, keys) -> DataFrame:
    """The latest fetch of each key; copies of a fetch are equal and count once."""
    rest = [c for c in fetches.columns if c not in keys]
    latest = F.max_by(F.struct(*rest), F.struct("fetched_at", "fetch_id")).alias("latest")
    return fetches.groupBy(*keys).agg(latest).select(*keys, "latest.*").select(*fetches.columns)


def apply_charts(chart_pages: DataFrame, stations: DataFrame, base: str) -> None:
    """Merge chart page fetches into ``chart_fetches`` and bring ``entries`` up to date in the same buckets."""
    parsed = saved(ingest.chart_cell_arrays(chart_pages.filter(sp.usable(chart_pages))))
    touched = files.merge_rows(parsed, base + "/chart_fetches", CHART_KEY, lambda rows: latest_per_key(rows, CHART_KEY))
    current = files.read_buckets(parsed.sparkSession, base + "/chart_fetches", CHART_FETCH, touched)
    entries = ingest.parse_entries(ingest.explode_cells(current), stations)
    files.write_buckets(files.in_buckets(entries, CHART_KEY), base + "/entries", touched)


def apply_lyrics(lyric_pages: DataFrame, base: str) -> None:
    """Merge lyrics page fetches into ``lyric_fetches`` and bring ``texts`` up to date in the same buckets."""
    parsed = saved(ingest.lyric_block_arrays(lyric_pages.filter(sp.usable(lyric_pages))))
    touched = files.merge_rows(parsed, base + "/lyric_fetches", PAGE_KEY, lambda rows: latest_per_key(rows, PAGE_KEY))
    current = files.read_buckets(parsed.sparkSession, base + "/lyric_fetches", LYRIC_FETCH, touched)
    files.write_buckets(files.in_buckets(ingest.explode_blocks(current), PAGE_KEY), base + "/texts", touched)


def _run_available(spark: SparkSession, source: str, name: str, base: str, apply: Callable[[DataFrame], None]) -> None:
    """Apply everything of one input table that has arrived since the last run, then stop.

    The path is given as a glob (its last character as a one-letter class) so
    the file source accepts a single file as well as a folder.
    """
    path = st.table_path(source, name)
    stream = spark.readStream.schema(st.SCHEMAS[name]).parquet(path[:-1] + "[" + path[-1] + "]")
    query = (stream.writeStream.foreachBatch(lambda batch, _: apply(batch))
             .option("checkpointLocation", base + "/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def _base(spark, source, folder, name) -> str:
    return folder.rstrip("/") if folder else output_folder(spark, source, name)


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return files.read_buckets(spark, path, schema).drop(files.BUCKET)


def token_stream_ingest(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Stream analyser tokens into a table with one row per ``(fetch_id, token_pos)``.

    The stream keeps no state: new tokens are merged with the stored ones of their fetches' buckets.  Tokens
    move once, packed, and copies are dropped where they are stored.
    """
    base = _base(spark, source, folder, "token_stream")

    def pack(tokens: DataFrame) -> DataFrame:
        return packed_tokens(tokens, gathered=False)

    _run_available(spark, source, "lyric_tokens", base, lambda batch: files.merge_rows(
        saved(pack(batch)), base + "/tokens", ["fetch_id"], lambda parts: token_rows(gathered_parts(parts)).drop("copies"),
        packing=(st.LYRIC_TOKENS, pack)))
    return _stored(spark, base + "/tokens", st.LYRIC_TOKENS)


def chart_stream_ingest(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Stream chart page fetches into an entries table upserted by station and year."""
    base = _base(spark, source, folder, "chart_stream")
    stations = st.read_table(spark, source, "stations")
    _run_available(spark, source, "chart_pages", base, lambda batch: apply_charts(batch, stations, base))
    return _stored(spark, base + "/entries", st.ENTRIES)


def lyrics_stream_ingest(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Stream lyrics page fetches into a texts table upserted by page address."""
    base = _base(spark, source, folder, "lyrics_stream")
    _run_available(spark, source, "lyric_pages", base, lambda batch: apply_lyrics(batch, base))
    return _stored(spark, base + "/texts", st.TEXTS)


def ingest_resume(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Apply every chart and lyrics fetch not applied before to ``entries`` and ``texts``; returns the entries.

    New fetches are found by their ids alone, and only their pages are parsed.  Their ids are
    recorded in ``applied`` once the tables hold them, so a stopped run is repeated without loss.
    """
    base = _base(spark, source, folder, "ingest_state")
    applied = files.read_buckets(spark, base + "/applied", APPLIED).drop(files.BUCKET)
    for kind, name in (("chart", "chart_pages"), ("lyrics", "lyric_pages")):
        pages = st.read_table(spark, source, name)
        done = applied.filter(F.col("kind") == kind).select("fetch_id")
        fresh = saved(pages.select("fetch_id").join(done, "fetch_id", "left_anti"))
        new_pages = pages.join(small_side(fresh), "fetch_id", "left_semi").select(*pages.columns)
        if kind == "chart":
            apply_charts(new_pages, st.read_table(spark, source, "stations"), base)
        else:
            apply_lyrics(new_pages, base)
        fresh.select(F.lit(kind).alias("kind"), "fetch_id").write.mode("append").parquet(base + "/applied")
    return _stored(spark, base + "/entries", st.ENTRIES)
