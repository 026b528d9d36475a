"""Declared schemas of the input tables and a reader that never infers types.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``:

* ``stations``: one row per crawled radio station;
* ``chart_pages``: one row per fetch of a yearly chart page;
* ``lyric_pages``: one row per fetch of a lyrics page;
* ``lyric_recrawl``: one row per fetch of a lyrics page in a later crawl;
* ``lyric_tokens``: one row per token produced by the morphological analyser;
* ``lexicon``: one row per reading (lemma and part of speech) of a word form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STATIONS = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("station_code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("chart_url_base", T.StringType()),
    T.StructField("lyrics_url_base", T.StringType()),
    T.StructField("first_year", T.IntegerType()),
    T.StructField("last_year", T.IntegerType()),
])

CHART_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

LYRIC_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

LYRIC_TOKENS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("token_pos", T.IntegerType()),
    T.StructField("text_prefix", T.StringType()),
    T.StructField("word", T.StringType()),
    T.StructField("lemma", T.StringType()),
    T.StructField("pos_tag", T.StringType()),
])

LEXICON = T.StructType([
    T.StructField("form", T.StringType()),
    T.StructField("lemma", T.StringType()),
    T.StructField("pos_tag", T.StringType()),
])

SCHEMAS = {
    "stations": STATIONS,
    "chart_pages": CHART_PAGES,
    "lyric_pages": LYRIC_PAGES,
    "lyric_recrawl": LYRIC_PAGES,
    "lyric_tokens": LYRIC_TOKENS,
    "lexicon": LEXICON,
}

# Schemas of the tables the ingest writes.
ENTRIES = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("votes", T.LongType()),
    T.StructField("raw_entry", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("artist", T.StringType()),
    T.StructField("track", T.StringType()),
    T.StructField("slug", T.StringType()),
    T.StructField("text_url", T.StringType()),
])

TEXTS = T.StructType([
    T.StructField("page_url", T.StringType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("node_pos", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
])

SONGS = T.StructType(ENTRIES.fields + [
    T.StructField("doc_id", T.LongType()),
    T.StructField("node_pos", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
