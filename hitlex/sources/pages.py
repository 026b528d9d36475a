"""Stored page fetches: the current fetch of each URL, encoding repair and node
extraction.

Crawls fetch the same URL more than once and some fetches fail.  The *current*
fetch of a URL is its latest usable fetch (status 200 with a page body) by
``fetched_at``, ties going to the larger ``fetch_id``.

Pages are parsed where they are read, in one pass over their bodies.  The
current fetch is then chosen among the parsed rows by a grouped maximum, which
is combined in each task before the shuffle: a URL fetched millions of times
costs one row per task, and no page body is ever moved.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitlex.functions.text import repair_latin1_mojibake
from hitlex.sources import html_dom

PAGES_AT_ONCE = 64
TEXTS = pa.list_(pa.string())


def usable(pages: DataFrame) -> Column:
    return (F.col("http_status") == 200) & F.col("html").isNotNull()


def current_ids(pages: DataFrame) -> DataFrame:
    """``fetch_id`` of the current fetch of every ``page_url`` (one row each)."""
    good = pages.select("page_url", "fetched_at", "fetch_id", "http_status", "html").filter(usable(pages))
    return (good.groupBy("page_url")
            .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("w"))
            .select(F.col("w.fetch_id").alias("fetch_id")))


def current_fetches(pages: DataFrame) -> DataFrame:
    """Rows of ``pages`` that are the current fetch of their ``page_url``."""
    return pages.filter(usable(pages)).join(current_ids(pages), "fetch_id", "left_semi")


def keep_current(parsed: DataFrame) -> DataFrame:
    """The rows of ``parsed`` (one per usable fetch) that belong to the current fetch of their ``page_url``."""
    rest = [c for c in parsed.columns if c != "page_url"]
    latest = F.max_by(F.struct(*rest), F.struct("fetched_at", "fetch_id"))
    return parsed.groupBy("page_url").agg(latest.alias("_latest")).select("page_url", "_latest.*")


def _page_parser(parse: Callable[[str | None], list[str] | None]):
    """A column function that applies ``parse`` to every page.

    A batch may hold thousands of pages.  Only a few of them and their texts are Python objects at a time.
    """
    def texts(html: pa.Array) -> pa.Array:
        parts = (html.slice(i, PAGES_AT_ONCE).to_pylist() for i in range(0, len(html), PAGES_AT_ONCE))
        return pa.concat_arrays([pa.array([], TEXTS), *(pa.array([parse(page) for page in part], TEXTS) for part in parts)])
    return F.arrow_udf(texts, T.ArrayType(T.StringType()))


chart_cell_texts = _page_parser(html_dom.chart_cell_texts)
chart_cell_texts.__doc__ = "Texts of the entry cells of each chart page, in document order."
styled_table_texts = _page_parser(html_dom.styled_table_texts)
styled_table_texts.__doc__ = "Texts of the tables that directly follow a style element, in document order."


def repaired_html(c="html") -> Column:
    return repair_latin1_mojibake(c)
