"""Votes estimated from the rest of their chart, where they are missing or misread."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEIGHBOURS = 8
FAR = 1.0  # in natural logarithms: votes beyond about 2.7 times or below a 2.7th of what their chart suggests are misread


def expected_votes(rank: np.ndarray, votes: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """What each entry of a chart should have got, going by the entries ranked next to it; NaN in a chart without votes.

    Votes fall with rank, steeply at the top, close to a line in logarithms of both.  The line
    through the nearest known entries takes the median of the slopes between them, so a few
    misread numbers don't bend it.  An entry's own votes play no part unless they are the only ones.
    """
    known = np.flatnonzero(~np.isnan(votes))
    x, y = np.log(rank.astype(float)), np.log(np.maximum(votes, 1.0))
    result = np.full(len(rank), np.nan)
    for i in range(len(rank) if len(known) else 0):
        others = known[known != i] if len(known) > 1 else known
        near = others[np.argsort(np.abs(rank[others] - rank[i]), kind="stable")[:neighbours]]
        first, second = np.triu_indices(len(near), 1)
        run = x[near[first]] - x[near[second]]
        slopes = (y[near[first]] - y[near[second]])[run != 0] / run[run != 0]
        slope = min(0.0, np.median(slopes)) if len(slopes) else 0.0
        result[i] = np.exp(np.median(y[near] - slope * (x[near] - x[i])))
    return result


def repaired_votes(entries: DataFrame, far: float = FAR) -> DataFrame:
    """Every entry with ``fixed_votes`` and their ``source``: ``own``, ``missing`` or ``misread``.

    A chart, one page of a station and year, is worked on as a whole.  Votes are misread if
    they are further than ``far`` from what the chart suggests, in natural logarithms.
    """
    def repair(chart: pd.DataFrame) -> pd.DataFrame:
        votes = chart["votes"].to_numpy(dtype=float, na_value=np.nan)
        expected = expected_votes(chart["rank"].to_numpy(), votes)
        misread = np.abs(np.log(np.maximum(votes, 1.0)) - np.log(expected)) > far
        source = np.where(np.isnan(votes), "missing", np.where(misread, "misread", "own"))
        fixed = pd.Series(np.where(source == "own", votes, np.round(expected)), index=chart.index).astype("Int64")
        return chart.assign(votes=chart["votes"].astype("Int64"), fixed_votes=fixed, source=source)

    return entries.select("station_id", "year", "rank", "artist", "votes").groupBy("station_id", "year").applyInPandas(
        repair, "station_id long, year int, rank int, artist string, votes long, fixed_votes long, source string")


def artist_totals(repaired: DataFrame) -> DataFrame:
    """Each artist's total of fixed votes: ``(artist, votes, estimated)``, with how many entries were estimated."""
    return repaired.groupBy("artist").agg(
        F.coalesce(F.sum("fixed_votes"), F.lit(0)).alias("votes"), F.count_if(F.col("source") != "own").alias("estimated"))
