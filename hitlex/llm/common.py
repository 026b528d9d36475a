"""Helpers shared by the corpus operators: table access, saved tables, checked broadcasts, connected components."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hitlex.operators.graph import components
from hitlex.operators.joins import small_side
from hitlex.session import saved, shuffles_freed, work_root

__all__ = ["components", "saved", "small_side", "table", "written"]


def written(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from a compressed table in the shared work folder.

    A checkpoint works out the last stage twice and isn't compressed, which counts for large tables.
    """
    path = f"{work_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a source folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
