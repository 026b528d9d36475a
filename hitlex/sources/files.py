"""File sinks and sources: Parquet tables and the CSV hand-off formats.

A stored table is a plain folder of Parquet or CSV files that any reader can
open.  Writing it again replaces its rows in steps that a stopped run can't leave
half done: the new files are written to a hidden folder below the table; renaming that
folder to ``_ready-<run>`` decides that they count; then the earlier files move to a
hidden ``_earlier-<run>`` folder and the new ones take their place.  If a run stops on the
way, the next one that reads or writes the table through this module finishes the moves.
Nothing is deleted; the owner of the storage prunes earlier files.

A keyed table spreads its rows over buckets by a hash of their keys, one folder each.
:func:`merge_rows` adds rows to such a table and rewrites the buckets they fall into only.

Two CSV dialects are supported, both UTF-8 with a header and ``"`` quotes that
are doubled inside fields:

* the song table: ``;`` separated, missing values written as ``NA``;
* token tables: ``,`` separated, missing values written as ``NA``.

Outer spaces and line breaks inside fields survive a round trip (the writer's
default trimming is switched off and the reader accepts multi-line records).
A text field equal to the literal ``NA`` reads back as NULL.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitlex.session import shuffles_freed

BUCKET = "_bucket"
BUCKETS = 64

_CSV_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "NA",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _storage(spark: SparkSession, path: str):
    """The file system of a path, and its constructor for paths."""
    folder = spark._jvm.org.apache.hadoop.fs.Path
    return folder(path).getFileSystem(spark._jsc.hadoopConfiguration()), folder


def _rename(storage, source, target) -> None:
    if not storage.rename(source, target):
        raise OSError(f"cannot move {source} to {target}")


def _replace(df: DataFrame, path: str, write: Callable[[DataFrameWriter, str], None], parts: Sequence[str] = ()) -> None:
    """Write ``df`` and put its files in the place of those in ``path``, or in the folders ``parts`` below it."""
    path, run = path.rstrip("/"), uuid.uuid4().hex
    with shuffles_freed(df.sparkSession):
        write(df.write.mode("errorifexists"), f"{path}/_new-{run}")
    storage, folder = _storage(df.sparkSession, path)
    for part in parts:  # a part without new rows loses its earlier ones
        storage.mkdirs(folder(f"{path}/_new-{run}/{part}"))
    finish_moves(df.sparkSession, path)
    _rename(storage, folder(f"{path}/_new-{run}"), folder(f"{path}/_ready-{run}"))
    finish_moves(df.sparkSession, path)


def finish_moves(spark: SparkSession, path: str) -> None:
    """Put new files that a run has made ready in their place; earlier files are those without the run in their names."""
    path = path.rstrip("/")
    storage, folder = _storage(spark, path)
    if not storage.exists(folder(path)):
        return

    def names(at: str, start: str) -> list[str]:
        at = folder(at)
        found = [f.getPath().getName() for f in storage.listStatus(at)] if storage.exists(at) else []
        return [name for name in found if name.startswith(start)]

    for ready in names(path, "_ready-"):
        run = ready.removeprefix("_ready-")
        for part in names(f"{path}/{ready}", f"{BUCKET}=") or [""]:
            inside, earlier = f"{path}/{part}".rstrip("/"), f"{path}/_earlier-{run}/{part}".rstrip("/")
            storage.mkdirs(folder(earlier))
            storage.mkdirs(folder(inside))
            for name in names(inside, "part-"):
                if run not in name:
                    _rename(storage, folder(f"{inside}/{name}"), folder(f"{earlier}/{name}"))
            for name in names(f"{path}/{ready}/{part}".rstrip("/"), "part-"):
                _rename(storage, folder(f"{path}/{ready}/{part}/{name}"), folder(f"{inside}/{name.replace('part-', f'part-{run}-', 1)}"))
        _rename(storage, folder(f"{path}/{ready}"), folder(f"{path}/_earlier-{run}/_moved"))


def in_buckets(df: DataFrame, keys: Sequence[str], buckets: int = BUCKETS) -> DataFrame:
    """``df`` with the bucket of each row by a hash of its keys."""
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))


def write_buckets(df: DataFrame, path: str, touched: Sequence[int], stored: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Replace the ``touched`` buckets of the keyed table at ``path`` by the rows of ``df``, which name their bucket."""
    if touched:
        rows = df.repartition(BUCKET)
        _replace(stored(rows) if stored else rows, path, lambda writer, folder: writer.partitionBy(BUCKET).parquet(folder),
                 [f"{BUCKET}={bucket}" for bucket in touched])


def read_buckets(spark: SparkSession, path: str, schema: T.StructType, touched: Sequence[int] | None = None) -> DataFrame:
    """Rows of a keyed table with their buckets, of the ``touched`` ones only if given; none if there is no table yet."""
    finish_moves(spark, path)
    storage, folder = _storage(spark, path)
    schema = T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())])
    if not storage.exists(folder(path)):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path)
    return rows if touched is None else rows.filter(F.col(BUCKET).isin(list(touched)))


def merge_rows(new: DataFrame, path: str, keys: Sequence[str], combine: Callable[[DataFrame], DataFrame],
               buckets: int = BUCKETS, packing: tuple[T.StructType, Callable[[DataFrame], DataFrame]] | None = None) -> list[int]:
    """Add the rows of ``new``, a saved table, to the keyed table at ``path``; returns the buckets rewritten.

    ``combine`` gets the earlier and new rows of those buckets together and decides what stays; it
    must give the same when rows are added again, so that a stopped run can be repeated.  All runs
    on one table need the same number of ``buckets``.

    If ``new`` is packed, ``packing`` holds the schema of the stored rows and what packs them alike.  Packed
    rows move once, to their buckets.  ``combine`` gets them there, with their bucket, and unpacks what stays.
    """
    new = in_buckets(new, keys, buckets)
    touched = sorted(row[0] for row in new.select(BUCKET).distinct().collect())
    if touched and packing:
        schema, pack = packing
        earlier = pack(read_buckets(new.sparkSession, path, schema, touched).drop(BUCKET))
        write_buckets(in_buckets(earlier, keys, buckets).unionByName(new), path, touched, combine)
    elif touched:
        schema = T.StructType([f for f in new.schema.fields if f.name != BUCKET])
        earlier = read_buckets(new.sparkSession, path, schema, touched)
        write_buckets(in_buckets(combine(earlier.unionByName(new).drop(BUCKET)), keys, buckets), path, touched)
    return touched


def write_table(df: DataFrame, path: str) -> str:
    """Store a DataFrame as the table at ``path``, replacing its earlier rows."""
    _replace(df, path, lambda writer, folder: writer.parquet(folder))
    return path


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The rows of a stored table, keyed or not."""
    finish_moves(spark, path)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path).drop(BUCKET)


def save_snapshot(tables: dict[str, DataFrame], folder: str) -> None:
    """Store each named table under ``folder/<name>``, replacing an earlier snapshot."""
    for name, df in tables.items():
        write_table(df, f"{folder.rstrip('/')}/{name}")


def load_snapshot(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    """Load the named tables of a snapshot folder."""
    return {name: read_stored(spark, f"{folder.rstrip('/')}/{name}") for name in names}


def write_csv(df: DataFrame, path: str, sep: str) -> str:
    """Write a CSV file set to the folder ``path``, replacing its earlier files."""
    _replace(df, path, lambda writer, folder: writer.options(**_CSV_COMMON, sep=sep).csv(folder))
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str) -> DataFrame:
    finish_moves(spark, path)
    return (spark.read.schema(schema).options(**_CSV_COMMON, sep=sep)
            .option("multiLine", "true").option("mode", "FAILFAST").csv(path))


def write_songs_csv(songs: DataFrame, path: str) -> str:
    return write_csv(songs, path, sep=";")


def read_songs_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return read_csv(spark, path, schema, sep=";")


def write_tokens_csv(tokens: DataFrame, path: str) -> str:
    return write_csv(tokens, path, sep=",")


def read_tokens_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return read_csv(spark, path, schema, sep=",")


# DuckDB statement of the token table as it reads back from CSV: a text field
# equal to the literal NA becomes NULL.  Used as a test oracle.
TOKENS_CSV_ROUND_TRIP_SQL = """
SELECT fetch_id, token_pos, nullif(text_prefix, 'NA') AS text_prefix, nullif(word, 'NA') AS word,
       nullif(lemma, 'NA') AS lemma, nullif(pos_tag, 'NA') AS pos_tag
FROM lyric_tokens
"""
