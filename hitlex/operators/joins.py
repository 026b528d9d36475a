"""Many-to-many joins whose hot keys are split over several tasks.

When a key is frequent, its output lands in one task whatever adaptive execution
does with the input sizes.  :func:`split_hot_key_join` works out each key's
output from two grouped counts (combined map-side).  A key with more output than
a task's fair share has its left rows spread over salt values and its right rows
copied once per salt value; other keys keep a single salt.  Left rows whose key
is NULL match nothing and are spread over all tasks.  Both
sides are hash-partitioned on ``(key, salt)`` into an explicit number of
partitions (the session's shuffle partitions by default): adaptive execution
sizes partitions by input bytes and would otherwise merge the buckets of a hot
key, whose input is small but whose output is large, back into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_hot_key_join(left: DataFrame, right: DataFrame, key: str, how: str = "left",
                       rows_per_task: int | None = None, partitions: int | None = None) -> DataFrame:
    """Equi-join on ``key`` (``inner`` or ``left``) with hot keys spread over tasks.

    The result equals ``left.join(right, key, how)``: a left row is placed in
    exactly one salt bucket of its key (by a hash of the whole row, so retries
    place it identically) and meets every right row of the key there.
    ``rows_per_task`` is the share of the output from which a key is split; by
    default the output divided by the number of ``partitions``.
    """
    n = partitions or int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nl = left.groupBy(key).agg(F.count(F.lit(1)).alias("_nl"))
    nr = right.groupBy(key).agg(F.count(F.lit(1)).alias("_nr"))
    output = nl.join(nr, key, "left").select(key, "_nl", (F.col("_nl") * F.coalesce("_nr", F.lit(1))).alias("_out"))
    share = F.lit(rows_per_task) if rows_per_task else F.greatest(output.agg(F.sum("_out") / n).scalar(), F.lit(1))
    parts = (output.select(key, F.least(F.col("_nl"), F.ceil(F.col("_out") / share)).cast("int").alias("_parts"))
             .filter((F.col("_parts") > 1) & F.col(key).isNotNull()))
    row = F.xxhash64(*[F.col(c) for c in left.columns])
    salt = (F.when(F.col(key).isNull(), F.pmod(row, F.lit(n)))
            .when(F.col("_parts").isNull(), F.lit(0)).otherwise(F.pmod(row, F.col("_parts"))))
    lsalted = (left.join(parts, key, "left")
               .withColumn("_salt", salt.cast("int"))
               .drop("_parts"))
    copies = F.sequence(F.lit(0), F.coalesce(F.col("_parts"), F.lit(1)) - 1)
    rsalted = (right.join(parts, key, "left")
               .withColumn("_salt", F.explode(copies))
               .drop("_parts"))
    return (lsalted.repartition(n, key, "_salt")
            .join(rsalted.repartition(n, key, "_salt"), [key, "_salt"], how).drop("_salt"))


BROADCAST_BYTES = 64 << 20


def small_side(df: DataFrame, size: int = BROADCAST_BYTES) -> DataFrame:
    """A saved table, marked for broadcast when the bytes of its rows fit; otherwise left to a shuffle join."""
    row = F.lit(16)
    for name, kind in df.dtypes:
        value = F.col(f"`{name}`")
        if kind.startswith("array"):
            row += F.greatest(F.size(value), F.lit(0)) * 8
        elif kind in ("string", "binary"):
            row += F.coalesce(F.octet_length(value), F.lit(0))
        else:
            row += 8
    return F.broadcast(df) if (df.agg(F.sum(row.cast("long"))).first()[0] or 0) <= size else df
