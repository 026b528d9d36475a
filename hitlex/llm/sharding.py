"""Balanced shards by a k-d tree over the metadata of documents.

Starting with all documents as one cell, each cell is cut at the weighted median of its
widest metadata dimension, all cells of a level at once, until every shard holds its share
of the bytes.  Medians come from counted histograms that are refined around the cut, so
only a bounded table of sums reaches the driver.  Documents with an equal coordinate are
told apart by a hash of their id, which also lets one value that holds most rows be cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hitlex.llm.common import saved, small_side, table

STEP_BITS, STEPS = 12, 3


def _coordinates(docs: DataFrame) -> dict[str, Column]:
    """Metadata dimensions, each on a scale of 16 bits: length, language and source."""
    bits = lambda c: F.shiftrightunsigned(F.xxhash64(c), 48)
    length = F.log2(F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1)))
    own = {"length": F.least((length * 2048).cast("long"), F.lit(65535))}
    return own | {c: bits(F.col(c).cast("string")) for c in ("lang", "source") if c in docs.columns}


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)``: every row in one of ``shards`` cells of near equal bytes.

    ``size`` is the UTF-8 length of ``text`` plus one; a null text counts as empty.  ``slot``
    numbers the rows of a shard without gaps.  ``docs`` has ``doc_id, text`` and may have
    ``lang`` and ``source``; other columns are ignored.  Rows that repeat in full share a shard.
    """
    dims = _coordinates(docs)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    base = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), *(c.cast("long").alias(f"at_{n}") for n, c in dims.items()))
    tie = F.shiftrightunsigned(F.xxhash64("doc_id", "text_crc32", "size"), 64 - STEP_BITS * STEPS + 16)
    rows = saved(base.withColumns({"tie": tie, "cell": F.lit(0)}))
    cells = {0: (0, shards)}  # cell: its first shard and how many it is to hold
    while any(n > 1 for _, n in cells.values()):
        large = {cell: v for cell, v in cells.items() if v[1] > 1}
        cuts = _cut(rows.where(F.col("cell").isin(*large)), large, list(dims))
        upper, cells = F.lit(0), {2 * cell: v for cell, v in cells.items() if v[1] == 1}
        for cell, (first, n) in large.items():
            name, bound = cuts.get(cell, (next(iter(dims)), 0))
            upper = F.when(F.col("cell") == cell, (_key(name) >= bound).cast("int")).otherwise(upper)
            cells |= {2 * cell: (first, n // 2), 2 * cell + 1: (first + n // 2, n - n // 2)}
        rows = saved(rows.withColumn("cell", F.col("cell") * 2 + upper))
    shard = F.lit(0)
    for cell, (first, _) in cells.items():
        shard = F.when(F.col("cell") == cell, first).otherwise(shard)
    return _numbered(rows.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard")))


def _key(name: str) -> Column:
    return F.shiftleft(F.col(f"at_{name}"), STEP_BITS * STEPS - 16) + F.col("tie")


def _cut(rows: DataFrame, cells: dict[int, tuple[int, int]], dims: list[str]) -> dict[int, tuple[str, int]]:
    """For each cell its widest dimension and the bound that leaves the right share of bytes below it."""
    spans = rows.groupBy("cell").agg(F.sum("size").alias("bytes"), *(
        (F.max(f"at_{d}") - F.min(f"at_{d}")).alias(d) for d in dims)).collect()
    widest = {r["cell"]: max(dims, key=lambda d: r[d]) for r in spans}
    if not widest:
        return {}
    goal = {r["cell"]: r["bytes"] * (cells[r["cell"]][1] // 2) / cells[r["cell"]][1] for r in spans}
    low = dict.fromkeys(widest, 0)
    key = F.lit(0).cast("long")
    for cell, name in widest.items():
        key = F.when(F.col("cell") == cell, _key(name)).otherwise(key)
    keyed = rows.select("cell", key.alias("key"), "size")
    for step in range(STEPS - 1, -1, -1):
        width = STEP_BITS * step
        begin = F.lit(0).cast("long")
        for cell, bound in low.items():
            begin = F.when(F.col("cell") == cell, F.lit(bound).cast("long")).otherwise(begin)
        slot = F.shiftright(F.col("key") - begin, width)
        sums = keyed.where((F.col("key") >= begin) & (slot < 1 << STEP_BITS)).groupBy("cell", slot.alias("slot")).agg(
            F.sum("size").alias("bytes")).orderBy("cell", "slot").collect()
        done = set()
        for cell, at, size in sums:
            if cell not in done:
                if goal[cell] - size < 0:
                    low[cell] += at << width
                    done.add(cell)
                else:
                    goal[cell] -= size
    return {cell: (name, low[cell]) for cell, name in widest.items()}


def _numbered(rows: DataFrame) -> DataFrame:
    """Gapless numbers from 0 in each shard, counted per part and shifted by the sizes of earlier parts."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)).cast("int"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = saved(rows.groupBy("shard", "part").agg(F.count("*").alias("n")))
    offsets = saved(counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    own = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    return rows.withColumn("own", F.row_number().over(own)).join(small_side(offsets), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("own") - 1).cast("long").alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    return shard_documents(table(spark, folder, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
