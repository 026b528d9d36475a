"""Benchmark passages in training documents, found by spaced seeds.

A spaced seed is a mask over consecutive words of which some are compared and the others
ignored, so that a hash of the compared words still matches where single words were
replaced.  Documents and benchmark items are joined on these hashes.  Each hit gives an
alignment of an item with a document; the item's words are then compared one by one along
it, and an item counts as leaked when enough of them are found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlex.llm.common import saved, small_side, table

# 1: the word is compared, 0: it is ignored.
MASKS = ("11011011", "11100111", "10110111")


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _places(words: Column, span: int) -> Column:
    """Every position of an array at which ``span`` words begin."""
    return F.when(F.size(words) >= span, F.sequence(F.lit(0), F.size(words) - span)).otherwise(F.array().cast("array<int>"))


def _seeds(words: Column, masks: tuple[str, ...]) -> Column:
    """``(at, seeds)`` for every position of an array of word hashes; none for texts shorter than a mask."""
    return F.transform(_places(words, max(map(len, masks))), lambda i: F.struct(i.alias("at"), F.array(*(
        F.xxhash64(F.lit(k), *(F.get(words, i + p) for p, bit in enumerate(mask) if bit == "1"))
        for k, mask in enumerate(masks))).alias("seeds")))


def _runs(words: Column, length: int) -> Column:
    """``(at, seeds)`` for every run of ``length`` words, with one hash of them all."""
    return F.transform(_places(words, length), lambda i: F.struct(
        i.alias("at"), F.array(F.xxhash64(F.lit(length), F.slice(words, i + 1, F.lit(length)))).alias("seeds")))


def leaked_items(docs: DataFrame, benchmark: DataFrame, share: float = 0.75, masks: tuple[str, ...] = MASKS) -> DataFrame:
    """``(doc_id, item_id, matched, item_words)`` for each benchmark item found in a document.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``; other columns are
    ignored.  An item is found when at least ``share`` of its words occur in the document in
    line with a seed hit.  Items shorter than a mask are found where all their words occur in
    a row.  Texts without words and rows without an id are never reported; rows that share an
    id count as one document.
    """
    items = saved(benchmark.where("item_id is not null").select(
        "item_id", F.transform(_words(F.col("text")), lambda w: F.xxhash64(w)).alias("item")).distinct())
    brief = items.where((F.size("item") > 0) & (F.size("item") < max(map(len, masks))))
    lengths = sorted(row[0] for row in brief.select(F.size("item")).distinct().collect())
    hashes = items.select("item_id", F.inline(_seeds(F.col("item"), masks))).select(
        "item_id", F.col("at").alias("item_at"), F.explode("seeds").alias("seed")).union(
        brief.select("item_id", F.lit(0), F.xxhash64(F.size("item"), "item")))
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.transform(_words(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
    places = texts.select("doc_id", F.inline(F.concat(
        _seeds(F.col("words"), masks), *(_runs(F.col("words"), n) for n in lengths)))).select(
        "doc_id", "at", F.explode("seeds").alias("seed"))
    hits = saved(places.join(small_side(saved(hashes)), "seed").select(
        "doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    per_doc = saved(hits.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "shift")).alias("hits")))
    lined_up = (texts.join(small_side(per_doc), "doc_id")
                .select("doc_id", "words", F.inline("hits")).join(small_side(items), "item_id"))
    same = F.filter(F.sequence(F.lit(0), F.size("item") - 1),
                    lambda k: (k + F.col("shift") >= 0)
                    & (F.get("words", F.greatest(k + F.col("shift"), F.lit(0))) == F.get("item", k)))
    found = lined_up.select("doc_id", "item_id", F.size("item").alias("item_words"), F.explode(same).alias("place"))
    return (found.distinct().groupBy("doc_id", "item_id", "item_words").agg(F.count("*").alias("matched"))
            .where(F.col("matched") >= share * F.col("item_words"))
            .select("doc_id", "item_id", "matched", "item_words"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in any of the documents."""
    return leaked_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; all their columns stay."""
    leaks = saved(leaked_items(docs, table(spark, folder, "benchmark")).select(F.col("doc_id").alias("leaked")).distinct())
    return docs.join(small_side(leaks), docs["doc_id"] == leaks["leaked"], "left_anti")
