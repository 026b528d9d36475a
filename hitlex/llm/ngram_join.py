"""Exact similarity join of documents on their word shingles, as connected groups.

Documents link when the Jaccard similarity of their shingle sets reaches a threshold.
The join is a grouped prefix join.  Every set is ordered from rare to frequent shingles;
linked sets must share a shingle among their first few, the prefix.  Documents with the
same set size and the same prefix form one group, and groups are paired by the prefix
shingles they share, under size and position bounds; paired groups are then expanded to
their members, whose whole sets are compared.

Only membership in connected groups is asked for, so pairs inside a large family of near
copies need not all be compared.  A first step compares each group with one pivot of every
shingle list, the group made of the most common shingles, which for near copies is the
text they derive from.  A second step compares every remaining pair of a list whose two
sides are not yet connected and whose places in the list leave enough shingles to share,
and every such pair inside a group, so no link between different components is lost.  Before whole sets are compared, small
bit sketches of them rule out most pairs that can't link, and only those.

Shingle frequencies come from a table of counters of fixed size, filled from all texts.
They only choose the order, which may be any that all sets share, so collisions cannot
lose a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hitlex.llm.common import components, saved, small_side, table
from hitlex.llm.wordhash import mix, shingles, word_hashes

COUNTER_BITS = 18


def near_duplicate_groups(docs: DataFrame, percent: int = 75, words: int = 5) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs(doc_id, text)``.

    Rows link when ``100 * shared >= percent * united`` shingles.  ``component_id`` is the
    smallest ``doc_id`` reachable by links.  Null and blank texts have no shingles and link
    with nothing; rows without ``doc_id`` get no component and link with nothing.  Repeated
    rows are returned as often as they occur.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counters = docs.sparkSession.sparkContext.broadcast(_count_shingles(docs, words))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = counters.value
        for batch in batches:
            rows = [_profile(shingles(w, words), frequency, percent) for w in word_hashes(batch["text"])]
            size, content, group, weight, prefix, sketch = zip(*rows, strict=True) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(size, pa.int64()), pa.array(content, pa.int64()), pa.array(group, pa.int64()),
                 pa.array(weight, pa.float64()), pa.array(prefix, pa.list_(pa.int64())), pa.array(sketch, pa.binary())],
                ["doc_id", "n", "content", "grp", "weight", "prefix", "sketch"])

    profile = docs.mapInArrow(
        prefixes, "doc_id long, n long, content long, grp long, weight double, prefix array<long>, sketch binary")
    sized = saved(profile.select("doc_id", "n", "content", "grp", "sketch"))
    sets = saved(sized.where("n > 0 and doc_id is not null").groupBy("n", "content", "grp")
                 .agg(F.min("doc_id").alias("doc")))
    heads = saved(sets.groupBy("grp").agg(
        F.min("doc").alias("head"), F.count("*").alias("members"), F.min("n").alias("n")))
    spare = saved(sized.where("n > 0 and doc_id is not null").select("doc_id").distinct()
                  .join(heads, F.col("doc_id") == F.col("head"), "left_anti"))

    shared = _shared_prefixes(profile.where("n > 0").join(small_side(spare), "doc_id", "left_anti"), percent)
    head = heads.select("grp", "head")
    to_pivot = shared.where("pivot is not null").groupBy("grp", "n", "pivot", "pivot_n").agg(
        F.count("*").alias("shared"), F.max("near").alias("near")).where("near").where(_enough("n", "pivot_n", percent))
    pairs = (to_pivot.join(head, "grp").join(head.toDF("pivot", "pivot_head"), "pivot")
             .select(F.col("head").alias("a"), F.col("pivot_head").alias("b"))
             .union(sets.join(heads.where("members > 1"), "grp").where("doc <> head").select("doc", "head")))
    links = _verified(docs, _not_far(sized, pairs, percent), percent, words)
    known = _labels(sets, links)

    # The members of a group share their whole prefix, so a group with several is a list of its own, too.
    own = heads.where("members > 1").select(F.col("grp").alias("token"), "grp", "n", F.lit(0).alias("pos"))
    lists = shared.select("token", "grp", "n", "pos").union(own)
    # Lists whose members are not all connected: the members outside the usual component meet all others.
    label = saved(known.groupBy("grp").agg(F.min("label").alias("low"), F.max("label").alias("high")))
    # Near copies share many shingles, whose lists hold the same groups: the first of equal lists makes all their pairs.
    alike = [F.bit_xor(F.xxhash64("grp")).alias("one"), F.bit_xor(F.xxhash64("grp", F.lit(1))).alias("two"), F.count("*").alias("size")]
    split = saved(lists.join(small_side(label), "grp").groupBy("token").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.sum("pos").alias("place"), *alike).where("low <> high")
        .groupBy("one", "two", "size").agg(F.min(F.struct("place", "token")).alias("first")).select("first.token"))
    members = saved(lists.join(small_side(split), "token", "left_semi").select("token", "grp", "n", "pos")
                    .join(known.select("grp", "doc", "label"), "grp"))
    usual = members.groupBy("token").agg(F.mode("label", True).alias("usual"))
    rare = members.join(usual, "token").where("label <> usual").select(
        F.col("token").alias("token_"), *(F.col(c).alias(f"{c}_") for c in ("doc", "label", "n", "pos")))
    # The first shingle that two linked sets share meets the bound, so the others needn't make rows.
    rest = (members.join(rare, F.expr("token = token_ and label <> label_") & _may_link("n", "pos", "n_", "pos_", percent))
            .select(F.least("doc", "doc_").alias("a"), F.greatest("doc", "doc_").alias("b")))
    more = _verified(docs, _not_far(sized, rest, percent), percent, words)
    final = _labels(sets, saved(links.union(more)))
    return sized.join(final.select("n", "content", "label"), ["n", "content"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "doc_id")).alias("component_id"))


def _count_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """Occurrences of all shingles by the leading bits of their hashes."""
    size = 1 << COUNTER_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, np.int64)
        for batch in batches:
            for w in word_hashes(batch["text"]):
                np.add.at(found, (shingles(w, words) >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), 1)
        filled = np.flatnonzero(found)
        for at in range(0, len(filled), 10_000):
            part = filled[at:at + 10_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(found[part])], ["counter", "n"])

    total = docs.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counters = np.zeros(size, np.int64)
    counters[total["counter"].to_numpy()] = total["n"].to_numpy()
    return counters


def _profile(found: np.ndarray, frequency: np.ndarray, percent: int) -> tuple[int, int, int, float, np.ndarray, bytes]:
    """Size, content hash, group hash, mean shingle frequency, prefix and sketch of one set."""
    n = len(found)
    if not n:
        return 0, 0, 0, 0.0, np.zeros(0, np.int64), b""
    often = frequency[(found >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
    keep = n + percent * n // -100 + 1
    prefix = found[np.lexsort((found, often))[:keep]]
    total = [int(mix(part * np.uint64(0x9E3779B97F4A7C15) + np.uint64(n)).sum(dtype=np.uint64).astype(np.int64))
             for part in (found, prefix)]
    return n, total[0], total[1], float(often.mean()), prefix.astype(np.int64), _sketch(found)


def _sketch(found: np.ndarray) -> bytes:
    """Whether an odd number of a set's shingles falls on each of one to two bits a shingle."""
    bits = 1 << max(6, len(found).bit_length())
    odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _least_apart(x: pa.Scalar, y: pa.Scalar) -> int:
    """Bits in which two sketches differ, at most the number of shingles found in only one of the sets."""
    x, y = sorted((np.frombuffer(v.as_buffer(), np.uint8) for v in (x, y)), key=len)
    while len(y) > len(x):
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def _not_far(sized: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sketches don't rule out a link, so that few whole sets travel."""
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = batch["n_a"].to_numpy() + batch["n_b"].to_numpy()
            apart = np.array([_least_apart(x, y) for x, y in zip(batch["sketch_a"], batch["sketch_b"], strict=True)], np.int64)
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * (total - apart) >= 2 * percent * total))

    own = sized.where("n > 0").select("doc_id", "n", "sketch")
    both = pairs.distinct().join(own.toDF("a", "n_a", "sketch_a"), "a").join(own.toDF("b", "n_b", "sketch_b"), "b")
    return both.mapInArrow(near, "a long, b long")


def _may_link(n: str, pos: str, other_n: str, other_pos: str, percent: int) -> F.Column:
    """Whether the shingles left from a shared one on can still reach the threshold."""
    return F.expr(f"{100 + percent} * least({n} - {pos}, {other_n} - {other_pos}) >= {percent} * ({n} + {other_n})")


def _enough(n: str, other_n: str, percent: int) -> F.Column:
    """Whether two sets with ``shared`` common prefix shingles can reach the threshold with all that follow the prefixes."""
    rest = f"({percent} * greatest({n}, {other_n}) + 99) div 100 - 1"
    return F.expr(f"{100 + percent} * (shared + {rest}) >= {percent} * ({n} + {other_n})")


def _shared_prefixes(profile: DataFrame, percent: int) -> DataFrame:
    """Prefix shingles found in several groups: each group of a shingle's list, with the list's pivot."""
    tokens = profile.select("grp", "n", "weight", F.posexplode("prefix").alias("pos", "token"))
    same = Window.partitionBy("token").orderBy(F.desc("weight"), "grp")
    ranked = tokens.withColumns({
        "first": F.first(F.struct("grp", "n", "pos")).over(same), "next": F.lead("grp").over(same)})
    pivot = F.when(F.col("grp") != F.col("first.grp"), F.col("first.grp"))
    return saved(ranked.where("grp <> first.grp or next <> grp").select(
        "token", "grp", "n", "pos", pivot.alias("pivot"), F.col("first.n").alias("pivot_n"),
        _may_link("n", "pos", "first.n", "first.pos", percent).alias("near")))


def _labels(sets: DataFrame, links: DataFrame) -> DataFrame:
    """The distinct sets with the smallest document that each is connected with."""
    found = components(links)
    return saved(sets.join(found, sets["doc"] == found["node"], "left").select(
        "n", "content", "grp", "doc", F.coalesce("component", "doc").alias("label")))


def _verified(docs: DataFrame, pairs: DataFrame, percent: int, words: int) -> DataFrame:
    """The pairs ``(a, b)`` of documents whose whole shingle sets reach the threshold."""
    pairs = saved(pairs.distinct())
    wanted = saved(pairs.select(F.col("a").alias("doc")).union(pairs.select("b")).distinct())

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([shingles(w, words).tobytes() for w in word_hashes(batch["text"])], pa.binary())],
                ["doc", "found"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["found"], batch["other"], strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    texts = docs.join(small_side(wanted), docs["doc_id"] == wanted["doc"], "left_semi")
    found = saved(texts.mapInArrow(collect, "doc long, found binary"))
    both = pairs.join(found.toDF("a", "found"), "a").join(found.toDF("b", "other"), "b")
    return saved(both.mapInArrow(compare, "a long, b long"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, three quarters alike."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` without near duplicates of a document with a smaller id; all their columns stay.

    Of rows with the same id and text one stays; null counts as an id of its own.
    """
    groups = near_duplicate_groups(docs)
    copies = saved(groups.where("component_id < doc_id").select(F.col("doc_id").alias("copy")).distinct())
    left = docs.join(small_side(copies), docs["doc_id"] == copies["copy"], "left_anti")
    # Only texts whose id occurs again are moved.
    again = small_side(saved(docs.groupBy(F.col("doc_id").alias("again")).agg(F.count("*").alias("times")).where("times > 1")
                             .select("again")))
    same = left["doc_id"].eqNullSafe(again["again"])
    return left.join(again, same, "left_anti").union(left.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"]))
