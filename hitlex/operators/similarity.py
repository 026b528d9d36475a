"""Exact similarity join of sets, as connected groups.

Two sets match when the elements they share reach a share of the elements of both.  Every
set is ordered from rare to frequent elements; sets that match must then share one of their
first few, the prefix.  Elements found in one set only match nothing but still fill the
prefix, so most sets without a match drop out before any pair is made.

Only the groups are asked for, not all pairs.  Each list of sets that share a prefix element
first meets the list's most usual set, which connects the many near copies of one text.
Then only sets that aren't connected yet meet each other, under bounds on their sizes and on
the element's places, so no match between two groups is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlex.operators.graph import components
from hitlex.session import saved


def similar_groups(sets: DataFrame, percent: int) -> DataFrame:
    """``(id, component)`` of the sets that match another: the smallest ``id`` reachable by matches.

    ``sets`` holds a unique ``id`` and ``items``, an array of distinct 64-bit values.  Sets match if
    ``100 * shared >= percent * united``.  Equal sets may be given once, to save work.
    """
    sets = saved(sets.select("id", "items", F.size("items").alias("n")).where("n > 0"))
    members = sets.select("id", "n", F.explode("items").alias("item"))
    common = members.groupBy("item").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    ordered = members.join(common, "item").groupBy("id", "n").agg(
        F.sort_array(F.collect_list(F.struct("times", "item"))).alias("common"), F.avg("times").alias("usual"))
    # Elements found in one set only come first; the places after them belong to common ones.
    own = F.col("n") - F.size("common")
    prefix = F.col("n") + F.expr(f"{percent} * n div -100") + 1 - own
    lists = saved(ordered.where(prefix > 0).select(
        "id", "n", "usual", own.alias("own"), F.posexplode(F.slice("common", F.lit(1), prefix.cast("int"))).alias("at", "c"))
        .select("id", "n", "usual", (F.col("own") + F.col("at")).alias("at"), F.col("c.item").alias("item")))

    heads = lists.groupBy("item").agg(F.max(F.struct("usual", "id", "n", "at")).alias("head"), F.count(F.lit(1)).alias("sets"))
    heads = heads.where("sets > 1").select("item", *(F.col(f"head.{c}").alias(f"{c}_") for c in ("id", "n", "at")))
    near = _may_match(percent)
    links = _matching(sets, lists.join(heads, "item").where("id <> id_").where(near), percent)

    group = components(links).toDF("id", "component")
    labelled = lists.join(group, "id", "left").select("item", "id", "n", "at", F.coalesce("component", "id").alias("label"))
    labelled = saved(labelled)
    split = labelled.groupBy("item").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("item")
    open_lists = labelled.join(split, "item", "left_semi")
    others = open_lists.select("item", *(F.col(c).alias(f"{c}_") for c in ("id", "n", "at", "label")))
    rest = open_lists.join(others, "item").where("label < label_").where(near)
    return components(links.union(_matching(sets, rest, percent))).toDF("id", "component")


def _may_match(percent: int):
    """Whether the elements from a shared one on are enough for both sets to match."""
    return F.expr(f"{100 + percent} * least(n - at, n_ - at_) >= {percent} * (n + n_)")


def _matching(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` among ``(id, id_)`` whose whole sets match."""
    pairs = pairs.select(F.least("id", "id_").alias("a"), F.greatest("id", "id_").alias("b")).distinct()
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("items").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("items").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return saved(both.select("a", "b", shared.alias("shared"), (F.size("x") + F.size("y")).alias("total"))
                 .where(F.expr(f"100 * shared >= {percent} * (total - shared)")).select("a", "b"))
