"""Ranked search of a whole corpus for a set of items, by buckets of impact vectors of like length.

A document's impact vector holds, for each term of the items, how much its occurrences count;
an item's vector holds the weights of its terms.  The score is their inner product, in
integers.  Documents are sorted by the length of their vectors and searched in buckets:

* no document of a bucket scores more than the item's length times that of the bucket's longest
  vector (Cauchy and Schwarz), so an item skips all buckets that can't reach its best scores;
* inside a bucket the item's heaviest terms are added up first, and the lengths of what is left
  of both vectors bound the rest, which leaves few documents;
* those are scored exactly.

The longest vectors of the corpus are searched first and give each item a score to beat.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitlex.llm.common import saved, table

BUCKET = 1024  # vectors searched together
FIRST = 4 * BUCKET  # longest vectors that set the scores to beat
ITEMS = 1000  # items searched in one pass over the documents
HEAVY = 0.2  # the terms after the heaviest ones make up at most this share of an item's length
NO_ID = -(2**63)

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; A-Z count as lower case.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or bytes([b]).isalnum() else 32 for b in range(256))
_GAP = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
PIECE = 1 << 22


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text, in parts of bounded size."""
    data, at = (text or "").encode(), 0
    while at < len(data):
        end = _GAP.search(data, at + PIECE)
        end = end.start() if end else len(data)
        yield data[at:end].translate(_TERM_BYTES).split(b" ") if end - at > 0 else []
        at = end


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents ``(item_id, rank, doc_id, score)`` of each item, best first.

    Searched are all rows of ``docs(doc_id, text)`` for the terms of ``items(item_id, text)``.  With
    ``N`` documents that have terms, ``L`` terms in all, ``n`` in a document, ``df`` documents with a term
    and ``tf`` occurrences of it, a term of an item adds
    ``floor(1000 ln((2N + 2) / (2df + 1))) * (10^9 tf div (1000 tf + 12m))`` each time the item holds it,
    where ``m = 75 + 25nN div L``.  Scores of 0 are left out, and ties go to the smaller ``doc_id``.

    Null and empty texts have no terms.  Rows that share an ``item_id`` are one item with all their
    different texts; repeated rows of ``docs`` are ranked side by side.  A null ``doc_id`` comes first.
    """
    wanted = saved(items.where("text IS NOT NULL").groupBy("item_id").agg(
        F.array_join(F.sort_array(F.collect_set("text")), "\n").alias("text")))
    parts = max(1, -(-wanted.count() // ITEMS))
    part = F.pmod(F.xxhash64("item_id"), F.lit(parts))
    return reduce(DataFrame.union, (_search(docs, wanted.where(part == i), k) for i in range(parts)))


def _search(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    asked = [(row.item_id, Counter(t for part in terms(row.text) for t in part if t)) for row in items.collect()]
    vocabulary = {term: i for i, term in enumerate(sorted({t for _, found in asked for t in found}))}
    known = spark.sparkContext.broadcast(vocabulary)

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = known.value
        for batch in batches:
            n, found = [], []
            for text in batch["text"]:
                count, total = Counter(), 0
                for part in terms(text.as_py()):
                    total += len(part) - part.count(b"")
                    count.update(map(place.get, part))
                count.pop(None, None)
                n.append(total)
                found.append(count)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array([list(c.keys()) for c in found], pa.list_(pa.int32())),
                 pa.array([list(c.values()) for c in found], pa.list_(pa.int32()))], ["doc_id", "n", "terms", "tf"])

    vectors = saved(docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text").mapInArrow(
        occurrences, "doc_id long, n long, terms array<int>, tf array<int>").where("n > 0"))
    documents, length = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, df in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = df
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding]
    queries = []
    for _, found in asked:
        pairs = sorted(((count * weight[vocabulary[t]], vocabulary[t]) for t, count in found.items()), reverse=True)
        queries.append((np.array([t for _, t in pairs], np.int64), np.array([w for w, _ in pairs], np.int64)))
    queries = spark.sparkContext.broadcast(queries)

    # The impact of tf occurrences, and the length of all impacts of a document.
    m = F.expr(f"75 + (25 * n * {documents}L) div {max(length, 1)}L")
    impact = F.expr("transform(tf, tf -> (1000000000L * tf) div (1000L * tf + 12 * m))")
    size = F.sqrt(F.aggregate("impacts", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    impacts = (vectors.where(F.size("terms") > 0).withColumn("m", m).select("doc_id", "terms", impact.alias("impacts"))
               .withColumn("size", size))

    def search(batches: Iterator[pa.RecordBatch], beat: np.ndarray) -> Iterator[pa.RecordBatch]:
        best = Best(queries.value, beat, k)
        for batch in batches:
            for at in range(0, len(batch), BUCKET):
                best.add(batch.slice(at, BUCKET))
        yield best.rows()

    row = "item int, doc_id long, score long"
    beat = np.ones(len(asked), np.int64)
    longest = impacts.orderBy(F.desc("size")).limit(FIRST).mapInArrow(lambda b: search(b, np.ones(len(asked), np.int64)), row)
    for item, score, found in longest.groupBy("item").agg(F.min("score"), F.count("*")).collect():
        if found >= k:
            beat[item] = score
    ordered = impacts.repartitionByRange(F.desc("size")).sortWithinPartitions(F.desc("size"))
    found = ordered.mapInArrow(lambda b: search(b, beat), row)
    order = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    top = found.withColumn("rank", order).where(F.col("rank") <= k)
    ids = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(asked)],
                                f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    return top.join(F.broadcast(ids), "item").select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


class Best:
    """The best documents of each item among the buckets seen so far."""

    def __init__(self, queries: list[tuple[np.ndarray, np.ndarray]], beat: np.ndarray, k: int):
        self.queries, self.beat, self.k = queries, beat.copy(), k
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        weights = [w.astype(float) for _, w in queries]
        left = [np.sqrt(np.append(np.cumsum((w * w)[::-1])[::-1], 0.0)) for w in weights]  # length from each term on
        self.length = np.array([rest[0] for rest in left])
        self.heavy = [int(np.argmax(rest <= HEAVY * rest[0])) for rest in left]
        self.rest = np.array([rest[heavy] for rest, heavy in zip(left, self.heavy, strict=True)])

    def add(self, bucket: pa.RecordBatch) -> None:
        """Search one bucket of ``(doc_id, terms, impacts, size)``."""
        if not len(bucket):
            return
        docs, size = bucket["doc_id"].to_numpy(), bucket["size"].to_numpy()
        term, impact = bucket["terms"].flatten().to_numpy(), bucket["impacts"].flatten().to_numpy()
        row = np.repeat(np.arange(len(docs)), np.diff(bucket["terms"].offsets.to_numpy()))
        order = np.argsort(term, kind="stable")
        row, impact = row[order], impact[order]
        edges = np.searchsorted(term[order], np.arange(int(term.max()) + 2))
        # Bounds are a little wider than computed, so that rounding loses no document.
        for item in np.flatnonzero(self.length * size.max() * (1 + 1e-9) >= self.beat):
            terms, weights = self.queries[item]
            score, square, heavy = np.zeros(len(docs), np.int64), size * size, self.heavy[item]
            for i, (t, w) in enumerate(zip(terms.tolist(), weights.tolist(), strict=True)):
                if i == heavy:
                    most = score + self.rest[item] * np.sqrt(np.maximum(square, 0) + 1e-9 * size * size)
                    if not (most * (1 + 1e-9) >= self.beat[item]).any():
                        score[:] = 0
                        break
                if t + 1 < len(edges) and edges[t] < edges[t + 1]:
                    here = slice(edges[t], edges[t + 1])
                    score[row[here]] += w * impact[here]
                    if i < heavy:
                        square[row[here]] -= impact[here].astype(float) ** 2
            good = np.flatnonzero(score >= self.beat[item])
            if len(good):
                self._keep(item, score[good], docs[good])

    def _keep(self, item: int, score: np.ndarray, docs: np.ndarray) -> None:
        score, docs = np.append(self.found[item][0], score), np.append(self.found[item][1], docs)
        first = np.lexsort((docs, -score))[:self.k]
        self.found[item] = score[first], docs[first]
        if len(first) == self.k:
            self.beat[item] = max(self.beat[item], score[first[-1]])

    def rows(self) -> pa.RecordBatch:
        counts = [len(score) for score, _ in self.found]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(counts)), counts), pa.int32()),
             pa.array(np.concatenate([docs for _, docs in self.found] or [np.zeros(0, np.int64)])),
             pa.array(np.concatenate([score for score, _ in self.found] or [np.zeros(0, np.int64)]))], ["item", "doc_id", "score"])


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty best documents of each benchmark item, searched over all documents."""
    return ranked_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
