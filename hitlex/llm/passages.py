"""Removal of passages that repeat an earlier document, byte for byte, by distributed prefix doubling.

A position's rank names the string that starts there.  The rank of twice as many bytes is the
pair of the ranks at the position and behind its string, so five doublings rank 32 bytes, and
two such ranks at an offset of 18 rank the 50 bytes that matter.  Ranks are 64-bit names that
any task works out alike, so the rank at an offset needs no join.

Sorting every position would move many times the corpus.  Equal strings of 50 bytes also hold
the same *anchor*, the smallest rank of 16 bytes within them, so neighbouring positions with
one anchor travel as one row.  Spark sorts these rows by pairs of ranks: that of a string
which all positions of the row share, and that of all their text.  Three rounds use ever
longer shared strings, from the anchor's 16 bytes to 42 and to all 50.  After each round

* rows whose shared string is found in one document only are unique and drop out;
* rows with equal text are settled: all but the first document's repeat it;
* first texts whose shared string also stands in other texts are left for the next round.

A string common to many documents is reduced to its first document in each task before rows
are moved, so no common string gathers its documents in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitlex.llm.common import saved, small_side, table
from hitlex.llm.wordhash import buffers

ANCHOR = 16
WIDTH = 9  # positions that share a string in the second round
SLICE = 1 << 17  # positions ranked at once
ROWS = 1 << 20  # rows reduced at once
SPAN = 64  # a place is a first position times this, plus the number of positions that follow it

ROW = "rank long, next long, doc long, own long, place long, settled boolean"


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The names of pairs of names."""
    named = first * np.uint64(0x9E3779B97F4A7C15) + second
    named ^= named >> np.uint64(32)
    named *= np.uint64(0xD6E8FEB86659FD93)
    named ^= named >> np.uint64(29)
    return named


def _ranks(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """For each length, the names of the strings of so many bytes from each position on."""
    names, size, result = data.astype(np.uint64) + np.uint64(1), 1, []
    for length in sorted(lengths):
        while 2 * size <= length:
            names = _pair(names[:-size], names[size:])
            size *= 2
        rest = length - size
        result.append(_pair(names[:-rest], names[rest:]) if rest else names)
    return result


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each position on."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _first_of_equals(rank, following, doc, own, place) -> pa.RecordBatch:
    """Rows with the later documents of each pair of ranks marked as settled and given keys of their own."""
    key = _pair(rank, following)
    order = np.argsort(key, kind="stable")
    starts = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
    first = np.minimum.reduceat(doc[order], starts)
    settled = np.empty(len(order), bool)
    settled[order] = doc[order] > np.repeat(first, np.diff(starts, append=len(order)))
    spread = _pair(key, doc.view(np.uint64) + place.view(np.uint64))
    rank = np.where(settled, spread, rank)
    return pa.RecordBatch.from_arrays(
        [pa.array(rank.view(np.int64)), pa.array(following.view(np.int64)), pa.array(doc), pa.array(own), pa.array(place),
         pa.array(settled)], ["rank", "next", "doc", "own", "place", "settled"])


def _in_bulk(parts: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Parts of rows, reduced together up to a bounded number of rows."""
    held, rows = [], 0
    for part in parts:
        held.append(part)
        rows += len(part[0])
        if rows >= ROWS:
            yield _first_of_equals(*(np.concatenate(column) for column in zip(*held, strict=True)))
            held, rows = [], 0
    if rows:
        yield _first_of_equals(*(np.concatenate(column) for column in zip(*held, strict=True)))


def _anchored(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple]:
    """For neighbouring positions with one anchor: anchor, rank of their whole text, and place."""
    most = min(length, SPAN)
    for batch in batches:
        data, offsets = buffers(batch["text"])
        docs, own = batch["doc"].to_numpy(), batch["own"].to_numpy()
        for at in range(int(offsets[0]), int(offsets[-1]) - length + 1, SLICE):
            anchors, ranks = _ranks(data[at:min(at + SLICE + length - 1, int(offsets[-1]))], ANCHOR, length)
            least = _smallest(anchors, length - ANCHOR + 1)
            new = np.ones(len(ranks), bool)
            new[1:] = least[1:] != least[:-1]
            here = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, at + len(ranks) + length)]
            for edge in (here - at, here - at - length + 1):  # where texts begin, and where strings no longer fit
                new[edge[(edge >= 0) & (edge < len(ranks))]] = True
            start = np.flatnonzero(new)
            size = np.diff(start, append=len(ranks))
            row = np.searchsorted(offsets, start + at, side="right") - 1
            fits = start + at + length <= offsets[row + 1]
            start, size, row = start[fits], size[fits], row[fits]
            parts = (size + most - 1) // most
            part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            start, row = np.repeat(start, parts) + part * most, np.repeat(row, parts)
            more = np.minimum(np.repeat(size, parts) - part * most, most) - 1
            yield (least[start], _pair(ranks[start], ranks[start + more] + more.astype(np.uint64)), docs[row], own[row],
                   (start + at - offsets[row]) * SPAN + more)


def _narrowed(batches: Iterator[pa.RecordBatch], length: int, width: int) -> Iterator[tuple]:
    """The positions of undecided places in rows of up to ``width``, with the rank of the string they share.

    Positions fall into rows by their distance from their anchor, so equal strings do so in every text.
    """
    shared = length - width + 1
    for batch in batches:
        data, offsets = buffers(batch["text"])
        for row, places in enumerate(batch["places"]):
            places = places.values.to_numpy()
            counts = places % SPAN + 1
            position = np.repeat(places // SPAN - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            position.sort()
            text = data[offsets[row]:offsets[row + 1]]
            for at in range(0, len(text), SLICE):
                here = position[np.searchsorted(position, at):np.searchsorted(position, at + SLICE)] - at
                if not len(here):
                    continue
                anchors, common, ranks = _ranks(text[at:at + SLICE + length - 1], ANCHOR, shared, length)
                # The low bits of the order give way to the place in the slice.
                order = (anchors & np.uint64(-2 * SLICE % 2**64)) | np.arange(len(anchors), dtype=np.uint64)
                anchor = (_smallest(order, length - ANCHOR + 1)[here] & np.uint64(2 * SLICE - 1)).astype(np.int64)
                begin = anchor - (anchor - here) // width * width  # the shared string lies here for the whole row
                new = np.ones(len(here), bool)
                new[1:] = (begin[1:] != begin[:-1]) | (here[1:] != here[:-1] + 1)
                first = np.flatnonzero(new)
                more = np.diff(first, append=len(here)) - 1
                start = here[first]
                yield (common[begin[first]], _pair(ranks[start], ranks[start + more] + more.astype(np.uint64)),
                       np.full(len(first), batch["doc"][row].as_py()), np.full(len(first), batch["own"][row].as_py()),
                       (start + at) * SPAN + more)


def _sorted_out(rows: DataFrame) -> DataFrame:
    """Places of each document that repeat an earlier one, and those still undecided, by the order of pairs of ranks."""
    by_pair = Window.partitionBy("rank").orderBy("next")
    first = F.min("doc").over(by_pair.rangeBetween(Window.currentRow, Window.currentRow))
    everything = by_pair.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    several = ((F.min("next").over(everything) != F.max("next").over(everything))
               & (F.min("doc").over(everything) != F.max("doc").over(everything)))
    repeats = F.col("settled") | (F.col("doc") > first)
    found = rows.select("doc", "own", "place", repeats.alias("repeats"), several.alias("several")).where("repeats or several")
    return saved(found.groupBy("doc", "own").agg(
        F.collect_list(F.when(F.col("repeats"), F.col("place"))).alias("places"),
        F.collect_list(F.when(~F.col("repeats"), F.col("place"))).alias("undecided")))


def repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """All rows of ``docs`` with ``removed`` spans and the ``kept`` bytes of their ``text``.

    Removed is every byte covered by a string of ``length`` bytes (32 to 64) that also starts in
    a document with a smaller ``doc_id``.  Spans are ``(start, end)`` in bytes, end exclusive,
    in order and apart from each other.  A null text is empty; a null ``doc_id`` comes before all
    others.  Rows with equal ids don't repeat each other, and a string that repeats only within its
    document stays.  Columns of ``docs`` called ``removed`` or ``kept`` are replaced; others stay.
    """
    if not 32 <= length <= 64:
        raise ValueError("length must be from 32 to 64 bytes")
    docs = docs.drop("removed", "kept")
    key = F.coalesce(docs["doc_id"].cast("long"), F.lit(-(2**63)))
    # Rows that share an id are told apart by their texts; there are few, so most rows carry a 0 that packs well.
    shared = docs.groupBy(key.alias("shared")).agg(F.count("*").alias("n")).where("n > 1").select("shared")
    shared = small_side(saved(shared))
    own = F.when(F.col("shared").isNotNull(), F.xxhash64("text")).otherwise(F.lit(0))
    texts = docs.select(key.alias("doc"), "text").join(shared, F.col("doc") == F.col("shared"), "left").select(
        "doc", own.alias("own"), "text")

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_bulk(_anchored(batches, length))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [_spans(places.values.to_numpy(), length).ravel() for places in batch["places"]]
            yield pa.RecordBatch.from_arrays([batch["doc"], batch["own"], pa.array(spans, pa.list_(pa.int64()))],
                                             ["doc", "own", "spans"])

    rounds = [_sorted_out(texts.mapInArrow(anchored, ROW))]
    for width in (WIDTH, 1):
        def narrowed(batches: Iterator[pa.RecordBatch], width: int = width) -> Iterator[pa.RecordBatch]:
            return _in_bulk(_narrowed(batches, length, width))

        left = small_side(saved(rounds[-1].where(F.size("undecided") > 0).select("doc", "own", F.col("undecided").alias("places"))))
        rounds.append(_sorted_out(texts.join(left, ["doc", "own"]).mapInArrow(narrowed, ROW)))
    every = reduce(DataFrame.union, rounds).where(F.size("places") > 0)
    covered = every.groupBy("doc", "own").agg(F.flatten(F.collect_list("places")).alias("places")).mapInArrow(
        merged, "doc long, own long, spans array<long>")
    gone = small_side(saved(covered))

    names = [f"c{i}" for i in range(len(docs.columns))]
    text = names[docs.columns.index("text")]
    columns = docs.toDF(*names)
    same_own = F.when(F.col("shared").isNotNull(), F.xxhash64(text)).otherwise(F.lit(0))
    key = F.coalesce(F.col(names[docs.columns.index("doc_id")]).cast("long"), F.lit(-(2**63)))
    found = (columns.withColumn("key", key).join(shared, F.col("key") == F.col("shared"), "left")
             .withColumn("same", same_own)
             .join(gone, (F.col("key") == F.col("doc")) & (F.col("same") == F.col("own")), "left")
             .select(*names, "spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch[text])
            removed, kept = [], []
            for row, spans in enumerate(batch["spans"]):
                whole, spans = data[offsets[row]:offsets[row + 1]], spans.as_py() or []
                removed.append([{"start": start, "end": end} for start, end in zip(spans[::2], spans[1::2], strict=True)])
                kept.append(b"".join(whole[end:start].tobytes() for end, start in
                                     zip([0, *spans[1::2]], [*spans[::2], len(whole)], strict=True)))
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in names), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], [*names, "removed", "kept"])

    fields = ", ".join(f"{name} {kind}" for name, kind in columns.dtypes)
    result = found.mapInArrow(cut, f"{fields}, removed array<struct<start: long, end: long>>, kept binary")
    return result.toDF(*docs.columns, "removed", "kept")


def _spans(places: np.ndarray, length: int) -> np.ndarray:
    """The maximal runs of bytes covered by the strings that start at ``places``."""
    places = np.sort(places)
    start, end = places // SPAN, np.maximum.accumulate(places // SPAN + places % SPAN + length)
    apart = np.flatnonzero(start[1:] > end[:-1])
    return np.stack([start[np.append(0, apart + 1)], end[np.append(apart, len(end) - 1)]], axis=1)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones.

    ``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)``, the last over the remaining bytes.
    """
    found = repeated_passages(table(spark, folder, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
