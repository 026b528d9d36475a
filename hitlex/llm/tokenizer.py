"""Byte-level BPE encoding of a corpus that encodes every distinct word once.

Texts are read in blocks of bounded size.  Each block is split into pre-tokens; its distinct
ones, a small share of all, are dealt out by hash, so that equal words of all blocks meet in
one task and are encoded there once.  The ids travel back to their block, which keeps the
position of every pre-token and puts each text's ids together in order.  Decoding looks up
the bytes of every id in the vocabulary table.

Blocks are split twice, once for their words and once for their positions, which is cheaper
than moving the texts.  Both readings must see the same rows in the same order, as Parquet
scans do; a checksum of each block makes the job fail if they don't.
"""

from __future__ import annotations

import base64
import os
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlex.llm.common import table
from hitlex.llm.wordhash import span_hashes

VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
CONTRACTIONS = ("'s", "'t", "'m", "'d", "'re", "'ve", "'ll")
BLOCK_BYTES = 16 << 20
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def load_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The rank of every token's bytes; the folder defaults to ``TOKENIZER_DIR``."""
    with open(f"{folder or os.environ['TOKENIZER_DIR']}/{VOCABULARY}", "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


@lru_cache(1)
def _classes() -> np.ndarray:
    """Letter, number, white space or other for every code point, as the split pattern has them."""
    kinds = np.full(0x110000, _OTHER, np.uint8)
    for point in range(0x110000):
        category = unicodedata.category(chr(point))[0]
        if category in "LN":
            kinds[point] = _LETTER if category == "L" else _NUMBER
    spaces = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    kinds[spaces] = _SPACE
    return kinds


def split_points(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the pre-tokens of joined texts begin, given their code points and the texts' starts.

    A run of letters, of numbers or of other characters is a pre-token and takes one blank
    before it along; of white space before a word, the last character stands apart.
    """
    kind = _classes()[points]
    start = np.zeros(len(points) + 1, bool)
    start[text_starts] = True
    start[-1] = True
    edge = start.copy()
    start[1:-1] |= kind[1:] != kind[:-1]
    space = kind == _SPACE
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~edge[1:-1])
    start[last] = True
    start[last[points[last] == 0x20] + 1] = False
    marks = np.flatnonzero((points == 0x27) & start[:-1])
    for at in marks:
        tail = points[at:at + 3].tobytes().decode("utf-32-le")
        for short in CONTRACTIONS:
            if tail.startswith(short) and not edge[at + 1:at + len(short)].any():
                start[at + 1:at + len(short)] = False
                start[at + len(short)] = True
                break
    return np.flatnonzero(start)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, list[str]]]:
    """Blocks of a partition's rows: number, ids and texts."""
    ids, texts, size, number = [], [], 0, TaskContext.get().partitionId() << 32
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            ids.append(doc_id)
            texts.append(text or "")
            size += len(texts[-1])
            if size >= BLOCK_BYTES:
                yield number, pa.array(ids, pa.int64()), texts
                ids, texts, size, number = [], [], 0, number + 1
    if ids:
        yield number, pa.array(ids, pa.int64()), texts


def _words(texts: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct pre-tokens of a block, the number of each pre-token in order, and the texts' bounds."""
    seen, found, numbers, bounds = {}, [], [], [0]
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) <= 1 << 20):
            size += len(texts[last])
            last += 1
        part = texts[first:last]
        points = np.frombuffer("".join(part).encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = np.cumsum([0, *map(len, part)])
        cuts = split_points(points, starts[:-1][starts[:-1] < len(points)]) if len(points) else np.zeros(1, np.int64)
        hashes = span_hashes(points.astype(np.uint64) + np.uint64(1), cuts[:-1], cuts[1:])
        distinct, at, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        own = np.empty(len(distinct), np.int32)
        for k, (key, a, b) in enumerate(zip(distinct.tolist(), cuts[at].tolist(), cuts[at + 1].tolist(), strict=True)):
            if (number := seen.get(key)) is None:
                number = seen[key] = len(found)
                found.append(points[a:b].tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "replace"))
            own[k] = number
        numbers.append(own[inverse])
        bounds += (bounds[-1] + np.searchsorted(cuts, starts[1:])).tolist()
        first = last
    return found, np.concatenate(numbers), np.array(bounds)


def _pack(values: list[bytes]) -> tuple[bytes, bytes]:
    return (pa.compress(b"".join(values), "zstd", asbytes=True),
            pa.compress(np.array([len(v) for v in values], np.uint32).tobytes(), "zstd", asbytes=True))


def _unpack(data: bytes, lengths: bytes, count: int, size: int) -> tuple[bytes, np.ndarray]:
    ends = np.frombuffer(pa.decompress(lengths, 4 * count, "zstd", asbytes=True), np.uint32)
    return pa.decompress(data, size, "zstd", asbytes=True), np.concatenate([[0], np.cumsum(ends, dtype=np.int64)])


PACKED = "block long, share int, number int, size long, data binary, lengths binary"


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``(doc_id, ids, decoded)`` for each row of ``docs(doc_id, text)``.

    ``ids`` are the token ids as little-endian unsigned 32-bit integers, ``decoded`` the bytes
    they stand for.  Null texts count as empty and have no ids.  Repeated rows are returned as
    often as they occur; null ids are kept; other columns are ignored.  ``docs`` must read the
    same rows in the same order when read twice.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = spark.sparkContext.broadcast(ranks)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, texts in _blocks(batches):
            parts: list[list[bytes]] = [[] for _ in range(shares)]
            for word in _words(texts)[0]:
                parts[zlib.crc32(word) % shares].append(word)
            rows = [(block, k, len(p), sum(map(len, p)), *_pack(p)) for k, p in enumerate(parts) if p]
            yield pa.RecordBatch.from_pylist([dict(zip(ENCODED.names, r, strict=True)) for r in rows], ENCODED)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=known.value, special_tokens={})
        seen: dict[bytes, bytes] = {}
        for batch in batches:
            for row in batch.to_pylist():
                data, cuts = _unpack(row["data"], row["lengths"], row["number"], row["size"])
                ids = []
                for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                    if (code := seen.get(word := data[a:b])) is None:
                        code = seen[word] = np.array(encoder.encode_ordinary(word.decode()), np.uint32).tobytes()
                    ids.append(code)
                packed = dict(zip(("data", "lengths"), _pack(ids), strict=True))
                yield pa.RecordBatch.from_pylist([row | packed | {"size": sum(map(len, ids))}], ENCODED)

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, texts in _blocks(batches):
            found, numbers, bounds = _words(texts)
            dealt = np.array([zlib.crc32(word) % shares for word in found], np.int64)
            place = np.empty(len(found), np.int32)
            place[np.argsort(dealt, kind="stable")] = np.arange(len(found))
            row = {"block": block, "docs": ids.to_pylist(), "bounds": bounds.tolist(), "number": len(numbers),
                   "places": pa.compress(place[numbers].tobytes(), "zstd", asbytes=True), "words": len(found)}
            yield pa.RecordBatch.from_pylist([row], PLACED)

    def reassemble(key: tuple[pa.Scalar], placed: pa.Table, coded: pa.Table) -> pa.Table:
        row, lengths, parts = placed.to_pylist()[0], [], []
        for part in sorted(coded.to_pylist(), key=lambda r: r["share"]):
            data, cuts = _unpack(part["data"], part["lengths"], part["number"], part["size"])
            parts.append(np.frombuffer(data, np.uint32))
            lengths.append(np.diff(cuts) // 4)
        if len(placed) != 1 or sum(map(len, lengths)) != row["words"]:
            raise ValueError("the texts changed between two readings")
        codes, sizes = np.concatenate([*parts, np.zeros(0, np.uint32)]), np.concatenate([*lengths, np.zeros(0, np.int64)])
        begins = np.cumsum(sizes) - sizes
        places = np.frombuffer(pa.decompress(row["places"], 4 * row["number"], "zstd", asbytes=True), np.int32)
        tokens = pa.array([*(sorted(known.value, key=known.value.get))], pa.large_binary())
        out_ids, out_bytes = [], []
        for a, b in zip(row["bounds"][:-1], row["bounds"][1:], strict=True):
            own = places[a:b]
            size = sizes[own]
            ends = np.cumsum(size)
            ids = codes[np.repeat(begins[own] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
            out_ids.append(ids.astype("<u4").tobytes())
            _, ends, data = pc.take(tokens, pa.array(ids)).buffers()  # the tokens' bytes, one after another
            out_bytes.append(data.to_pybytes()[:int(np.frombuffer(ends, np.int64)[len(ids)])] if len(ids) else b"")
        return pa.table({"doc_id": pa.array(row["docs"], pa.int64()), "ids": pa.array(out_ids, pa.binary()),
                         "decoded": pa.array(out_bytes, pa.binary())})

    coded = docs.mapInArrow(words, PACKED).repartition(shares, "share").mapInArrow(encode, PACKED)
    placed = docs.mapInArrow(positions, "block long, docs array<long>, bounds array<long>, number long, "
                                        "places binary, words long")
    return placed.groupBy("block").cogroup(coded.groupBy("block")).applyInArrow(
        reassemble, "doc_id long, ids binary, decoded binary")


ENCODED = pa.schema([("block", pa.int64()), ("share", pa.int32()), ("number", pa.int32()), ("size", pa.int64()),
                     ("data", pa.binary()), ("lengths", pa.binary())])
PLACED = pa.schema([("block", pa.int64()), ("docs", pa.list_(pa.int64())), ("bounds", pa.list_(pa.int64())),
                    ("number", pa.int64()), ("places", pa.binary()), ("words", pa.int64())])


def token_digests(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes of all documents."""
    coded = encode_texts(table(spark, folder, "documents"), load_ranks(tokenizer_folder))
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all rows of ``docs``: ``(doc_id, n_tokens, ids)``, ids as little-endian 32-bit integers."""
    return encode_texts(docs, load_ranks()).select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")
