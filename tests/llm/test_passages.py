"""Removal of repeated passages against a search for every string of every text."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitlex.llm import passages

SCHEMA = "doc_id long, text string, kept string, doc int"


def every_string(rows, length=50):
    """Kept bytes and removed spans of each row, by looking up each string in all documents."""
    order = [-(2**63) if r[0] is None else r[0] for r in rows]
    texts = [(r[1] or "").encode() for r in rows]
    first = {}
    for doc, text in zip(order, texts):
        for i in range(len(text) - length + 1):
            first[text[i:i + length]] = min(doc, first.get(text[i:i + length], doc))
    result = []
    for doc, text in zip(order, texts):
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if first[text[i:i + length]] < doc:
                gone[i:i + length] = b"\1" * length
        spans, at = [], 0
        while (start := gone.find(1, at)) >= 0:
            at = end if (end := gone.find(0, start)) >= 0 else len(gone)
            spans.append((start, at))
        result.append((doc, text, bytes(b for b, g in zip(text, gone) if not g), spans))
    return sorted(result)


def found(spark, rows, **options):
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], SCHEMA).repartition(3)
    out = passages.repeated_passages(docs, **options)
    assert out.columns == ["doc_id", "text", "doc", "removed", "kept"]
    return sorted((-(2**63) if r.doc_id is None else r.doc_id, (r.text or "").encode(), bytes(r.kept),
                   [(s.start, s.end) for s in r.removed]) for r in out.collect())


def invented(seed, count=60):
    """Invented texts that share passages of about the threshold's length at random places."""
    rnd = random.Random(seed)
    letters = "abcdefgõü 漢\n"
    pool = ["".join(rnd.choices(letters, k=rnd.choice([20, 45, 49, 50, 51, 60, 120, 300]))) for _ in range(12)]
    rows = [(i, "".join(rnd.choice(pool) if rnd.random() < 0.4 else "".join(rnd.choices(letters, k=rnd.randint(0, 90)))
                        for _ in range(rnd.randint(0, 8)))) for i in range(count)]
    return rows + [(count + i, rows[i * 3][1]) for i in range(8)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_removed_bytes_equal_a_search_for_every_string(spark, seed):
    rows = invented(seed)
    assert found(spark, rows) == every_string(rows)


def test_ranks_depend_on_the_string_alone():
    data = b"".join(text.encode() for _, text in invented(4))
    whole = passages._ranks(np.frombuffer(data, np.uint8), 16, 50)[1]
    part = passages._ranks(np.frombuffer(data[100:400], np.uint8), 16, 50)[1]
    assert (whole[100:351] == part).all()


def test_odd_rows(spark):
    # Invented: a null text, empty and short texts, a null id, one id with two texts, one repeated row, one sign repeated.
    long = "The same passage of more than fifty bytes, found in several texts. "
    rows = [(5, None), (6, ""), (7, "short"), (None, "x" + long), (8, long + "end"), (9, "head " + long), (9, long * 3),
            (10, "a" * 5000), (11, "b" + "a" * 300 + "c"), (12, long + "end"), (12, long + "end"), (13, long[:49])]
    assert found(spark, rows) == every_string(rows)


def test_other_lengths_and_an_empty_table(spark):
    rows = invented(5, 25)
    for length in (32, 64):
        assert found(spark, rows, length=length) == every_string(rows, length)
    assert found(spark, []) == []
    with pytest.raises(ValueError):
        found(spark, rows, length=20)


def test_documents_report(spark, scratch):
    rows = invented(6, 40)
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(scratch + "/documents.parquet")
    got = passages.documents_without_repeated_passages(spark, scratch)
    assert got.schema.simpleString() == "struct<doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string>"
    assert sorted(map(tuple, got.collect())) == [
        (doc, len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest())
        for doc, text, kept, spans in every_string(rows)]
    assert got.agg(F.sum("n_removed")).first()[0] > 0
