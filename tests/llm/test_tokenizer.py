"""Token ids against the tokenizer library, on whole texts."""

import random

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from hitlex.llm.tokenizer import SPLIT_PATTERN, encode_texts, load_ranks

PIECES = ["a", "I", "'s", "'", "'ll", "''re", "don't", " ", "  ", "\n", "\r\n", "\t", " ", "　", "12", "³", "½", "é", "é",
          "日本", "🙂", "?!", "_", "-", "ß", "'d've", "x" * 40]


def test_ids_equal_those_of_the_library_and_decode_to_the_text(spark, tmp_path):
    rng = random.Random(3)
    texts = [None, "", " ", "'", "x" * 50_000, " " * 9_000, *PIECES]
    texts += ["".join(rng.choices(PIECES, k=rng.randrange(1, 60))) for _ in range(1500)]
    rows = [(k if k % 50 else None, text, k) for k, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, ids long").repartition(3).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    ranks = load_ranks()
    whole = tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    wanted = sorted((k, np.array(whole.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for k, t, _ in rows if k)
    found = encode_texts(docs, ranks).where(F.col("doc_id").isNotNull()).collect()
    assert sorted((r["doc_id"], bytes(r["ids"]), bytes(r["decoded"])) for r in found) == wanted
    assert encode_texts(docs, ranks).count() == len(rows)
    assert encode_texts(docs.where("ids < 0"), ranks).count() == 0
