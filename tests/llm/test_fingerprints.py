"""Fingerprints against a plain computation from the words' hashes."""

import random

import pyspark.sql.functions as F

from hitlex.llm.fingerprints import DEALS, PARTS, learn_lexicon, likeness, with_fingerprint


def test_components_hash_all_terms_of_fixed_subsets(spark):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    texts = [(k, " ".join(rng.choices(words, k=rng.choice((0, 1, 5, 40, 300))))) for k in range(120)] + [(120, None), (121, "only here")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    lexicon = learn_lexicon(docs, commonest=0.3)
    code = {r["w"]: r["h"] for r in spark.createDataFrame([(w,) for w in words], "w string").select("w", F.xxhash64("w").alias("h")).collect()}
    prints = {r["doc_id"]: r["p"] for r in with_fingerprint(docs, "text", "p", lexicon).collect()}
    chosen = {}
    for doc, text in texts[:120]:
        terms, parts, first = {code[w] for w in text.split()} & set(lexicon), [], 0
        for bits in DEALS:
            parts += [tuple(sorted(t for t in terms if (t >> first) % (1 << bits) == k)) for k in range(PARTS)]
            first += bits
        chosen[doc] = parts
    # Two documents have equal components exactly where they have the same terms of a subset.
    for a in range(0, 120, 7):
        for b in range(120):
            if any(chosen[a]) and any(chosen[b]):
                for k in range(len(DEALS) * PARTS):
                    assert (prints[a][k] is None) == (not chosen[a][k])
                    assert (prints[a][k] == prints[b][k]) == (chosen[a][k] == chosen[b][k])
    assert len(set(prints[121])) == 1 and prints[121][0] is not None


def test_likeness_counts_components_that_either_text_has(spark):
    rows = spark.createDataFrame([([1, None, 3, None], [1, 2, None, None]), ([5, 5], [5, 5])], "a array<long>, b array<long>")
    assert [r[0] for r in rows.select(likeness("a", "b")).collect()] == [1 / 3, 1.0]
