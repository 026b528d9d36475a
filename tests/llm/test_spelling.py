"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

import pytest

from hitlex.llm import spelling


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character separates two words."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def all_words(counts):
    rows = {}
    for word, n in counts.items():
        near = [(-m, other) for other, m in counts.items() if one_edit(word, other)]
        form = min(near)[1] if near and -min(near)[0] >= 2 * n else None
        rows[word] = (word, form, n, len(near), counts[form] if form else None)
    def root(word):
        return root(rows[word][1]) if rows[word][1] else word
    return sorted((w, f, root(w), n, k, m) for w, f, n, k, m in rows.values())


def by_word(df):
    assert df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    return sorted(map(tuple, df.collect()), key=lambda r: r[0])


@pytest.mark.parametrize("seed", [1, 2])
def test_variants_equal_a_comparison_of_all_words(spark, seed):
    # Invented words over few letters, so that many are near, also with letters in a row.
    rnd = random.Random(seed)
    words = {"".join(rnd.choices("abõÿ", k=rnd.randint(1, 7))): rnd.choice([1, 2, 3, 5, 10, 20, 40, 80]) for _ in range(400)}
    got = by_word(spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")))
    assert got == all_words(words)
    assert any(form != root for _, form, root, *_ in got if form)  # some chains have several steps


def test_words_of_texts(spark):
    # Invented: only A-Z lose their case, and digits, signs and other scripts part words.
    texts = ["Tere TERE tere, ÕHTU õhtu", "don't x1y", "漢字abc", "a×b÷c", "", None, "tere"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    expected = Counter(re.findall("[a-zÀ-ÿ]+", "\n".join(re.sub("[A-Z]+", lambda m: m[0].lower(), t or "") for t in texts)))
    assert dict(map(tuple, spelling.word_counts(docs).collect())) == expected
    assert expected["tere"] == 4 and expected["Õhtu"] == 1 and expected["õhtu"] == 1


def test_long_texts_are_counted_whole(spark):
    text = "abc" * 500_000 + " word" * 300_000
    docs = spark.createDataFrame([(text,)], "text string")
    assert dict(map(tuple, spelling.word_counts(docs).collect())) == {"abc" * 500_000: 1, "word": 300_000}


def test_odd_words_and_thresholds(spark):
    words = spark.createDataFrame([(None, 3), ("", 4), ("a", 5), ("ab", 9), ("x\0y", 2)], "word string, n long")
    assert by_word(spelling.spelling_variants(words)) == [("a", None, "a", 5, 1, None), ("ab", None, "ab", 9, 1, None)]
    assert by_word(spelling.spelling_variants(words.limit(0))) == []
    docs = spark.createDataFrame([("colour colour colour color color tint " * 3,)], "text string")
    assert by_word(spelling.corpus_variants(docs)) == [("color", None, "color", 6, 1, None), ("colour", None, "colour", 9, 1, None)]
