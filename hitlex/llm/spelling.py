"""Spelling variants: words of a corpus that differ by one letter, found by permuterm rotations.

A word with an end mark can be rotated so that any of its letters comes last.  Words that
differ by that letter then share all of the rotation before it: ``l`` and ``n`` are replaced in
``color`` and ``conor``, both of which rotate to ``or|co`` plus a letter.  A word without the
letter has that very string as a rotation of its own, so inserted and deleted letters lie in
the same range of the sorted rotations.  Such a range holds at most one word for each letter
of the alphabet, so it can be scanned as a whole and no pair of distant words is ever met.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlex.llm.common import saved

LETTERS = "A-Za-zÀ-ÿ"
END = "\0"
PIECE = 1 << 20  # characters split into words at once
HELD = 1 << 19  # distinct words counted before they are handed on


def word_counts(docs: DataFrame, letters: str = LETTERS) -> DataFrame:
    """``(word, n)``: the runs of ``letters`` in all texts and how often each occurs; ``A``-``Z`` count as lower case.

    Null and empty texts have no words.  Repeated rows count as often as they occur.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, gap = re.compile(f"[{letters}]+"), re.compile(f"[^{letters}]")
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

        for batch in batches:
            for text in batch["text"]:
                text = (text.as_py() or "").encode().lower().decode()  # bytes.lower() changes ASCII letters only
                at = 0
                while at < len(text):
                    end = gap.search(text, at + PIECE)
                    end = end.start() if end else len(text)
                    found.update(run.findall(text, at, end))
                    at = end
                if len(found) > HELD:
                    yield counted()
                    found.clear()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each row of ``words(word, n)``, whose words are distinct.

    Words are near if one inserted, deleted or replaced character separates them; ``n_near`` counts
    them.  ``form`` is the near word of the largest ``n``, ties to the smallest, if it is at least
    twice as frequent as the word; ``root`` is where following the forms ends, the word itself if it
    has none.  Null and empty words, and words with the end mark ``\\0``, are left out.
    """
    words = saved(words.select("word", "n").where((F.length("word") > 0) & ~F.contains("word", F.lit(END))))
    at = F.col("at")
    before, letter = F.substr("word", F.lit(1), at), F.substr("word", at + 1, F.lit(1))
    # Of equal letters in a row only the first counts as inserted: leaving out another gives the same word.
    fresh = (at == 0) | (letter != F.substr("word", at, F.lit(1)))
    whole = F.struct(F.concat(F.substr("word", at + 1), F.lit(END), before).alias("rotation"), F.lit("").alias("letter"),
                     F.lit(True).alias("fresh"))
    short = F.struct(F.concat(F.substr("word", at + 2), F.lit(END), before).alias("rotation"), letter.alias("letter"),
                     fresh.alias("fresh"))
    turns = F.when(at < F.length("word"), F.array(whole, short)).otherwise(F.array(whole))
    rotations = (words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
                 .select("n", F.inline(turns)))

    ranges = rotations.groupBy("rotation").agg(F.collect_list(F.struct("n", "letter", "fresh")).alias("members")).where(
        F.size("members") > 1)

    def word(member: F.Column) -> F.Column:
        return F.concat(F.substring_index("rotation", END, -1), member["letter"], F.substring_index("rotation", END, 1))

    def neighbours(member: F.Column) -> F.Column:
        def near(other: F.Column) -> F.Column:
            return ((member["letter"] != other["letter"]) & ((member["letter"] != "") | other["fresh"])
                    & ((other["letter"] != "") | member["fresh"]))

        return F.transform(F.filter("members", near), lambda other: F.struct((-other["n"]).alias("less"), word(other).alias("form")))

    scanned = ranges.select(F.inline(F.transform("members", lambda m: F.struct(word(m).alias("word"), neighbours(m).alias("near")))))
    best = scanned.where(F.size("near") > 0).groupBy("word").agg(
        F.sum(F.size("near")).alias("n_near"), F.min(F.array_min("near")).alias("best"))
    follows = -F.col("best.less") >= 2 * F.col("n")
    found = saved(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(follows, F.col("best.form")).alias("form"), F.when(follows, -F.col("best.less")).alias("form_n")))
    roots = _last_forms(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last_forms(forms: DataFrame) -> DataFrame:
    """Each word with the end of its chain of forms; every round doubles the steps taken.

    Counts at least double along a chain, so it can't return to a word and takes few rounds.
    """
    forms = saved(forms)
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = saved(forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if stepped.where("next IS NOT NULL").isEmpty():
            return forms
        forms = stepped.drop("next")


def corpus_variants(docs: DataFrame, characters: int = 5, occurrences: int = 3) -> DataFrame:
    """:func:`spelling_variants` of the words of ``docs(text)`` that are long and frequent enough."""
    return spelling_variants(word_counts(docs).where((F.length("word") >= characters) & (F.col("n") >= occurrences)))
