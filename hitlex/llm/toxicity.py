"""Toxicity by a weighted lexicon, matched in one pass with an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters of other scripts to Latin ones,
digits and signs inside words to the letters they stand for.  Lexicon entries are whole words or word
beginnings with the log-odds of toxic against clean use, learned from labelled documents.
Hits inside exception phrases don't count.  The summed weight, also in relation to the
text's length, gives the score through a logistic curve fitted on the same labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlex.llm.common import saved, table
from hitlex.llm.learn import SAMPLE_ROWS, labelled_sample, logistic, sigmoid

TOXIC_SCORE = 0.5
# Letters of Cyrillic and Greek that look like Latin ones, and the Latin letters.
HOMOGLYPHS = str.maketrans("аеорсухіјѕԁкмнтвοανικρτυχ", "aeopcyxijsdkmhtboavikptux")
# Digits and signs that stand for letters inside words.
SUBSTITUTES = str.maketrans("013457@$", "oieastas")
_MIXED = re.compile(r"[0-9@$]*[^\W\d_][^\W_@$]*[0-9@$][\w@$]*|[0-9@$]+[^\W\d_]\w*")
_GAPS = re.compile(r"[\W_]+")
_DIGITS = re.compile(r"[0-9@$]")
_FOREIGN = re.compile("[\u0370-\u052f\u2000-\u206f\u3000-\u303f]")
_BLANKS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
# Harmless phrases around words that are also insults.
EXCEPTIONS = ("trash can", "trash bag", "clown fish", "circus clown", "pond scum", "soap scum")


def fold(text: str) -> str:
    """A text's words in folded form, with blanks before and after each."""
    text = text.lower()
    if _FOREIGN.search(text):
        text = _GAPS.sub(lambda m: m[0] if "@" in m[0] or "$" in m[0] else " ", text.translate(HOMOGLYPHS))
    if _DIGITS.search(text):
        text = _MIXED.sub(lambda m: m[0].translate(SUBSTITUTES), text)
    return f" {text.encode().translate(_BLANKS).decode()} "


@dataclass(frozen=True)
class Lexicon:
    """Entries such as ``" word "`` or ``" beginning"`` with their weights, and the curve of the score."""

    entries: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, float, float] = field(default=(1.0, 1.0, -2.0))

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.entries.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(entry := fold(phrase), (len(entry), None))
        found.make_automaton()
        return found


def measures(matcher: ahocorasick.Automaton, text: str) -> tuple[float, float]:
    """Log of the summed weight of a text's hits, and their weight per hundred words."""
    text = fold(text)
    hits: dict[int, float] = {}
    excused = []
    for end, (size, weight) in matcher.iter(text) if len(matcher) else ():
        start = end - size + 1
        if weight is None:
            excused.append((start, end))
        else:
            hits[start] = max(weight, hits.get(start, 0.0))
    for a, b in excused:
        for start in [s for s in hits if a <= s < b] if len(excused) < 50 else range(a, b):
            hits.pop(start, None)
    total = sum(hits.values())
    return float(np.log1p(total)), float(np.log1p(100 * total / max(1, len(text.split()))))


def learn_lexicon(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, entries: int = 5000) -> Lexicon:
    """A lexicon of at most ``entries`` from at most ``rows`` labelled documents (``doc_id, label``).

    A word counts once for each word that it follows, so copies of one text add nothing.
    """
    sample = saved(labelled_sample(docs, labels, rows))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[tuple[str, str, int]] = set()
        for frame in frames:
            for text, label in zip(frame["text"], frame["label"], strict=True):
                words = fold(text).split()
                seen.update(zip(["", *words], words, [label] * len(words), strict=False))
        uses: dict[str, list[int]] = {}
        for _, word, label in seen:
            for term in {f" {word} ", *(f" {word[:k]}" for k in (4, 5, 6) if len(word) > k)} if len(word) > 3 else ():
                uses.setdefault(term, [0, 0])[label] += 1
        yield pd.DataFrame([(term, *n) for term, n in uses.items()], columns=["term", "clean", "toxic"])

    uses = sample.mapInPandas(count, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    total = uses.where("term like '% '").agg(F.sum("clean"), F.sum("toxic")).first()
    clean, toxic = total[0] or 0, total[1] or 0
    odds = F.log((F.col("toxic") + 0.1) / (toxic + 1)) - F.log((F.col("clean") + 0.1) / (clean + 1))
    best = uses.withColumn("odds", odds).where("toxic >= 4 and odds > 3").orderBy(F.desc(F.col("odds") * F.log("toxic")), "term")
    found = {r["term"]: r["odds"] for r in best.limit(entries).collect()}
    found = {t: w for t, w in found.items() if not any(t[:k] in found for k in range(5, len(t)))}
    matcher = Lexicon(found).automaton()

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            both = [measures(matcher, text) for text in frame["text"]]
            yield pd.DataFrame(both, columns=["total", "density"]).assign(label=frame["label"].to_numpy())

    known = sample.mapInPandas(measure, "total double, density double, label int").toPandas()
    if known["label"].nunique() < 2:
        return Lexicon(found)
    weights, intercept = logistic(known[["total", "density"]].to_numpy(), known["label"].to_numpy(), ridge=1e-4)
    return Lexicon(found, curve=(*map(float, weights), intercept))


def toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``(doc_id, score)`` for each row of ``docs(doc_id, text)``; null texts count as empty, null ids are kept."""
    matcher, (total, density, intercept) = lexicon.automaton(), lexicon.curve

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            both = np.array([measures(matcher, text or "") for text in frame["text"]]).reshape(-1, 2)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": sigmoid(both @ [total, density] + intercept)})

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return plain.mapInPandas(score, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labels: ``(doc_id, held_out, score, predicted)``."""
    docs, held_out = table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return toxicity(docs, learn_lexicon(docs, labels)).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
